"""Text-corpus operators: filtering, duplicate removal, scoring and tokenised output."""
