"""Column expressions shared by the operators: keys, times, distances and calendars."""
