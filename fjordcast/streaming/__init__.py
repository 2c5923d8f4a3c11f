"""Continuous loads: observation responses read as file streams as they land."""
