"""Database constraints implemented as table-level data quality checks."""
