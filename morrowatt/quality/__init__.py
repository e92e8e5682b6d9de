"""Data quality checks for the raw and hourly tables, and the rules for which zones can still be published."""
