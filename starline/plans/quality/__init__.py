"""Read-only data quality checks for staged and stored rows."""
