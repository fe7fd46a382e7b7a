"""Read-only data quality checks for feeds and tables. Each returns its results as a DataFrame."""
