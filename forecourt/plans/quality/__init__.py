"""Data quality checks and cleaning for the historical data."""
