"""Data quality checks and metrics on the rows dropped by cleaning."""
