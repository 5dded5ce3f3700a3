"""Data quality checks for source tables, snapshot files and load outputs."""
