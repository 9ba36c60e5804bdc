"""Data quality checks and audits for the lake and the warehouse."""
