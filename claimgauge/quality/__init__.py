"""Source data quality checks, and audits of how the fact table's business rules affect the data."""
