"""Data quality audits of the logged data."""
