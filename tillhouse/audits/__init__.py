"""Data quality audits for source feeds, raw tables and marts."""
