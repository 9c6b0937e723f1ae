"""Data sinks: published Parquet tables, scratch directories and relational databases."""
