"""Tillhouse: a Spark data warehouse for retail and restaurant order and labor data."""

__version__ = "0.1.0"
