"""Data mart definitions: tickets, line items, staff time and their daily summaries."""
