"""Data sources: the point-of-sale API, its recorded responses and stored tables."""
