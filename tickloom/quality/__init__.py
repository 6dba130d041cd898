"""Data quality reports for source feeds and stored tables."""
