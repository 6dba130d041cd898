"""Economic time series, revision history and point-in-time queries."""
