"""Company financial statements and derived metrics."""
