"""Jobs that load datasets from their sources into target tables."""
