"""Corporate bond trades and government yield curves."""
