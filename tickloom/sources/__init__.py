"""Storage I/O for source feeds, databases, JSON pages, stored tables and logs."""
