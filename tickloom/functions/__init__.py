"""Column expressions: strict parsing, dates, market conventions and vectorised pricing."""
