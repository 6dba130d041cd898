"""Option activity, quote validation and implied volatility.

The functions expect one row per contract and day, with no nulls in the key. Quotes can be heavily skewed
towards one underlying, so they are never grouped by underlying alone.
"""
