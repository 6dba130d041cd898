"""Stock prices, returns and universes that are free of survivorship and look-ahead bias.

Inputs are stored tables or the current rows of feeds, with unique, non-null keys. Each security therefore
has at most one row per day, so a window partitioned by security is bounded by the number of trading days.
"""
