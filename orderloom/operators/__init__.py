"""Domain-independent DataFrame transformations.

Each is designed to handle data skew, where a single key accounts for a large share of the rows.
"""
