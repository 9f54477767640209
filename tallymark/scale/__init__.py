"""Skew-resistant joins and group operations for data where one key holds a large share of the rows."""
