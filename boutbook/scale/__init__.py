"""Joins, windows, pair generation and graph algorithms that stay parallel under key skew."""
