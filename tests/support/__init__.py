"""Shared test data builders and comparison helpers."""
