"""Batch jobs that connect operators to their input and output locations."""
