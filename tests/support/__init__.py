"""Shared test data builders and plain-Python reference implementations."""
