"""Batch jobs that read inputs, run operators and data quality checks, and publish versioned output.

Jobs never modify their input and are safe to rerun after an interruption at any point.
"""
