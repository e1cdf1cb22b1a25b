"""Structured Streaming jobs that incrementally update tables as Parquet files arrive.

Late data is always processed, so there are no watermarks. Spark's state store holds a few running
totals per merchant. State that grows daily is kept in the output tables instead, and a micro-batch
reads only the month partitions it affects. Each job stores its checkpoint next to its tables and
resumes from it without losing or duplicating rows.
"""
