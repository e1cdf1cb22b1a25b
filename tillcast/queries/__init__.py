"""Predefined queries over a data directory containing the standard tables as ``<name>.parquet``.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that wrap a job run it in a new
working directory under ``spark.checkpoint.dir`` and return its main output. To keep the output,
call the job in :mod:`tillcast.plans` or :mod:`tillcast.streaming` with an output path.
"""
