"""Helpers for jobs that run several Spark actions."""

import math
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MAX_CONCURRENT_ACTIONS = 6
# Grouping or sorting this many daily rows takes a few hundred megabytes.
ROWS_PER_TASK = 250_000
# A scan task only buffers rows for the shuffle, so the same memory fits several tasks' rows.
TASKS_PER_SCAN = 4
# Limit the driver's task-tracking overhead. Beyond this cap, partitions get larger instead.
MAX_TASKS = 200_000
_ADAPT_CACHED_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_MIN_SCAN_TASKS = "spark.sql.files.minPartitionNum"


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a session config value, unless the user has already set it."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block. Lineage is preserved, so lost partitions are recomputed.

    Materialise the cache with one action first, or concurrent actions would each compute it.
    """
    with default_setting(rows.sparkSession, _ADAPT_CACHED_PARTITIONS, "true"):
        rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count for ``rows`` rows, rounded up to keep all cores busy."""
    cores = spark.sparkContext.defaultParallelism
    return min(cores * max(1, math.ceil(rows / (cores * ROWS_PER_TASK))), MAX_TASKS)


def read_and_repartition(
    spark: SparkSession, reader: Callable[[SparkSession], DataFrame], key: str
) -> DataFrame:
    """Read and repartition a table, scaling the partition count rather than the partition size.

    Rows are counted first, since file size is a poor estimate for highly compressible text.
    Partitioning by ``key`` lets aggregations within a key avoid another shuffle. If a skewed key
    exceeds ``ROWS_PER_TASK``, round-robin partitioning is used instead and grouping relies on
    partial aggregation before its shuffle.

    A scan task buffers all its rows for the shuffle, so the row count also sets the number of input
    splits for the files that ``reader`` opens. No split is smaller than a Parquet row group.
    """
    df = reader(spark)
    key_counts_df = df.groupBy(key).agg(F.count("*").alias("rows"))
    total_rows, max_rows_per_key = key_counts_df.agg(
        F.sum("rows"), F.max("rows")
    ).first()
    num_partitions = task_count(spark, total_rows or 0)
    scan_tasks = task_count(spark, (total_rows or 0) // TASKS_PER_SCAN)
    if scan_tasks > int(
        spark.conf.get(_MIN_SCAN_TASKS, None) or spark.sparkContext.defaultParallelism
    ):
        # Files are split at execution time using the config of the session that opened them. The
        # union rebinds the DataFrame to the caller's session without affecting its other scans.
        df = df.limit(0).union(
            reader(_new_session_with_conf(spark, _MIN_SCAN_TASKS, str(scan_tasks)))
        )
    if (max_rows_per_key or 0) > ROWS_PER_TASK:
        return df.repartition(num_partitions)
    return df.repartition(num_partitions, key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    Small reports leave most executors idle, so running them sequentially underuses the cluster.
    The threads inherit the caller's job group, and the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def timed(action: Callable[[], Any]) -> Callable[[], tuple[Any, float]]:
    """Wrap an action to return its result and the elapsed time in seconds."""

    def wrapper() -> tuple[Any, float]:
        start_time = time.perf_counter()
        return action(), time.perf_counter() - start_time

    return wrapper


def create_small_df(
    spark: SparkSession, rows: Sequence[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model metrics."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def _new_session_with_conf(spark: SparkSession, name: str, value: str) -> SparkSession:
    """Create a session in the same application, copying the config with one override."""
    session = spark.newSession()
    target_conf = spark.conf.getAll | {name: value}
    for setting in target_conf.items() - session.conf.getAll.items():
        session.conf.set(*setting)
    return session
