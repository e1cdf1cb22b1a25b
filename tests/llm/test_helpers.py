"""Tests for salted joins, bounded sampling, checkpointing and batch splitting."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.support.rows import values
from tillcast.llm.batches import split_batch
from tillcast.llm.joins import join_skewed
from tillcast.llm.staging import bounded_sample, checkpoint_to_parquet


def test_salted_join_distributes_hot_key_without_losing_rows(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(8000).withColumn(
        "key", F.expr("if(id % 2 = 0, 0, id % 500)")
    )
    lookup_df = spark.range(400).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("figure")
    )
    joined_df = join_skewed(skewed_df, lookup_df, "key", "id", "left")
    assert values(joined_df) == values(skewed_df.join(lookup_df, "key", "left"))
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("figure")).collect()
    )
    assert max(count for _, count in partition_counts) < 2000


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 5000, 1, n), "id", 50, 1) for n in (1, 7)
    )
    assert values(first) == values(second) and first.count() == 50
    assert bounded_sample(spark.range(9), "id", 50, 1).count() == 9


def test_checkpoint_writes_to_configured_directory(spark):
    (path,) = checkpoint_to_parquet(spark.range(0, 5, 1, 1), "trial").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_split_batch_preserves_rows_and_bounds_chunk_cost():
    costs = np.array([3, 3, 50, 0, 0, 4, 4, 4, 4, 1])
    batch = pa.record_batch({"cost": costs})
    chunks = [chunk["cost"].to_pylist() for chunk in split_batch(batch, costs, 8)]
    assert sum(chunks, []) == costs.tolist()
    assert all(sum(chunk) - max(chunk) <= 8 for chunk in chunks)
