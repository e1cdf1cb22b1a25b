"""Helpers for checkpoints that survive executor loss and samples that fit in one process."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.sources.files import create_work_dir

_SAMPLING_BUCKETS = 2**40


def checkpoint_to_parquet(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared checkpoint directory and read it back.

    This truncates the lineage and allows column pruning downstream. The files are kept for the
    lifetime of the application.
    """
    spark = df.sparkSession
    path = f"{create_work_dir(spark, name)}/rows"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bounded_sample(df: DataFrame, key_col: str, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows, determined by ``key_col`` and ``seed``; all if they fit."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), key_col), F.lit(_SAMPLING_BUCKETS))
    # Pre-filter so that each partition does not send max_rows rows to the final sort.
    fraction = min(1.0, (1.1 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(bucket < fraction * _SAMPLING_BUCKETS)
        .orderBy(bucket, key_col)
        .limit(max_rows)
    )


def create_empty_df(reference_df: DataFrame, schema: pa.Schema) -> DataFrame:
    """Create an empty DataFrame with ``schema`` in the session of ``reference_df``."""
    return reference_df.sparkSession.createDataFrame(schema.empty_table())
