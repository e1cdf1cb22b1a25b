"""Salted join that keeps partitions balanced when the join key is skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.staging import get_shuffle_partitions

SALT_BUCKETS_PER_PARTITION = 4
MAX_SALT_BUCKETS = 16_384
MIN_ROWS_PER_SALT_BUCKET = 64


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: str,
    how: str = "inner",
    size: str | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Join ``lookup_df`` to ``df``, salting hot keys to distribute their rows across tasks.

    Rows with a hot key are salted by a hash of ``salt_by``, and the matching lookup rows are
    replicated once per salt. ``size`` names a column of ``lookup_df`` with precomputed row counts
    per key; if omitted, the counts are computed from ``df``. ``strategy`` is a join hint. Both
    inputs are scanned more than once.
    """
    if size is None:
        key_counts_df = df.groupBy(join_key).count()
    else:
        key_counts_df = lookup_df.select(join_key, F.col(size).alias("count"))
    n_salts = _compute_salt_count(key_counts_df, join_key)
    df = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), n_salts))
    lookup_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return df.join(
        lookup_df.hint(strategy) if strategy else lookup_df, [join_key, "salt"], how
    ).drop("salt")


def _compute_salt_count(key_counts_df: DataFrame, join_key: str) -> Column:
    """Build an expression for the number of salt buckets per key, rounded up to a power of two.

    The target bucket size is a quarter of an average shuffle partition. The number of keys that
    exceed it is always below the total bucket count, so their hashes are safe to inline.
    """
    total_rows, max_count = (
        key_counts_df.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    n_buckets = min(
        MAX_SALT_BUCKETS,
        SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(key_counts_df),
    )
    bucket_size = max(MIN_ROWS_PER_SALT_BUCKET, total_rows / n_buckets)
    n_salts = F.lit(1)
    if max_count > bucket_size:
        hot_keys = key_counts_df.filter(F.col("count") > bucket_size)
        hot_keys = hot_keys.select(
            F.ceil(F.log2(F.col("count") / bucket_size)), F.xxhash64(join_key)
        ).collect()
        for exponent in {exponent for exponent, _ in hot_keys}:
            hashes = ", ".join(
                f"{key_hash}L"
                for key_exponent, key_hash in hot_keys
                if key_exponent == exponent
            )
            n_salts = F.when(
                F.expr(f"xxhash64(`{join_key}`) IN ({hashes})"), 2**exponent
            ).otherwise(n_salts)
    return n_salts.cast("long")
