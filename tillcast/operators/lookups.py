"""Join per-group lookup tables, using broadcasting or salting to handle skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.sources.files import checkpoint_dataframe

# A million rows with a key and a few numeric columns take tens of megabytes per executor.
MAX_BROADCAST_ROWS = 1_000_000
NUM_SALT_BUCKETS = 65_536


def join_narrow(
    df: DataFrame,
    narrow_df: DataFrame,
    join_key: str | list[str],
    how: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a wide DataFrame to a stored or cached table of keys and at most a few numeric columns.

    Triggers a count of ``narrow_df``. If small enough, it is broadcast to avoid shuffling ``df``;
    otherwise both sides are shuffled.
    """
    can_broadcast = narrow_df.count() <= max_broadcast_rows
    return df.join(
        F.broadcast(narrow_df) if can_broadcast else narrow_df, join_key, how
    )


def left_join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str = "shop_id",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``lookup_df``, which has a few numeric values per ``join_key``, to ``df``.

    The lookup is computed once, checkpointed and counted, then broadcast if small enough. Otherwise
    the join key is salted by ``spread_by``, and lookup rows are replicated only for the salts their
    group uses: a single-shop merchant keeps one row, while a hot key is spread across all tasks.
    """
    lookup_df = checkpoint_dataframe(lookup_df)
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup_df), join_key, "left")
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    salted_lookup_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "salt"], "left").drop("salt")
