"""Top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_EXAMPLES = 5


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit within each input partition before the shuffle, so the task for a
    skewed group receives at most ``n`` rows from each partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)
