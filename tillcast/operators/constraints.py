"""Check primary key and not-null constraints, which Parquet does not enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.measures import sum_columns


def find_constraint_violations(
    df: DataFrame,
    group_col: str,
    primary_key: Sequence[str],
    required_cols: Sequence[str],
) -> DataFrame:
    """Return one row per ``group_col`` and violated ``rule``, with the number of ``faulty_rows``.

    A group, such as a shop, is loaded in full or not at all, and ``group_col`` must be part of
    ``primary_key``. The rules are ``repeated_key`` for duplicate keys and ``invalid_<column>`` for
    a null in a key or required column. In parsed rows, null means missing or unparseable.
    """
    null_checks = {
        f"invalid_{name}": F.col(name).isNull()
        for name in (*primary_key, *required_cols)
    }
    key_counts = df.groupBy(*primary_key).agg(
        F.count("*").alias("rows"),
        *[F.count_if(is_null).alias(rule) for rule, is_null in null_checks.items()],
    )
    has_key = sum(F.col(f"invalid_{name}") for name in primary_key) == 0
    duplicate_count = F.sum(F.when(has_key & (F.col("rows") > 1), F.col("rows")))
    return (
        key_counts.groupBy(group_col)
        .agg(duplicate_count.alias("repeated_key"), *sum_columns(*null_checks))
        .unpivot(group_col, ["repeated_key", *null_checks], "rule", "faulty_rows")
        .filter(F.col("faulty_rows") > 0)
    )
