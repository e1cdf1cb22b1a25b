"""Exact medians and cumulative counts for groups of any size.

Spark's built-in ``median`` collects all distinct values of a group in one task, and MLlib's imputer
does not interpolate (it returns 300 for 300 and 900). This module first counts values in ordered
buckets (*bands*). The counts locate the band containing the target rank, and only it is refined.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tillcast.functions.measures import sum_columns
from tillcast.operators.bands import (
    holds_middle,
    log_band,
    median_from_bands,
    compute_refined_bands,
)

# Bands per natural-log unit. Coarse bands are 1.6% wide; each splits into 262,144 fine bands.
BAND_RESOLUTIONS = (2**6, 2**24)


@dataclass(frozen=True)
class ColumnStats:
    """Value count, minimum, exact median and maximum of a column."""

    values: int = 0
    low: float | None = None
    median: float | None = None
    high: float | None = None


def with_cumulative_weights(
    counts_df: DataFrame,
    keys: Sequence[str],
    weight_cols: Sequence[str],
    keep: Callable[[WindowSpec], Column] = lambda parent_window: F.lit(True),
) -> DataFrame:
    """Add ``<weight>_before`` and ``<weight>_total``, given one row per group and ``value``.

    These sum the weight over the group's smaller values and over all its values. No window spans
    all values of a group: each covers one band's sub-bands or values, starting from its offset.
    ``keep`` receives that window and returns a filter condition. It is applied to both bands and
    values, so pruned bands are never refined.
    """
    # Drop null join keys up front so that Spark does not infer different filters for each level.
    # All levels then read the same input, and ``counts_df`` is computed only once.
    for key in keys:
        counts_df = counts_df.filter(F.col(key).isNotNull())
    value = F.col("value")
    band_cols = {
        f"band_{n}": F.coalesce(log_band(value, n), F.lit(0)) for n in BAND_RESOLUTIONS
    }
    values_df = counts_df.withColumns(band_cols)
    partition_cols = list(keys)
    offset_cols = []
    for band_col in band_cols:
        band_totals_df = values_df.groupBy(*partition_cols, band_col, *offset_cols).agg(
            *sum_columns(*weight_cols)
        )
        candidates_df = _accumulate_offsets(
            band_totals_df, partition_cols, band_col, weight_cols, keep
        )
        partition_cols = [*partition_cols, band_col]
        offset_cols = [
            f"{weight_col}_{suffix}"
            for weight_col in weight_cols
            for suffix in ("before", "total")
        ]
        values_df = values_df.drop(*offset_cols).join(
            candidates_df.select(*partition_cols, *offset_cols), partition_cols
        )
    return _accumulate_offsets(
        values_df, partition_cols, "value", weight_cols, keep
    ).drop(*band_cols)


def compute_group_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact, interpolated ``median`` of each group that has a non-null value."""
    counts_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys, F.col(column).alias("value"))
        .agg(F.count("*").alias("rows"))
    )
    rows_before = F.col("rows_before")
    rows_total = F.col("rows_total")
    contains_median = (2 * rows_before <= rows_total) & (
        2 * (rows_before + F.col("rows")) >= rows_total
    )
    middle_values_df = with_cumulative_weights(
        counts_df, keys, ["rows"], keep=lambda parent_window: contains_median
    )
    return middle_values_df.groupBy(*keys).agg(F.avg("value").alias("median"))


def column_spreads(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> dict[str, ColumnStats]:
    """Compute each column's value count, range and exact median, usually in two scans.

    If given, ``weight_col`` holds each row's frequency weight.
    """
    weights = {"rows": F.col(weight_col) if weight_col else F.lit(1)}
    histograms = compute_refined_bands(
        df, dict.fromkeys(columns, holds_middle), weights
    )
    return dict.fromkeys(columns, ColumnStats()) | {
        name: ColumnStats(
            int(b.rows.sum()),
            float(b.low.min()),
            median_from_bands(b),
            float(b.high.max()),
        )
        for name, b in histograms.items()
    }


def recounted_median(value: Column, candidate: Column) -> Column:
    """Build an aggregate that independently verifies a median by counting values around it.

    It does not sort or buffer values. The result equals ``candidate`` if and only if that is the
    median; otherwise it is the true median, or null if ``candidate`` is not next to the middle ranks.
    """
    count_lt = F.count_if(value < candidate)
    count_le = F.count_if(value <= candidate)

    def get_value_at_rank(rank: Column) -> Column:
        return (
            F.when(rank == count_lt, F.max(F.when(value < candidate, value)))
            .when(rank.between(count_lt + 1, count_le), F.max(candidate))
            .when(rank == count_le + 1, F.min(F.when(value > candidate, value)))
        )

    half_count = F.count(value) / 2
    return (
        get_value_at_rank(F.ceil(half_count))
        + get_value_at_rank(F.floor(half_count) + 1)
    ) / 2


def _accumulate_offsets(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_by: str,
    weight_cols: Sequence[str],
    keep: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Add the preceding rows' weights to each row's parent band offsets, then filter by ``keep``."""
    ordered_window = Window.partitionBy(*partition_cols).orderBy(order_by)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    parent_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_cols = {}
    for weight_col in weight_cols:
        before_col = f"{weight_col}_before"
        total_col = f"{weight_col}_total"
        offset_cols[before_col] = F.coalesce(
            F.sum(weight_col).over(preceding_window), F.lit(0)
        )
        if before_col in df.columns:
            offset_cols[before_col] += F.col(before_col)
        else:
            offset_cols[total_col] = F.sum(weight_col).over(parent_window)
    return (
        df.withColumns(offset_cols)
        .withColumn("keep", keep(parent_window))
        .filter("keep")
        .drop("keep")
    )
