"""Check that the train, validation and test splits are complete, disjoint and chronological."""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.errors import IntegrityError
from tillcast.functions import cells
from tillcast.functions.day_sets import day_block, day_mask, decode_day_mask
from tillcast.functions.measures import order_totals
from tillcast.functions.periods import DEFAULT_PERIODS, SPLITS, Periods
from tillcast.functions.shaping import (
    first_matching_key,
    alias_columns,
    or_zero,
    explode_rows,
)
from tillcast.schemas import BUDGET_COLUMN, DATASET_KEY, DAY_KEY

_BOUND_AGGREGATES = {"start": F.min, "end": F.max}


def extract_split_days(raw_df: DataFrame) -> DataFrame:
    """Select the shop, split and parsed date of each raw row; unparseable dates become null."""
    return raw_df.select(
        *DATASET_KEY, cells.as_day(F.col("order_date")).alias("order_date")
    )


def check_split_gaps(days_df: DataFrame) -> DataFrame:
    """Report per shop whether validation follows training and test follows validation."""
    boundaries = explode_rows(
        {
            "split": later,
            "previous_end": F.col(f"{earlier}_end"),
            "first_date": F.col(f"{later}_start"),
        }
        for earlier, later in pairwise(SPLITS)
    )
    gap = F.datediff("first_date", "previous_end")
    status = first_matching_key(
        {"missing_split": gap.isNull(), "ok": gap >= 1}, "out_of_order"
    )
    boundaries_df = (
        days_df.groupBy("shop_id")
        .agg(*alias_columns(_date_ranges()))
        .select("shop_id", boundaries)
    )
    return boundaries_df.withColumns({"gap_days": gap, "status": status})


def shared_days(days_df: DataFrame) -> DataFrame:
    """Return shop days that appear in multiple splits, which leaks holdout data into training."""

    def decode_dates(mask_col: str) -> Column:
        return decode_day_mask(F.col("block"), F.col(mask_col))

    flags = [
        F.array_contains(decode_dates(s), F.col("order_date")).alias(f"in_{s}")
        for s in SPLITS
    ]
    return (
        _build_day_bitmasks(days_df)
        .filter(F.col("shared") != 0)
        .withColumn("order_date", F.explode(decode_dates("shared")))
        .select(*DAY_KEY, *flags)
    )


def disordered_shops(days_df: DataFrame) -> DataFrame:
    """Return shops in which a split starts on or before the last day of an earlier split.

    Each row includes the date range of each split and the overlap count, ``shared_days``.
    """
    ranges = {
        f"{s}_{bound}": agg_fn(f"{s}_{bound}")
        for s in SPLITS
        for bound, agg_fn in _BOUND_AGGREGATES.items()
    }
    overlap_count = F.sum(F.bit_count("shared")).alias("shared_days")
    return (
        _build_day_bitmasks(days_df)
        .groupBy("shop_id")
        .agg(*alias_columns(ranges), overlap_count)
        .filter(_has_unordered_splits())
    )


def with_split_order(days_df: DataFrame) -> DataFrame:
    """Add ``splits_in_order``, which is false on all cleaned rows of shops with unordered splits."""
    shop_window = Window.partitionBy("shop_id")
    ranges = {
        name: agg_expr.over(shop_window) for name, agg_expr in _date_ranges().items()
    }
    return (
        days_df.withColumns(ranges)
        .withColumn("splits_in_order", ~_has_unordered_splits())
        .drop(*ranges)
    )


def profile_splits(
    prepared_df: DataFrame, shops_df: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Profile the size, order total, date range and weekdays of all three splits per listed shop.

    A split is ``as_expected`` if it has the expected number of days and, for validation and test,
    no null order counts.
    """
    if "day_of_week" not in prepared_df.columns or "is_weekend" in prepared_df.columns:
        raise IntegrityError(
            "prepared data must have day_of_week and must not have is_weekend"
        )
    profiles_df = prepared_df.groupBy(*DATASET_KEY).agg(
        *order_totals(),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.count_distinct("day_of_week").cast("int").alias("weekdays_seen"),
    )
    total_days = F.col("total_days")
    valid_days = F.col("valid_orders_days")
    is_complete = F.when(
        F.col("split") == "train", total_days == periods.train_days
    ).otherwise((total_days == periods.holdout_days) & (valid_days == total_days))
    return (
        shops_df.select("shop_id")
        .distinct()
        .withColumn("split", F.explode(F.lit(list(SPLITS))))
        .join(profiles_df, list(DATASET_KEY), "left")
        .fillna(0, ["total_days", "valid_orders_days"])
        .select(
            *DATASET_KEY,
            total_days,
            valid_days,
            (total_days - valid_days).alias("missing_orders_days"),
            "sum_orders",
            "first_date",
            "last_date",
            or_zero("weekdays_seen"),
            is_complete.alias("as_expected"),
        )
    )


def number_days(split_days_df: DataFrame) -> DataFrame:
    """Number the days within each shop and split, and flag those with a non-null order count."""
    row_number = F.row_number().over(
        Window.partitionBy(*DATASET_KEY).orderBy("order_date")
    )
    is_labelled = F.col("order_count").isNotNull()
    return split_days_df.select(
        *DAY_KEY,
        "split",
        row_number.alias("day_in_split"),
        is_labelled.alias("labelled"),
    )


def check_holdout_completeness(
    days_df: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Report per shop whether both holdout periods are complete and all test days are labelled."""

    def build_counts(split: str, in_period: Column) -> dict[str, Column | str]:
        return {
            "split": split,
            "total_days": F.count_if(in_period),
            "missing_orders": F.count_if(in_period & F.col("order_count").isNull()),
            "missing_budget": F.count_if(in_period & F.col(BUDGET_COLUMN).isNull()),
        }

    holdout_counts = [
        build_counts("validation", periods.in_validation()),
        build_counts("test", periods.in_test()),
    ]
    failure_conditions = {
        "wrong_size": F.col("total_days") != periods.holdout_days,
        "missing_target": (F.col("split") == "test") & (F.col("missing_orders") > 0),
    }
    counts_df = days_df.groupBy("shop_id").agg(explode_rows(holdout_counts))
    return counts_df.withColumn("status", first_matching_key(failure_conditions, "ok"))


def _date_if_in_split(split: str) -> Column:
    return F.when(F.col("split") == split, F.col("order_date"))


def _date_ranges() -> dict[str, Column]:
    """Return the ``<split>_start`` and ``<split>_end`` aggregate expressions for each split."""
    return {
        f"{s}_{bound}": agg_fn(_date_if_in_split(s))
        for s in SPLITS
        for bound, agg_fn in _BOUND_AGGREGATES.items()
    }


def _has_unordered_splits() -> Column:
    ordering_violations = [
        F.col(f"{later}_start") <= F.col(f"{earlier}_end")
        for earlier, later in combinations(SPLITS, 2)
    ]
    return F.greatest(*ordering_violations, F.lit(False))


def _build_day_bitmasks(days_df: DataFrame) -> DataFrame:
    """Build split date ranges, bitmasks and the ``shared`` overlap mask per shop and day block."""
    masks = [day_mask(_date_if_in_split(split)).alias(split) for split in SPLITS]
    train, validation, test = map(F.col, SPLITS)
    overlap = train.bitwiseAND(validation).bitwiseOR(
        train.bitwiseOR(validation).bitwiseAND(test)
    )
    blocks_df = days_df.groupBy("shop_id", day_block("order_date")).agg(
        *masks, *alias_columns(_date_ranges())
    )
    return blocks_df.withColumn("shared", overlap)
