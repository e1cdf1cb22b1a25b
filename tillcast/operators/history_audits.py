"""Data quality checks on the stored history, which has one row per shop and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.periods import week_start
from tillcast.functions.shaping import (
    all_matching_keys,
    join_with_commas,
    first_matching_key,
    alias_columns,
)
from tillcast.operators.calendar_joins import with_weekday
from tillcast.schemas import BUDGET_COLUMN, DAY_KEY

CHECKABLE_FIELDS = ("promo", "order_count", "orders_invalid")


def compute_quality_counts(daily_df: DataFrame, key: str = "merchant_id") -> DataFrame:
    """Count rows, shops, dates and valid, invalid and null values, and list promo values, per key."""
    order_count = F.col("order_count")
    count_aggs = {
        "total_rows": F.count("*"),
        "missing_orders": F.count_if(order_count.isNull()),
        "valid_orders": F.count(order_count),
        "negative_orders": F.count_if(order_count < 0),
        "flagged_orders": F.count_if(F.col("orders_invalid") == 1),
        "missing_budget": F.count_if(F.col(BUDGET_COLUMN).isNull()),
    }
    # Grouping sets find the distinct shops, dates and promos in one pass. Counts are summed over
    # the promo grouping set only, to avoid double counting.
    distinct_cols = ("shop_id", "order_date", "promo")
    grouped_df = daily_df.groupingSets(
        [[key, name] for name in distinct_cols], key, *distinct_cols
    ).agg(
        *alias_columns(count_aggs),
        (F.grouping("promo") == 0).alias("per_promo"),
    )
    total_rows, *other_totals = [
        F.sum(F.when(F.col("per_promo"), F.col(n))).alias(n) for n in count_aggs
    ]
    return grouped_df.groupBy(key).agg(
        total_rows,
        F.count("shop_id").alias("shops"),
        F.count("order_date").alias("distinct_dates"),
        *other_totals,
        join_with_commas(F.sort_array(F.collect_set("promo"))).alias("promo_values"),
    )


def check_expectations(checks_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Validate the stored history against manually defined row-level expectations.

    ``status`` is ``unknown_field``, ``no_row``, ``pass`` or ``fail``. Comparisons are null-safe.
    """
    field = F.col("field_name")
    row_exists = F.col("found").isNotNull()
    actual = F.when(field == "row_count", row_exists.cast("double"))
    for name in CHECKABLE_FIELDS:
        actual = actual.when(field == name, F.col(name).cast("double"))
    status_conditions = {
        "unknown_field": field.isNull() | ~field.isin("row_count", *CHECKABLE_FIELDS),
        "no_row": ~row_exists & (field != "row_count"),
        "pass": actual.eqNullSafe(F.col("expected_value")),
    }
    # A left join cannot broadcast its left side, so pre-filter the history with a semi join, which
    # is cheap when there are few checks.
    matched_df = daily_df.join(
        checks_df.select(*DAY_KEY).distinct(), list(DAY_KEY), "left_semi"
    )
    stored_df = matched_df.select(
        *DAY_KEY, *CHECKABLE_FIELDS, F.lit(True).alias("found")
    )
    return checks_df.join(stored_df, list(DAY_KEY), "left").select(
        "check_id",
        "expected_value",
        actual.alias("actual_value"),
        first_matching_key(status_conditions, "fail").alias("status"),
    )


def find_unreconciled_weeks(
    daily_df: DataFrame, control_totals_df: DataFrame
) -> DataFrame:
    """Return weeks whose stored days and orders do not reconcile with the shop's control totals."""
    stored_df = daily_df.groupBy(
        "shop_id", week_start("order_date").alias("week_start")
    ).agg(
        F.count("*").alias("stored_days"),
        F.count("order_count").alias("actual_days"),
        F.sum("order_count").alias("actual_orders"),
    )
    declared_df = control_totals_df.withColumn("is_declared", F.lit(True))
    days_diff = F.col("actual_days") - F.col("declared_days")
    orders_diff = F.col("actual_orders") - F.col("declared_orders")
    status_conditions = {
        "undeclared": F.col("is_declared").isNull(),
        "not_stored": F.col("stored_days").isNull(),
        "mismatch": (days_diff != 0) | (orders_diff != 0),
        "incomplete": days_diff.isNull() | orders_diff.isNull(),
    }
    return (
        stored_df.join(declared_df, ["shop_id", "week_start"], "full")
        .fillna(0, ["actual_days", "actual_orders"])
        .select(
            "shop_id",
            "week_start",
            "actual_days",
            "actual_orders",
            days_diff.alias("days_difference"),
            orders_diff.alias("orders_difference"),
            first_matching_key(status_conditions).alias("status"),
        )
        .filter(F.col("status").isNotNull())
    )


def check_promo_coverage(
    daily_df: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Check that each group has both promo and non-promo days to compare, and no other values."""
    non_promo_days = F.count_if(F.col("promo") == 0)
    promo_days = F.count_if(F.col("promo") == 1)
    other_days = F.count("*") - non_promo_days - promo_days
    return daily_df.groupBy(*keys).agg(
        non_promo_days.alias("plain_days"),
        promo_days.alias("promo_days"),
        other_days.alias("other_days"),
        join_with_commas(
            all_matching_keys({0: non_promo_days == 0, 1: promo_days == 0})
        ).alias("missing_groups"),
        ((non_promo_days > 0) & (promo_days > 0) & (other_days == 0)).alias("covered"),
    )


def find_report_blockers(daily_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Return the shops that fail a check required for reporting, listing failures in ``audits``."""
    audit_flags_df = (
        with_weekday(daily_df, calendar_df)
        .groupBy("shop_id")
        .agg(
            (F.count("*") != F.count_distinct("order_date")).alias("repeated_day"),
            F.bool_or(F.isnan("order_count")).alias("count_not_a_number"),
            F.bool_or(F.col("day_of_week").isNull()).alias("uncovered_date"),
            ((F.min("promo") != 0) | (F.max("promo") != 1)).alias("promo_groups"),
        )
    )
    failed_audits = all_matching_keys(
        {audit: F.col(audit) for audit in audit_flags_df.columns[1:]}
    )
    return audit_flags_df.select("shop_id", failed_audits.alias("audits")).filter(
        F.size("audits") > 0
    )
