"""Data quality checks for the order history and its join to the calendar."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.periods import DEFAULT_PERIODS
from tillcast.operators import calendar_editions, calendar_joins, history_audits, splits
from tillcast.sources.tables import load_table, load_tables


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each merchant's rows, dates, null and non-null order counts, and promo values."""
    return history_audits.compute_quality_counts(
        load_table(spark, data_dir, "daily_orders")
    )


def row_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the manually defined row-level expectations against daily orders."""
    checks_df, orders_df = load_tables(spark, data_dir, "spot_checks", "daily_orders")
    return history_audits.check_expectations(checks_df, orders_df)


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks where the order history does not match the shops' control totals."""
    orders_df, control_totals_df = load_tables(
        spark, data_dir, "daily_orders", "control_totals"
    )
    return history_audits.find_unreconciled_weeks(orders_df, control_totals_df)


def group_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each shop has both promo and non-promo days in every split."""
    orders_df = load_table(spark, data_dir, "daily_orders")
    return history_audits.check_promo_coverage(
        orders_df, ["shop_id", DEFAULT_PERIODS.split()]
    )


def holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each shop's validation and test splits are complete enough for evaluation."""
    return splits.check_holdout_completeness(
        load_table(spark, data_dir, "daily_orders")
    )


def orphan_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each merchant's daily order rows with no matching calendar row."""
    orders_df, calendar_df = load_tables(
        spark, data_dir, "daily_orders", "calendar_days"
    )
    return calendar_joins.count_unmatched_rows(orders_df, calendar_df)


def uncovered_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates in stored or raw orders that are missing from the calendar."""
    input_dfs = load_tables(
        spark, data_dir, "daily_orders", "raw_daily_orders", "calendar_days"
    )
    return calendar_joins.find_missing_calendar_dates(*input_dfs)


def calendar_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the weekday join is safe for each calendar edition and merchant."""
    orders_df, editions_df = load_tables(
        spark, data_dir, "daily_orders", "raw_calendar"
    )
    return calendar_editions.check_join_safety(orders_df, editions_df)


def join_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row and order totals per merchant before and after joining each calendar edition."""
    orders_df, editions_df = load_tables(
        spark, data_dir, "daily_orders", "raw_calendar"
    )
    return calendar_editions.measure_join_fan_out(orders_df, editions_df)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily order rows that would have no weekday after joining a calendar edition."""
    orders_df, editions_df = load_tables(
        spark, data_dir, "daily_orders", "raw_calendar"
    )
    return calendar_editions.find_days_without_weekday(orders_df, editions_df)
