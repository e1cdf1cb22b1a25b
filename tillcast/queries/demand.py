"""Demand summary and comparison queries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.measures import ORDER_TOTALS
from tillcast.models.trend import demand_index
from tillcast.operators import comparisons, distributions, series, summaries
from tillcast.plans import report
from tillcast.sources.files import create_work_dir
from tillcast.sources.tables import load_table, load_tables, get_table_paths


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "daily_orders")


def by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by merchant and weekday, using the weekday from the calendar table."""
    orders_df, calendar_df = load_tables(
        spark, data_dir, "daily_orders", "calendar_days"
    )
    return summaries.summarise_weekdays(orders_df, calendar_df, ["merchant_id"])


def by_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by merchant and promo flag."""
    return summaries.summarise(_days(spark, data_dir), ["merchant_id", "promo"])


def by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by merchant and calendar month."""
    return summaries.summarise_months(_days(spark, data_dir), ["merchant_id"])


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each shop's days with a non-null order count and average the orders over those days."""
    return summaries.measure_completeness(_days(spark, data_dir), ["shop_id"])


def promo_months_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's mean promo-day orders for months with at least five promo days."""
    return summaries.summarise_promo_months(_days(spark, data_dir), ["shop_id"])


def monthly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum daily orders per merchant and month, with a grand total."""
    return summaries.monthly_extremes(_days(spark, data_dir), ["merchant_id"])


def pooled_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's weighted mean across groups with the misleading mean of means."""
    return summaries.compute_pooled_means(_days(spark, data_dir))


def describe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, mean and exact median of each merchant's daily orders."""
    return distributions.describe_order_counts(_days(spark, data_dir), ["merchant_id"])


def outlier_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each shop's highest order count affects its minimum, maximum, mean and median."""
    return distributions.outlier_sensitivity(_days(spark, data_dir))


def orders_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of daily order counts per merchant."""
    return distributions.compute_histogram(_days(spark, data_dir), ["merchant_id"])


def promo_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which each shop ran a promotion."""
    return series.promo_days(_days(spark, data_dir))


def first_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's ten earliest days with their calendar attributes."""
    return series.get_earliest_days(
        *load_tables(spark, data_dir, "daily_orders", "calendar_days")
    )


def top_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's top five days by order count."""
    return series.get_top_order_days(_days(spark, data_dir))


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's full time series for charting, with nulls for missing counts and dates."""
    return series.fill_date_gaps(_days(spark, data_dir))


def promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shop's mean orders on promo and non-promo days."""
    return comparisons.compute_promo_uplift(_days(spark, data_dir), ["shop_id"])


def promo_uplift_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's promo uplift, both raw and adjusted for weekday and shop mix."""
    return comparisons.compute_like_for_like_uplift(_days(spark, data_dir))


def weekday_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread in orders between each shop's best and worst weekday."""
    return comparisons.weekday_spread(_days(spark, data_dir), ["shop_id"])


def weekly_peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each weekday has the most orders in its week, per merchant."""
    return comparisons.count_peak_weekdays(_days(spark, data_dir))


def demand_trend_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly demand index that is robust to shop openings, closures and missing data."""
    return demand_index(_days(spark, data_dir))


def exploratory_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each shop's weekday, promo, month and histogram tables from raw training rows."""
    input_paths = get_table_paths(data_dir, "raw_daily_orders", "calendar_days")
    run = report.explore_training_data(
        spark, *input_paths, create_work_dir(spark, "analysis")
    )
    return run.read("tables")


def load_audit_export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three CSV reports for shops that pass the audits, then read and union them."""
    input_paths = get_table_paths(data_dir, "daily_orders", "calendar_days")
    run = report.export_reports(spark, *input_paths, create_work_dir(spark, "reports"))
    report_dfs = [
        run.read(name).withColumn("report", F.lit(name)) for name in report.REPORTS
    ]
    columns = ["shop_id", "report", report.GROUP_COLUMN, *ORDER_TOTALS, "avg_orders"]
    return reduce(DataFrame.union, report_dfs).select(columns)


def sql_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten standard report queries on each shop's training data."""
    input_paths = get_table_paths(data_dir, "daily_orders", "calendar_days")
    run = report.answer_standard_questions(
        spark, *input_paths, create_work_dir(spark, "questions")
    )
    return run.read("answers").drop("position")
