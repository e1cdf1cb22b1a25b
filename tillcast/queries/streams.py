"""Queries that run each streaming job over the input tables and return its final state."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.queries.frozen_model import train_and_save_model
from tillcast.sources.files import create_work_dir
from tillcast.sources.tables import get_table_paths
from tillcast.streaming.deliveries import ingest_days, monitor_defects
from tillcast.streaming.forecasts import follow_errors
from tillcast.streaming.reports import maintain_reports
from tillcast.streaming.requests import answer_plans


def stream_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw daily orders as a stream, cleaning rows on arrival and quarantining conflicts."""
    input_paths = get_table_paths(data_dir, "raw_daily_orders")
    return ingest_days(spark, *input_paths, create_work_dir(spark, "ingest"))


def stream_defect_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and invalid rows per merchant and arrival date."""
    input_paths = get_table_paths(data_dir, "raw_daily_orders")
    return monitor_defects(spark, *input_paths, create_work_dir(spark, "defects"))


def stream_summary_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each merchant's promo, month and weekday reports as rows arrive."""
    input_paths = get_table_paths(data_dir, "daily_orders", "calendar_days")
    return maintain_reports(spark, *input_paths, create_work_dir(spark, "live-reports"))


def stream_score_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then produce one forecast for each valid request in the stream."""
    model_dir = train_and_save_model(spark, data_dir)
    output_dir = create_work_dir(spark, "requests")
    forecasts_df = answer_plans(
        spark, *get_table_paths(data_dir, "day_plans"), model_dir, output_dir
    )
    return forecasts_df.drop("imputed", "extrapolated")


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each merchant's 7-day error metrics as forecasts and actuals arrive."""
    input_paths = get_table_paths(data_dir, "daily_orders", "forecast_log")
    return follow_errors(spark, *input_paths, create_work_dir(spark, "live-errors"))
