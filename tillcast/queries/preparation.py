"""Data preparation and table load queries."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.splits import number_days
from tillcast.plans import gate, load, prepare
from tillcast.schemas import BUDGET_COLUMN, DATA_COLUMNS, DAY_KEY
from tillcast.sources.files import create_work_dir
from tillcast.sources.tables import get_table_paths


def prepare_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned rows, enriched with the weekday, for each dataset that passes validation."""
    input_paths = get_table_paths(data_dir, "raw_daily_orders", "calendar_days")
    run = prepare.prepare_datasets(
        spark, *input_paths, create_work_dir(spark, "prepare")
    )
    return run.read("prepared").drop("splits_in_order")


def prepare_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the accepted uploads and read the rows back from the processed CSV."""
    input_paths = get_table_paths(data_dir, "order_files", "calendar_days")
    run = prepare.prepare_uploads(
        spark, *input_paths, create_work_dir(spark, "uploads")
    )
    return run.read("prepared")


def delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file for training and testing, and report any rejection reason."""
    input_paths = get_table_paths(data_dir, "order_files", "calendar_days")
    files_df = gate.gate_deliveries(
        spark, *input_paths, create_work_dir(spark, "gate")
    ).read("files")
    summary_cols = "total_days", "valid_orders_days", "first_date", "last_date"
    return files_df.select(*prepare.FILE_KEY, "status", *summary_cols)


def clean_train_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the training data in lenient mode and read the result back from CSV."""
    input_paths = get_table_paths(data_dir, "raw_daily_orders")
    run = prepare.clean_training_leniently(
        spark, *input_paths, create_work_dir(spark, "lenient")
    )
    return run.read("cleaned")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded records as strings, resolving columns by header name."""
    input_paths = get_table_paths(data_dir, "order_files")
    return prepare.scan_uploads(
        spark, *input_paths, create_work_dir(spark, "scan")
    ).read("records")


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order history after a CSV round trip."""
    input_paths = get_table_paths(data_dir, "daily_orders")
    run = prepare.export_history(spark, *input_paths, create_work_dir(spark, "export"))
    return run.read("days").select(
        "shop_id", "merchant_id", "split", *DATA_COLUMNS, "orders_invalid"
    )


def calendar_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich daily orders with the weekday, keeping only shops with full calendar coverage."""
    input_paths = get_table_paths(data_dir, "daily_orders", "calendar_days")
    run = prepare.add_weekday(spark, *input_paths, create_work_dir(spark, "enrich"))
    return run.read("enriched").select(
        *DAY_KEY, "promo", BUDGET_COLUMN, "order_count", "day_of_week"
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each daily order row a time-based split and a row number within that split."""
    input_paths = get_table_paths(data_dir, "daily_orders")
    run = prepare.split_history(spark, *input_paths, create_work_dir(spark, "splits"))
    return number_days(run.read("days"))


def fact_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed training table and return its contents."""
    input_paths = get_table_paths(data_dir, "raw_daily_orders", "calendar_days")
    run = load.load_training_table(
        spark, *input_paths, create_work_dir(spark, "training-table")
    )
    return run.read(load.TRAINING_TABLE)


def calendar_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the calendar editions that pass validation into a typed table and return it."""
    input_paths = get_table_paths(data_dir, "raw_calendar")
    run = load.load_calendar_editions(
        spark, *input_paths, create_work_dir(spark, "editions")
    )
    return run.read(load.EDITIONS_TABLE)


def daily_orders_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming orders into the history, marking each row as updated, inserted or kept."""
    input_paths = get_table_paths(
        data_dir, "raw_daily_orders", "calendar_days", "daily_orders"
    )
    work_dir = create_work_dir(spark, "merge")
    load.merge_deliveries(
        spark, *input_paths, f"{work_dir}/history", f"{work_dir}/reports"
    )
    return (
        load.get_history_table(spark, f"{work_dir}/history").read().drop("merchant_id")
    )
