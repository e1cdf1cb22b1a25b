"""Readers for job inputs in each supported format. Invalid rows are never silently dropped."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast import schemas
from tillcast.errors import InputError
from tillcast.execution import read_and_repartition
from tillcast.operators.calendar_editions import parse_calendar
from tillcast.operators.calendar_joins import require_valid_calendar
from tillcast.operators.ranking import MAX_EXAMPLES
from tillcast.sources.csv_uploads import (
    check_structure,
    read_records,
    read_upload_folder,
)
from tillcast.sources.files import contains_csv, size_in_bytes
from tillcast.sources.filing import (
    Locations,
    list_input_files,
    require_file_labels,
    sources,
)
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.processed_csv import read_processed_csv
from tillcast.sources.tables import read_parquet, require_columns
from tillcast.sources.versions import find_latest_version

SPLIT_BYTES = 128 * 2**20


def read_uploads(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return one row per uploaded file, read from an uploads table or from CSV files."""
    if _is_csv(spark, locations):
        uploads_df = read_upload_folder(spark, locations)
    else:
        uploads_df = _read_tables(spark, locations, schemas.ORDER_FILES)
    return _repartition_small_input(uploads_df, locations, "file_id")


def read_raw_table(
    spark: SparkSession,
    locations: Locations,
    schema: StructType = schemas.RAW_DAILY_ORDERS,
) -> DataFrame:
    """Read raw rows from Parquet, repartitioning small inputs so that parsing uses all cores."""
    return _repartition_small_input(
        _read_tables(spark, locations, schema), locations, "shop_id"
    )


def read_raw_for_cleaning(
    spark: SparkSession,
    locations: Locations,
    schema: StructType = schemas.RAW_DAILY_ORDERS,
) -> DataFrame:
    """Read raw Parquet rows into partitions small enough to hold one aggregation group per row."""
    return read_and_repartition(
        spark, lambda session: _read_tables(session, locations, schema), "shop_id"
    )


def read_deliveries(
    spark: SparkSession, locations: Locations, calendar_path: str | None = None
) -> DataFrame:
    """Read raw rows with their shop and split from a table or from CSV files.

    The files are treated as one table, so the whole input is rejected if any file is unreadable,
    empty, or missing a column or label. Files matching ``calendar_path`` are excluded.
    """
    if not _is_csv(spark, locations):
        return read_raw_for_cleaning(spark, locations, schemas.RAW_DATASETS)
    files_df = read_upload_folder(spark, locations)
    if calendar_path is not None and contains_csv(spark, calendar_path):
        files_df = files_df.join(
            list_input_files(spark.read.text(calendar_path)), "file_path", "left_anti"
        )
    require_file_labels(files_df)
    invalid_files = (
        check_structure(files_df).filter(F.col("status") != "ok").take(MAX_EXAMPLES)
    )
    if invalid_files:
        errors = [
            f"{file.file_path}: {file.status} {file.missing_columns or ''}".strip()
            for file in invalid_files
        ]
        raise InputError("; ".join(errors))
    return read_records(files_df, schemas.DATASET_KEY)


def read_history(
    spark: SparkSession,
    location: str,
    required_columns: Iterable[str] = tuple(schemas.CLEAN_DAYS.names),
) -> DataFrame:
    """Read cleaned daily records from Parquet, processed CSV, or a prepare or merge job's output.

    For prepared uploads, only the latest file per shop and split is used. The job lists the others
    in ``unused_files``.
    """
    version = find_latest_version(spark, location)
    if version is None:
        daily_df = (read_processed_csv if _is_csv(spark, location) else read_parquet)(
            spark, location
        )
    elif "key" in version.record:
        daily_df = KeyedTable.open(spark, location).read()
    else:
        daily_df = version.read(version.record.get("main_table", "days"))
        if "unused_files" in version.record["tables"]:
            daily_df = daily_df.join(
                version.read("unused_files"), "file_id", "left_anti"
            )
    require_columns(daily_df, required_columns, location)
    return daily_df


def read_calendar(spark: SparkSession, location: str) -> DataFrame:
    """Read the calendar, raising an error if it is missing or unsafe to join.

    In a CSV calendar, the date column may be named ``date``.
    """
    if contains_csv(spark, location):
        raw_df = spark.read.csv(location, header=True).withColumnRenamed(
            "date", "calendar_date"
        )
        require_columns(raw_df, schemas.CALENDAR_DAYS.names, location)
        calendar_df = parse_calendar(raw_df.select(schemas.CALENDAR_DAYS.names))
    else:
        calendar_df = read_parquet(spark, location, schemas.CALENDAR_DAYS)
    require_valid_calendar(calendar_df)
    return calendar_df


def _is_csv(spark: SparkSession, locations: Locations) -> bool:
    return any(
        source.is_named or contains_csv(spark, source.path)
        for source in sources(locations)
    )


def _read_tables(
    spark: SparkSession, locations: Locations, schema: StructType
) -> DataFrame:
    dfs = [read_parquet(spark, source.path, schema) for source in sources(locations)]
    return reduce(DataFrame.union, dfs)


def _repartition_small_input(
    df: DataFrame, locations: Locations, partition_key: str
) -> DataFrame:
    """Repartition across all cores if the input is smaller than one input split per core.

    Text compresses so well that a few splits can be expensive to parse. Larger inputs are not
    shuffled.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    input_bytes = sum(
        size_in_bytes(spark, source.path) for source in sources(locations)
    )
    return (
        df.repartition(parallelism, partition_key)
        if input_bytes < parallelism * SPLIT_BYTES
        else df
    )
