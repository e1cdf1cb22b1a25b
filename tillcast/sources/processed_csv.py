"""Read cleaned daily records from CSV with a header, written by a job or by an external tool."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillcast import schemas
from tillcast.functions import cells
from tillcast.functions.shaping import assert_condition
from tillcast.sources.filing import (
    Locations,
    Source,
    build_label_columns,
    list_input_files,
    require_file_labels,
    sources,
)

_HEADER_TO_COLUMN = {"date": "order_date", "orders": "order_count"}
_PROCESSED_SCHEMA = schemas.extend_schema(schemas.DAILY_ORDERS, day_of_week=schemas.INT)
_NON_NULLABLE_COLUMNS = ("shop_id", "order_date", "promo", "day_of_week")


def read_processed_csv(spark: SparkSession, locations: Locations) -> DataFrame:
    """Read typed daily records, using file labels for a missing ``shop_id`` or ``split`` column.

    Columns are resolved by name, with ``date`` and ``orders`` accepted as aliases for
    ``order_date`` and ``order_count``. All files in a location must have the same header. No
    cleaning is applied: a value that cannot be cast fails the job that reads it, as does a missing
    date, promo or weekday.
    """
    inputs = sources(locations)
    return reduce(
        DataFrame.unionByName,
        [_read_source(spark, source, len(inputs) == 1) for source in inputs],
    )


def _read_source(
    spark: SparkSession, source: Source, is_only_source: bool
) -> DataFrame:
    reader = source.reader(spark).options(
        escape='"', enforceSchema=False, mode="FAILFAST"
    )
    raw_df = reader.csv(source.path, header=True)
    df = raw_df.select("*", "_metadata.file_path").withColumnsRenamed(_HEADER_TO_COLUMN)
    missing_keys = [name for name in schemas.DATASET_KEY if name not in df.columns]
    typed_columns = {
        field.name: _cast_field(field)
        for field in _PROCESSED_SCHEMA
        if field.name in df.columns
    }
    if missing_keys:
        files_df = list_input_files(raw_df)
        labels = build_label_columns(source, files_df, is_only_source)
        require_file_labels(files_df.withColumns(labels), missing_keys)
        typed_columns |= {name: labels[name] for name in missing_keys}
    return df.withColumns(typed_columns).drop("file_path")


def _cast_field(field: StructField) -> Column:
    raw_value = F.col(field.name)
    if field.dataType == schemas.DATE:
        value = cells.as_day(raw_value)
    elif field.dataType == schemas.DOUBLE:
        value = cells.as_number(raw_value)
    else:
        value = cells.as_long(raw_value, cells.as_number(raw_value)).try_cast(
            field.dataType
        )
    null_allowed = (
        F.lit(False)
        if field.name in _NON_NULLABLE_COLUMNS
        else cells.is_missing(raw_value)
    )
    error_message = F.format_string(
        f"%s has '%s' as {field.name}", "file_path", raw_value
    )
    return F.coalesce(
        value, F.when(~assert_condition(null_allowed, error_message), value)
    )
