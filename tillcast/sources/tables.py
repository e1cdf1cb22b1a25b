"""Typed Parquet readers that fail fast on missing tables or columns."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.errors import InputError
from tillcast.schemas import INPUT_TABLES
from tillcast.sources.files import require_path_exists


def get_table_paths(data_dir: str, *table_names: str) -> list[str]:
    """Return the table paths under ``data_dir``. Each is a Parquet file or directory."""
    return [f"{data_dir.rstrip('/')}/{name}.parquet" for name in table_names]


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard input table from ``data_dir``."""
    return read_parquet(
        spark, *get_table_paths(data_dir, table_name), INPUT_TABLES[table_name]
    )


def load_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several standard input tables from ``data_dir``."""
    return [load_table(spark, data_dir, name) for name in table_names]


def read_parquet(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet, selecting and casting columns by name if a schema is given.

    The schema is not passed to the reader, which would fill missing columns with nulls.
    """
    require_path_exists(spark, location)
    try:
        df = spark.read.parquet(location)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        raise InputError(f"{location} has no data files") from error
    if schema is None or df.schema == schema:
        return df
    require_columns(df, schema.names, location)
    return df.select([df[field.name].cast(field.dataType) for field in schema])


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise ``InputError`` if ``df`` is missing any of the given columns."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise InputError(
            f"{source_name} lacks the required columns: {', '.join(missing_columns)}"
        )


def require_non_empty(df: DataFrame, source_name: str) -> None:
    """Raise ``InputError`` if ``df`` is empty."""
    if df.isEmpty():
        raise InputError(f"{source_name} has no rows")
