"""Read and write CSV exports: header row, UTF-8, commas, ISO dates and empty fields for nulls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"', "nullValue": ""}


def write_csv(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``df`` to a new directory of CSV files, each with a header."""
    df.write.options(**_CSV_OPTIONS).partitionBy(*partition_by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, failing if a header or value does not match the schema."""
    reader = spark.read.options(**_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
    return reader.schema(schema).csv(path).select(schema.names)
