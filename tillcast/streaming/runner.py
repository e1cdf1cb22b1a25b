"""Sources, triggers and sinks shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillcast.execution import cached, default_setting
from tillcast.functions.measures import sum_columns
from tillcast.sources.files import require_path_exists
from tillcast.sources.keyed_table import KeyedTable

NUM_MONTH_PARTITIONS = 60
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_POLL_SECONDS = 1


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. By default a query processes available data and stops, for scheduled runs.

    Set ``every`` to a processing-time interval, such as ``"5 minutes"``, to keep it running.
    ``files_per_batch`` limits the files per micro-batch; the rest are read in later batches.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession, path: str, schema: StructType, trigger_config: TriggerConfig
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with an explicit schema."""
    require_path_exists(spark, path)
    reader = spark.readStream.schema(schema)
    if trigger_config.files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # Spark requires a plain path to be a directory, so use a glob to also support a single file.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


def get_month_partition(date_col: str) -> Column:
    """Return the month index modulo ``NUM_MONTH_PARTITIONS``, which bounds the partition count."""
    return (F.year(date_col) * 12 + F.month(date_col)) % NUM_MONTH_PARTITIONS


def build_upsert_sink(stream_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a sink that upserts the aggregate rows updated by each micro-batch into ``table``."""
    return build_idempotent_sink(stream_df, table, table.upsert).outputMode("update")


def build_idempotent_sink(
    stream_df: DataFrame, table: KeyedTable, upsert_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a sink that calls ``upsert_fn`` for each micro-batch not yet committed to ``table``.

    ``upsert_fn`` must finish by upserting into ``table`` with the batch ID.

    Spark replays interrupted micro-batches. A batch already committed to the table is not
    reapplied, but its rows are still consumed so that Spark's state store is updated.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_batch():
            upsert_fn(batch_df, batch_id)
        else:
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{table.location}/_checkpoint")


def accumulate_totals(table: KeyedTable, totals_df: DataFrame, batch_id: int) -> None:
    """Add a micro-batch's totals (one row per key) to the running totals in ``table``."""
    if not table.exists():
        table.upsert(totals_df, batch_id)
        return
    measure_cols = [name for name in table.schema.names if name not in table.key]
    with cached(totals_df) as cached_totals_df:
        combined_df = cached_totals_df.unionByName(table.lookup(cached_totals_df))
        table.upsert(
            combined_df.groupBy(*table.key).agg(*sum_columns(*measure_cols)), batch_id
        )


def run_streams(
    spark: SparkSession, trigger_config: TriggerConfig, *sinks: DataStreamWriter
) -> None:
    """Start a query for each sink and wait for all to terminate. If one fails, stop them all."""
    trigger_kwargs = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    queries: list[StreamingQuery] = []
    try:
        # State grows unbounded without a watermark, so use RocksDB to avoid exhausting the heap.
        with default_setting(spark, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER):
            for sink in sinks:
                queries.append(sink.trigger(**trigger_kwargs).start())
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
