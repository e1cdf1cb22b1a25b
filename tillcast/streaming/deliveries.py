"""Streaming ingestion and data quality monitoring of raw daily rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import schemas
from tillcast.execution import cached
from tillcast.functions.measures import sum_columns
from tillcast.functions.shaping import with_pushdown_barrier, first_matching_key
from tillcast.operators import cleaning
from tillcast.operators.raw_audits import count_defects_by_arrival
from tillcast.schemas import (
    BUDGET_COLUMN,
    DATA_COLUMNS,
    DATE,
    DOUBLE,
    INT,
    LONG,
    RAW_DAILY_ORDERS,
    STRING,
)
from tillcast.sources.keyed_table import KeyedTable
from tillcast.streaming import runner
from tillcast.streaming.runner import AVAILABLE_NOW, TriggerConfig, get_month_partition

_DAY_KEY = ("shop_id", "split", "order_date", "slot")
_DAY_VALUE_COLUMNS = ("promo", BUDGET_COLUMN, "order_count", "orders_invalid")
_INGESTED_DAYS_SCHEMA = schemas.build_schema(
    shop_id=LONG,
    split=STRING,
    order_date=DATE,
    received_rows=LONG,
    status=STRING,
    promo=INT,
    planned_ad_spend_pln=DOUBLE,
    order_count=DOUBLE,
    orders_invalid=INT,
    fingerprint=LONG,
    slot=INT,
)
_QUARANTINE_SCHEMA = schemas.extend_schema(
    RAW_DAILY_ORDERS, reason=STRING, batch_id=LONG, number=LONG
)
_ARRIVAL_KEY = ("merchant_id", "received_date", "slot")
_DEFECT_COUNTS_SCHEMA = schemas.build_schema(
    merchant_id=LONG,
    received_date=DATE,
    received_rows=LONG,
    late_rows=LONG,
    fatal_rows=LONG,
    invalid_orders=LONG,
    missing_orders=LONG,
    missing_budget=LONG,
    slot=INT,
)


def ingest_days(
    spark: SparkSession, raw: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Clean and deduplicate a stream of daily rows, flagging days with conflicting values.

    Unlike in batch preparation, an invalid row does not reject its dataset: it is written to
    ``<output>/quarantine`` with its ``reason``. Valid rows are upserted into ``<output>/days``,
    which is returned. A day with conflicting rows has status ``conflict`` and null values.
    """
    table = KeyedTable(
        spark, f"{output}/days", _INGESTED_DAYS_SCHEMA, _DAY_KEY, ["slot"]
    )
    quarantine = KeyedTable(
        spark, f"{output}/quarantine", _QUARANTINE_SCHEMA, ("batch_id", "number")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as df:
            # The days table commits last, so a replay may find the quarantine already written.
            if batch_id > quarantine.last_batch():
                invalid_df = df.filter(F.col("reason").isNotNull()).select(
                    "sent.*", "reason"
                )
                key_columns = {
                    "batch_id": F.lit(batch_id),
                    "number": F.monotonically_increasing_id(),
                }
                quarantine.upsert(invalid_df.withColumns(key_columns), batch_id)
            daily_df = _merge_daily_records(df.filter(F.col("reason").isNull()))
            if not table.exists():
                table.upsert(daily_df, batch_id)
                return
            with cached(daily_df) as incoming_df:
                table.upsert(
                    _merge_daily_records(
                        incoming_df.unionByName(table.lookup(incoming_df))
                    ),
                    batch_id,
                )

    stream_df = _parse_raw_rows(runner.read_stream(spark, raw, RAW_DAILY_ORDERS, pace))
    runner.run_streams(
        spark, pace, runner.build_idempotent_sink(stream_df, table, process_batch)
    )
    return table.read().drop("fingerprint", "slot")


def monitor_defects(
    spark: SparkSession, raw: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Update and return counts of late and defective rows per merchant and received date."""
    table = KeyedTable(spark, output, _DEFECT_COUNTS_SCHEMA, _ARRIVAL_KEY, ["slot"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = count_defects_by_arrival(batch_df).withColumn(
            "slot", get_month_partition("received_date")
        )
        runner.accumulate_totals(table, counts_df, batch_id)

    stream_df = runner.read_stream(spark, raw, RAW_DAILY_ORDERS, pace)
    runner.run_streams(
        spark, pace, runner.build_idempotent_sink(stream_df, table, process_batch)
    )
    return table.read().drop("slot")


def _parse_raw_rows(raw: DataFrame) -> DataFrame:
    """Parse rows into typed columns. Invalid rows get a ``reason`` and raw values in ``sent``."""
    reason = with_pushdown_barrier(
        reason=first_matching_key(cleaning.STRICT_RULES.faults())
    )
    parsed_df = cleaning.parse_cells(raw).select("*", reason)
    raw_columns = [
        cleaning.sent(c).alias(c) if c in DATA_COLUMNS else c
        for c in RAW_DAILY_ORDERS.names
    ]
    derived_columns = {
        "slot": get_month_partition("order_date"),
        "received_rows": F.lit(1),
        "fingerprint": cleaning.fingerprint(),
        "sent": F.when(F.col("reason").isNotNull(), F.struct(*raw_columns)),
        **cleaning.STRICT_RULES.repaired_count(),
    }
    output_columns = (
        *_DAY_KEY,
        "received_rows",
        "fingerprint",
        *_DAY_VALUE_COLUMNS,
        "reason",
        "sent",
    )
    return parsed_df.withColumns(derived_columns).select(*output_columns)


def _merge_daily_records(df: DataFrame) -> DataFrame:
    """Merge new rows and previous aggregates into one row per day.

    The merge is associative and commutative. A conflicting day has a null fingerprint, so it stays
    in conflict regardless of later rows.
    """
    is_consistent = (F.count("fingerprint") == F.count("*")) & (
        F.min("fingerprint") == F.max("fingerprint")
    )
    return df.groupBy(*_DAY_KEY).agg(
        *sum_columns("received_rows"),
        F.when(is_consistent, "ok").otherwise("conflict").alias("status"),
        *[
            F.when(is_consistent, F.max(name)).alias(name)
            for name in ("fingerprint", *_DAY_VALUE_COLUMNS)
        ],
    )
