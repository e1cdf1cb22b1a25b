"""Track the errors of issued forecasts as forecasts and actuals arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import schemas
from tillcast.execution import cached
from tillcast.functions.measures import sum_columns
from tillcast.models.features import filter_labelled
from tillcast.operators.forecast_errors import (
    ERROR_TOTAL_COLUMNS,
    ORIGINAL_RUN,
    error_totals,
    mean_errors,
)
from tillcast.schemas import DATE, DAY_KEY, DOUBLE, INT, LONG
from tillcast.sources.keyed_table import KeyedTable
from tillcast.streaming import runner
from tillcast.streaming.runner import AVAILABLE_NOW, TriggerConfig, get_month_partition

WINDOW_DAYS = 7

_ACTUAL_COLUMNS = ("merchant_id", "order_count")
_FORECAST_COLUMNS = ("baseline_pred", "tree_pred")
_DAY_KEY = (*DAY_KEY, "slot")
_WINDOW_KEY = ("merchant_id", "window_end", "slot")
_DAYS_SCHEMA = schemas.build_schema(
    shop_id=LONG,
    order_date=DATE,
    merchant_id=LONG,
    order_count=DOUBLE,
    baseline_pred=DOUBLE,
    tree_pred=DOUBLE,
    slot=INT,
)
_WINDOWS_SCHEMA = schemas.build_schema(
    merchant_id=LONG,
    window_end=DATE,
    evaluated_days=LONG,
    baseline_error=DOUBLE,
    tree_error=DOUBLE,
    slot=INT,
)


def follow_errors(
    spark: SparkSession,
    history: str,
    forecast_log: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Match streaming forecasts with actuals and maintain each merchant's rolling 7-day error.

    Either side may arrive first with unbounded delay, so a stream-stream join would keep both
    tables in state forever. The data received for each day is stored in ``<output>/days`` instead.
    A day is added to ``<output>/windows`` by the micro-batch that completes its match. Returns the
    mean errors per window.
    """
    days_table = KeyedTable(spark, f"{output}/days", _DAYS_SCHEMA, _DAY_KEY, ["slot"])
    windows_table = KeyedTable(
        spark, f"{output}/windows", _WINDOWS_SCHEMA, _WINDOW_KEY, ["slot"]
    )
    actuals_df = filter_labelled(
        runner.read_stream(spark, history, schemas.DAILY_ORDERS, pace)
    )
    log_df = runner.read_stream(spark, forecast_log, schemas.FORECAST_LOG, pace)
    forecasts_df = log_df.filter(F.col("run_name") == ORIGINAL_RUN).select(
        *DAY_KEY, *_FORECAST_COLUMNS
    )
    stream_df = actuals_df.select(*DAY_KEY, *_ACTUAL_COLUMNS).unionByName(
        forecasts_df, allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.withColumn("slot", get_month_partition("order_date"))
        with cached(
            _merge_actuals_and_forecasts(incoming_df, days_table.lookup(incoming_df))
        ) as merged_df:
            # The days table commits last, so until then a replay sees the same newly matched days.
            if batch_id > windows_table.last_batch():
                runner.accumulate_totals(
                    windows_table,
                    _aggregate_window_totals(merged_df.filter("is_new")),
                    batch_id,
                )
            days_table.upsert(merged_df, batch_id)

    runner.run_streams(
        spark, pace, runner.build_idempotent_sink(stream_df, days_table, process_batch)
    )
    return windows_table.read().select(
        "merchant_id", "window_end", "evaluated_days", *mean_errors()
    )


def _merge_actuals_and_forecasts(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Merge actuals and forecasts into one row per day; ``is_new`` flags newly matched days."""
    is_matched = F.col("order_count").isNotNull() & F.col("tree_pred").isNotNull()
    return (
        incoming_df.withColumn("counted", F.lit(False))
        .unionByName(existing_df.withColumn("counted", is_matched))
        .groupBy(*_DAY_KEY)
        .agg(
            *[
                F.max(name).alias(name)
                for name in (*_ACTUAL_COLUMNS, *_FORECAST_COLUMNS, "counted")
            ]
        )
        .withColumn("is_new", is_matched & ~F.col("counted"))
    )


def _aggregate_window_totals(matched_df: DataFrame) -> DataFrame:
    """Sum errors per merchant and sliding window, pre-aggregating by day before the explode."""
    window_ends = F.array(
        *[F.date_add("order_date", offset) for offset in range(WINDOW_DAYS)]
    )
    return (
        matched_df.groupBy("merchant_id", "order_date")
        .agg(*error_totals())
        .withColumn("window_end", F.explode(window_ends))
        .groupBy("merchant_id", "window_end")
        .agg(*sum_columns(*ERROR_TOTAL_COLUMNS))
        .withColumn("slot", get_month_partition("window_end"))
    )
