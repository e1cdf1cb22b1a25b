"""Streaming inference for forecast requests."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.execution import cached
from tillcast.models import planning
from tillcast.models.forecaster import load_published_model
from tillcast.schemas import (
    BOOLEAN,
    DATE,
    DAY_PLANS,
    DOUBLE,
    INT,
    LONG,
    STRING,
    extend_schema,
    build_schema,
)
from tillcast.sources.keyed_table import KeyedTable
from tillcast.streaming import runner
from tillcast.streaming.runner import AVAILABLE_NOW, TriggerConfig, get_month_partition

_FORECAST_KEY = ("plan_id", "slot")
_FORECASTS_SCHEMA = build_schema(
    plan_id=LONG,
    shop_id=LONG,
    forecast_date=DATE,
    promo=INT,
    budget_used=DOUBLE,
    imputed=BOOLEAN,
    extrapolated=BOOLEAN,
    forecast=DOUBLE,
    slot=INT,
)
_QUARANTINE_SCHEMA = extend_schema(DAY_PLANS, status=STRING)


def answer_plans(
    spark: SparkSession,
    plans: str,
    model: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score each incoming forecast request once, using the published model loaded at startup.

    Forecasts are written to ``<output>/forecasts``, which is returned, and invalid plans to
    ``<output>/quarantine`` with the reason in ``status``. A retry repeats the whole request, so
    deduplication only checks the partition for its submission month, however late it arrives.
    """
    forecaster = load_published_model(spark, model)
    forecasts_table = KeyedTable(
        spark, f"{output}/forecasts", _FORECASTS_SCHEMA, _FORECAST_KEY, ["slot"]
    )
    quarantine = KeyedTable(
        spark, f"{output}/quarantine", _QUARANTINE_SCHEMA, ["plan_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests_df = batch_df.distinct().withColumn(
            "slot", get_month_partition("submitted_at")
        )
        with cached(planning.forecast_plans(requests_df, forecaster)) as scored_df:
            quarantine.upsert(scored_df.filter(~planning.is_valid()), batch_id)
            valid_df = scored_df.filter(planning.is_valid())
            existing_df = forecasts_table.lookup(valid_df)
            forecasts_table.upsert(
                valid_df.join(existing_df, "plan_id", "left_anti"), batch_id
            )

    stream_df = runner.read_stream(spark, plans, DAY_PLANS, pace)
    runner.run_streams(
        spark,
        pace,
        runner.build_idempotent_sink(stream_df, forecasts_table, process_batch),
    )
    return forecasts_table.read().drop("slot")
