"""Incrementally update each merchant's promo, month and weekday reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.measures import mean_orders
from tillcast.operators.calendar_joins import with_weekday
from tillcast.operators.summaries import Grouping, month_grouping, summarise_sections
from tillcast.schemas import DAILY_ORDERS, DOUBLE, LONG, STRING, build_schema
from tillcast.sources.inputs import read_calendar
from tillcast.sources.keyed_table import KeyedTable
from tillcast.streaming import runner
from tillcast.streaming.runner import AVAILABLE_NOW, TriggerConfig

_REPORTS_SCHEMA = build_schema(
    merchant_id=LONG,
    report=STRING,
    group_label=STRING,
    total_days=LONG,
    valid_orders_days=LONG,
    sum_orders=DOUBLE,
    avg_orders=DOUBLE,
)


def maintain_reports(
    spark: SparkSession,
    history: str,
    calendar: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update each merchant's promo, month and weekday reports as daily records arrive.

    Returns the stored reports. Dates missing from the calendar are grouped under weekday ``none``.
    """
    table = KeyedTable(
        spark, output, _REPORTS_SCHEMA, ("merchant_id", "report", "group_label")
    )
    daily_df = runner.read_stream(spark, history, DAILY_ORDERS, pace)
    sections = {
        "by_promo": Grouping(F.col("promo")),
        "by_month": month_grouping(),
        "by_weekday": Grouping(F.col("day_of_week")),
    }
    enriched_df = with_weekday(daily_df, read_calendar(spark, calendar))
    totals_df = summarise_sections(enriched_df, ["merchant_id"], sections)
    reports_df = totals_df.select("*", mean_orders()).withColumnRenamed(
        "section", "report"
    )
    runner.run_streams(spark, pace, runner.build_upsert_sink(reports_df, table))
    return table.read()
