"""Daily time series operators: filtering, top-N ranking, gap filling and trailing averages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tillcast.functions.shaping import first_matching_key
from tillcast.operators.calendar_joins import with_calendar
from tillcast.operators.ranking import top_n_per_group
from tillcast.schemas import DAY_KEY


def shop_date_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-shop range window bounded by calendar-day offsets from the row's date."""
    window = Window.partitionBy("shop_id").orderBy(F.unix_date("order_date"))
    return window.rangeBetween(start_offset, end_offset)


def promo_days(days_df: DataFrame) -> DataFrame:
    """Return the days on which each shop ran a promotion."""
    return days_df.filter(F.col("promo") == 1).select(*DAY_KEY, "promo")


def get_earliest_days(
    days_df: DataFrame, calendar_df: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each merchant's earliest shop days, with calendar attributes where available."""
    earliest_df = top_n_per_group(
        days_df, ["merchant_id"], ["order_date", "shop_id"], limit
    )
    preview_df = earliest_df.select(
        "merchant_id", "place", *DAY_KEY, "promo", "order_count"
    )
    return with_calendar(preview_df, calendar_df, "day_of_week", "is_weekend")


def get_top_order_days(days_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return each merchant's top shop days by orders, breaking ties by earliest date, then shop."""
    non_null_df = days_df.filter(F.col("order_count").isNotNull())
    sort_cols = [F.desc("order_count"), "order_date", "shop_id"]
    top_df = top_n_per_group(non_null_df, ["merchant_id"], sort_cols, limit)
    return top_df.select("merchant_id", "place", *DAY_KEY, "order_count")


def fill_date_gaps(days_df: DataFrame) -> DataFrame:
    """Return one row per date in each shop's date range, so that gaps are visible in charts.

    ``day_state`` is ``known``, ``invalid``, ``missing`` or ``absent``. Each input row is exploded
    to cover the absent dates that follow it, which avoids a join against a generated date spine.
    """
    window = Window.partitionBy("shop_id").orderBy("order_date")
    span_end = F.coalesce(
        F.date_sub(F.lead("order_date").over(window), 1), "order_date"
    )
    spans_df = days_df.withColumns(
        {"first_date": F.min("order_date").over(window), "last_covered": span_end}
    )
    is_source_row = F.col("day") == F.col("order_date")
    state_conditions = {
        "absent": ~is_source_row,
        "known": F.col("order_count").isNotNull(),
        "invalid": F.col("orders_invalid") == 1,
    }
    offsets = F.sequence(F.lit(0), F.datediff("last_covered", "order_date"))
    return (
        spans_df.withColumn("offset", F.explode(offsets))
        .withColumn("day", F.date_add("order_date", "offset"))
        .select(
            "shop_id",
            F.col("day").alias("order_date"),
            (F.datediff("day", "first_date") + 1).alias("day_number"),
            F.when(is_source_row, F.col("order_count")).alias("order_count"),
            first_matching_key(state_conditions, "missing").alias("day_state"),
        )
    )


def with_trailing_average(days_df: DataFrame, window_days: int = 7) -> DataFrame:
    """Add ``recent_avg``, the shop's mean order count over the preceding ``window_days`` days."""
    return days_df.withColumn(
        "recent_avg", F.avg("order_count").over(shop_date_window(-window_days, -1))
    )
