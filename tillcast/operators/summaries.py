"""Order totals by promo, month and weekday.

Means are always computed as a sum divided by a day count, so rollups weight groups correctly.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.errors import IntegrityError
from tillcast.functions.measures import (
    ORDER_TOTALS,
    mean_orders,
    mean_orders_half_up,
    order_totals,
    sum_columns,
)
from tillcast.functions.periods import (
    WEEKDAY_NAMES,
    month_label,
    month_number,
    weekday_name,
)
from tillcast.functions.shaping import assert_condition
from tillcast.operators.calendar_joins import with_weekday
from tillcast.operators.ranking import MAX_EXAMPLES

RELATIVE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Grouping:
    """A grouping dimension: an integer ``code`` used as the group and sort key, and its label."""

    code: Column
    label: Callable[[Column], Column] = lambda code: F.coalesce(
        code.cast("string"), F.lit("none")
    )


def month_grouping() -> Grouping:
    """Return a grouping by calendar month, labelled ``YYYY-MM``."""
    return Grouping(month_number("order_date"), month_label)


def summarise(days_df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Compute total days, days with an order count, and the order sum and unrounded mean per group."""
    return days_df.groupBy(*keys).agg(*order_totals()).select("*", mean_orders())


def summarise_months(days_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply :func:`summarise` per group and ``order_month``."""
    monthly_df = summarise(
        days_df, [*keys, month_number("order_date").alias("order_month")]
    )
    return monthly_df.withColumn("order_month", month_label(F.col("order_month")))


def summarise_weekdays(
    days_df: DataFrame,
    calendar_df: DataFrame,
    keys: Sequence[str],
    day_names: Sequence[str] = WEEKDAY_NAMES,
) -> DataFrame:
    """Compute totals per group and weekday. Dates missing from the calendar form a null group."""
    totals_df = (
        with_weekday(days_df, calendar_df)
        .groupBy(*keys, "day_of_week")
        .agg(*order_totals())
    )
    day_name = weekday_name(F.col("day_of_week"), day_names).alias("weekday_name")
    return totals_df.select(
        *keys, "day_of_week", day_name, *ORDER_TOTALS, mean_orders_half_up()
    )


def summarise_sections(
    days_df: DataFrame, keys: Sequence[str], sections: Mapping[str, Grouping]
) -> DataFrame:
    """Compute totals for multiple groupings in one pass and one shuffle. Supports streaming input.

    Returns one row per ``keys``, ``section`` and group, with ``group_code`` and ``group_label``.
    """
    codes = [
        grouping.code.cast("int").alias(name) for name, grouping in sections.items()
    ]
    labels = [
        F.when(F.col("section") == name, grouping.label(F.col("group_code")))
        for name, grouping in sections.items()
    ]
    return (
        days_df.select(*keys, "order_count", *codes)
        .unpivot([*keys, "order_count"], list(sections), "section", "group_code")
        .groupBy(*keys, "section", "group_code")
        .agg(*order_totals())
        .withColumn("group_label", F.coalesce(*labels))
    )


def require_sections_match_totals(
    summary_df: DataFrame, totals_df: DataFrame, key: str, sections: Sequence[str]
) -> None:
    """Raise ``IntegrityError`` unless each named section reconciles with ``totals_df`` per key."""
    expected_df = totals_df.withColumn("section", F.explode(F.lit(list(sections))))
    negated_df = expected_df.select(
        key, "section", *[(-F.col(n)).alias(n) for n in ORDER_TOTALS]
    )
    actual_df = summary_df.filter(F.col("section").isin(*sections)).select(
        negated_df.columns
    )
    diff_df = (
        actual_df.union(negated_df)
        .groupBy(key, "section")
        .agg(*sum_columns(*ORDER_TOTALS), F.max(F.abs("sum_orders")).alias("size"))
    )
    mismatches_df = diff_df.filter(
        (F.col("total_days") != 0)
        | (F.col("valid_orders_days") != 0)
        | (F.abs("sum_orders") > RELATIVE_TOLERANCE * F.col("size"))
    ).orderBy(key, "section")
    examples = [
        f"{row.section} of {key} {row[key]}" for row in mismatches_df.take(MAX_EXAMPLES)
    ]
    if examples:
        raise IntegrityError(
            f"groups do not add up to the totals: {', '.join(examples)}"
        )


def measure_completeness(days_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count null and non-null order counts per group, and average the non-null values."""
    return days_df.groupBy(*keys).agg(
        F.count("*").alias("total_rows"),
        F.count("order_count").alias("known_orders_count"),
        F.count_if(F.col("order_count").isNull()).alias("missing_orders_count"),
        F.avg("order_count").alias("avg_orders"),
    )


def summarise_promo_months(
    days_df: DataFrame, keys: Sequence[str], min_days: int = 5
) -> DataFrame:
    """Compute mean promo-day orders for months with at least ``min_days`` non-null promo days."""
    promo_df = days_df.filter((F.col("promo") == 1) & F.col("order_count").isNotNull())
    return (
        summarise_months(promo_df, keys)
        .filter(F.col("total_days") >= min_days)
        .select(
            *keys,
            "order_month",
            F.col("total_days").alias("promo_days_count"),
            "avg_orders",
        )
    )


def monthly_extremes(days_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute monthly totals with the min and max order days, plus a ``total`` row per group.

    Ties are broken by earliest date. Selecting a day requires a sort, so rows are first
    pre-aggregated by group and date, which does not require one.
    """
    daily_df = days_df.groupBy(*keys, "order_date").agg(
        *order_totals(),
        F.min("order_count").alias("lowest"),
        F.max("order_count").alias("highest"),
    )

    def get_extreme_day(count: Column, sign: int) -> Column:
        day = F.struct(
            (sign * count).alias("order"), "order_date", count.alias("order_count")
        )
        return F.min(F.when(count.isNotNull(), day))

    monthly_df = daily_df.groupBy(*keys, month_number("order_date").alias("month")).agg(
        *sum_columns(*ORDER_TOTALS),
        get_extreme_day(F.col("lowest"), 1).alias("weakest"),
        get_extreme_day(F.col("highest"), -1).alias("strongest"),
    )
    rollup_labels = F.explode(F.array(month_label(F.col("month")), F.lit("total")))
    return (
        monthly_df.withColumn("order_month", rollup_labels)
        .groupBy(*keys, "order_month")
        .agg(
            *sum_columns(*ORDER_TOTALS),
            *[F.min(name).alias(name) for name in ("weakest", "strongest")],
        )
        .select(
            *keys,
            "order_month",
            *ORDER_TOTALS,
            mean_orders(),
            (F.col("total_days") - F.col("valid_orders_days")).alias("missing_days"),
            F.col("weakest.order_count").alias("min_orders"),
            F.col("weakest.order_date").alias("min_date"),
            F.col("strongest.order_count").alias("max_orders"),
            F.col("strongest.order_date").alias("max_date"),
        )
    )


def compute_pooled_means(days_df: DataFrame, key: str = "merchant_id") -> DataFrame:
    """Compute the weighted mean and unweighted mean of means by shop, promo, month and weekday.

    The query fails if a grouping does not reconcile with the ungrouped total.
    """
    groupings = {
        "shop": F.col("shop_id"),
        "promo": F.col("promo"),
        "month": month_number("order_date"),
        "weekday": F.weekday("order_date"),
        "nothing": F.lit(0),
    }
    groups_df = summarise(
        days_df.filter(F.col("order_count").isNotNull())
        .select(
            key, "order_count", *[code.alias(name) for name, code in groupings.items()]
        )
        .unpivot([key, "order_count"], list(groupings), "grouped_by", "code"),
        [key, "grouped_by", "code"],
    )
    rollup_df = groups_df.groupBy(key, "grouped_by").agg(
        F.count("*").alias("group_count"),
        *sum_columns("valid_orders_days", "sum_orders"),
        (F.sum("sum_orders") / F.sum("valid_orders_days")).alias("pooled_mean"),
        F.avg("avg_orders").alias("mean_of_means"),
    )
    is_total = F.col("grouped_by") == "nothing"

    def diff_from_total(name: str) -> Column:
        total = F.max(F.when(is_total, F.col(name))).over(Window.partitionBy(key))
        return F.abs(F.col(name) - total)

    matches_total = (diff_from_total("valid_orders_days") == 0) & (
        diff_from_total("sum_orders") <= RELATIVE_TOLERANCE * F.abs("sum_orders")
    )
    message = F.format_string(
        f"groups by %s do not add up for {key} %s", "grouped_by", key
    )
    checked_df = rollup_df.withColumn("adds_up", matches_total)
    return checked_df.filter(
        ~is_total & assert_condition(F.col("adds_up"), message)
    ).drop("adds_up")
