"""Compare orders between promo and non-promo days, and across weekdays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.measures import percent
from tillcast.functions.periods import WEEKDAYS, week_start
from tillcast.functions.shaping import explode_rows


def compute_promo_uplift(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's mean orders with and without a promotion, and the resulting uplift."""
    means = _aggregate_promo_totals(days, keys).select(
        *keys,
        "promo_days",
        "plain_days",
        F.try_divide("promo_orders", "promo_days").alias("promo_avg"),
        F.try_divide("plain_orders", "plain_days").alias("plain_avg"),
    )
    return means.withColumns(_uplift_columns("promo_avg", "plain_avg"))


def compute_like_for_like_uplift(
    days: DataFrame, key: str = "merchant_id"
) -> DataFrame:
    """Return the raw promo difference and an adjusted one stratified by shop and weekday.

    Promotions that fall on busy weekdays or in large shops inflate the raw difference. The
    adjusted one averages the differences within those strata, weighted by their promo days.
    """
    labelled = days.filter(F.col("order_count").isNotNull())
    strata = _aggregate_promo_totals(
        labelled, [key, "shop_id", F.weekday("order_date")]
    )
    stratum_difference = F.try_divide("promo_orders", "promo_days") - F.try_divide(
        "plain_orders", "plain_days"
    )
    matched_days = F.sum(
        F.when(stratum_difference.isNotNull(), F.col("promo_days")).otherwise(0)
    )
    promo_mean = F.try_divide(F.sum("promo_orders"), F.sum("promo_days"))
    non_promo_mean = F.try_divide(F.sum("plain_orders"), F.sum("plain_days"))
    adjusted = F.try_divide(
        F.sum(stratum_difference * F.col("promo_days")), matched_days
    )
    return strata.groupBy(key).agg(
        (promo_mean - non_promo_mean).alias("raw_difference"),
        F.count(stratum_difference).alias("strata"),
        matched_days.alias("matched_promo_days"),
        adjusted.alias("adjusted_difference"),
    )


def weekday_spread(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's best and worst weekday by mean orders; ties go to the earlier weekday."""
    mean = F.col("mean")
    weekday_means = (
        days.filter(F.col("order_count").isNotNull())
        .groupBy(*keys, F.weekday("order_date").alias("weekday"))
        .agg(F.avg("order_count").alias("mean"))
    )
    extremes = weekday_means.groupBy(*keys).agg(
        F.min_by("weekday", F.struct(-mean, "weekday")).alias("best_weekday"),
        F.max(mean).alias("best_avg"),
        F.min_by("weekday", F.struct(mean, "weekday")).alias("worst_weekday"),
        F.min(mean).alias("worst_avg"),
    )
    return extremes.withColumns(_uplift_columns("best_avg", "worst_avg"))


def count_peak_weekdays(days: DataFrame, key: str = "merchant_id") -> DataFrame:
    """Count fully labelled shop weeks in which each weekday had the most orders, including ties."""
    labelled = days.filter(F.col("order_count").isNotNull()).withColumn(
        "weekday", F.weekday("order_date")
    )
    by_weekday = [
        F.max(F.when(F.col("weekday") == day, F.col("order_count"))).alias(
            f"orders_{day}"
        )
        for day in WEEKDAYS
    ]
    full_weeks = (
        labelled.groupBy(key, "shop_id", week_start("order_date"))
        .agg(
            F.count("*").alias("days"), F.max("order_count").alias("peak"), *by_weekday
        )
        .filter(F.col("days") == len(WEEKDAYS))
    )
    peak_counts = explode_rows(
        {
            "day_of_week": day,
            "full_weeks": F.count("*"),
            "peak_weeks": F.count_if(F.col(f"orders_{day}") == F.col("peak")),
        }
        for day in WEEKDAYS
    )
    share = percent(F.col("peak_weeks"), F.col("full_weeks"))
    return full_weeks.groupBy(key).agg(peak_counts).withColumn("peak_share_pct", share)


def _aggregate_promo_totals(days: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    totals = []
    for name, flag in (("promo", 1), ("plain", 0)):
        count = F.when(F.col("promo") == flag, F.col("order_count"))
        totals += [
            F.count(count).alias(f"{name}_days"),
            F.sum(count).alias(f"{name}_orders"),
        ]
    return days.groupBy(*keys).agg(*totals)


def _uplift_columns(value_col: str, baseline_col: str) -> dict[str, Column]:
    difference = F.col(value_col) - F.col(baseline_col)
    return {
        "difference": difference,
        "ratio": F.try_divide(value_col, baseline_col),
        "uplift_pct": percent(difference, F.col(baseline_col)),
    }
