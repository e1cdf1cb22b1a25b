"""Tests for summaries and error metrics, using inputs small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.rows import (
    make_calendar_rows,
    make_date_range,
    make_history_row,
    table,
    values,
)
from tillcast.functions.measures import mean_orders_half_even, mean_orders_half_up
from tillcast.functions.periods import Periods
from tillcast.models import group_statistics
from tillcast.operators import (
    comparisons,
    distributions,
    drift,
    forecast_errors,
    series,
    summaries,
)


@pytest.fixture
def days_with(spark):
    def make_orders_df(counts, start_date="2024-01-01"):
        rows = [
            make_history_row(day, count)
            for day, count in zip(make_date_range(start_date, len(counts)), counts)
        ]
        return table(spark, "daily_orders", rows)

    return make_orders_df


def test_null_order_count_is_not_treated_as_zero(days_with):
    assert values(summaries.measure_completeness(days_with([6, None, 14, 0]), [])) == [
        (4, 3, 1, 20 / 3)
    ]
    assert values(summaries.summarise(days_with([None]), [])) == [(1, 0, None, None)]


def test_mean_rounds_ties_half_up_or_half_even(days_with):
    totals_df = summaries.summarise(days_with([2] + [1] * 39), [])
    assert totals_df.select(mean_orders_half_up(), mean_orders_half_even()).first() == (
        1.03,
        1.02,
    )


def test_weekday_summary_uses_custom_names_and_keeps_unmatched_dates(spark, days_with):
    calendar_df = table(spark, "calendar_days", make_calendar_rows(count=2))
    weekdays_df = summaries.summarise_weekdays(
        days_with([5, 7, 9]), calendar_df, [], ["Mon", "Tue"]
    )
    assert values(weekdays_df, "weekday_name", "sum_orders") == [
        (None, 9),
        ("Mon", 5),
        ("Tue", 7),
    ]


def test_outlier_affects_mean_more_than_median(days_with):
    orders_df = days_with([4, 6, 6, 8, 11, 85])
    assert values(distributions.describe_order_counts(orders_df)) == [(6, 120, 20, 7)]
    expected = [
        (1, "max", 85, 11),
        (1, "mean", 20, 7),
        (1, "median", 7, 6),
        (1, "min", 4, 4),
    ]
    assert values(distributions.outlier_sensitivity(orders_df)) == expected
    assert (1, "mean", 20, 27) in values(
        distributions.outlier_sensitivity(orders_df, suspect=6)
    )


def test_only_last_histogram_bin_includes_upper_edge(days_with):
    orders_df = days_with([9, 10, 19, 20, 40, 41, None])
    histogram_df = distributions.compute_histogram(
        orders_df, [], distributions.Bins(10, 40, 10), (10, 20)
    )
    assert values(histogram_df) == [
        (10, 20, 2, 50, True, 2),
        (20, 30, 1, 25, False, 2),
        (30, 40, 1, 25, False, 2),
    ]


def test_pooled_mean_is_weighted_by_group_size(days_with):
    pooled_df = summaries.compute_pooled_means(
        days_with([10, 30, 30, 30], "2024-01-31")
    )
    by_month_df = pooled_df.filter("grouped_by = 'month'")
    assert values(by_month_df, "pooled_mean", "mean_of_means") == [(25, 20)]


def test_promo_uplift_controls_for_weekday(spark):
    saturday_rows = [
        make_history_row("2024-01-06", 105, promo=1),
        make_history_row("2024-01-13", 100),
    ]
    orders_df = table(
        spark, "daily_orders", [*saturday_rows, make_history_row("2024-01-01", 20)]
    )
    assert values(comparisons.compute_like_for_like_uplift(orders_df)) == [
        (1, 45, 1, 1, 5)
    ]


def test_fill_date_gaps_marks_missing_dates_as_absent(spark):
    rows = [
        make_history_row("2024-02-28", 0),
        make_history_row("2024-03-01", None, orders_invalid=1),
    ]
    assert values(series.fill_date_gaps(table(spark, "daily_orders", rows))) == [
        (1, date(2024, 2, 28), 1, 0, "known"),
        (1, date(2024, 2, 29), 2, None, "absent"),
        (1, date(2024, 3, 1), 3, None, "invalid"),
    ]


def test_rolling_error_window_spans_calendar_days_not_rows(spark):
    rows = [
        make_history_row(f"2024-01-0{day}", count)
        for day, count in ((1, 10), (7, 20), (8, 60))
    ]
    scored_df = table(spark, "daily_orders", rows).withColumn("tree_pred", F.lit(0.0))
    rolling_df = forecast_errors.compute_rolling_errors(scored_df)
    assert values(rolling_df, "days_7", "mae_7", "mae_30") == [
        (1, 10, 10),
        (2, 15, 15),
        (2, 40, 30),
    ]


def test_drift_is_detected_for_nearly_equal_budgets(spark):
    offsets_by_date = {
        "2024-01-01": [1, 2, 3, 8],
        "2024-02-01": [4, 5, 6, 7],
        "2024-03-01": [1, 2, 3, 8],
    }
    rows = [
        make_history_row(day, shop=offset, budget=500 + offset * 1e-10)
        for day, offsets in offsets_by_date.items()
        for offset in offsets
    ]
    periods = Periods(date(2024, 2, 1), date(2024, 3, 1))
    drift_df = drift.feature_drift(table(spark, "daily_orders", rows), periods=periods)
    assert values(drift_df, "split", "budget_distance") == [
        ("test", 0),
        ("validation", 0.75),
    ]


def test_wrong_shop_median_fails_audit_despite_column_pruning(days_with, monkeypatch):
    orders_df = days_with([1, 2, 3])
    bad_encodings_df = group_statistics.learn_shop_encodings(orders_df).withColumn(
        "budget_median", F.lit(499.0)
    )
    monkeypatch.setattr(
        group_statistics, "learn_shop_encodings", lambda *_: bad_encodings_df
    )
    with pytest.raises(PySparkException, match="499.0 is not its budget median"):
        group_statistics.audit_shop_encodings(orders_df).select("shop_id").count()
