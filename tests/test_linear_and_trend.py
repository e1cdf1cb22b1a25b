"""Tests comparing the linear models and the demand index with dense reference solutions."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tests.support import brute_force
from tests.support.brute_force import encode, sort_by_key, filter_training_days
from tests.support.rows import make_date_range, make_history_row, table, values
from tillcast.errors import IntegrityError
from tillcast.models.features import select_training_rows, with_day_of_week
from tillcast.models.linear import fit_linear
from tillcast.models.trend import demand_index
from tillcast.queries import demand, forecasting
from tillcast.schemas import BUDGET_COLUMN


def test_linear_effects_match_least_squares_with_shop_dummies(spark, data_dir):
    train_pdf = filter_training_days(brute_force.load_history(data_dir))
    design_matrix = np.column_stack(
        [
            np.delete(encode(train_pdf, train_pdf), 1, 1),
            pd.get_dummies(train_pdf.shop_id),
        ]
    )
    terms = ["budget", *[f"dow_{day}" for day in range(1, 7)], "promo"]
    expected = dict(
        zip(terms, np.linalg.lstsq(design_matrix, train_pdf.order_count)[0])
    )
    result = forecasting.linear_effects(spark, data_dir).collect()
    assert {row.term: row.coefficient for row in result} == pytest.approx(
        expected, rel=1e-8
    )
    assert {row.train_rows for row in result} == {len(train_pdf)}


def test_linear_forecast_matches_dense_least_squares(spark, data_dir):
    history_pdf = brute_force.load_history(data_dir)
    train_pdf = filter_training_days(history_pdf)
    holdout_pdf = history_pdf[history_pdf.split != "train"]
    coefficients = np.linalg.lstsq(encode(train_pdf, train_pdf), train_pdf.order_count)[
        0
    ]
    result = sort_by_key(forecasting.linear_forecast(spark, data_dir).toPandas())
    assert list(result.split) == list(holdout_pdf.split)
    assert_allclose(
        result.linear_pred, encode(holdout_pdf, train_pdf) @ coefficients, rtol=1e-9
    )


def test_linear_fit_handles_collinear_features_and_large_intercepts(spark):
    weekends = [day for day in make_date_range("2024-01-01", 60) if day.weekday() > 4]

    def make_shop_rows(shop_id, intercept):
        return [
            make_history_row(
                day,
                intercept + 2 * (i * i % 11),
                budget=i * i % 11,
                shop=shop_id,
                promo=1,
            )
            for i, day in enumerate(weekends)
        ]

    single_shop_df = table(spark, "daily_orders", make_shop_rows(1, 40))
    model = fit_linear(select_training_rows(single_shop_df))
    fitted_df = with_day_of_week(single_shop_df).withColumn("fit", model.prediction())
    assert_allclose(*zip(*values(fitted_df, "fit", "order_count")))
    two_shops_df = select_training_rows(
        table(spark, "daily_orders", make_shop_rows(1, 40) + make_shop_rows(2, 1e9))
    )
    assert fit_linear(two_shops_df, intercept_per="shop_id").coefficients[
        BUDGET_COLUMN
    ] == pytest.approx(2)


def test_demand_index_fitted_totals_match_actual_totals(spark, data_dir):
    history_pdf = brute_force.load_history(data_dir).dropna(subset="order_count")
    month = history_pdf.order_date.astype(str).str[:7]
    result = demand.demand_trend_index(spark, data_dir).toPandas()
    result = result.set_index("order_month").sort_index()
    index = month.map(result.demand_index)
    shop_groups = history_pdf.assign(index=index).groupby("shop_id")
    shop_totals = shop_groups[["order_count", "index"]].transform("sum")
    fitted = index * shop_totals.order_count / shop_totals["index"]
    actual = history_pdf.order_count.groupby(month)
    assert result.demand_index.mean() == pytest.approx(1)
    assert_allclose(fitted.groupby(month).sum(), actual.sum(), rtol=1e-7)
    assert_allclose(
        result[["valid_orders_days", "avg_orders"]], actual.agg(["count", "mean"])
    )


def test_demand_index_converges_with_single_day_overlaps(spark):
    true_index = [2, 3, 1, 4, 6, 5, 2, 7, 3, 9]
    rows = []
    for shop_id in range(1, len(true_index)):
        level = 7 ** (shop_id % 4)
        for day in [
            *make_date_range(f"2024-{shop_id:02}-01", 28),
            *make_date_range(f"2024-{shop_id + 1:02}-01", 1),
        ]:
            rows.append(
                make_history_row(day, level * true_index[day.month - 1], shop=shop_id)
            )
    result = values(demand_index(table(spark, "daily_orders", rows)))
    assert_allclose(
        [row[-1] for row in result], true_index / np.mean(true_index), rtol=1e-6
    )


def make_overlapping_months(true_index):
    """Yield history rows in which each shop covers 28 days of one month and one day of the next."""
    rng = np.random.default_rng(1)
    for shop_id in range(len(true_index) - 1):
        level = int(rng.integers(1, 500))
        for month, num_days in ((shop_id, 28), (shop_id + 1, 1)):
            for day in make_date_range(
                f"{2000 + month // 12}-{month % 12 + 1:02}-01", num_days
            ):
                yield make_history_row(day, level * true_index[month], shop=shop_id)


def test_120_month_chain_converges_or_raises_at_iteration_limit(spark, monkeypatch):
    true_index = np.random.default_rng(0).integers(1, 10, 120).tolist()
    orders_df = table(spark, "daily_orders", list(make_overlapping_months(true_index)))
    result = values(demand_index(orders_df))
    assert_allclose(
        [row[-1] for row in result], true_index / np.mean(true_index), rtol=1e-6
    )
    monkeypatch.setattr("tillcast.models.trend.MAX_PASSES", 2)
    with pytest.raises(IntegrityError, match="did not settle"):
        demand_index(orders_df)


def test_demand_index_scales_to_thousands_of_months(spark):
    months = [(year, month) for year in range(1800, 2025) for month in range(1, 13)]
    rows = [
        make_history_row(f"{year}-{month:02}-01", 2 * month) for year, month in months
    ]
    rows += [
        make_history_row(day, 5 * day.month, shop=2)
        for day in make_date_range("2024-01-01", 90)
    ]
    result = values(demand_index(table(spark, "daily_orders", rows)))
    assert_allclose(
        [row[-1] for row in result], [month / 6.5 for _, month in months], rtol=1e-6
    )


def test_demand_index_handles_disconnected_months(spark):
    rows = [make_history_row("2024-01-01", 9), make_history_row("2024-02-01", 0)]
    rows += [
        make_history_row("2024-02-01", 5, shop=2),
        make_history_row("2024-06-01", 5, shop=3),
    ]
    index_values = [
        row[-1] for row in values(demand_index(table(spark, "daily_orders", rows)))
    ]
    assert min(index_values) >= 0 and np.mean(index_values) == pytest.approx(1)


@pytest.mark.parametrize(
    ("counts", "expected"),
    [([10, 0, 20], [1, 0, 2]), ([0, 0], [1, 1]), ([5], [1]), ([None], [])],
)
def test_demand_index_handles_months_without_orders(spark, counts, expected):
    rows = [
        make_history_row(f"2024-0{month}-01", count)
        for month, count in enumerate(counts, 1)
    ]
    result = values(demand_index(table(spark, "daily_orders", rows)))
    assert [row[-1] for row in result] == pytest.approx(expected)
