"""Test the tree queries against an exact reference tree that tries every threshold on all rows."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.regression import DecisionTreeRegressionModel

from tests.support import brute_force
from tests.support.brute_force import (
    sort_by_key,
    mae,
    filter_training_days,
    predict_with_exact_tree,
)
from tests.support.comparing import compute_expected_result
from tests.support.rows import (
    make_date_range,
    read_table,
    make_history_row,
    table,
    values,
    write_table,
)
from tillcast.errors import IntegrityError
from tillcast.models.features import select_training_rows
from tillcast.models.forecaster import fit_forecaster
from tillcast.models.shop_trees import fit_shop_trees, score_with_shop_trees
from tillcast.queries import forecasting
from tillcast.schemas import BUDGET_COLUMN

# Relative MAE tolerance against the exact tree, since binning can shift a threshold slightly.
TOLERANCE = 0.02


@pytest.fixture(scope="module")
def days(data_dir):
    return brute_force.load_history(data_dir)


def assert_leaves_are_training_means(days, predictions, max_leaves):
    means = (
        filter_training_days(days.assign(leaf=predictions))
        .groupby("leaf")
        .order_count.mean()
    )
    assert set(predictions) == set(means.index) and len(means) <= max_leaves
    assert_allclose(means.index, means, rtol=1e-12)


def assert_error_metrics(result, days, column="mae"):
    train = filter_training_days(days)
    for row in result.itertuples():
        split_df = days[days.split == row.split].dropna(subset="order_count")
        assert row.evaluated_days == len(split_df)
        if row.model == "baseline":
            expected = pytest.approx(
                mae(split_df, train.order_count.median()), abs=5.1e-5
            )
        else:
            depth = int(getattr(row, "parameters", "3")[-1])
            expected = pytest.approx(
                mae(split_df, predict_with_exact_tree(train, split_df, depth)),
                rel=TOLERANCE,
            )
        assert getattr(row, column) == expected


def test_tree_forecast_scores_every_day_at_both_depths(spark, data_dir, days):
    result = sort_by_key(forecasting.tree_forecast(spark, data_dir).toPandas())
    assert list(result.split) == list(days.split)
    for depth in (3, 5):
        preds = result[f"depth{depth}_pred"]
        exact_preds = predict_with_exact_tree(filter_training_days(days), days, depth)
        assert_leaves_are_training_means(days, preds, 2**depth)
        for _, split_df in days.groupby("split"):
            expected = mae(split_df, exact_preds[split_df.index])
            assert mae(split_df, preds[split_df.index]) == pytest.approx(
                expected, rel=TOLERANCE
            )


def test_small_training_set_matches_exact_tree(spark, awkward_dir):
    days = brute_force.load_history(awkward_dir)
    result = sort_by_key(forecasting.tree_forecast(spark, awkward_dir).toPandas())
    assert_allclose(
        result.depth3_pred,
        predict_with_exact_tree(filter_training_days(days), days),
        rtol=1e-12,
    )


def test_binning_handles_constant_budget_and_extreme_outlier(spark):
    dates = make_date_range("2024-01-01", 200)
    constant_rows = [
        make_history_row(day, 10 + 30 * (n % 2), promo=n % 2)
        for n, day in enumerate(dates)
    ]
    bimodal_rows = [
        make_history_row(day, n % 2, budget=100 + n % 2 * 500)
        for n, day in enumerate(dates)
    ]
    bimodal_rows.append(make_history_row(orders=1, shop=2, budget=1e12))
    for rows, expected_split in (
        (constant_rows, ("promo", 0.5)),
        (bimodal_rows, (BUDGET_COLUMN, 350)),
    ):
        tree = fit_forecaster(
            select_training_rows(table(spark, "daily_orders", rows)), bins=64
        ).tree
        assert (tree.input, tree.threshold) == expected_split


def two_close_budgets(size):
    return [
        (0, 50),
        (500_000, 150),
        *[(999 + n % 2, 50 + n % 2 * 100) for n in range(size - 2)],
    ]


@pytest.mark.parametrize(
    "pairs",
    [
        *map(two_close_budgets, (4096, 4097, 50_000)),
        [(1e9, 10), *[(1000 + n / 1e6, 10 + 100 * (n > 7777)) for n in range(20_000)]],
        [(n / 10, 1e6 if n == 7777 else 50 + n % 3) for n in range(20_000)],
    ],
    ids=["4096 rows", "4097 rows", "50000 rows", "narrow cluster", "one spike"],
)
def test_binning_preserves_accuracy_on_skewed_data(spark, pairs):
    rows = [
        make_history_row(shop=n, budget=pair[0], orders=pair[1])
        for n, pair in enumerate(pairs)
    ]
    orders_df = table(spark, "daily_orders", rows)
    scored = fit_forecaster(select_training_rows(orders_df)).score(orders_df).toPandas()
    expected = mae(scored, predict_with_exact_tree(scored, scored))
    assert mae(scored, scored.tree_pred) == pytest.approx(expected, rel=TOLERANCE)


def test_unparseable_tree_raises_integrity_error(spark, monkeypatch):
    monkeypatch.setattr(DecisionTreeRegressionModel, "toDebugString", "another wording")
    with pytest.raises(IntegrityError, match="nodes"):
        fit_forecaster(
            select_training_rows(table(spark, "daily_orders", [make_history_row()]))
        )


def test_rules_partition_feature_space_and_report_training_stats(spark, data_dir, days):
    rules = forecasting.tree_rules(spark, data_dir).collect()
    train = filter_training_days(days)
    budget = train[BUDGET_COLUMN].fillna(train[BUDGET_COLUMN].median())
    weekday = pd.to_datetime(train.order_date).dt.weekday

    def matches_rule(rule, budget, weekday, promo):
        lower_bound = -np.inf if rule.budget_above is None else rule.budget_above
        upper_bound = np.inf if rule.budget_up_to is None else rule.budget_up_to
        mask = np.isin(weekday.astype(str), rule.weekdays.split(","))
        mask &= np.isin(promo.astype(str), rule.promos.split(","))
        return mask & (budget > lower_bound) & (budget <= upper_bound)

    edges = [
        0.0,
        1e9,
        *[rule.budget_up_to for rule in rules if rule.budget_up_to is not None],
    ]
    grid = np.meshgrid(edges, range(7), range(2))
    assert sorted(rule.leaf for rule in rules) == list(range(1, len(rules) + 1))
    assert (sum(matches_rule(rule, *grid) for rule in rules) == 1).all()
    for rule in rules:
        counts = train.order_count[matches_rule(rule, budget, weekday, train.promo)]
        assert (rule.train_rows, rule.prediction) == (
            len(counts),
            pytest.approx(counts.mean()),
        )


def test_per_shop_trees_match_exact_trees(spark, data_dir, days):
    result = sort_by_key(forecasting.shop_tree_forecast(spark, data_dir).toPandas())
    shops = [
        shop_df
        for _, shop_df in days.groupby("shop_id")
        if len(filter_training_days(shop_df))
    ]
    expected = [
        predict_with_exact_tree(filter_training_days(shop_df), shop_df)
        for shop_df in shops
    ]
    assert_allclose(result.tree_pred, np.concatenate(expected))


def test_rolling_average_uses_only_prior_days(spark, data_dir, days):
    result = sort_by_key(forecasting.recent_demand_forecast(spark, data_dir).toPandas())
    by_shop = (
        days.set_index(pd.to_datetime(days.order_date)).groupby("shop_id").order_count
    )
    days = days.assign(
        recent_avg=by_shop.rolling("7D", closed="left").mean().to_numpy()
    )
    assert_allclose(result.recent_avg, days.recent_avg)
    assert_leaves_are_training_means(days, result.tree_pred, 8)
    train = filter_training_days(days)
    expected = mae(train, predict_with_exact_tree(train, train))
    assert mae(train, result.tree_pred[train.index]) == pytest.approx(
        expected, rel=TOLERANCE
    )


def test_training_job_reports_metrics_for_three_models(spark, data_dir, days):
    result = forecasting.train_and_freeze_models(spark, data_dir).toPandas()
    assert len(result) == 6 and set(result.split) == {"train", "validation"}
    assert_error_metrics(result, days)


def test_retraining_reproduces_saved_models(spark, data_dir, days):
    result = forecasting.reproduce_run(spark, data_dir).toPandas()
    assert (
        len(result) == 6
        and result.reproduced.all()
        and (result.max_abs_diff == 0).all()
    )
    assert_error_metrics(result, days, "saved_mae")
    assert_allclose(result.fresh_mae, result.saved_mae)


def test_full_run_excludes_shops_with_out_of_order_splits(spark, data_dir):
    def has_ordered_splits(shop_df):
        ranges = shop_df.groupby("split").order_date.agg(["min", "max"])
        ranges = ranges.reindex(["train", "validation", "test"]).dropna()
        return all(ranges["min"].to_numpy()[1:] > ranges["max"].to_numpy()[:-1])

    prepared_df = compute_expected_result("prepare_datasets", data_dir).to_pandas()
    valid_df = prepared_df.groupby("shop_id").filter(has_ordered_splits)
    result = forecasting.raw_to_test_metrics(spark, data_dir).toPandas()
    assert len(valid_df) < len(prepared_df) and len(result) == 6
    assert_error_metrics(result, valid_df)


def test_evaluation_scores_only_shops_without_null_targets(spark, data_dir, days):
    result = sort_by_key(forecasting.frozen_test_evaluation(spark, data_dir).toPandas())
    shops = days[days.split == "test"].groupby("shop_id")
    test = shops.filter(lambda shop_df: shop_df.order_count.notna().all())
    assert list(result.order_count) == list(test.order_count)
    assert set(result.baseline_pred) == {
        filter_training_days(days).order_count.median()
    }
    assert_allclose(
        result.tree_abs_error, abs(result.order_count - result.tree_pred), atol=1.1e-4
    )
    expected = mae(test, predict_with_exact_tree(filter_training_days(days), test))
    assert result.tree_abs_error.mean() == pytest.approx(expected, rel=TOLERANCE)


def test_quarterly_backtest_trains_only_on_prior_days(spark, data_dir, days):
    result = forecasting.quarterly_retrain_backtest(spark, data_dir).collect()
    labelled = days.dropna(subset="order_count")
    quarter = (
        pd.to_datetime(labelled.order_date).dt.to_period("Q").dt.start_time.dt.date
    )
    starts = sorted(str(row.quarter_start) for row in result)
    assert starts == ["2024-04-01", "2024-07-01", "2024-10-01", "2025-01-01"]
    for row in result:
        train = labelled[quarter < row.quarter_start]
        test = labelled[quarter == row.quarter_start]
        assert (row.train_rows, row.evaluated_days) == (len(train), len(test))
        assert row.baseline_pred == train.order_count.median()
        assert row.baseline_mae == pytest.approx(mae(test, row.baseline_pred))
        exact_preds = predict_with_exact_tree(train, test)
        assert row.tree_mae == pytest.approx(mae(test, exact_preds), rel=TOLERANCE)


def test_model_ignores_holdout_values_and_leakage_columns(spark, awkward_dir):
    rows = read_table(awkward_dir, "daily_orders")
    modified_rows = [row | {"visits": 1, "revenue_pln": 2.0} for row in reversed(rows)]
    for row in modified_rows:
        if str(row["order_date"]) >= "2024-09-09":
            row |= {"order_count": 9999.0, BUDGET_COLUMN: 1e6}
    original_model, refitted_model = (
        fit_forecaster(
            select_training_rows(
                table(spark, "daily_orders", input_rows).repartition(num_partitions)
            )
        )
        for input_rows, num_partitions in ((rows, 1), (modified_rows, 7))
    )
    assert original_model == refitted_model


def test_null_budget_is_imputed_with_interpolated_median(spark):
    rows = [
        make_history_row("2024-01-01", 10, budget=300),
        make_history_row("2024-01-05", 20, budget=None),
        make_history_row("2024-01-07", 60, budget=900),
        make_history_row("2024-01-02", None, budget=5000),
    ]
    orders_df = table(spark, "daily_orders", rows)
    model = fit_forecaster(select_training_rows(orders_df))
    assert (
        model.fills[BUDGET_COLUMN],
        model.largest[BUDGET_COLUMN],
        model.baseline,
    ) == (600, 900, 20)
    assert (model.weekdays, model.tree.threshold) == ((0, 4, 6), 750)
    scored = values(model.score(orders_df), "order_count", "tree_pred")
    assert scored == [(None, 60), (10, 10), (20, 20), (60, 60)]


@pytest.mark.parametrize("budget", [None, 250])
@pytest.mark.parametrize("count", [1, 20])
def test_constant_training_data_produces_single_leaf(spark, budget, count):
    rows = [
        make_history_row(day, 7, budget=budget)
        for day in make_date_range("2024-01-01", count)
    ]
    orders_df = table(
        spark,
        "daily_orders",
        [*rows, make_history_row("2024-12-03", 1, budget=900, promo=1)],
    )
    global_preds = fit_forecaster(select_training_rows(orders_df)).score(orders_df)
    shop_preds = score_with_shop_trees(
        orders_df, fit_shop_trees(select_training_rows(orders_df))
    )
    assert (
        values(global_preds, "tree_pred")
        == values(shop_preds, "tree_pred")
        == [(7,)] * (count + 1)
    )


def test_value_equal_to_threshold_takes_lower_branch(spark):
    rows = [
        make_history_row("2024-01-01", 10, budget=100),
        make_history_row("2024-01-08", 50, budget=300),
    ]
    trees = fit_shop_trees(select_training_rows(table(spark, "daily_orders", rows)))
    boundary_rows = [
        make_history_row("2024-12-02", budget=budget) for budget in (200, 200.01)
    ]
    test_df = table(spark, "daily_orders", boundary_rows)
    assert values(score_with_shop_trees(test_df, trees), "tree_pred") == [(10,), (50,)]


def test_empty_training_set_produces_no_models(spark, tmp_path):
    rows = [make_history_row("2024-01-01", None), make_history_row("2024-12-02")]
    write_table(tmp_path, "daily_orders", rows)
    input_dir = str(tmp_path)
    assert (
        values(forecasting.tree_forecast(spark, input_dir), "depth5_pred")
        == [(None,)] * 2
    )
    assert (
        values(forecasting.recent_demand_forecast(spark, input_dir), "tree_pred")
        == [(None,)] * 2
    )
    assert values(forecasting.linear_forecast(spark, input_dir), "linear_pred") == [
        (None,)
    ]
    assert (
        values(forecasting.linear_effects(spark, input_dir), "train_rows") == [(0,)] * 8
    )
    for query in (
        forecasting.tree_rules,
        forecasting.shop_tree_forecast,
        forecasting.train_and_freeze_models,
        forecasting.reproduce_run,
        forecasting.quarterly_retrain_backtest,
    ):
        assert query(spark, input_dir).count() == 0
