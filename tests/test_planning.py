"""Tests for forecasting planned days. The malformed plans are synthetic."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tests.support import brute_force
from tests.support.rows import make_plan_row, make_history_row, table, values
from tillcast.errors import InputError
from tillcast.models import planning
from tillcast.models.features import select_training_rows
from tillcast.models.forecaster import fit_forecaster
from tillcast.queries import forecasting, streams
from tillcast.schemas import BUDGET_COLUMN


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        make_history_row("2024-01-01", 10, budget=300),
        make_history_row("2024-01-08", 50, budget=900),
    ]
    rows.append(make_history_row("2024-01-15", 50, budget=700))
    return fit_forecaster(select_training_rows(table(spark, "daily_orders", rows)))


@pytest.fixture(scope="module")
def answers(spark, data_dir):
    """Compute each plan's expected status and forecast in pandas, using the exported tree rules."""
    budgets = brute_force.filter_training_days(brute_force.load_history(data_dir))[
        BUDGET_COLUMN
    ]
    plans = pd.read_parquet(f"{data_dir}/day_plans.parquet")
    plans = plans.drop_duplicates().sort_values("plan_id")
    dates = pd.to_datetime(
        plans.plan_date.str.replace("/", "-"), format="%Y-%m-%d", errors="coerce"
    )
    invalid_masks = [dates.isna(), ~plans.promo.isin([0, 1]), plans[BUDGET_COLUMN] < 0]
    plans = plans.assign(
        status=np.select(
            invalid_masks, ["bad_date", "bad_promo", "negative_budget"], "ok"
        ),
        forecast_date=dates.dt.date,
        day_of_week=dates.dt.weekday,
        budget_used=plans[BUDGET_COLUMN].fillna(budgets.median()),
        imputed=plans[BUDGET_COLUMN].isna(),
        extrapolated=plans[BUDGET_COLUMN] > budgets.max(),
    )
    rules_df = forecasting.tree_rules(spark, data_dir)
    for rule in rules_df.fillna(
        {"budget_above": -np.inf, "budget_up_to": np.inf}
    ).collect():
        matches_rule = plans.budget_used.between(
            rule.budget_above, rule.budget_up_to, "right"
        )
        matches_rule &= plans.day_of_week.isin(map(int, rule.weekdays.split(",")))
        matches_rule &= plans.promo.isin(map(int, rule.promos.split(",")))
        plans.loc[matches_rule, "forecast"] = rule.prediction
    return plans


def assert_same_plans(result, expected):
    result = result.sort_values("plan_id", ignore_index=True)
    expected = expected[result.columns].reset_index(drop=True)
    pd.testing.assert_frame_equal(result, expected, check_dtype=False)


def test_batch_job_scores_each_plan_once(spark, data_dir, answers):
    result = forecasting.score_plans(spark, data_dir).toPandas()
    assert_same_plans(result[["plan_id", "status"]], answers)
    assert_same_plans(result[result.status == "ok"], answers[answers.status == "ok"])
    assert result[result.status != "ok"].iloc[:, 2:].isna().all(axis=None)


def test_stream_scores_each_valid_plan_once(spark, data_dir, answers):
    result = streams.stream_score_plans(spark, data_dir).toPandas()
    assert_same_plans(result, answers[answers.status == "ok"])


def test_workload_sums_latest_valid_plan_per_shop_and_date(spark, data_dir, answers):
    valid_plans = answers[answers.status == "ok"].sort_values(
        ["submitted_at", "plan_id"]
    )
    latest_plans = valid_plans.drop_duplicates(
        ["shop_id", "forecast_date"], keep="last"
    )
    median = brute_force.filter_training_days(
        brute_force.load_history(data_dir)
    ).order_count.median()
    key_cols = ["merchant_id", "forecast_date"]
    metric_cols = ["shops", "promo", "imputed", "baseline", "forecast"]
    expected = (
        latest_plans.assign(shops=1, baseline=median)
        .groupby(key_cols)[metric_cols]
        .sum()
    )
    result = (
        forecasting.next_day_workload(spark, data_dir)
        .toPandas()
        .set_index(key_cols)
        .sort_index()
    )
    assert list(result.index) == list(expected.index)
    assert_allclose(result, expected)


def test_zero_budget_is_not_imputed_and_out_of_range_budget_is_flagged_and_scored(
    spark, model
):
    budgets = [0, None, float("nan"), 900, 5000]
    plans_df = table(
        spark,
        "day_plans",
        [make_plan_row(i, budget=budget) for i, budget in enumerate(budgets)],
    )
    scored_df = planning.forecast_plans(plans_df, model)
    assert values(
        scored_df, "plan_id", "budget_used", "imputed", "extrapolated", "forecast"
    ) == [
        (0, 0, False, False, 10),
        (1, 700, True, False, 50),
        (2, 700, True, False, 50),
        (3, 900, False, False, 50),
        (4, 5000, False, True, 50),
    ]


def test_model_without_budget_feature_scores_plans(spark):
    rows = [
        make_history_row("2024-01-01", 10),
        make_history_row("2024-01-02", 30, promo=1),
    ]
    promo_model = fit_forecaster(
        select_training_rows(table(spark, "daily_orders", rows)), ["promo"]
    )
    assert (
        planning.forecast_day(spark, promo_model, "2024-12-02", 1, None).forecast == 30
    )


@pytest.mark.parametrize("day", ["2024-12-08", "2024/12/8", date(2024, 12, 8)])
def test_forecast_day_derives_weekday_from_date(spark, model, day):
    result = planning.forecast_day(spark, model, day, 1, 100.0)
    assert (result.day_of_week, result.forecast) == (6, 10)


@pytest.mark.parametrize(
    ("arguments", "reason"),
    [
        (("someday", 2, -1.0), "bad_date"),
        (("2024-12-02", 2, -1.0), "bad_promo"),
        (("2024-12-02", 0, -50.0), "negative_budget"),
    ],
)
def test_forecast_day_rejects_invalid_input(spark, model, arguments, reason):
    with pytest.raises(InputError, match=reason):
        planning.forecast_day(spark, model, *arguments)
