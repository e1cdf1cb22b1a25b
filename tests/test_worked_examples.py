"""Test queries on small inputs against hand-calculated expected values.

The invalid values, plans and declared control values are synthetic test data.
"""

from datetime import date

import pytest

from tests.support.rows import (
    make_date_range,
    make_error_cost_row,
    forecast,
    make_plan_row,
    make_raw_row,
    make_history_row,
    values,
    write_table,
)
from tillcast.queries.catalog import find_query
from tillcast.schemas import INPUT_TABLES

iso_date = date.fromisoformat


@pytest.fixture
def given(spark, tmp_path):
    """Provide a helper that writes tables from dict or tuple rows and returns a query runner."""

    def write_tables(**tables):
        for name, rows in tables.items():
            columns = INPUT_TABLES[name].names
            rows = [
                row if isinstance(row, dict) else dict(zip(columns, row))
                for row in rows
            ]
            write_table(tmp_path, name, rows)
        return lambda query: values(find_query(query)(spark, str(tmp_path)))

    return write_tables


def test_calendar_checks_flag_invalid_editions(given):
    run_query = given(
        daily_orders=[
            make_history_row("2024-01-01", 10),
            make_history_row("2024-01-02", 5),
            make_history_row("2024-01-02", None, shop=2, merchant=2),
        ],
        raw_calendar=[
            ("hole", "2024-01-01", "7"),
            ("hole", "junk", "1"),
            ("sound", "2024-1-1", "0"),
            ("sound", "2024-01-02", " 1.0"),
            ("twice", "2024-01-02", "1"),
            ("twice", "2024-01-02", "1"),
            ("worded", "2024-01-01", "Mon"),
            ("worded", "2024-01-02", "1"),
        ],
    )
    assert run_query("calendar_guard") == [
        ("hole", 1, 0, 1, 1, "uncovered_date"),
        ("hole", 2, 0, 1, 0, "uncovered_date"),
        ("sound", 1, 0, 0, 0, "ok"),
        ("sound", 2, 0, 0, 0, "ok"),
        ("twice", 1, 1, 1, 0, "repeated_date"),
        ("twice", 2, 1, 0, 0, "repeated_date"),
        ("worded", 1, 0, 0, 1, "bad_weekday"),
        ("worded", 2, 0, 0, 0, "ok"),
    ]
    assert run_query("join_control")[2:6] == [
        ("sound", 1, 2, 2, 15, 15, 0, 0, "identical"),
        ("sound", 2, 1, 1, None, None, 0, 0, "identical"),
        ("twice", 1, 2, 3, 15, 20, 1, 5, "fan_out"),
        ("twice", 2, 1, 2, None, None, 1, 0, "fan_out"),
    ]
    assert run_query("orphan_rows") == [
        ("hole", 1, iso_date("2024-01-02"), 5, "no_calendar_row"),
        ("hole", 2, iso_date("2024-01-02"), None, "no_calendar_row"),
        ("twice", 1, iso_date("2024-01-01"), 10, "no_calendar_row"),
        ("worded", 1, iso_date("2024-01-01"), 10, "null_weekday"),
    ]


def test_calendar_guard_handles_many_editions(given):
    editions = [(f"edition {number}", "2024-01-01", "0") for number in range(10_001)]
    run_query = given(daily_orders=[make_history_row()], raw_calendar=editions)
    assert len(run_query("calendar_guard")) == 10_001


def test_control_totals_and_spot_checks(given):
    weeks = make_date_range("2024-01-01", 35)[::7]
    run_query = given(
        daily_orders=[
            make_history_row(day, count) for day, count in zip(weeks, (7, None, 7, 7))
        ],
        control_totals=[
            (1, weeks[0], 1, 7),
            (1, weeks[2], None, 9),
            (1, weeks[3], 1, None),
            (1, weeks[4], 0, 0),
        ],
        spot_checks=[
            (1, 1, weeks[0], "order_count", 7),
            (2, 1, weeks[1], "order_count", None),
            (3, 1, weeks[1], "order_count", 0),
            (4, 1, weeks[4], "row_count", 0),
            (5, 1, weeks[4], "promo", None),
            (6, 1, weeks[4], "Promo", 0),
        ],
    )
    assert run_query("reconcile_totals") == [
        (1, weeks[1], 0, 0, None, None, "undeclared"),
        (1, weeks[2], 1, 7, None, -2, "mismatch"),
        (1, weeks[3], 1, 7, 0, None, "incomplete"),
        (1, weeks[4], 0, 0, 0, 0, "not_stored"),
    ]
    assert run_query("row_expectations") == [
        (1, 7, 7, "pass"),
        (2, None, None, "pass"),
        (3, 0, None, "fail"),
        (4, 0, 0, "pass"),
        (5, None, None, "no_row"),
        (6, 0, None, "unknown_field"),
    ]


def test_ties_in_monthly_extremes_weekly_peaks_and_weekday_spread(given):
    week = zip(make_date_range("2024-01-29", 7), (4, 9, 4, 9, 2, 2, 5))
    other_shop_rows = [make_history_row("2024-03-01", None, shop=2)]
    other_shop_rows.append(make_history_row("2024-02-04", 0, shop=3, merchant=2))
    run_query = given(
        daily_orders=[
            *[make_history_row(day, count) for day, count in week],
            *other_shop_rows,
        ]
    )
    assert run_query("monthly_extremes")[:4] == [
        (
            1,
            "2024-01",
            3,
            3,
            17,
            17 / 3,
            0,
            4,
            iso_date("2024-01-29"),
            9,
            iso_date("2024-01-30"),
        ),
        (
            1,
            "2024-02",
            4,
            4,
            18,
            4.5,
            0,
            2,
            iso_date("2024-02-02"),
            9,
            iso_date("2024-02-01"),
        ),
        (1, "2024-03", 1, 0, None, None, 1, None, None, None, None),
        (
            1,
            "total",
            8,
            7,
            35,
            5,
            1,
            2,
            iso_date("2024-02-02"),
            9,
            iso_date("2024-01-30"),
        ),
    ]
    peaks = enumerate((0, 1, 0, 1, 0, 0, 0))
    assert run_query("weekly_peak_day") == [
        (1, day, 1, peak, 100 * peak) for day, peak in peaks
    ]
    assert run_query("weekday_spread") == [
        (1, 1, 9, 4, 2, 7, 4.5, 350),
        (3, 6, 0, 6, 0, 0, None, None),
    ]


def test_holdout_sizes_and_split_order(given):
    holdout = [make_history_row(day) for day in make_date_range("2024-09-09", 168)]
    holdout[0] = make_history_row("2024-09-09", None)
    holdout[-1] = make_history_row("2025-02-23", None, budget=None)
    split_by_date = {
        "2024-1-9": "train",
        "2024-01-10": "validation",
        "2024-1-10": "test",
    }
    raw_rows = [make_raw_row(day, split=split) for day, split in split_by_date.items()]
    run_query = given(
        daily_orders=[*holdout, make_history_row("2024-12-02", None, shop=2)],
        raw_daily_orders=[
            *raw_rows,
            make_raw_row(shop=2),
            make_raw_row("junk", shop=2, split="validation"),
        ],
    )
    assert run_query("holdout_check") == [
        (1, "test", 84, 1, 1, "missing_target"),
        (1, "validation", 84, 1, 0, "ok"),
        (2, "test", 1, 1, 0, "wrong_size"),
        (2, "validation", 0, 0, 0, "wrong_size"),
    ]
    assert run_query("split_order") == [
        (1, "test", iso_date("2024-01-10"), iso_date("2024-01-10"), 0, "out_of_order"),
        (1, "validation", iso_date("2024-01-09"), iso_date("2024-01-10"), 1, "ok"),
        (2, "test", None, None, None, "missing_split"),
        (2, "validation", iso_date("2024-01-01"), None, None, "missing_split"),
    ]


def test_generalization_gap_and_depth_comparison_with_dirty_ledger(given):
    run_query = given(
        metrics_ledger=[
            (1, "baseline", "median", "validation", 0),
            (1, "baseline", "median", "test", 3),
            (1, "tree", "max_depth=3", "train", 8),
            *[
                (1, "tree", "max_depth=3", "validation", mae)
                for mae in (9, 9, 12, None)
            ],
            (1, "tree", "max_depth=3", "test", 15),
            (1, "tree", "max_depth=5", "validation", 12),
            (1, "tree", "max_depth=5", "Test", 1),
            (2, "tree", "max_depth=3", None, 5),
        ]
    )
    assert run_query("generalization_gap") == [
        (1, "baseline", "median", None, 0, 3, None, 3, None),
        (1, "tree", "max_depth=3", 8, 10, 15, 2, 5, 50),
        (1, "tree", "max_depth=5", None, 12, None, None, None, None),
        (2, "tree", "max_depth=3", None, None, None, None, None, None),
    ]
    assert run_query("depth_comparison") == [(1, 10, 12, -2, -20, None)]


def test_run_diff_forecast_coverage_and_rolling_mae(given):
    dates = make_date_range("2024-09-09", 9)
    counts = {0: 10, 1: None, 2: 5, 6: 20, 7: 30}
    predictions = {0: 11, 1: 50, 6: 23, 7: 22}
    reruns = [
        forecast(dates[0], 11, 80.5, run="rerun"),
        forecast(dates[2], 9, run="rerun"),
    ]
    run_query = given(
        daily_orders=[make_history_row(dates[n], count) for n, count in counts.items()],
        forecast_log=[
            *[forecast(dates[n], tree_pred) for n, tree_pred in predictions.items()],
            *reruns,
        ],
    )
    assert run_query("run_diff") == [(1, 1, 3, 1, 1, 0.5, 4, 2.5, False)]
    assert run_query("forecast_coverage") == [(1, "validation", 3, 1, 1, 75)]
    assert run_query("rolling_mae") == [
        (1, dates[0], 1, 1, 1, 1),
        (1, dates[6], 2, 2, 2, 2),
        (1, dates[7], 2, 5.5, 3, 4),
    ]


def test_mae_by_budget_flag_and_plan_adherence(given):
    dates = make_date_range("2024-12-02", 3)
    actuals = [
        make_history_row(day, 70, budget=budget)
        for day, budget in zip(dates, (500, 501, None))
    ]
    run_query = given(
        daily_orders=[
            make_history_row(budget=500),
            *actuals,
            make_history_row(dates[0], 70, shop=2),
        ],
        forecast_log=[
            *map(forecast, dates, (71, 72, 73)),
            forecast(dates[0], 74, shop=2),
        ],
        day_plans=[
            make_plan_row(1, "2024-12-02", budget=100),
            make_plan_row(2, "2024-12-02", budget=500),
            make_plan_row(3, "2024-12-02", promo=7),
            make_plan_row(4, "2024/12/03", promo=1, budget=491),
            make_plan_row(5, "2024-12-04"),
        ],
    )
    assert run_query("mae_by_budget_flag") == [
        ("test", "extrapolated", 1, 10, 2),
        ("test", "imputed", 1, 10, 3),
        ("test", "in_range", 1, 10, 1),
        ("test", "no_history", 1, 10, 4),
    ]
    assert run_query("plan_adherence") == [(1, 3, 1, 2, 1, 5)]


def test_reports_repaired_cell_values(given):
    rows = [make_raw_row("2024-1-2", promo="yes", orders="-3")]
    rows += [make_raw_row(shop=2, promo="yes", budget="NA")] * 2
    assert given(raw_daily_orders=rows)("repaired_cell_values") == [
        ("impossible_count", "-3", None, 1, 1),
        ("missing_budget", "NA", None, 2, 1),
        ("respelled_date", "2024-1-2", "2024-01-02", 1, 1),
        ("respelled_promo", "yes", "1", 3, 2),
    ]


def test_forecast_cost_and_optimal_safety_margin(given):
    dates = [*make_date_range("2024-09-09", 4), *make_date_range("2024-12-02", 2)]
    counts = (78, 80, 83, 90, 85, 79)
    dates_by_shop = {1: dates, 2: dates[:1], 3: dates[:1]}
    run_query = given(
        daily_orders=[
            make_history_row(day, count, shop=shop, merchant=shop)
            for shop, shop_dates in dates_by_shop.items()
            for day, count in zip(shop_dates, counts)
        ],
        forecast_log=[
            forecast(day, 80, 78, shop=n)
            for n, shop_dates in dates_by_shop.items()
            for day in shop_dates
        ],
        error_costs=[
            make_error_cost_row(1, 3, 1),
            make_error_cost_row(2, 3, None),
            make_error_cost_row(3, 0, 2),
        ],
    )
    assert run_query("forecast_cost") == [
        (1, "test", 2, 24, 0, 24, 15, 1, 16, 8, 800 / 24),
        (1, "validation", 4, 57, 0, 57, 39, 2, 41, 16, 1600 / 57),
        (2, "validation", 1, *[None] * 8),
        (3, "validation", 1, 0, 0, 0, 0, 4, 4, -4, None),
    ]
    assert run_query("safety_margin") == [(1, 1, 4, 3, 2, 16, 10)]
