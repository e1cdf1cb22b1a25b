"""Tests that sketch-based approximate queries stay within their documented error bounds."""

import math

import pandas as pd
import pytest

from tests.support.brute_force import load_history, filter_training_days
from tests.support.rows import make_raw_row, table, values
from tillcast.operators.raw_audits import estimate_key_counts
from tillcast.queries import deliveries, forecasting
from tillcast.schemas import BUDGET_COLUMN


def test_approx_medians_are_within_one_percent_rank_error(spark, data_dir):
    expected = {
        (merchant_id, measure): sorted(merchant_pdf[column].dropna())
        for merchant_id, merchant_pdf in filter_training_days(
            load_history(data_dir)
        ).groupby("merchant_id")
        for measure, column in (("budget", BUDGET_COLUMN), ("orders", "order_count"))
        if merchant_pdf[column].notna().any()
    }
    result = forecasting.approx_training_medians(spark, data_dir).collect()
    assert len(result) == len(expected)
    for merchant_id, measure, count, estimate in result:
        sorted_values = expected[merchant_id, measure]
        min_rank = max(math.floor(0.49 * count), 1)
        max_rank = min(math.ceil(0.51 * count), count)
        assert count == len(sorted_values)
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_key_counts_are_within_three_percent(spark, data_dir):
    raw_pdf = pd.read_parquet(f"{data_dir}/raw_daily_orders.parquet")
    well_formed_dates = raw_pdf.order_date.where(
        raw_pdf.order_date.str.fullmatch(r"\d{4}-\d\d?-\d\d?", na=False)
    )
    raw_pdf["day"] = pd.to_datetime(
        well_formed_dates, format="%Y-%m-%d", errors="coerce"
    )
    groups = pd.concat([raw_pdf, raw_pdf.assign(split="all")]).groupby(
        ["merchant_id", "split"]
    )
    result = deliveries.approx_key_counts(spark, data_dir).collect()
    assert len(result) == groups.ngroups
    for merchant_id, split, row_count, shop_count, shop_day_count in result:
        keys_pdf = groups.get_group((merchant_id, split))[["shop_id", "day"]]
        assert row_count == len(keys_pdf)
        assert shop_count == pytest.approx(keys_pdf.shop_id.nunique(), rel=0.03)
        assert shop_day_count == pytest.approx(
            len(keys_pdf.dropna().drop_duplicates()), rel=0.03
        )


def test_shop_day_count_excludes_null_dates(spark):
    estimates_df = estimate_key_counts(
        table(spark, "raw_daily_orders", [make_raw_row(None)] * 2)
    )
    assert values(estimates_df) == [(1, "all", 2, 1, 0), (1, "train", 2, 1, 0)]
