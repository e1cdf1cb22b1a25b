"""Tests for the physical plan properties that let queries scale to very large tables."""

import re

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from tillcast.models.features import FEATURES, build_model_inputs, select_training_rows
from tillcast.models.forecaster import aggregate_training_totals
from tillcast.models.tree import aggregate_by_bins
from tillcast.plans.prepare import assessed
from tillcast.queries.catalog import find_query
from tillcast.schemas import BUDGET_COLUMN
from tillcast.sources.csv_uploads import check_structure
from tillcast.sources.tables import load_table

# Maximum shuffles per query when only the calendar is small enough to broadcast.
EXPECTED_SHUFFLES = {
    "promo_days": 0,
    "training_set": 0,
    "table_contract": 0,
    "by_weekday": 1,
    "by_month": 1,
    "orders_histogram": 1,
    "outlier_sensitivity": 1,
    "daily_series": 1,
    "top_days": 1,
    "dedup_exact": 1,
    "null_type_audit": 1,
    "split_overlap": 1,
    "holdout_check": 1,
    "approx_training_medians": 1,
    "rolling_mae": 1,
    "cleaning_stats": 2,
    "feature_matrix": 2,
    "reconcile_totals": 2,
    "run_diff": 2,
}


@pytest.fixture
def plan_of(spark, sample_dir, settings, monkeypatch, capsys):
    """Return an explain helper, with size thresholds lowered so the sample is treated as large."""
    monkeypatch.setattr("tillcast.sources.inputs.SPLIT_BYTES", 1)
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", "4k")
    settings("spark.sql.maxMetadataStringLength", "1000")

    def explain(query):
        (
            find_query(query)(spark, sample_dir) if isinstance(query, str) else query
        ).explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_limits_shuffles_and_avoids_expensive_operators(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) <= EXPECTED_SHUFFLES[name]
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_filters_and_projections_are_pushed_down(plan_of):
    plan = plan_of("training_set")
    assert (
        "LessThan(order_date,2024-09-09)" in plan and "IsNotNull(order_count)" in plan
    )
    assert "visits" not in plan
    assert (
        plan_of("worst_errors").count("GreaterThanOrEqual(order_date,2024-09-09)") == 2
    )


@pytest.mark.parametrize("name", ["top_days", "first_days", "worst_errors"])
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize("name", ["describe_orders", "feature_drift"])
def test_no_window_sorts_all_values_per_merchant(plan_of, name):
    plan = plan_of(name)
    assert not re.search(r"windowspecdefinition\(merchant_id, value", plan)
    assert plan.count("FileScan") <= 2


def test_status_filter_does_not_reparse_files(spark, sample_dir, plan_of):
    checked_df = check_structure(load_table(spark, sample_dir, "order_files"))
    filtered_plan = plan_of(checked_df.filter("status != 'ok'"))
    base_plan = plan_of(checked_df)
    assert filtered_plan.count("regexp_extract_all") == base_plan.count(
        "regexp_extract_all"
    )


def test_monthly_extremes_aggregates_before_sorting(plan_of):
    nodes = re.findall(r"Sort|HashAggregate", plan_of("monthly_extremes"))
    assert nodes[-2:] == ["HashAggregate"] * 2


def test_only_rejected_datasets_are_reparsed(spark, sample_dir, plan_of):
    with assessed(load_table(spark, sample_dir, "raw_daily_orders"), None) as (
        _,
        rejected_df,
    ):
        join_input_plan = plan_of(rejected_df).split("LeftSemi")[1].split("FileScan")[0]
    assert "RLIKE" not in join_input_plan


def test_tree_input_with_multiple_continuous_features_avoids_shuffle(
    spark, sample_dir, plan_of
):
    features = (*FEATURES, "other")
    bin_edges = {BUDGET_COLUMN: [500.0], "other": [1.0]}
    orders_df = load_table(spark, sample_dir, "daily_orders").withColumn(
        "other", F.col("shop_id") / 7
    )
    totals_df = aggregate_training_totals(
        select_training_rows(orders_df, features), features
    )
    binned_df = aggregate_by_bins(
        totals_df,
        build_model_inputs(features, dict.fromkeys(bin_edges, 0.0)),
        bin_edges,
    )
    assert not re.search("Exchange|Sort", plan_of(binned_df))


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("train_and_freeze_models", "daily_orders", 1),
        ("quarterly_retrain_backtest", "daily_orders", 2),
        ("score_plans", "day_plans", 1),
    ],
)
def test_jobs_avoid_redundant_scans_of_large_tables(
    spark, awkward_dir, monkeypatch, name, table, scans
):
    row_count = load_table(spark, awkward_dir, table).count()
    rows_read = spark.sparkContext.accumulator(0)
    original_parquet = DataFrameReader.parquet

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def read_with_row_counter(reader, path):
        df = original_parquet(reader, path)
        return df.mapInArrow(count_rows, df.schema) if table in path else df

    monkeypatch.setattr(DataFrameReader, "parquet", read_with_row_counter)
    find_query(name)(spark, awkward_dir).collect()
    assert rows_read.value == scans * row_count
