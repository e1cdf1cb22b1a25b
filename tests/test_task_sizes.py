"""Tests that larger inputs increase the task count, not the task size, without changing results."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.comparing import assert_same_rows, compute_expected_result
from tests.support.rows import (
    make_calendar_rows,
    make_raw_row,
    make_history_row,
    values,
    write_table,
)
from tillcast.execution import cached
from tillcast.plans import full_run, load, prepare
from tillcast.queries.catalog import find_query
from tillcast.schemas import INPUT_TABLES
from tillcast.sources.inputs import read_raw_for_cleaning
from tillcast.sources.keyed_table import KeyedTable

ROWS_PER_TASK = 50
# Allow for skew: hash partitioning is uneven when each partition holds only a few shops.
MAX_ALLOWED_ROWS = 4 * ROWS_PER_TASK


def make_raw_shop_rows(shop_id):
    """Build synthetic rows with every repairable defect, plus a key conflict for every tenth shop."""
    return [
        make_raw_row("2024-01-01", shop=shop_id),
        make_raw_row(
            "2024-01-01", shop=shop_id, orders="80.0" if shop_id % 10 else "81"
        ),
        make_raw_row("2024-01-02", shop=shop_id, budget="", promo="yes"),
        make_raw_row("2024-01-03", shop=shop_id, orders="-1"),
        make_raw_row("2024-01-04", shop=shop_id, orders=None),
        *[make_raw_row(f"2024-1-{day}", shop=shop_id) for day in (5, 6, 7)],
        make_raw_row("2024-09-09", shop=shop_id, split="validation", orders="82"),
        make_raw_row("2024-12-02", shop=shop_id, split="test", orders="85"),
    ]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, settings):
    """Lower the target task size and use one partition for any shuffle not sized by row count."""
    monkeypatch.setattr("tillcast.execution.ROWS_PER_TASK", ROWS_PER_TASK)
    settings("spark.sql.shuffle.partitions", "1")


@pytest.fixture
def shops(spark):
    return range(50 * spark.sparkContext.defaultParallelism)


@pytest.fixture
def inputs(tmp_path, shops):
    """Write the raw orders and calendar and return their paths. Other input tables are empty."""
    for name in INPUT_TABLES:
        write_table(tmp_path, name, [])
    rows = [row for shop_id in shops for row in make_raw_shop_rows(shop_id)]
    raw_path = write_table(tmp_path, "raw_daily_orders", rows)
    return raw_path, write_table(tmp_path, "calendar_days", make_calendar_rows())


@pytest.fixture
def rows_per_task(spark, tmp_path, inputs, shops, capsys):
    """Return a helper that verifies a query's result and measures its raw rows per task.

    The measurement uses the ``shop_id`` shuffle with the fewest partitions.
    """

    def measure_rows_per_task(query_name):
        result_df = find_query(query_name)(spark, str(tmp_path))
        result_df.explain()
        partition_counts = re.findall(
            r"hashpartitioning\(shop_id.*, (\d+)\), [A-Z]", capsys.readouterr().out
        )
        assert_same_rows(
            result_df.toArrow(), compute_expected_result(query_name, tmp_path)
        )
        return len(shops) * len(make_raw_shop_rows(0)) / min(map(int, partition_counts))

    return measure_rows_per_task


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def get_max_file_rows(directory):
    return max(
        pq.read_metadata(file).num_rows for file in Path(directory).rglob("*.parquet")
    )


def count_scan_tasks(df, job_group):
    """Return the number of tasks in the first stage run to cache ``df``."""
    spark_context = df.sparkSession.sparkContext
    spark_context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with cached(df) as cached_df:
            cached_df.count()
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark_context.statusTracker()
    first_job = tracker.getJobInfo(min(tracker.getJobIdsForGroup(job_group)))
    return tracker.getStageInfo(min(first_job.stageIds)).numTasks


@pytest.mark.parametrize("one_sender", [False, True])
def test_compact_file_scan_limits_task_size(
    spark, tmp_path, shops, settings, one_sender
):
    settings("spark.sql.files.openCostInBytes", "1")
    raw_rows = [
        row
        for shop_id in shops
        for row in make_raw_shop_rows(0 if one_sender else shop_id)
    ]
    arrow_table = pq.read_table(write_table(tmp_path, "raw_daily_orders", raw_rows))
    raw_path = str(tmp_path / "compact.parquet")
    pq.write_table(arrow_table, raw_path, row_group_size=ROWS_PER_TASK)
    raw_df = read_raw_for_cleaning(spark, raw_path)
    assert len(raw_rows) / count_scan_tasks(raw_df, raw_path) <= MAX_ALLOWED_ROWS
    assert_same_rows(raw_df.toArrow(), spark.read.parquet(raw_path).toArrow())


def test_raw_read_leaves_caller_session_unchanged(spark, inputs):
    conf_before = spark.conf.getAll
    raw_df = read_raw_for_cleaning(spark, inputs[0])
    assert raw_df.sparkSession is spark
    assert spark.conf.getAll == conf_before


def test_heavily_duplicated_row_does_not_skew_partitions(spark, tmp_path, inputs):
    raw_path = write_table(
        tmp_path, "raw_daily_orders", [make_raw_row(shop=0)] * 10 * MAX_ALLOWED_ROWS
    )
    assert (
        get_max_partition_rows(read_raw_for_cleaning(spark, raw_path))
        <= MAX_ALLOWED_ROWS
    )
    conflicts_df = find_query("key_conflicts")(spark, str(tmp_path))
    assert_same_rows(
        conflicts_df.toArrow(), compute_expected_result("key_conflicts", tmp_path)
    )


def test_empty_input_can_be_repartitioned(spark, tmp_path):
    assert (
        read_raw_for_cleaning(
            spark, write_table(tmp_path, "raw_daily_orders", [])
        ).count()
        == 0
    )


def test_conflict_detection_limits_task_size(rows_per_task):
    assert rows_per_task("key_conflicts") <= ROWS_PER_TASK


def test_dataset_validation_limits_task_size(rows_per_task):
    assert rows_per_task("dataset_verdicts") <= ROWS_PER_TASK


def test_deduplication_limits_task_size(rows_per_task):
    assert rows_per_task("dedup_exact") <= ROWS_PER_TASK


def test_defect_listing_limits_task_size(rows_per_task):
    assert rows_per_task("defect_listing") <= ROWS_PER_TASK


def test_merge_deliveries_limits_task_size(spark, tmp_path, inputs, shops, monkeypatch):
    monkeypatch.setattr("tillcast.sources.keyed_table.SMALL_CHANGE_BYTES", 0)
    rows = [
        make_history_row(day, shop=shop_id)
        for shop_id in shops
        for day in ("2024-01-01", "2024-02-01")
    ]
    history_path = write_table(tmp_path, "daily_orders", rows)
    table_path = str(tmp_path / "table")
    load.merge_deliveries(
        spark, *inputs, history_path, table_path, str(tmp_path / "reports")
    )
    merged_df = load.get_history_table(spark, table_path).read().drop("merchant_id")
    assert_same_rows(
        merged_df.toArrow(), compute_expected_result("daily_orders_merge", tmp_path)
    )
    assert (
        get_max_file_rows(max(Path(table_path).glob("version=*"))) <= MAX_ALLOWED_ROWS
    )
    assert (
        get_max_partition_rows(merged_df.filter("outcome = 'kept'")) <= MAX_ALLOWED_ROWS
    )


def test_large_upserts_replace_null_and_duplicate_keys(spark, tmp_path, monkeypatch):
    def make_df(*records):
        return spark.createDataFrame(
            list(records), "shop_id long, split string, value long"
        )

    monkeypatch.setattr("tillcast.sources.keyed_table.SMALL_CHANGE_BYTES", 0)
    table = KeyedTable(spark, str(tmp_path), make_df().schema, ("shop_id", "split"))
    table.replace(
        make_df(
            (None, None, 1), (None, "a", 1), (None, "a", 2), (0, "a", 1), (0, "a", 1)
        )
    )
    table.upsert(make_df((None, "a", 3), (0, None, 3)))
    unchanged_rows = [(0, "a", 1)] * 2
    assert values(table.read()) == [
        (None, None, 1),
        (None, "a", 3),
        (0, None, 3),
        *unchanged_rows,
    ]
    table.upsert(make_df((None, None, 4), (0, None, 4)))
    assert values(table.read()) == [
        (None, None, 4),
        (None, "a", 3),
        (0, None, 4),
        *unchanged_rows,
    ]


def test_prepare_datasets_limits_task_size(spark, tmp_path, inputs):
    version = prepare.prepare_datasets(spark, *inputs, str(tmp_path / "output"))
    prepared_df = version.read("prepared").drop("splits_in_order")
    assert_same_rows(
        prepared_df.toArrow(), compute_expected_result("prepare_datasets", tmp_path)
    )
    assert get_max_file_rows(version.path("prepared")) <= MAX_ALLOWED_ROWS


def test_full_run_limits_task_size_and_scores_all_test_days(
    spark, tmp_path, inputs, shops
):
    ledger_df = full_run.run_all_stages(spark, *inputs, str(tmp_path / "run"))
    scores = values(
        ledger_df.filter("split = 'test'"), "model", "evaluated_days", "mae"
    )
    assert scores == [("baseline", len(shops), 5.0), ("tree", len(shops), 5.0)]
    (prepared_dir,) = (tmp_path / "run" / "data").glob("version=*/prepared")
    assert get_max_file_rows(prepared_dir) <= MAX_ALLOWED_ROWS


def test_cleaning_stats_limits_task_size(rows_per_task):
    assert rows_per_task("cleaning_stats") <= ROWS_PER_TASK


def test_quality_comparison_limits_task_size(rows_per_task):
    assert rows_per_task("before_after") <= ROWS_PER_TASK
