"""Tests that streaming jobs match batch results regardless of batching, restarts and replays."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.comparing import assert_same_rows, compute_expected_result
from tests.support.rows import (
    make_plan_row,
    make_raw_row,
    read_table,
    make_history_row,
    table,
    values,
    write_table,
)
from tillcast.models.features import select_training_rows
from tillcast.models.forecaster import fit_forecaster, publish_model
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.tables import get_table_paths
from tillcast.streaming.deliveries import ingest_days, monitor_defects
from tillcast.streaming.forecasts import follow_errors
from tillcast.streaming.reports import maintain_reports
from tillcast.streaming.requests import answer_plans
from tillcast.streaming.runner import TriggerConfig

JOBS = {
    "stream_daily_ingest": (ingest_days, ["raw_daily_orders"], []),
    "stream_defect_monitor": (monitor_defects, ["raw_daily_orders"], []),
    "stream_summary_reports": (maintain_reports, ["daily_orders"], ["calendar_days"]),
    "stream_forecast_errors": (follow_errors, ["daily_orders", "forecast_log"], []),
}


def inject_failure_after_upsert(patch, fail_on_call):
    """Fail after the given upsert call writes its rows but before Spark commits the micro-batch."""
    original_upsert = KeyedTable.upsert
    call_counter = count(1)

    def upsert_then_fail(*args):
        original_upsert(*args)
        if next(call_counter) == fail_on_call:
            raise ConnectionError("stopped")

    patch.setattr(KeyedTable, "upsert", upsert_then_fail)


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_failure_and_restart(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    job, stream_tables, static_tables = JOBS[name]
    input_paths = [
        *get_table_paths(str(tmp_path), *stream_tables),
        *get_table_paths(awkward_dir, *static_tables),
    ]

    def append_and_run(*chunk_indices):
        for table_name in stream_tables:
            for chunk_index in chunk_indices:
                write_table(
                    tmp_path,
                    table_name,
                    read_table(awkward_dir, table_name)[chunk_index::3],
                )
        return job(
            spark,
            *input_paths,
            str(tmp_path / "output"),
            TriggerConfig(files_per_batch=1),
        )

    append_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_failure_after_upsert(patch, 1)
        append_and_run(1)
    append_and_run(2)
    assert_same_rows(
        append_and_run().toArrow(), compute_expected_result(name, awkward_dir)
    )
    assert spark.streams.active == []


def test_invalid_rows_are_quarantined_once_and_conflicts_persist(spark, tmp_path):
    # The invalid values are synthetic.
    batches = [
        [make_raw_row(orders="5"), make_raw_row(promo="maybe")],
        [
            make_raw_row(orders="6"),
            make_raw_row(promo="maybe"),
            make_raw_row(budget="-1"),
        ],
        [make_raw_row(orders="6")],
    ]
    for rows in batches:
        raw_path = write_table(tmp_path, "raw_daily_orders", rows)
        orders_df = ingest_days(spark, raw_path, str(tmp_path / "output"))
    assert values(orders_df, "received_rows", "status", "order_count") == [
        (3, "conflict", None)
    ]
    quarantine_df = KeyedTable.open(
        spark, str(tmp_path / "output" / "quarantine")
    ).read()
    assert values(quarantine_df, "promo", "reason") == [
        ("0", "negative_budget"),
        ("maybe", "bad_promo"),
        ("maybe", "bad_promo"),
    ]
    assert len(list(tmp_path.glob("output/*/_checkpoint"))) == 1


def test_late_duplicate_plan_is_not_rescored_by_newer_model(
    spark, tmp_path, monkeypatch
):
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "output")

    def publish_constant_model(order_count):
        orders_df = table(spark, "daily_orders", [make_history_row(orders=order_count)])
        publish_model(
            spark, fit_forecaster(select_training_rows(orders_df)), model_path
        )

    publish_constant_model(10)
    plans_path = write_table(
        tmp_path,
        "day_plans",
        [make_plan_row(1), make_plan_row(1), make_plan_row(2, promo=7)],
    )
    answer_plans(spark, plans_path, model_path, output_path)
    publish_constant_model(20)
    write_table(
        tmp_path,
        "day_plans",
        [
            make_plan_row(1),
            make_plan_row(2, promo=7),
            make_plan_row(3),
            make_plan_row(4, None),
        ],
    )
    for fail_on_call in (1, 2):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            inject_failure_after_upsert(patch, fail_on_call)
            answer_plans(spark, plans_path, model_path, output_path)
    forecasts_df = answer_plans(spark, plans_path, model_path, output_path)
    assert values(forecasts_df, "plan_id", "forecast") == [(1, 10), (3, 20)]
    quarantine_df = KeyedTable.open(spark, f"{output_path}/quarantine").read()
    assert values(quarantine_df, "plan_id", "status") == [
        (2, "bad_promo"),
        (4, "bad_date"),
    ]
