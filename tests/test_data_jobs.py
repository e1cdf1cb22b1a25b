"""Tests for side outputs, input rejection and reruns in the prepare, load and report jobs.

The invalid rows and files are synthetic test data.
"""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.rows import (
    HEADER,
    make_calendar_rows,
    csv_text,
    make_date_range,
    make_raw_row,
    make_history_row,
    table,
    values,
    write_table,
)
from tillcast.errors import InputError, IntegrityError
from tillcast.operators import calendar_joins, summaries
from tillcast.operators.splits import profile_splits
from tillcast.plans import load, prepare, report, train
from tillcast.sources.inputs import read_history
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.versions import get_latest_version, find_latest_version


@pytest.fixture
def calendar(tmp_path):
    return write_table(tmp_path, "calendar_days", make_calendar_rows())


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "not" / "there" / "yet")


def read_csv_lines(directory):
    text = "".join(
        part.read_text("utf-8") for part in sorted(Path(directory).glob("*.csv"))
    )
    return text.splitlines(keepends=True)


def test_prepare_writes_reports_and_rerun_replaces_output(
    spark, tmp_path, calendar, output
):
    rows = [
        *[make_raw_row("2024-01-01", promo="yes")] * 2,
        make_raw_row("2024-01-02", shop=2, budget="-1"),
        *[
            make_raw_row("2024-01-05", shop=3, split=split)
            for split in ("train", "test")
        ],
        make_raw_row("2024-06-01", shop=4),
        make_raw_row("2024-05-01", shop=4, split="validation"),
    ]
    raw_path = write_table(tmp_path, "raw_daily_orders", rows)
    run = prepare.prepare_datasets(spark, raw_path, calendar, output)
    assert values(run.read("rejected_datasets")) == [
        (2, "train", "negative_budget", ["-1"])
    ]
    assert values(run.read("disordered_shops"), "shop_id", "shared_days") == [
        (3, 1),
        (4, 0),
    ]
    stats_df = run.read("cleaning_counts").filter("shop_id = 1")
    assert values(stats_df, "raw_rows", "duplicates_removed", "promo_modified") == [
        (2, 1, 1)
    ]
    assert values(spark.read.parquet(run.path("prepared/split=test")), "shop_id") == [
        (3,)
    ]

    write_table(tmp_path, "raw_daily_orders", [make_raw_row("junk")])
    prepare.prepare_datasets(spark, raw_path, calendar, output)
    prepared_df = get_latest_version(spark, output).read("prepared")
    assert values(prepared_df, "shop_id") == [(3,), (3,), (4,), (4,)]


def test_stop_on_fault_fails_run_on_invalid_data(spark, tmp_path, calendar, output):
    rows = [
        make_raw_row(orders="many"),
        make_raw_row(shop=2),
        make_raw_row(shop=2, split="test"),
    ]
    raw_path = write_table(tmp_path, "raw_daily_orders", rows)
    with pytest.raises(
        InputError, match=r"shop 1, train: count_text \['many'\]; shop 2: splits"
    ):
        prepare.prepare_datasets(spark, raw_path, calendar, output, stop_on_fault=True)
    assert find_latest_version(spark, output) is None


def test_rejects_missing_empty_or_incomplete_input(spark, tmp_path, calendar, output):
    with pytest.raises(FileNotFoundError):
        prepare.prepare_datasets(spark, str(tmp_path / "nowhere"), calendar, output)
    (tmp_path / "bare").mkdir()
    with pytest.raises(InputError, match="no data files"):
        prepare.prepare_datasets(spark, str(tmp_path / "bare"), calendar, output)
    empty_path = write_table(tmp_path, "raw_daily_orders", [])
    with pytest.raises(InputError, match="no rows"):
        prepare.prepare_datasets(spark, empty_path, calendar, output)
    missing_column_path = str(tmp_path / "narrow")
    table(spark, "raw_daily_orders", [make_raw_row()]).drop("visits").write.parquet(
        missing_column_path
    )
    with pytest.raises(InputError, match="visits"):
        prepare.prepare_datasets(spark, missing_column_path, calendar, output)
    assert find_latest_version(spark, output) is None


def test_duplicate_calendar_date_fails_job(spark, tmp_path, calendar, output):
    write_table(tmp_path, "calendar_days", make_calendar_rows("2024-03-01", 1))
    raw_path = write_table(tmp_path, "raw_daily_orders", [make_raw_row()])
    with pytest.raises(InputError, match="2024-03-01 is repeated"):
        prepare.prepare_datasets(spark, raw_path, calendar, output)


def test_prepares_single_shop_from_csv_files(spark, tmp_path, output):
    (tmp_path / "orders_train.csv").write_text(
        f"{HEADER}\n2024-01-01, yes ,,-5,900,10.5\n"
    )
    (tmp_path / "orders_test.csv").write_text(
        f"{HEADER}\n2024-01-02,0,250,85.0,900,10.5\n"
    )
    calendar_csv = "date,day_of_week,is_weekend\n2024-01-01,0,0\n2024-01-02,1,0"
    (tmp_path / "days.csv").write_text(calendar_csv)
    input_paths = str(tmp_path), str(tmp_path / "days.csv")
    run = prepare.prepare_datasets(spark, *input_paths, output)
    assert values(run.read("prepared").drop("splits_in_order")) == [
        (0, "test", date(2024, 1, 2), 0, 250, 85, 900, 10.5, 0, 1),
        (0, "train", date(2024, 1, 1), 1, None, None, 900, 10.5, 1, 0),
    ]
    (tmp_path / "orders_validation.csv").write_text(
        "date,promo,orders\n2024-01-03,0,1\n"
    )
    with pytest.raises(
        InputError, match="orders_validation.csv: missing_columns planned_ad"
    ):
        prepare.prepare_datasets(spark, *input_paths, output)


@pytest.mark.parametrize(
    "names", [["train.csv", "more.csv"], ["north/test.csv", "south/test.csv"]]
)
def test_rejects_file_with_unknown_shop_or_split(
    spark, tmp_path, calendar, output, names
):
    for name in names:
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(csv_text("2024-01-01", 5))
    with pytest.raises(InputError, match=f"shop and split of .*{names[1]}"):
        prepare.prepare_datasets(spark, str(tmp_path / "in"), calendar, output)


def test_shop_with_unordered_splits_is_excluded_only_from_modelling(
    spark, tmp_path, calendar, output
):
    rows = [make_raw_row(), make_raw_row(shop=2), make_raw_row(shop=2, split="test")]
    raw_path = write_table(tmp_path, "raw_daily_orders", rows)
    prepared_path = str(tmp_path / "prepared")
    prepare.prepare_datasets(spark, raw_path, calendar, prepared_path)
    exported_df = prepare.export_history(spark, prepared_path, output).read("days")
    assert values(exported_df, "shop_id") == [(1,), (2,), (2,)]
    train_run = train.train_models(
        spark, prepared_path, f"{output}/model", f"{output}/reports"
    )
    assert values(train_run.read("disordered_shops")) == [(2,)]


def test_exploratory_analysis_reports_rejected_datasets(
    spark, tmp_path, calendar, output
):
    raw_path = write_table(
        tmp_path, "raw_daily_orders", [make_raw_row(), make_raw_row("junk", shop=2)]
    )
    run = report.explore_training_data(spark, raw_path, calendar, output)
    assert values(run.read("rejected_datasets")) == [(2, "train", "bad_date", ["junk"])]


def test_reports_first_validation_error_per_rejected_upload(
    spark, tmp_path, calendar, output
):
    csv_texts = [
        None,
        "date\n1",
        HEADER,
        f"{HEADER}\n2024-01-01,no",
        f"{HEADER}\n2024-01-01,1,,3",
    ]
    files = [
        {"file_id": file_id, "shop_id": 1, "split": "train", "csv_text": text}
        for file_id, text in enumerate(csv_texts)
    ]
    uploads_path = write_table(tmp_path, "order_files", files)
    run = prepare.prepare_uploads(spark, uploads_path, calendar, output)
    expected_errors = list(
        enumerate(["absent", "missing_columns", "empty", "bad_promo"])
    )
    assert values(run.read("rejected_files"), "file_id", "fault") == expected_errors
    assert read_csv_lines(run.path("prepared/split=train"))[1:] == [
        "4,1,2024-01-01,1,,3.0,,,0,0\n"
    ]
    scan_run = prepare.scan_uploads(spark, uploads_path, output)
    assert (
        values(scan_run.read("files_without_rows"), "file_id", "status")
        == expected_errors[:3]
    )


def test_lenient_cleaning_reports_rejections_and_stats(spark, tmp_path, output):
    rows = [
        make_raw_row(orders="-1.5"),
        make_raw_row("2024-01-02", orders="2.5"),
        make_raw_row(shop=2, promo="1.0"),
    ]
    raw_path = write_table(
        tmp_path, "raw_daily_orders", [*rows, make_raw_row("junk", split="test")]
    )
    run = prepare.clean_training_leniently(spark, raw_path, output)
    assert values(run.read("rejected_shops")) == [(2, "bad_promo", ["1.0"])]
    stats_df = run.read("cleaning_counts")
    assert values(
        stats_df, "cleaned_rows", "orders_invalid_count", "missing_orders"
    ) == [(2, 1, 1)]


def test_reports_shops_outside_calendar_with_sample_dates(
    spark, tmp_path, calendar, output
):
    unmatched_dates = make_date_range("2023-12-24", 8)
    rows = [
        make_history_row(),
        make_history_row(shop=2),
        *[make_history_row(day, shop=2) for day in unmatched_dates],
    ]
    run = prepare.add_weekday(
        spark, write_table(tmp_path, "daily_orders", rows), calendar, output
    )
    assert values(run.read("refused_shops")) == [(2, 8, unmatched_dates[:5])]
    assert "is_weekend" not in run.read("enriched").columns


def test_load_registers_table_and_reports_rejection_rules(
    spark, tmp_path, calendar, output
):
    rows = [
        make_raw_row(orders="NULL"),
        make_raw_row(shop=2),
        make_raw_row("2024-01-02", shop=2, visits="1.5"),
    ]
    raw_path = write_table(
        tmp_path, "raw_daily_orders", [*rows, make_raw_row(shop=3, promo="no")]
    )
    for _ in range(2):
        run = load.load_training_table(spark, raw_path, calendar, output)
    assert values(run.read("refused")) == [
        (2, "invalid_visits", 1),
        (3, "bad_promo", 1),
    ]
    assert values(
        spark.sql("SELECT shop_id FROM orders_train WHERE order_count IS NULL")
    ) == [(1,)]
    spark.catalog.dropTempView("orders_train")
    assert load.register_table(spark, output, "orders_train").count() == 1
    assert read_history(spark, output).count() == 1


def test_rejected_calendar_editions_report_violated_rules(spark, awkward_dir, output):
    run = load.load_calendar_editions(
        spark, f"{awkward_dir}/raw_calendar.parquet", output
    )
    assert values(run.read("refused")) == [
        ("out_of_range", "invalid_day_of_week", 1),
        ("repeats", "invalid_day_of_week", 1),
        ("repeats", "repeated_key", 5),
        ("undated", "invalid_calendar_date", 1),
    ]


def test_interrupted_merge_leaves_table_readable_and_completes_on_rerun(
    spark, tmp_path, calendar, output, monkeypatch
):
    existing_rows = [
        make_history_row("2024-01-01", 1, merchant=9),
        make_history_row("2024-01-02", 2, merchant=9),
    ]
    incoming_rows = [
        make_raw_row("2024-01-02", orders=""),
        make_raw_row("2024-01-03"),
        make_raw_row("2024-01-04", visits=""),
    ]
    raw_path = write_table(tmp_path, "raw_daily_orders", incoming_rows)
    history_path = write_table(tmp_path, "daily_orders", existing_rows)
    target = load.get_history_table(spark, str(tmp_path / "copy"))

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "upsert", raise_connection_error)
        load.merge_deliveries(
            spark, raw_path, calendar, history_path, target.location, output
        )
    assert values(target.read(), "order_count") == [(1,), (2,)]

    load.merge_deliveries(
        spark, raw_path, calendar, history_path, target.location, output
    )
    expected = [(None, 9, "updated"), (1, 9, "kept"), (80, 1, "inserted")]
    assert values(target.read(), "order_count", "merchant_id", "outcome") == expected
    rows_before_rerun = values(target.read())
    run = load.merge_deliveries(
        spark, raw_path, calendar, history_path, target.location, output
    )
    assert values(target.read()) == rows_before_rerun
    assert read_history(spark, target.location).count() == 3
    assert values(run.read("skipped_rows"), "reason") == [
        ("missing_visits_or_revenue",)
    ]


def test_reports_are_sorted_by_group_and_list_failed_audits(
    spark, tmp_path, calendar, output
):
    def make_week_rows(shop_id):
        days = make_date_range("2024-01-29", 7)
        return [
            make_history_row(day, 10 + i, shop=shop_id, promo=i % 2)
            for i, day in enumerate(days)
        ]

    invalid_rows = [
        make_history_row("2023-01-01", shop=2),
        make_history_row("2024-01-29", shop=3),
        make_history_row("2024-01-01", float("nan"), shop=4),
        make_history_row(shop=5),
    ]
    rows = [
        *make_week_rows(1),
        *make_week_rows(2),
        *make_week_rows(3),
        *make_week_rows(4),
        *invalid_rows,
    ]
    history_path = write_table(tmp_path, "daily_orders", rows)
    run = report.export_reports(spark, history_path, calendar, output)
    audits = ["uncovered_date", "repeated_day", "count_not_a_number", "promo_groups"]
    assert values(run.read("failed_audits")) == [
        (shop_id, [audit]) for shop_id, audit in enumerate(audits, 2)
    ]
    header, *lines = read_csv_lines(run.path("by_weekday"))
    assert (
        header == "shop_id,grupa,total_days,valid_orders_days,sum_orders,avg_orders\n"
    )
    assert [line.split(",")[1] for line in lines[:3]] == [
        "poniedziałek",
        "wtorek",
        "środa",
    ]
    assert spark.table("calendar").count() == 430


def test_reports_accept_prepared_data(spark, tmp_path, calendar, output):
    rows = [
        make_raw_row(),
        make_raw_row("2024-01-02", promo="yes"),
        make_raw_row("2024-01-03", split="test"),
    ]
    raw_path = write_table(tmp_path, "raw_daily_orders", rows)
    prepared_path = str(tmp_path / "prepared")
    prepare.prepare_datasets(spark, raw_path, calendar, prepared_path)
    run = report.export_reports(spark, prepared_path, calendar, output)
    assert values(run.read("by_month")) == [(1, "2024-01", 2, 2, 160, 80)]


def test_reports_reject_string_typed_order_count(spark, tmp_path, calendar, output):
    orders_df = table(spark, "daily_orders", [make_history_row()]).withColumn(
        "order_count", F.lit("NULL")
    )
    orders_df.write.parquet(str(tmp_path / "text"))
    with pytest.raises(InputError, match="not numeric"):
        report.export_reports(spark, str(tmp_path / "text"), calendar, output)


def test_standard_answers_are_titled_and_sorted(spark, tmp_path, calendar, output):
    counts = [3, 9, None, 9, 1, 7, 8]
    rows = [
        make_history_row(day, count)
        for day, count in zip(make_date_range("2024-01-01", 7), counts)
    ]
    history_path = write_table(tmp_path, "daily_orders", rows)
    run = report.answer_standard_questions(spark, history_path, calendar, output)
    answers = report.read_answers(run)
    assert len(answers) == 10
    top_days = answers["Which five days had the most orders?"].collect()
    assert [row.group_label[-1] for row in top_days] == ["2", "4", "7", "6", "1"]
    assert run.read("question_3").count() == 5 and run.read("question_10").count() == 0


def test_integrity_checks_detect_join_fan_out_and_missing_groups(spark):
    orders_df = table(
        spark,
        "daily_orders",
        [make_history_row(), make_history_row("2024-01-02", promo=1)],
    )
    fan_out_df = calendar_joins.with_weekday(
        orders_df, table(spark, "calendar_days", make_calendar_rows() * 2)
    )
    with pytest.raises(IntegrityError, match="2 rows with 160.0 orders into 4 rows"):
        calendar_joins.require_same_totals(orders_df, fan_out_df, "the join")

    sections = {"promo": summaries.Grouping(orders_df.promo)}
    single_group_df = summaries.summarise_sections(
        orders_df, ["shop_id"], sections
    ).filter("group_code = 0")
    totals_df = summaries.summarise(orders_df, ["shop_id"])
    with pytest.raises(IntegrityError, match="promo of shop_id 1"):
        summaries.require_sections_match_totals(
            single_group_df, totals_df, "shop_id", ["promo"]
        )

    with pytest.raises(IntegrityError, match="is_weekend"):
        profile_splits(fan_out_df.withColumn("is_weekend", F.lit(0)), orders_df)
