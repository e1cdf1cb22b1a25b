"""End-to-end tests of uploads, the quality gate, models and CSV export. Invalid files are synthetic."""

from datetime import date, datetime
from operator import itemgetter

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import brute_force
from tests.support.brute_force import (
    encode,
    mae,
    filter_training_days,
    predict_with_exact_tree,
)
from tests.support.rows import (
    make_calendar_rows,
    csv_text,
    read_table,
    make_history_row,
    values,
    write_table,
)
from tillcast.cli import main
from tillcast.errors import InputError
from tillcast.functions.periods import SPLITS
from tillcast.operators.acceptance import SplitSizes
from tillcast.plans import evaluate, gate, selection, shop_run
from tillcast.queries import forecasting, preparation
from tillcast.sources.inputs import read_history
from tillcast.sources.versions import get_latest_version, find_latest_version

VALID_FILES = {
    "train": csv_text("2024-01-01", 10, 30, 10),
    "validation": csv_text("2024-01-08", 12, 26),
    "test": csv_text("2024-01-15", 10, 40),
}
SMALL_SIZES = SplitSizes((3, 2, 2))


@pytest.fixture
def calendar(tmp_path):
    return write_table(tmp_path, "calendar_days", make_calendar_rows())


@pytest.fixture
def uploads(tmp_path):
    """Write test uploads in which shop 1 is valid. File IDs are 10 * shop ID + split index."""
    overrides_by_shop = {
        1: {},
        2: {"train": csv_text("2024-01-01", 10, "many", 10)},
        3: {"train": csv_text("2024-01-05", 10, 30, "", 30)},
        4: {"test": csv_text("2024-01-15", 10, -1)},
    }
    files = [
        (10 * shop_id + split_index, shop_id, split, 5, text)
        for shop_id, overrides in overrides_by_shop.items()
        for split_index, (split, text) in enumerate((VALID_FILES | overrides).items())
    ]
    files += [(99, 1, "train", 4, None), (19, 2, "train", 5, VALID_FILES["train"])]
    files += [
        (50, 5, "train", 5, VALID_FILES["train"]),
        (51, 5, "Test", 5, VALID_FILES["test"]),
    ]
    columns = "file_id", "shop_id", "split", "received_at", "csv_text"
    rows = [
        dict(zip(columns, (*key, datetime(2024, 2, day), text)))
        for *key, day, text in files
    ]
    return write_table(tmp_path, "order_files", rows)


def test_gate_reports_every_file_status_and_can_fail_run(
    spark, tmp_path, uploads, calendar
):
    output = str(tmp_path / "gate")
    files_df = gate.gate_deliveries(spark, uploads, calendar, output, SMALL_SIZES).read(
        "files"
    )
    assert dict(values(files_df, "file_id", "status")) == {
        **dict.fromkeys((10, 11, 12), "released"),
        **dict.fromkeys((19, 99), "superseded"),
        **dict.fromkeys((21, 22, 32, 40, 41, 50), "held"),
        20: "rejected",
        30: "wrong_size",
        31: "out_of_order",
        42: "missing_target",
        51: "unknown_split",
    }
    detail_columns = (
        "fault",
        "total_days",
        "expected_days",
        "valid_orders_days",
        "last_date",
    )
    assert values(files_df.where("file_id IN (20, 30)"), *detail_columns) == [
        (None, 4, 3, 3, date(2024, 1, 8)),
        ("count_text", None, 3, None, None),
    ]
    assert values(read_history(spark, output), "shop_id") == [(1,)] * 7

    args = [f"--uploads={uploads}", f"--calendar={calendar}", f"--output={output}"]
    assert (
        main(["gate", *args, "--expected-days", "3", "any", "2", "--stop-on-fault"])
        == 1
    )
    assert get_latest_version(spark, output).number == 1


def test_tagged_paths_pass_gate_and_size_mismatch_fails_downstream_jobs(
    spark, tmp_path, calendar, capsys
):
    for i, text in enumerate(VALID_FILES.values()):
        (tmp_path / f"test {i}.dat").write_text(text)
    tagged_paths = [
        f"{tmp_path}/test {i}.dat@shop=7,split={split}"
        for i, split in enumerate(SPLITS)
    ]
    data_path, model_path, reports_path = (
        str(tmp_path / name) for name in ("data", "model", "reports")
    )
    gate.gate_deliveries(
        spark, tagged_paths, calendar, data_path, SMALL_SIZES, stop_on_fault=True
    )

    args = [f"--data={data_path}", f"--model={model_path}", f"--reports={reports_path}"]
    assert main(["train", *args, "--expected-days", "3", "84", "2"]) == 1
    assert "shop 7, validation: 2 days" in capsys.readouterr().err
    assert find_latest_version(spark, model_path) is None
    assert main(["train", *args, "--expected-days", "3", "2", "2"]) == 0
    assert main(["test", *args, "--expected-known", "any", "any", "84"]) == 1
    assert find_latest_version(spark, f"{reports_path}/test") is None


def test_shared_model_pipeline_runs_from_csv_upload_to_csv_export(
    spark, tmp_path, uploads, calendar, capsys
):
    data_path, reports_path, output = (
        str(tmp_path / name) for name in ("data", "reports", "output")
    )
    model_args = [
        f"--data={data_path}",
        f"--model={tmp_path}/model",
        f"--reports={reports_path}",
    ]
    report_args = [
        f"--history={data_path}",
        f"--calendar={calendar}",
        f"--output={output}",
    ]
    for command in (
        [
            "prepare-uploads",
            f"--uploads={uploads}",
            f"--calendar={calendar}",
            f"--output={data_path}",
        ],
        ["train", *model_args],
        ["test", *model_args],
        ["questions", *report_args],
        ["report", *report_args],
        ["to-csv", f"--location={reports_path}/metrics", f"--output={output}/ledger"],
        [
            "to-csv",
            f"--location={reports_path}/test",
            "--table=predictions",
            f"--output={output}/test",
        ],
    ):
        assert main(command) == 0
    assert capsys.readouterr().out.count("?\n") == 10
    assert values(get_latest_version(spark, output).read("by_month"), "shop_id") == [
        (1,),
        (3,),
        (4,),
        (5,),
    ]
    metrics_df = (
        get_latest_version(spark, f"{output}/ledger")
        .read("rows")
        .where("model = 'baseline'")
    )
    expected_day_counts = [("test", 4), ("train", 9), ("validation", 6)]
    assert values(metrics_df, "split", "evaluated_days") == expected_day_counts
    assert len(list(tmp_path.glob("output/test/*/predictions/*.csv"))) > 0


def test_per_shop_pipeline_isolates_shops_and_reports_all_exclusions(
    spark, tmp_path, uploads, calendar
):
    output = str(tmp_path / "run")
    metrics_df = shop_run.run_shop_stages(spark, uploads, calendar, output)
    shop_metrics_df = metrics_df.where("shop_id = 1 AND parameters != 'max_depth=5'")
    assert values(shop_metrics_df, "split", "model", "mae") == [
        ("test", "baseline", 15),
        ("test", "tree", 5),
        ("train", "baseline", 6.6667),
        ("train", "tree", 0),
        ("validation", "baseline", 9),
        ("validation", "tree", 3),
    ]

    def read_output(location, table_name, *columns):
        return values(
            get_latest_version(spark, f"{output}/{location}").read(table_name), *columns
        )

    unused_files = [(19, "superseded"), (51, "unknown_split"), (99, "superseded")]
    assert read_output("data", "unused_files", "file_id", "reason") == unused_files
    assert read_output("data", "rejected_files", "file_id", "fault") == [
        (20, "count_text")
    ]
    dropped_shops = [(2, "no_training_days"), (3, "splits_out_of_order")]
    assert read_output("reports/validation", "dropped_shops") == dropped_shops
    rejected_shops = [
        (2, "no_model"),
        (3, "splits_out_of_order"),
        (4, "missing_target"),
    ]
    assert read_output("reports/test", "refused_shops") == rejected_shops
    largest_errors = read_output(
        "reports/validation", "worst_errors", "shop_id", "place", "tree_abs_error"
    )
    assert largest_errors[:2] == [(1, 1, 4), (1, 2, 2)]
    by_promo = [(1, "0", 2, 2, 20, 10), (1, "1", 1, 1, 30, 30)]
    assert read_output("reports/summaries", "by_promo")[:2] == by_promo
    assert values(shop_run.run_shop_stages(spark, "", "", output, "test")) == values(
        metrics_df
    )


def test_external_processed_csv_is_read_by_column_name_without_cleaning(
    spark, tmp_path
):
    header = "orders,date,promo,planned_ad_spend_pln,visits,revenue_pln,orders_invalid,day_of_week"
    (tmp_path / "orders_train.csv").write_text(
        f"{header}\n85.0,2024-01-01,1,,900.0,1.5,0,3\n"
    )
    (tmp_path / "orders_test.csv").write_text(
        f"{header}\n,2024-01-02,0,20,900,1.5,1,4\n"
    )
    history_df = read_history(spark, str(tmp_path))
    assert values(
        history_df, "shop_id", "split", "order_count", "visits", "day_of_week"
    ) == [
        (0, "test", None, 900, 4),
        (0, "train", 85, 900, 3),
    ]
    (tmp_path / "odd.csv").write_text(f"{header}\nmany,2024-01-03,0,20,900,1.5,0,5\n")
    with pytest.raises(InputError, match="odd.csv"):
        read_history(spark, str(tmp_path))
    with pytest.raises(SparkRuntimeException, match="'many' as order_count"):
        read_history(spark, f"{tmp_path}/odd.csv@split=test").collect()
    (tmp_path / "odd.csv").write_text("date,orders\n2024-01-03,1\n")
    with pytest.raises(InputError, match="promo"):
        read_history(spark, f"{tmp_path}/odd.csv@split=test")


def test_csv_forecast_metrics_match_exact_per_shop_models(spark, sample_dir):
    files = sorted(
        read_table(sample_dir, "order_files"), key=itemgetter("received_at", "file_id")
    )
    latest_file_ids = {
        (file["shop_id"], file["split"]): file["file_id"] for file in files
    }
    orders_pdf = preparation.prepare_csv_deliveries(spark, sample_dir).toPandas()
    orders_pdf = orders_pdf[
        orders_pdf.file_id.isin(latest_file_ids.values())
        & orders_pdf.split.isin(SPLITS)
    ]
    expected = []
    for shop_id, shop_pdf in orders_pdf.groupby("shop_id"):
        date_ranges = (
            shop_pdf.groupby("split")
            .order_date.agg(["min", "max"])
            .reindex(SPLITS)
            .dropna()
        )
        train_pdf = filter_training_days(shop_pdf)
        if len(train_pdf) and all(
            date_ranges["min"].to_numpy()[1:] > date_ranges["max"].to_numpy()[:-1]
        ):
            for split, split_pdf in shop_pdf.dropna(subset="order_count").groupby(
                "split"
            ):
                tree_maes = [
                    mae(split_pdf, predict_with_exact_tree(train_pdf, split_pdf, depth))
                    for depth in (3, 5)
                ]
                row = [
                    shop_id,
                    split,
                    len(split_pdf),
                    mae(split_pdf, train_pdf.order_count.median()),
                    *tree_maes,
                ]
                if split != "test":
                    expected.append(pytest.approx(tuple(row), abs=1e-4))
                elif len(split_pdf) == (shop_pdf.split == "test").sum():
                    expected.append(pytest.approx((*row[:-1], None), abs=1e-4))
    assert values(forecasting.csv_forecast_run(spark, sample_dir)) == expected


def test_selects_model_with_lowest_validation_mae_per_shop(spark, data_dir):
    history_pdf = brute_force.load_history(data_dir).dropna(subset="order_count")
    train_pdf = filter_training_days(history_pdf)
    coefficients = np.linalg.lstsq(encode(train_pdf, train_pdf), train_pdf.order_count)[
        0
    ]
    expected = []
    for shop_id, shop_train_pdf in train_pdf.groupby("shop_id"):
        split_maes, split_sizes = [], []
        for split in ("validation", "test"):
            split_pdf = history_pdf[
                (history_pdf.shop_id == shop_id) & (history_pdf.split == split)
            ]
            forecasts = {
                "baseline": shop_train_pdf.order_count.median(),
                "linear": encode(split_pdf, train_pdf) @ coefficients,
                "tree": predict_with_exact_tree(shop_train_pdf, split_pdf),
            }
            split_maes.append(
                {
                    n: mae(split_pdf, f) if len(split_pdf) else None
                    for n, f in forecasts.items()
                }
            )
            split_sizes.append(len(split_pdf))
        best_model = min(split_maes[0], key=lambda name: split_maes[0][name] or 0)
        test_metrics = (
            split_sizes[1],
            split_maes[1][best_model],
            split_maes[1]["baseline"],
        )
        expected.append(
            pytest.approx(
                (
                    shop_id,
                    split_sizes[0],
                    *split_maes[0].values(),
                    best_model,
                    *test_metrics,
                )
            )
        )
    assert values(forecasting.select_shop_models(spark, data_dir)) == expected


def test_saved_model_selections_and_trees_score_future_dates(spark, tmp_path):
    rows = [
        *[
            make_history_row(day, 10, shop=shop_id)
            for day in ("2024-01-01", "2024-09-09")
            for shop_id in (1, 2)
        ],
        *[
            make_history_row(day, 50, shop=2, promo=1)
            for day in ("2024-01-08", "2024-09-16")
        ],
        make_history_row("2024-01-01", 70, shop=3),
        make_history_row("2024-12-02", shop=4),
    ]
    history_path = write_table(tmp_path, "daily_orders", rows)
    model_path = str(tmp_path / "model")
    run = selection.select_models(
        spark, history_path, model_path, str(tmp_path / "reports")
    )
    assert values(run.read("shops_without_model")) == [(4, "no_training_days")]

    future_data = [
        make_history_row("2025-06-02", None, shop=shop_id, promo=1)
        for shop_id in (1, 2, 3, 4)
    ]
    future_data = write_table(tmp_path / "further", "daily_orders", future_data)
    scoring_run = evaluate.score_shops(
        spark, future_data, model_path, str(tmp_path / "scored")
    )
    expected = [(1, "baseline", 10), (2, "tree", 50), (3, "baseline", 70)]
    assert (
        values(scoring_run.read("forecasts"), "shop_id", "chosen", "forecast")
        == expected
    )
    assert values(scoring_run.read("shops_without_model")) == [(4,)]

    assert main(["train-shops", f"--data={history_path}", f"--model={model_path}"]) == 0
    scoring_run = evaluate.score_shops(
        spark, future_data, model_path, str(tmp_path / "scored")
    )
    assert values(scoring_run.read("forecasts"), "forecast") == [(10,), (50,), (70,)]
