"""Tests for the separate training, evaluation and scoring jobs, mostly run through the CLI."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support.rows import make_history_row, table, values
from tillcast.cli import JOBS, main
from tillcast.errors import InputError, IntegrityError, LeakageError
from tillcast.models import forecaster
from tillcast.models.features import FEATURES, select_training_rows
from tillcast.models.group_statistics import encode_days
from tillcast.models.linear import fit_linear
from tillcast.plans import evaluate, full_run, selection, shop_run, train
from tillcast.schemas import BUDGET_COLUMN
from tillcast.sources import files
from tillcast.sources.versions import get_latest_version, find_latest_version
from tillcast.streaming.requests import answer_plans


def run_cli_job(job, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([job, *flags])


@pytest.fixture(scope="module")
def history(awkward_dir):
    return f"{awkward_dir}/daily_orders.parquet"


@pytest.fixture(scope="module")
def training_output(spark, history, tmp_path_factory):
    run_dir = tmp_path_factory.mktemp("trained")
    assert (
        run_cli_job(
            "train", data=history, model=run_dir / "model", reports=run_dir / "reports"
        )
        == 0
    )
    return run_dir


@pytest.fixture
def trained(training_output, tmp_path):
    """Return the model and reports paths in a per-test copy of the training output."""
    run_dir = shutil.copytree(
        training_output, tmp_path / "run", ignore=shutil.ignore_patterns(".*")
    )
    return str(run_dir / "model"), str(run_dir / "reports")


@pytest.fixture
def no_fitting(monkeypatch):
    monkeypatch.setattr(forecaster, "column_spreads", None)


@pytest.mark.parametrize("column", ["order_count", "visits", "revenue_pln", "Visits"])
def test_leaking_features_are_rejected_before_reading_data(spark, column):
    features = [*FEATURES, column]
    entry_points = [
        lambda: select_training_rows(None, features),
        lambda: encode_days(None, features),
        lambda: fit_linear(None, features),
        lambda: forecaster.fit_forecaster(None, features),
        lambda: train.train_models(spark, "absent", "absent", "absent", features),
        lambda: train.train_shop_trees(spark, "absent", "absent", features),
        lambda: shop_run.train_shop_models(
            spark, "absent", "absent", "absent", features
        ),
        lambda: selection.select_models(spark, "absent", "absent", "absent", features),
        lambda: full_run.run_all_stages(
            spark, "absent", "absent", "absent", features=features
        ),
    ]
    for entry_point in entry_points:
        with pytest.raises(LeakageError, match=column):
            entry_point()


def test_missing_data_columns_or_models_raise(spark, tmp_path, history, awkward_dir):
    missing_path = str(tmp_path / "nowhere")
    plans_path = f"{awkward_dir}/day_plans.parquet"
    with pytest.raises(InputError, match="promo"):
        select_training_rows(
            table(spark, "daily_orders", [make_history_row()]).drop("promo")
        )
    for entry_point in (
        lambda: train.train_models(spark, missing_path, missing_path, missing_path),
        lambda: evaluate.evaluate_frozen_models(
            spark, history, missing_path, missing_path
        ),
        lambda: evaluate.score_plans(spark, plans_path, missing_path, missing_path),
        lambda: evaluate.score_shops(spark, history, missing_path, missing_path),
        lambda: shop_run.evaluate_shop_models(
            spark, history, missing_path, missing_path
        ),
        lambda: answer_plans(spark, plans_path, missing_path, missing_path),
    ):
        with pytest.raises(FileNotFoundError):
            entry_point()


def test_training_publishes_depth_three_tree_and_reports(spark, trained):
    model_path, reports_path = trained
    model = forecaster.load_published_model(spark, model_path)
    assert (len(list(model.tree.leaf_bounds())), model.weekdays) == (8, tuple(range(7)))
    ledger_df = train.get_ledger_table(spark, reports_path).read()
    timed_df = ledger_df.where(
        "data_version = 'v1' AND fit_time_seconds > 0 AND predict_time_seconds > 0"
    )
    assert timed_df.select("predict_time_seconds").distinct().count() == 6
    assert timed_df.select("fit_time_seconds").distinct().count() == 3
    validation = get_latest_version(spark, f"{reports_path}/validation")
    predictions = validation.read("predictions").toPandas()
    largest_errors = validation.read("worst_errors").toPandas()
    assert list(largest_errors.tree_abs_error) == list(
        predictions.tree_abs_error.nlargest(5)
    )
    assert set(FEATURES) <= set(largest_errors.columns)


def test_evaluation_replaces_only_test_split_rows(
    spark, history, trained, no_fitting, tmp_path
):
    model_path, reports_path = trained
    ledger = train.get_ledger_table(spark, reports_path)
    rows_before = values(ledger.read())
    for _ in range(2):
        assert (
            run_cli_job("test", data=history, model=model_path, reports=reports_path)
            == 0
        )
    assert values(ledger.read().where("split != 'test'")) == rows_before
    mae = dict(values(ledger.read().where("split = 'test'"), "model", "mae"))
    result = get_latest_version(spark, f"{reports_path}/test")
    summary = result.read("summary").first()
    assert ledger.read().count() == 8
    assert summary.pct_improvement == pytest.approx(
        100 * (1 - mae["tree"] / mae["baseline"])
    )
    assert (5,) in values(result.read("refused_shops"), "shop_id")

    evaluate.evaluate_frozen_models(spark, history, model_path, str(tmp_path / "new"))
    assert train.get_ledger_table(spark, str(tmp_path / "new")).read().count() == 2


def test_empty_evaluation_clears_stale_test_scores(spark, history, trained):
    model_path, reports_path = trained
    assert (
        run_cli_job("test", data=history, model=model_path, reports=reports_path) == 0
    )
    assert (
        run_cli_job(
            "test",
            data=history,
            model=model_path,
            reports=reports_path,
            test_start="2030-01-01",
        )
        == 0
    )
    splits_df = (
        train.get_ledger_table(spark, reports_path).read().select("split").distinct()
    )
    assert values(splits_df) == [("train",), ("validation",)]


@pytest.mark.parametrize(
    ("change", "error"),
    [
        ({"fills": {BUDGET_COLUMN: 1.0}}, IntegrityError),
        ({"features": ["visits"]}, LeakageError),
    ],
)
def test_tampered_model_is_rejected(spark, trained, change, error):
    path = Path(get_latest_version(spark, trained[0]).path(forecaster.MODEL_FILE))
    path.write_text(json.dumps(json.loads(path.read_text()) | change))
    with pytest.raises(error):
        forecaster.load_published_model(spark, trained[0])


def test_model_with_wrong_median_is_not_published(
    spark, history, trained, tmp_path, monkeypatch
):
    bad_model = replace(
        forecaster.load_published_model(spark, trained[0]), fills={BUDGET_COLUMN: 1.0}
    )
    monkeypatch.setattr(train, "fit_on_totals", lambda *_: [bad_model, bad_model])
    with pytest.raises(IntegrityError, match="not the training median"):
        train.train_models(
            spark, history, str(tmp_path / "model"), str(tmp_path / "reports")
        )
    assert find_latest_version(spark, str(tmp_path / "model")) is None


@pytest.mark.parametrize("stopped", ["model", "validation", "metrics"])
def test_failed_commit_never_leaves_metrics_newer_than_model(
    spark, history, trained, monkeypatch, stopped
):
    model_path, reports_path = trained
    original_write_json = files.write_json

    def fail_on_commit(spark, location, document):
        if location.endswith(f"/{stopped}/version=2/_committed.json"):
            raise ConnectionError
        original_write_json(spark, location, document)

    monkeypatch.setattr(files, "write_json", fail_on_commit)
    with pytest.raises(ConnectionError):
        train.train_models(spark, history, model_path, reports_path)
    output_paths = model_path, f"{reports_path}/validation", f"{reports_path}/metrics"
    version_numbers = [get_latest_version(spark, path).number for path in output_paths]
    assert version_numbers == sorted(version_numbers, reverse=True)


def test_reproduce_fails_when_training_days_change(spark, history, trained):
    assert run_cli_job("reproduce", data=history, model=trained[0]) == 0
    assert (
        run_cli_job(
            "reproduce", data=history, model=trained[0], validation_start="2024-06-01"
        )
        == 1
    )


def test_scoring_requires_only_published_model(
    spark, awkward_dir, trained, no_fitting, capsys
):
    model_path = trained[0]
    output_path = f"{trained[1]}/plans"
    assert (
        run_cli_job(
            "score",
            plans=f"{awkward_dir}/day_plans.parquet",
            model=model_path,
            output=output_path,
        )
        == 0
    )
    reasons = values(
        get_latest_version(spark, output_path)
        .read("rejected_plans")
        .select("status")
        .distinct()
    )
    assert reasons == [("bad_date",), ("bad_promo",), ("negative_budget",)]
    assert run_cli_job("forecast-day", model=model_path, day="2024-12-07", promo=1) == 0
    assert "imputed: True" in capsys.readouterr().out
    assert (
        run_cli_job(
            "forecast-day", model=model_path, day="2024-12-07", promo=1, budget=-50
        )
        == 1
    )
    assert "negative_budget" in capsys.readouterr().err


def test_full_run_resumes_from_any_stage_with_same_result(spark, awkward_dir, tmp_path):
    input_paths = [
        f"{awkward_dir}/{name}.parquet"
        for name in ("raw_daily_orders", "calendar_days")
    ]
    columns = ("model", "parameters", "split", "mae", "evaluated_days")
    with pytest.raises(FileNotFoundError):
        full_run.run_all_stages(spark, *input_paths, str(tmp_path), "test")
    first_result = values(
        full_run.run_all_stages(spark, *input_paths, str(tmp_path)), *columns
    )
    for stage in ("train", "test"):
        resumed_df = full_run.run_all_stages(
            spark, "unused", "unused", str(tmp_path), stage
        )
        assert values(resumed_df, *columns) == first_result


def test_record_test_scores_is_idempotent(spark, awkward_dir, history, tmp_path):
    log_path = f"{awkward_dir}/forecast_log.parquet"
    first_result = values(
        evaluate.record_test_scores(spark, history, log_path, str(tmp_path))
    )
    assert {row[3] for row in first_result} == {"test"}
    assert (
        values(evaluate.record_test_scores(spark, history, log_path, str(tmp_path)))
        == first_result
    )


def test_backtest_publishes_separate_models_per_quarter(spark, history, tmp_path):
    assert (
        run_cli_job(
            "backtest", data=history, models=tmp_path, first_quarter="2024-10-01"
        )
        == 0
    )
    quarter_dirs = sorted(tmp_path.iterdir())
    earlier, later = (
        forecaster.load_published_model(spark, str(path)) for path in quarter_dirs
    )
    assert earlier.tree.days < later.tree.days


def test_queries_run_by_name_and_failures_exit_non_zero(
    spark, awkward_dir, tmp_path, capsys
):
    assert run_cli_job("query", name="by_promo", data=awkward_dir, output=tmp_path) == 0
    assert get_latest_version(spark, str(tmp_path)).read("result").count() > 0
    assert run_cli_job("query", name="by_colour", data=awkward_dir) == 1
    assert "by_promo" in capsys.readouterr().err
    assert (
        run_cli_job(
            "prepare",
            raw=tmp_path / "a",
            calendar=tmp_path / "b",
            output=tmp_path / "c",
        )
        == 1
    )


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"])
    assert job in capsys.readouterr().out
