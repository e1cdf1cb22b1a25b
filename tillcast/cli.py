"""Command-line interface: ``python -m tillcast <job> --<location> ...``.

Each job's options are derived from its function signature. The exit code is 0 on success and 1 if
the input is rejected, an integrity check fails or Spark raises an error.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import IntegrityError
from tillcast.functions.periods import DEFAULT_PERIODS, SPLITS, Periods
from tillcast.models.forecaster import load_published_model
from tillcast.models.planning import forecast_day
from tillcast.operators.acceptance import SplitSizes
from tillcast.plans import (
    evaluate,
    full_run,
    gate,
    load,
    prepare,
    report,
    selection,
    shop_run,
    train,
)
from tillcast.queries.catalog import get_all_queries, find_query
from tillcast.session import build_session
from tillcast.sources.filing import Locations
from tillcast.sources.keyed_table import KeyedTable, compact
from tillcast.sources.versions import Version, get_latest_version, publish, superseded
from tillcast.streaming import deliveries, forecasts, reports, requests
from tillcast.streaming.runner import TriggerConfig


def run_query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame | Version:
    """Run a built-in query on a data directory and preview it or publish it as ``result``."""
    result_df = find_query(name)(spark, data)
    if output is None:
        return result_df
    with publish(spark, output) as run:
        run.write("result", result_df)
    return run


def forecast_one_day(
    spark: SparkSession, model: str, day: str, promo: int, budget: float | None = None
) -> dict[str, Any]:
    """Forecast a single planned day with the saved model. Omit the budget if it is unknown."""
    return forecast_day(
        spark, load_published_model(spark, model), day, promo, budget
    ).asDict()


def require_reproducible(
    spark: SparkSession, data: str, model: str, periods: Periods = DEFAULT_PERIODS
) -> None:
    """Fail unless retraining reproduces the saved models' predictions."""
    comparison = train.check_reproducible(spark, data, model, periods).toPandas()
    print(comparison.to_string(index=False))
    if not comparison["reproduced"].all():
        raise IntegrityError("a fresh fit does not reproduce the frozen models")


def show_answers(
    spark: SparkSession,
    history: str,
    calendar: str,
    output: str,
    periods: Periods = DEFAULT_PERIODS,
) -> Version:
    """Answer the ten standard questions about each shop's training data.

    Previews each answer under its title and publishes the full results as the tables
    ``question_1`` to ``question_10``.
    """
    run = report.answer_standard_questions(spark, history, calendar, output, periods)
    for title, answer_df in report.read_answers(run).items():
        print(title)
        answer_df.show(truncate=False)
    return run


def export_table(
    spark: SparkSession, location: str, output: str, table: str = "rows"
) -> Version:
    """Export a published table, such as test predictions or the ledger, to CSV with a header."""
    version = get_latest_version(spark, location)
    is_keyed = "key" in version.record
    df = KeyedTable.open(spark, location).read() if is_keyed else version.read(table)
    json_columns = {
        name: F.to_json(name) for name, dtype in df.dtypes if dtype.startswith("array")
    }
    with publish(spark, output, main_table=table) as run:
        run.export(table, df.withColumns(json_columns))
    return run


def _parse_size(text: str) -> int | None:
    return None if text == "any" else int(text)


JOBS: dict[str, Callable[..., Any]] = {
    "prepare": prepare.prepare_datasets,
    "prepare-uploads": prepare.prepare_uploads,
    "gate": gate.gate_deliveries,
    "scan-uploads": prepare.scan_uploads,
    "clean-leniently": prepare.clean_training_leniently,
    "add-weekday": prepare.add_weekday,
    "split": prepare.split_history,
    "export": prepare.export_history,
    "load-training": load.load_training_table,
    "load-calendars": load.load_calendar_editions,
    "merge": load.merge_deliveries,
    "explore": report.explore_training_data,
    "report": report.export_reports,
    "questions": show_answers,
    "train": train.train_models,
    "train-shops": train.train_shop_trees,
    "score-shops": evaluate.score_shops,
    "select": selection.select_models,
    "backtest": train.backtest_quarterly,
    "reproduce": require_reproducible,
    "test": evaluate.evaluate_frozen_models,
    "record-scores": evaluate.record_test_scores,
    "score": evaluate.score_plans,
    "forecast-day": forecast_one_day,
    "run-all": full_run.run_all_stages,
    "shop-run": shop_run.run_shop_stages,
    "shop-train": shop_run.train_shop_models,
    "shop-test": shop_run.evaluate_shop_models,
    "shop-report": report.export_shop_reports,
    "stream-ingest": deliveries.ingest_days,
    "stream-defects": deliveries.monitor_defects,
    "stream-reports": reports.maintain_reports,
    "stream-plans": requests.answer_plans,
    "stream-errors": forecasts.follow_errors,
    "query": run_query,
    "to-csv": export_table,
    "compact": compact,
    "superseded": superseded,
}

_LOCATIONS_HELP = (
    "a table, or CSV files and folders, which may be named: a.csv@shop=7,split=test"
)
# argparse settings for parameters that are not plain strings.
_OPTIONS: dict[str, dict[str, Any]] = {
    "allow_gaps": {"action": "store_true"},
    "budget": {"type": float},
    "expected_days": {"type": _parse_size, "nargs": len(SPLITS), "metavar": SPLITS},
    "expected_known": {"type": _parse_size, "nargs": len(SPLITS), "metavar": SPLITS},
    "features": {"nargs": "+"},
    "files_per_batch": {"type": int},
    "first_quarter": {"type": date.fromisoformat},
    "latest_only": {"action": "store_true"},
    "max_depth": {"type": int},
    "promo": {"type": int},
    "stop_on_fault": {"action": "store_true"},
    "test_start": {"type": date.fromisoformat},
    "validation_start": {"type": date.fromisoformat},
}
# Config object parameters, mapped to their class and the fields exposed as CLI options.
_COMPOSITE_OPTIONS = {
    "periods": (Periods, ("validation_start", "test_start")),
    "pace": (TriggerConfig, ("every", "files_per_batch")),
    "sizes": (SplitSizes, ("expected_days", "expected_known")),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    try:
        for name, (config_cls, fields) in _COMPOSITE_OPTIONS.items():
            if fields[0] in arguments:
                arguments[name] = config_cls(
                    **{field: arguments.pop(field) for field in fields}
                )
        spark = SparkSession.getActiveSession() or build_session(f"tillcast {command}")
        _print_result(JOBS[command](spark, **arguments))
    except (OSError, ValueError, PySparkException, Py4JJavaError) as error:
        print(f"tillcast {command}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillcast", description=__doc__.replace("``", "")
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")
    for command, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            command,
            help=description.splitlines()[0],
            description=description,
            epilog=_format_query_list() if job is run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            if name in _COMPOSITE_OPTIONS:
                for field in _COMPOSITE_OPTIONS[name][1]:
                    _add_option(subparser, field, getattr(parameter.default, field))
            elif parameter.annotation == Locations:
                subparser.add_argument(
                    f"--{name}", nargs="+", required=True, help=_LOCATIONS_HELP
                )
            else:
                _add_option(subparser, name, parameter.default)
    return parser


def _format_query_list() -> str:
    lines = [
        f"  {name}: {inspect.getdoc(query)}"
        for name, query in get_all_queries().items()
    ]
    return "\n".join(["queries:", *lines])


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    required = default is inspect.Parameter.empty
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        required=required,
        default=default,
        help=None if required else f"default: {default}",
        **_OPTIONS.get(name, {}),
    )


def _print_result(result: Any) -> None:
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif isinstance(result, Version):
        print(f"published {result.folder}")
    elif isinstance(result, dict):
        print("\n".join(f"{name}: {value}" for name, value in result.items()))
    elif result:
        print("\n".join(result))
