"""Scoring and evaluation jobs for published models and issued forecasts. No models are trained."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import schemas
from tillcast.execution import run_concurrently, create_small_df, timed
from tillcast.functions.periods import DEFAULT_PERIODS, Periods
from tillcast.models import planning
from tillcast.models.features import (
    TARGET,
    filter_splits,
    filter_labelled,
    get_required_columns,
    with_split,
)
from tillcast.models.forecaster import load_published_model
from tillcast.operators import forecast_errors, ledger
from tillcast.operators.acceptance import ANY_SIZE, SplitSizes, require_split_sizes
from tillcast.plans.selection import forecast_with_selected_models
from tillcast.plans.train import apply_shop_trees, get_ledger_table, read_days
from tillcast.schemas import DAY_KEY
from tillcast.sources.inputs import read_history
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.tables import read_parquet
from tillcast.sources.versions import Version, get_latest_version, publish

FORECAST_COLUMNS = (
    "forecast_date",
    "day_of_week",
    "budget_used",
    "imputed",
    "extrapolated",
    "forecast",
)


def evaluate_frozen_models(
    spark: SparkSession,
    data: str,
    model: str,
    reports: str,
    allow_gaps: bool = False,
    data_version: str = ledger.DATA_VERSION,
    periods: Periods = DEFAULT_PERIODS,
    sizes: SplitSizes = ANY_SIZE,
) -> Version:
    """Score the test split with the published models and replace the ledger's test rows.

    A shop with a null target on any test day is rejected, unless ``allow_gaps`` is set, in which
    case only those days are skipped. Shops with unordered splits are always rejected. Publishes
    ``predictions``, ``summary`` (both MAEs and the improvement) and ``refused_shops`` under
    ``<reports>/test``. Fails before scoring if the test split is not the expected size.
    """
    forecaster = load_published_model(spark, model)
    days_df = read_days(spark, data, forecaster.features, keep_disordered=True)
    require_split_sizes(with_split(days_df, periods), sizes, ("test",))
    days_df = filter_splits(days_df, "test", periods=periods)
    with publish(spark, f"{reports}/test") as run:
        is_unlabelled = F.col(TARGET).isNull()
        invalid_df = days_df.filter(
            (is_unlabelled & F.lit(not allow_gaps)) | ~F.col("splits_in_order")
        )
        rejected_shops = invalid_df.groupBy("shop_id", "splits_in_order")
        rejected_shops = run.write(
            "refused_shops",
            rejected_shops.agg(F.count_if(is_unlabelled).alias("missing_orders")),
        )
        scored_df = forecaster.score(
            filter_labelled(days_df).join(rejected_shops, "shop_id", "left_anti")
        )

        def evaluate_model(model_name: str) -> DataFrame:
            mae_df = forecast_errors.compute_model_mae(scored_df, [], [model_name])
            rows, seconds = timed(mae_df.collect)()
            mae_df = create_small_df(
                spark, [row.asDict() for row in rows], mae_df.schema
            )
            depth = forecaster.max_depth
            return ledger.build_saved_model_entries(
                mae_df, data_version, depth, round(seconds, 6)
            )

        def write_scores() -> DataFrame:
            eval_tasks = [
                partial(evaluate_model, name) for name in forecast_errors.MODELS
            ]
            entries_df = DataFrame.union(*run_concurrently(spark, *eval_tasks))
            summary_df = ledger.compute_improvement_over_baseline(
                entries_df, forecaster.max_depth
            )
            run.write("summary", summary_df.drop("shop_id"))
            return entries_df

        predictions_df = forecast_errors.build_prediction_table(scored_df).drop("split")
        write_predictions = partial(run.write, "predictions", predictions_df)
        entries_df, _ = run_concurrently(spark, write_scores, write_predictions)
        _replace_test_rows(get_ledger_table(spark, reports), entries_df)
    return run


def record_test_scores(
    spark: SparkSession,
    history: str,
    forecast_log: str,
    reports: str,
    initial_ledger: str | None = None,
    data_version: str = ledger.DATA_VERSION,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Upsert the test MAE of each scored shop's issued forecasts into the ledger.

    Other rows are unchanged. If ``<reports>/metrics`` does not exist yet, it is initialised from
    ``initial_ledger`` if given, and starts empty otherwise. Returns the stored ledger.
    """
    table = get_ledger_table(spark, reports)
    days_df = read_history(spark, history, [*DAY_KEY, TARGET])
    log_df = read_parquet(spark, forecast_log, schemas.FORECAST_LOG)
    if initial_ledger is not None and not table.exists():
        table.replace(read_parquet(spark, initial_ledger, schemas.METRICS_LEDGER))
    scored_df = forecast_errors.get_scored_days(
        filter_splits(days_df, "test", periods=periods), log_df
    )
    mae_df = forecast_errors.compute_model_mae(scored_df, ["shop_id"])
    table.upsert(ledger.build_saved_model_entries(mae_df, data_version))
    return table.read()


def score_plans(spark: SparkSession, plans: str, model: str, output: str) -> Version:
    """Deduplicate retried day plans, then validate and forecast each with the published model.

    Publishes ``forecasts`` and ``rejected_plans``, which has the rejection reason in ``status``.
    """
    forecaster = load_published_model(spark, model)
    requests_df = read_parquet(spark, plans, schemas.DAY_PLANS).distinct()
    results_df = planning.forecast_plans(requests_df, forecaster)
    with publish(spark, output) as run:
        run.write(
            "answers", results_df.withColumn("valid", planning.is_valid()), "valid"
        )
        run.name_part("forecasts", "answers", "valid", results_df.columns)
        rejected_plan_cols = results_df.drop(*FORECAST_COLUMNS).columns
        run.name_part("rejected_plans", "answers", "NOT valid", rejected_plan_cols)
    return run


def score_shops(spark: SparkSession, data: str, model: str, output: str) -> Version:
    """Forecast with each shop's saved or selected model. The target column is not required.

    Publishes ``forecasts`` and ``shops_without_model``.
    """
    model_version = get_latest_version(spark, model)
    input_cols = [
        name
        for name in get_required_columns(model_version.record["features"])
        if name != TARGET
    ]
    days_df = read_history(spark, data, input_cols)
    if "choices" in model_version.record["tables"]:
        forecasts_df = forecast_with_selected_models(days_df, model)
    else:
        forecasts_df = apply_shop_trees(days_df, model).withColumn(
            "forecast", F.col("tree_pred")
        )
    unmatched_df = (
        days_df.select("shop_id")
        .distinct()
        .join(model_version.read("trees"), "shop_id", "left_anti")
    )
    with publish(spark, output, main_table="forecasts") as run:
        run_concurrently(
            spark,
            lambda: run.write("forecasts", forecasts_df),
            lambda: run.write("shops_without_model", unmatched_df),
        )
    return run


def _replace_test_rows(table: KeyedTable, entries_df: DataFrame) -> None:
    """Replace global test rows (null ``shop_id``), clearing stale scores even with no new entries."""
    is_stale = F.col("shop_id").isNull() & F.col("split").eqNullSafe("test")
    table.replace(table.read().filter(~is_stale).unionByName(entries_df))
