"""End-to-end pipeline from uploaded files to CSV results, modelling each shop independently.

Stages exchange data only through files, so each can run standalone on processed CSV from any source.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import schemas
from tillcast.execution import cached, run_concurrently
from tillcast.functions.measures import abs_error, round_half_even
from tillcast.functions.shaping import first_matching_key, explode_rows
from tillcast.models import shop_trees
from tillcast.models.features import (
    FEATURES,
    TARGET,
    validate_features,
    filter_splits,
    filter_labelled,
    select_training_rows,
    with_split,
)
from tillcast.operators import forecast_errors, ledger
from tillcast.operators.acceptance import ANY_SIZE, SplitSizes, require_split_sizes
from tillcast.plans.prepare import prepare_uploads
from tillcast.plans.report import export_shop_reports
from tillcast.plans.train import apply_shop_trees, read_days, shops_without_model
from tillcast.sources.filing import Locations
from tillcast.sources.versions import (
    Version,
    get_latest_version,
    find_latest_version,
    publish,
)

STAGES = ("prepare", "train", "test", "report")
_SAVED_PREDICTION_COLUMNS = {
    ("baseline", ledger.BASELINE_PARAMETERS): "baseline_pred",
    ("tree", ledger.format_tree_parameters(ledger.CHOSEN_DEPTH)): "tree_pred",
}
_COMPARED_PREDICTION_COLUMNS = {
    **_SAVED_PREDICTION_COLUMNS,
    ("tree", ledger.format_tree_parameters(ledger.COMPARED_DEPTH)): "deep_pred",
}


def run_shop_stages(
    spark: SparkSession,
    uploads: Locations,
    calendar: str,
    output: str,
    start_at: str = STAGES[0],
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Prepare each shop's latest uploads, then train, test and report; return the metrics ledger.

    The stages write ``<output>/data``, ``<output>/model`` and ``<output>/reports``. Use
    ``start_at`` to resume an interrupted run from the previous stage's published output.
    """
    validate_features(features)
    if start_at not in STAGES:
        raise ValueError(f"start_at must be one of {', '.join(STAGES)}")
    data, model, reports = (f"{output}/{name}" for name in ("data", "model", "reports"))
    stages = (
        partial(prepare_uploads, spark, uploads, calendar, data, latest_only=True),
        partial(train_shop_models, spark, data, model, reports, features),
        partial(evaluate_shop_models, spark, data, model, reports),
        partial(export_shop_reports, spark, data, f"{reports}/summaries"),
    )
    for stage in stages[STAGES.index(start_at) :]:
        stage()
    return read_shop_ledger(spark, reports)


def train_shop_models(
    spark: SparkSession,
    data: str,
    model: str,
    reports: str,
    features: Sequence[str] = FEATURES,
    sizes: SplitSizes = ANY_SIZE,
) -> Version:
    """Fit and compare a baseline and trees of depth 3 and 5 per shop, and publish depth 3.

    Overwrites the CSV ledger ``<reports>/shop-metrics``. Publishes the CSV reports ``predictions``,
    ``worst_errors`` and ``dropped_shops`` under ``<reports>/validation``.
    """
    days_df = read_days(spark, data, features)
    require_split_sizes(with_split(days_df), sizes, ("train", "validation"))
    train_df = select_training_rows(days_df, features)
    train_val_df = filter_labelled(filter_splits(days_df, "train", "validation"))
    depths = {"tree_pred": ledger.CHOSEN_DEPTH, "deep_pred": ledger.COMPARED_DEPTH}
    with (
        cached(
            shop_trees.fit_shop_trees(train_df, features, ledger.COMPARED_DEPTH)
        ) as trees_df,
        cached(
            shop_trees.score_at_depths(train_val_df, trees_df, features, depths)
        ) as scored_df,
    ):
        scored_df.count()
        with publish(
            spark, model, features=list(features), max_depth=ledger.CHOSEN_DEPTH
        ) as model_version:
            model_version.write(
                "trees", shop_trees.cut_to(trees_df, ledger.CHOSEN_DEPTH)
            )
        validation_df = scored_df.filter(F.col("split") == "validation")
        tables = {
            "predictions": forecast_errors.build_prediction_table(validation_df),
            "worst_errors": forecast_errors.worst_errors(validation_df, ["shop_id"]),
            "dropped_shops": shops_without_model(spark, data, trees_df),
        }
        with publish(spark, f"{reports}/validation") as run:
            run_concurrently(
                spark, *[partial(run.export, *table) for table in tables.items()]
            )
        _publish_ledger(
            reports, _build_ledger_entries(scored_df, _COMPARED_PREDICTION_COLUMNS)
        )
    return run


def evaluate_shop_models(
    spark: SparkSession,
    data: str,
    model: str,
    reports: str,
    sizes: SplitSizes = ANY_SIZE,
) -> Version:
    """Score every shop's test split with its saved models, and replace the ledger's test rows.

    Publishes the CSV reports ``predictions`` and ``refused_shops`` under ``<reports>/test``. A shop
    is rejected if it has no model, out-of-order splits, or a test row with a null target.
    """
    model_version = get_latest_version(spark, model)
    days_df = read_days(
        spark, data, model_version.record["features"], keep_disordered=True
    )
    require_split_sizes(with_split(days_df), sizes, ("test",))
    days_df = filter_splits(days_df, "test")
    rejection_rules = {
        "splits_out_of_order": ~F.every("splits_in_order"),
        "missing_target": F.count(TARGET) < F.count("*"),
    }
    shops_df = days_df.groupBy("shop_id").agg(
        first_matching_key(rejection_rules).alias("reason")
    )
    reason = F.coalesce("reason", F.when(F.col("baseline").isNull(), "no_model")).alias(
        "reason"
    )
    shops_df = shops_df.join(model_version.read("trees"), "shop_id", "left").select(
        "shop_id", reason
    )
    with publish(spark, f"{reports}/test") as run:
        run.export("refused_shops", shops_df.dropna())
        accepted_df = days_df.join(run.read("refused_shops"), "shop_id", "left_anti")
        with cached(apply_shop_trees(accepted_df, model)) as scored_df:
            run.export("predictions", forecast_errors.build_prediction_table(scored_df))
            metrics_df = _build_ledger_entries(scored_df, _SAVED_PREDICTION_COLUMNS)
            if find_latest_version(spark, f"{reports}/shop-metrics"):
                non_test_metrics_df = read_shop_ledger(spark, reports).filter(
                    F.col("split") != "test"
                )
                metrics_df = non_test_metrics_df.unionByName(metrics_df)
            _publish_ledger(reports, metrics_df)
    return run


def read_shop_ledger(spark: SparkSession, reports: str) -> DataFrame:
    """Read the pipeline's CSV metrics ledger, which has one row per shop, model and split."""
    return get_latest_version(spark, f"{reports}/shop-metrics").read("metrics")


def _build_ledger_entries(
    scored_df: DataFrame, prediction_columns: dict[tuple[str, str], str]
) -> DataFrame:
    """Build ledger rows per shop. Shops are fitted together, so there are no per-shop timings."""
    metrics = explode_rows(
        {
            "model": name,
            "parameters": parameters,
            "mae": round_half_even(F.avg(abs_error(column)), 4),
            "evaluated_days": F.count("*"),
            "data_version": ledger.DATA_VERSION,
        }
        for (name, parameters), column in prediction_columns.items()
    )
    return scored_df.groupBy("shop_id", "split").agg(metrics).to(schemas.METRICS_LEDGER)


def _publish_ledger(reports: str, metrics_df: DataFrame) -> None:
    with publish(metrics_df.sparkSession, f"{reports}/shop-metrics") as run:
        run.export("metrics", metrics_df)
