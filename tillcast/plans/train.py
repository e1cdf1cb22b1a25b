"""Jobs that fit and publish models. Data after the training period is never used for fitting."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import schemas
from tillcast.errors import IntegrityError
from tillcast.execution import cached, run_concurrently, create_small_df, timed
from tillcast.functions.measures import abs_error
from tillcast.functions.periods import DEFAULT_PERIODS, Periods
from tillcast.functions.shaping import explode_rows
from tillcast.models import forecaster, shop_trees
from tillcast.models.features import (
    FEATURES,
    validate_features,
    filter_splits,
    filter_labelled,
    get_required_columns,
    select_training_rows,
    with_day_of_week,
    with_split,
)
from tillcast.models.forecaster import (
    Forecaster,
    fit_forecaster,
    fit_on_totals,
    publish_model,
    load_published_model,
    aggregate_training_totals,
)
from tillcast.operators import forecast_errors, ledger
from tillcast.operators.acceptance import ANY_SIZE, SplitSizes, require_split_sizes
from tillcast.operators.forecast_errors import MODELS, PREDICTION_TOLERANCE
from tillcast.operators.splits import with_split_order
from tillcast.sources.inputs import read_history
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.versions import Version, get_latest_version, publish

FIRST_RETRAINING_DATE = date(2024, 4, 1)
_COMPARED_SPLITS = ("train", "validation")


def read_days(
    spark: SparkSession,
    data: str,
    features: Sequence[str],
    keep_disordered: bool = False,
) -> DataFrame:
    """Read daily rows for modelling, checking that the features exist and cause no leakage.

    Overlapping or out-of-order splits would also leak data, so the affected shops are dropped.
    With ``keep_disordered`` they are kept and flagged by ``splits_in_order``.
    """
    validate_features(features)
    days = _ensure_split_order_flag(
        read_history(spark, data, get_required_columns(features))
    )
    return days if keep_disordered else days.filter("splits_in_order")


def shops_without_model(spark: SparkSession, data: str, models: DataFrame) -> DataFrame:
    """Return the shops in ``data`` that are missing from ``models``, each with a ``reason``."""
    reason = F.when(F.every("splits_in_order"), "no_training_days").otherwise(
        "splits_out_of_order"
    )
    days = _ensure_split_order_flag(read_history(spark, data, schemas.DAY_KEY))
    return (
        days.groupBy("shop_id")
        .agg(reason.alias("reason"))
        .join(models, "shop_id", "left_anti")
    )


def get_ledger_table(spark: SparkSession, reports: str) -> KeyedTable:
    """Return the ledger under ``reports``. New metrics replace all rows for a shop and split."""
    return KeyedTable(
        spark, f"{reports}/metrics", schemas.METRICS_LEDGER, ("shop_id", "split")
    )


def train_models(
    spark: SparkSession,
    data: str,
    model: str,
    reports: str,
    features: Sequence[str] = FEATURES,
    data_version: str = ledger.DATA_VERSION,
    periods: Periods = DEFAULT_PERIODS,
    sizes: SplitSizes = ANY_SIZE,
) -> Version:
    """Fit the baseline and trees of depth 3 and 5, compare them on validation data, and publish.

    Depth 3 is published even if depth 5 scores better, because it is easier to interpret. The model
    is committed only after its medians are verified and a reloaded copy gives the same predictions.
    The CSV reports ``predictions``, ``worst_errors`` and ``disordered_shops`` are committed next,
    under ``<reports>/validation``, followed by the ledger ``<reports>/metrics``. The run fails
    before fitting if any shop's train or validation split has an unexpected size.
    """
    days = read_days(spark, data, features, keep_disordered=True)
    require_split_sizes(with_split(days, periods), sizes, _COMPARED_SPLITS)
    unordered_shops_df = (
        days.filter(~F.col("splits_in_order")).select("shop_id").distinct()
    )
    train_val_df = filter_labelled(
        filter_splits(
            days.filter("splits_in_order"), *_COMPARED_SPLITS, periods=periods
        )
    )
    required_columns = {*get_required_columns(features), *FEATURES, "split"}
    with cached(
        train_val_df.select(
            [name for name in train_val_df.columns if name in required_columns]
        )
    ) as train_val_df:
        train_df, validation_df = (
            train_val_df.filter(F.col("split") == split) for split in _COMPARED_SPLITS
        )
        with cached(aggregate_training_totals(train_df, features)) as totals_df:
            totals_df.count()
            depths = ledger.CHOSEN_DEPTH, ledger.COMPARED_DEPTH
            chosen, deeper_model = fit_on_totals(totals_df, features, depths)
        # The inner context commits first, so reports never describe an uncommitted model.
        with publish(spark, f"{reports}/validation") as run, publish(
            spark, model
        ) as model_version:
            forecaster.write_model(model_version, chosen)
            with cached(chosen.score(validation_df)) as scored_df:
                _require_same_predictions(
                    scored_df, forecaster.read_model(model_version)
                )
                metrics_df, *_ = run_concurrently(
                    spark,
                    lambda: _evaluate_models(train_val_df, chosen, deeper_model),
                    lambda: forecaster.verify_medians(chosen, train_df),
                    lambda: run.export(
                        "predictions", forecast_errors.build_prediction_table(scored_df)
                    ),
                    lambda: run.export(
                        "worst_errors", forecast_errors.worst_errors(scored_df)
                    ),
                    lambda: run.export("disordered_shops", unordered_shops_df),
                )
    get_ledger_table(spark, reports).replace(
        metrics_df.withColumn("data_version", F.lit(data_version))
    )
    return run


def check_reproducible(
    spark: SparkSession, data: str, model: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Refit and compare with the saved models, reporting MAE and the largest prediction difference."""
    saved_model = load_published_model(spark, model)
    days = read_days(spark, data, saved_model.features)
    train_df = select_training_rows(days, saved_model.features, periods)
    refitted_model = fit_forecaster(
        train_df, saved_model.features, saved_model.max_depth
    )
    scored_df = saved_model.score(
        filter_labelled(with_split(days, periods))
    ).withColumns(
        {
            "baseline_fresh": refitted_model.baseline_prediction(),
            "tree_fresh": refitted_model.tree_prediction(),
        }
    )
    metrics = explode_rows(
        {
            "model": name,
            "evaluated_days": F.count("*"),
            "saved_mae": F.avg(abs_error(f"{name}_pred")),
            "fresh_mae": F.avg(abs_error(f"{name}_fresh")),
            "max_abs_diff": F.max(
                F.abs(F.col(f"{name}_pred") - F.col(f"{name}_fresh"))
            ),
        }
        for name in MODELS
    )
    is_reproduced = (F.col("max_abs_diff") <= PREDICTION_TOLERANCE).alias("reproduced")
    comparison_df = scored_df.groupBy("split").agg(metrics)
    return comparison_df.select(
        "model", "split", *comparison_df.columns[2:], is_reproduced
    )


def train_shop_trees(
    spark: SparkSession,
    data: str,
    model: str,
    features: Sequence[str] = FEATURES,
    max_depth: int = ledger.CHOSEN_DEPTH,
    periods: Periods = DEFAULT_PERIODS,
) -> Version:
    """Fit an independent tree for each shop. Publishes ``trees``."""
    train_df = select_training_rows(read_days(spark, data, features), features, periods)
    with publish(
        spark, model, features=list(features), max_depth=max_depth
    ) as model_version:
        model_version.write(
            "trees", shop_trees.fit_shop_trees(train_df, features, max_depth)
        )
    return model_version


def apply_shop_trees(days: DataFrame, model: str) -> DataFrame:
    """Add ``baseline_pred`` and ``tree_pred`` from each shop's saved models, without refitting."""
    model_version = get_latest_version(days.sparkSession, model)
    features = model_version.record["features"]
    max_depth = model_version.record["max_depth"]
    return shop_trees.score_with_shop_trees(
        days, model_version.read("trees"), features, max_depth
    )


def backtest_quarterly(
    spark: SparkSession,
    data: str,
    models: str,
    first_quarter: date = FIRST_RETRAINING_DATE,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Run an expanding-window backtest: score each quarter with models fitted on all earlier days.

    The history is aggregated by quarter once, and every fit reuses those totals. Each
    quarter's models are published under ``<models>/quarter=<first day>``.
    """
    quarter = F.col("quarter_start")
    days = with_day_of_week(filter_labelled(read_days(spark, data, features)))
    days = days.withColumn("quarter_start", F.trunc("order_date", "quarter"))
    with cached(
        aggregate_training_totals(days, features, by=["quarter_start"])
    ) as totals_df:
        all_quarters = sorted(
            start for (start,) in totals_df.select(quarter).distinct().collect()
        )
        test_quarters = [start for start in all_quarters[1:] if start >= first_quarter]

        def retrain(start: date) -> Forecaster:
            (model,) = fit_on_totals(totals_df.filter(quarter < F.lit(start)), features)
            publish_model(spark, model, f"{models}/quarter={start}")
            return model

        models_by_quarter = dict(
            zip(
                test_quarters,
                run_concurrently(
                    spark, *[partial(retrain, start) for start in test_quarters]
                ),
            )
        )

    def select_by_quarter(
        get_value: Callable[[Forecaster], Column | int], data_type: str
    ) -> Column:
        cases = [
            F.when(quarter == F.lit(start), get_value(model))
            for start, model in models_by_quarter.items()
        ]
        return F.coalesce(*cases, F.lit(None).cast(data_type))

    model_columns = {
        "train_rows": select_by_quarter(lambda model: model.tree.days, "long"),
        "baseline_pred": select_by_quarter(Forecaster.baseline_prediction, "double"),
        "tree_pred": select_by_quarter(Forecaster.tree_prediction, "double"),
    }
    return (
        days.filter(quarter.isin(test_quarters))
        .withColumns(model_columns)
        .groupBy(quarter, "train_rows", "baseline_pred")
        .agg(*forecast_errors.error_totals())
        .select(
            quarter,
            "train_rows",
            "evaluated_days",
            "baseline_pred",
            *forecast_errors.mean_errors(),
        )
    )


def _ensure_split_order_flag(days: DataFrame) -> DataFrame:
    """Add ``splits_in_order`` if it is missing. Splits derived from dates are always in order."""
    if "splits_in_order" in days.columns:
        return days
    if "split" in days.columns:
        return with_split_order(days)
    return days.withColumn("splits_in_order", F.lit(True))


def _require_same_predictions(scored_df: DataFrame, reloaded_model: Forecaster) -> None:
    is_mismatch = (F.col("baseline_pred") != reloaded_model.baseline_prediction()) | (
        F.col("tree_pred") != reloaded_model.tree_prediction()
    )
    if not scored_df.filter(is_mismatch).isEmpty():
        raise IntegrityError(
            "the reloaded models do not predict what the fitted ones do"
        )


def _evaluate_models(
    days: DataFrame, chosen: Forecaster, deeper_model: Forecaster
) -> DataFrame:
    """Return ledger rows for the three models on each split, scoring and timing each separately."""

    def evaluate(name: str, model: Forecaster, split: str) -> dict:
        is_tree = name == "tree"
        prediction = model.tree_prediction() if is_tree else model.baseline_prediction()
        scored_df = days.filter(F.col("split") == split).withColumn(
            "prediction", prediction
        )
        metrics_df = scored_df.agg(F.count("*"), F.avg(abs_error("prediction")))
        ((count, mae),), predict_seconds = timed(metrics_df.collect)()
        tree_parameters = ledger.format_tree_parameters(model.max_depth)
        return {
            "model": name,
            "parameters": tree_parameters if is_tree else ledger.BASELINE_PARAMETERS,
            "split": split,
            "mae": round(mae or 0.0, 4),
            "evaluated_days": count,
            "fit_time_seconds": round(model.fit_seconds[name], 6),
            "predict_time_seconds": round(predict_seconds, 6),
        }

    candidates = ("baseline", chosen), ("tree", chosen), ("tree", deeper_model)
    actions = [
        partial(evaluate, *candidate, split)
        for candidate in candidates
        for split in _COMPARED_SPLITS
    ]
    entries = [
        row
        for row in run_concurrently(days.sparkSession, *actions)
        if row["evaluated_days"]
    ]
    return create_small_df(days.sparkSession, entries, schemas.METRICS_LEDGER)
