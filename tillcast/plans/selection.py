"""Select each shop's best model on validation data, save the selection, and forecast with it."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.execution import run_concurrently
from tillcast.functions.measures import abs_error
from tillcast.functions.periods import DEFAULT_PERIODS, Periods
from tillcast.functions.shaping import first_matching_key, or_zero
from tillcast.models import shop_trees
from tillcast.models.features import (
    FEATURES,
    filter_splits,
    filter_labelled,
    select_training_rows,
    with_day_of_week,
)
from tillcast.models.linear import LinearModel, fit_linear
from tillcast.operators.ledger import CHOSEN_DEPTH
from tillcast.plans.train import read_days, shops_without_model
from tillcast.sources.versions import Version, get_latest_version, publish

# In order of preference: ties go to the earlier model.
CANDIDATE_MODELS = ("baseline", "linear", "tree")


def select_models(
    spark: SparkSession,
    data: str,
    model: str,
    reports: str,
    features: Sequence[str] = FEATURES,
    periods: Periods = DEFAULT_PERIODS,
) -> Version:
    """Select the best of each shop's median baseline, the global linear model and its own tree.

    The models and ``choices`` are published to ``model`` before any test data is scored. Publishes
    ``scores`` and ``shops_without_model`` under ``<reports>/selection``.
    """
    days_df = filter_labelled(read_days(spark, data, features))
    train_df = select_training_rows(days_df, features, periods)
    with publish(
        spark, model, features=list(features), max_depth=CHOSEN_DEPTH
    ) as model_version:
        trees_df, linear_model = run_concurrently(
            spark,
            lambda: model_version.write(
                "trees", shop_trees.fit_shop_trees(train_df, features)
            ),
            lambda: fit_linear(train_df, features),
        )
        model_version.record["linear"] = asdict(linear_model)
        validation_df = _score_candidates(
            filter_splits(days_df, "validation", periods=periods), model_version
        )
        choices_df = model_version.write(
            "choices", _select_best_models(validation_df, trees_df)
        )

    test_results_df = forecast_with_selected_models(
        filter_splits(days_df, "test", periods=periods), model
    )
    test_results_df = test_results_df.groupBy("shop_id").agg(
        F.count("*").alias("test_days"),
        F.avg(abs_error("forecast")).alias("chosen_test_mae"),
        F.avg(abs_error("baseline_pred")).alias("baseline_test_mae"),
    )
    scores_df = choices_df.join(test_results_df, "shop_id", "left").withColumn(
        "test_days", or_zero("test_days")
    )
    with publish(spark, f"{reports}/selection") as run:
        run_concurrently(
            spark,
            lambda: run.write("scores", scores_df),
            lambda: run.write(
                "shops_without_model", shops_without_model(spark, data, trees_df)
            ),
        )
    return run


def forecast_with_selected_models(days_df: DataFrame, model: str) -> DataFrame:
    """Add ``chosen`` and ``forecast`` for shops with a selected model, without refitting."""
    model_version = get_latest_version(days_df.sparkSession, model)
    choices_df = model_version.read("choices").select("shop_id", "chosen")
    cases = [
        F.when(F.col("chosen") == name, F.col(f"{name}_pred"))
        for name in CANDIDATE_MODELS
    ]
    scored_df = _score_candidates(days_df, model_version).join(choices_df, "shop_id")
    return scored_df.withColumn("forecast", F.coalesce(*cases))


def _score_candidates(days_df: DataFrame, model_version: Version) -> DataFrame:
    linear_model = LinearModel(**model_version.record["linear"])
    days_df = with_day_of_week(days_df).withColumn(
        "linear_pred", linear_model.prediction()
    )
    return shop_trees.score_with_shop_trees(
        days_df, model_version.read("trees"), linear_model.features
    )


def _select_best_models(validation_df: DataFrame, trees_df: DataFrame) -> DataFrame:
    def mae_col(name: str) -> Column:
        return F.col(f"{name}_mae")

    metrics_df = validation_df.groupBy("shop_id").agg(
        F.count("*").alias("validation_days"),
        *[
            F.avg(abs_error(f"{name}_pred")).alias(f"{name}_mae")
            for name in CANDIDATE_MODELS
        ],
    )
    min_mae = F.least(*map(mae_col, CANDIDATE_MODELS))
    best_model = first_matching_key(
        {name: mae_col(name) == min_mae for name in CANDIDATE_MODELS},
        CANDIDATE_MODELS[0],
    )
    shops_df = trees_df.select("shop_id").join(metrics_df, "shop_id", "left")
    return shops_df.withColumns(
        {"validation_days": or_zero("validation_days"), "chosen": best_model}
    )
