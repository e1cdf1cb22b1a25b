"""End-to-end pipeline from raw deliveries to test scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.features import FEATURES, validate_features
from tillcast.plans.evaluate import evaluate_frozen_models
from tillcast.plans.prepare import prepare_datasets
from tillcast.plans.train import get_ledger_table, train_models
from tillcast.sources.filing import Locations

STAGES = ("prepare", "train", "test")


def run_all_stages(
    spark: SparkSession,
    raw: Locations,
    calendar: str,
    output: str,
    start_at: str = STAGES[0],
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Run the prepare, train and test stages in order, and return the metrics ledger.

    Stages share data only through ``<output>/data``, ``<output>/model`` and ``<output>/reports``.
    After an interruption, set ``start_at`` to ``train`` or ``test`` to resume from the previous
    stage's published output.
    """
    validate_features(features)
    if start_at not in STAGES:
        raise ValueError(f"start_at must be one of {', '.join(STAGES)}")
    data_path, model_path, reports_path = (
        f"{output}/{name}" for name in ("data", "model", "reports")
    )
    stages_to_run = STAGES[STAGES.index(start_at) :]
    if "prepare" in stages_to_run:
        prepare_datasets(spark, raw, calendar, data_path)
    if "train" in stages_to_run:
        train_models(spark, data_path, model_path, reports_path, features)
    evaluate_frozen_models(spark, data_path, model_path, reports_path, allow_gaps=True)
    return get_ledger_table(spark, reports_path).read()
