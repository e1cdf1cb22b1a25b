"""Train and save the model used by the scoring queries."""

from pyspark.sql import SparkSession

from tillcast.models.features import select_training_rows
from tillcast.models.forecaster import fit_forecaster, publish_model
from tillcast.sources.files import create_work_dir
from tillcast.sources.tables import load_table


def train_and_save_model(spark: SparkSession, data_dir: str) -> str:
    """Fit a model on the training split, save it to a work directory and return the path."""
    model_dir = create_work_dir(spark, "model")
    train_df = select_training_rows(load_table(spark, data_dir, "daily_orders"))
    publish_model(spark, fit_forecaster(train_df), model_dir)
    return model_dir
