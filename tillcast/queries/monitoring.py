"""Monitoring queries for forecast errors, the metrics ledger and feature drift."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.periods import DEFAULT_PERIODS, SPLITS
from tillcast.models import planning
from tillcast.models.features import filter_splits
from tillcast.models.group_statistics import learn_shop_encodings
from tillcast.operators import costs, drift, forecast_errors, ledger
from tillcast.plans.evaluate import record_test_scores
from tillcast.sources.files import create_work_dir
from tillcast.sources.tables import load_table, load_tables, get_table_paths


def _load_scored_days(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    orders_df, forecasts_df = load_tables(
        spark, data_dir, "daily_orders", "forecast_log"
    )
    return forecast_errors.get_scored_days(
        filter_splits(orders_df, *splits or SPLITS), forecasts_df
    )


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged holdout forecasts with actual orders and both models' absolute errors."""
    return forecast_errors.build_prediction_table(
        _load_scored_days(spark, data_dir, "validation", "test")
    )


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error of logged forecasts per shop, model and split."""
    return forecast_errors.compute_model_mae(
        _load_scored_days(spark, data_dir), ["shop_id"]
    )


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's five largest validation errors with their feature values."""
    return forecast_errors.worst_errors(
        _load_scored_days(spark, data_dir, "validation"), ["merchant_id"]
    )


def mae_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tree and baseline MAE by merchant, split and weekday."""
    return forecast_errors.compute_errors_by_weekday(
        _load_scored_days(spark, data_dir), ["merchant_id", "split"]
    )


def forecast_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure under- and over-forecasting by merchant and promo flag."""
    return forecast_errors.compute_forecast_bias(
        _load_scored_days(spark, data_dir), ["merchant_id", "promo"]
    )


def forecast_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's forecast error cost and the tree's savings over the baseline."""
    error_costs_df = load_table(spark, data_dir, "error_costs")
    return costs.compute_forecast_costs(
        _load_scored_days(spark, data_dir), error_costs_df
    )


def safety_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's forecast safety margin in orders and its savings on the test split."""
    error_costs_df = load_table(spark, data_dir, "error_costs")
    return costs.compute_safety_margins(
        _load_scored_days(spark, data_dir, "validation", "test"), error_costs_df
    )


def rolling_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's rolling 7-day and 30-day MAE."""
    orders_df, forecasts_df = load_tables(
        spark, data_dir, "daily_orders", "forecast_log"
    )
    return forecast_errors.compute_rolling_errors(
        forecast_errors.get_scored_series(orders_df, forecasts_df)
    )


def run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rerun with the original run for each shop."""
    orders_df, forecasts_df = load_tables(
        spark, data_dir, "daily_orders", "forecast_log"
    )
    return forecast_errors.compare_runs(orders_df, forecasts_df)


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days included in and excluded from error metrics, per shop and holdout split."""
    input_dfs = load_tables(spark, data_dir, "daily_orders", "forecast_log")
    orders_df, forecasts_df = (
        df.filter(~DEFAULT_PERIODS.in_train()) for df in input_dfs
    )
    return forecast_errors.coverage(
        orders_df, forecasts_df, ["shop_id", DEFAULT_PERIODS.split()]
    )


def mae_by_budget_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both models' MAE by split and budget flag to show if flags signal larger errors."""
    encodings_df = learn_shop_encodings(load_table(spark, data_dir, "daily_orders"))
    return (
        _load_scored_days(spark, data_dir, "validation", "test")
        .join(encodings_df, "shop_id", "left")
        .groupBy("split", planning.budget_flag())
        .agg(*forecast_errors.error_totals())
        .select("split", "flag", "evaluated_days", *forecast_errors.mean_errors())
    )


def plan_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each merchant's actual promo flag or budget differed from the plan."""
    return planning.plan_adherence(
        *load_tables(spark, data_dir, "day_plans", "daily_orders")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each merchant's budgets and promo share relative to the training split."""
    return drift.feature_drift(load_table(spark, data_dir, "daily_orders"))


def mae_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the selected tree's MAE improvement over the baseline per shop, from the ledger."""
    return ledger.compute_improvement_over_baseline(
        load_table(spark, data_dir, "metrics_ledger")
    )


def generalization_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each model's MAE across the training, validation and test splits."""
    return ledger.compute_generalization_gaps(
        load_table(spark, data_dir, "metrics_ledger")
    )


def depth_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's validation MAE improvement from using the deeper tree."""
    return ledger.compute_depth_gains(load_table(spark, data_dir, "metrics_ledger"))


def metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new test metrics into a stored copy of the ledger and return the result."""
    orders_path, forecasts_path, initial_ledger_path = get_table_paths(
        data_dir, "daily_orders", "forecast_log", "metrics_ledger"
    )
    updated_df = record_test_scores(
        spark,
        orders_path,
        forecasts_path,
        create_work_dir(spark, "ledger"),
        initial_ledger_path,
    )
    return updated_df.drop("predict_time_seconds")
