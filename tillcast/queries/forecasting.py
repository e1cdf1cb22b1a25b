"""Feature engineering, model training and forecasting queries."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import NoTrainingDaysError
from tillcast.execution import create_small_df
from tillcast.functions.shaping import explode_rows
from tillcast.models import group_statistics, planning
from tillcast.models.features import (
    FEATURES,
    TARGET,
    filter_splits,
    select_training_rows,
    with_day_of_week,
    with_split,
)
from tillcast.models.forecaster import fit_forecaster, load_published_model
from tillcast.models.linear import fit_linear
from tillcast.models.rules import build_rule_table
from tillcast.operators.ledger import (
    BASELINE_PARAMETERS,
    CHOSEN_DEPTH,
    COMPARED_DEPTH,
    format_tree_parameters,
)
from tillcast.operators.series import with_trailing_average
from tillcast.plans import evaluate, train
from tillcast.plans.full_run import run_all_stages
from tillcast.plans.selection import select_models
from tillcast.plans.shop_run import run_shop_stages
from tillcast.queries.frozen_model import train_and_save_model
from tillcast.schemas import (
    BOOLEAN,
    BUDGET_COLUMN,
    DAY_KEY,
    DOUBLE,
    LONG,
    STRING,
    build_schema,
)
from tillcast.sources.files import checkpoint_dataframe, create_work_dir
from tillcast.sources.tables import load_table, get_table_paths

_REPRODUCIBILITY_SCHEMA = build_schema(
    model=STRING,
    split=STRING,
    evaluated_days=LONG,
    saved_mae=DOUBLE,
    fresh_mae=DOUBLE,
    max_abs_diff=DOUBLE,
    reproduced=BOOLEAN,
)


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "daily_orders")


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled training rows with the three features available at prediction time."""
    return select_training_rows(_days(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily budgets, imputing missing values with the merchant's exact training median."""
    return group_statistics.impute_budgets(_days(spark, data_dir))


def approx_training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's approximate median budget and order count on the training split."""
    return group_statistics.estimate_training_medians(_days(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row as nine features, using encodings fitted on its shop's training data."""
    return group_statistics.encode_days(_days(spark, data_dir))


def feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fitted feature encodings for each shop."""
    return group_statistics.audit_shop_encodings(_days(spark, data_dir))


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the merchant's training median for each holdout row, as a baseline for models."""
    return group_statistics.forecast_with_median(_days(spark, data_dir))


def tree_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row with decision trees of depth 3 and 5 fitted across all shops."""
    orders_df = _days(spark, data_dir)
    model = fit_forecaster(select_training_rows(orders_df), max_depth=COMPARED_DEPTH)
    prediction_cols = [
        model.cut_to(depth).tree_prediction().alias(f"depth{depth}_pred")
        for depth in (CHOSEN_DEPTH, COMPARED_DEPTH)
    ]
    return with_day_of_week(with_split(orders_df)).select(
        *DAY_KEY, "split", TARGET, *prediction_cols
    )


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the depth-3 tree to at most eight human-readable decision rules."""
    train_df = select_training_rows(_days(spark, data_dir))
    return build_rule_table(fit_forecaster(train_df), train_df)


def shop_tree_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a tree for each shop with training data, then score all of that shop's rows."""
    model_dir = create_work_dir(spark, "shop-trees")
    train.train_shop_trees(spark, *get_table_paths(data_dir, "daily_orders"), model_dir)
    scored_df = train.apply_shop_trees(with_split(_days(spark, data_dir)), model_dir)
    return scored_df.select(*DAY_KEY, "split", TARGET, "tree_pred")


def recent_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row with a tree that adds the shop's trailing 7-day mean orders as a feature."""
    features = (*FEATURES, "recent_avg")
    orders_df = _days(spark, data_dir).select(*DAY_KEY, "promo", BUDGET_COLUMN, TARGET)
    features_df = checkpoint_dataframe(with_trailing_average(orders_df))
    train_df = select_training_rows(features_df, features)
    model = fit_forecaster(train_df, features, filled_by_baseline=["recent_avg"])
    return model.score(features_df).select(*DAY_KEY, TARGET, "recent_avg", "tree_pred")


def linear_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return budget, promo and weekday coefficients of a linear model with per-shop intercepts."""
    train_df = select_training_rows(_days(spark, data_dir))
    coefficients = fit_linear(train_df, intercept_per="shop_id").coefficients
    coefficient_rows = explode_rows(
        {
            "term": "budget" if name == BUDGET_COLUMN else name,
            "coefficient": F.lit(coefficient).cast("double"),
            "train_rows": F.count("*"),
        }
        for name, coefficient in coefficients.items()
    )
    return train_df.agg(coefficient_rows)


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout rows with a linear model, which can extrapolate to very high budgets."""
    orders_df = _days(spark, data_dir)
    prediction_col = (
        fit_linear(select_training_rows(orders_df)).prediction().alias("linear_pred")
    )
    return filter_splits(orders_df, "validation", "test").select(
        *DAY_KEY, "split", TARGET, prediction_col
    )


def quarterly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-quarter errors from an expanding-window backtest with quarterly retraining."""
    input_paths = get_table_paths(data_dir, "daily_orders")
    return train.backtest_quarterly(
        spark, *input_paths, create_work_dir(spark, "quarterly-models")
    )


def train_and_freeze_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return training and validation metrics for its three models."""
    work_dir = create_work_dir(spark, "training")
    input_paths = get_table_paths(data_dir, "daily_orders")
    with suppress(NoTrainingDaysError):
        train.train_models(
            spark, *input_paths, f"{work_dir}/model", f"{work_dir}/reports"
        )
    ledger_df = train.get_ledger_table(spark, f"{work_dir}/reports").read()
    return ledger_df.select("model", "parameters", "split", "evaluated_days", "mae")


def frozen_test_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the models, then return their predictions from the test evaluation job."""
    model_dir = train_and_save_model(spark, data_dir)
    reports_dir = create_work_dir(spark, "test")
    input_paths = get_table_paths(data_dir, "daily_orders")
    return evaluate.evaluate_frozen_models(
        spark, *input_paths, model_dir, reports_dir
    ).read("predictions")


def raw_to_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw data and return the saved models' MAE on all three splits."""
    work_dir = create_work_dir(spark, "full-run")
    with suppress(NoTrainingDaysError):
        run_all_stages(
            spark,
            *get_table_paths(data_dir, "raw_daily_orders", "calendar_days"),
            work_dir,
        )
    ledger_df = train.get_ledger_table(spark, f"{work_dir}/reports").read()
    saved_model_metrics_df = ledger_df.filter(
        F.col("parameters") != format_tree_parameters(COMPARED_DEPTH)
    )
    return saved_model_metrics_df.select("model", "split", "evaluated_days", "mae")


def csv_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-shop pipeline from uploads to CSV output and return MAE by shop and split."""
    input_paths = get_table_paths(data_dir, "order_files", "calendar_days")
    ledger_df = run_shop_stages(spark, *input_paths, create_work_dir(spark, "shop-run"))
    parameters_by_model = {"baseline": BASELINE_PARAMETERS}
    parameters_by_model |= {
        f"depth{depth}": format_tree_parameters(depth)
        for depth in (CHOSEN_DEPTH, COMPARED_DEPTH)
    }
    mae_cols = [
        F.max(F.when(F.col("parameters") == parameters, F.col("mae"))).alias(
            f"{name}_mae"
        )
        for name, parameters in parameters_by_model.items()
    ]
    return ledger_df.groupBy("shop_id", "split", "evaluated_days").agg(*mae_cols)


def select_shop_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each shop's best model on the validation split and evaluate it on the test split."""
    work_dir = create_work_dir(spark, "selection")
    input_paths = get_table_paths(data_dir, "daily_orders")
    return select_models(
        spark, *input_paths, f"{work_dir}/model", f"{work_dir}/reports"
    ).read("scores")


def reproduce_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether retraining reproduces the predictions of the saved and reloaded models."""
    try:
        model_dir = train_and_save_model(spark, data_dir)
    except NoTrainingDaysError:
        return create_small_df(spark, [], _REPRODUCIBILITY_SCHEMA)
    return train.check_reproducible(
        spark, *get_table_paths(data_dir, "daily_orders"), model_dir
    )


def score_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's validation status and, for valid plans, the saved model's forecast."""
    model_dir = train_and_save_model(spark, data_dir)
    output_dir = create_work_dir(spark, "plans")
    run = evaluate.score_plans(
        spark, *get_table_paths(data_dir, "day_plans"), model_dir, output_dir
    )
    return run.read("answers").select("plan_id", "status", *evaluate.FORECAST_COLUMNS)


def plan_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag valid plans whose budget is missing or exceeds the shop's training maximum."""
    encodings_df = group_statistics.learn_shop_encodings(_days(spark, data_dir))
    return planning.flag_budgets(load_table(spark, data_dir, "day_plans"), encodings_df)


def next_day_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast warehouse order volume per merchant and plan date."""
    model = load_published_model(spark, train_and_save_model(spark, data_dir))
    return planning.forecast_workload(load_table(spark, data_dir, "day_plans"), model)
