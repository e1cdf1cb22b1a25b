"""Validate daily plans and score them with a fitted model. This module does no training."""

from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import InputError
from tillcast.execution import create_small_df
from tillcast.functions import cells
from tillcast.functions.shaping import first_matching_key
from tillcast.models.forecaster import Forecaster
from tillcast.operators.lookups import left_join_lookup
from tillcast.operators.ranking import top_n_per_group
from tillcast.schemas import BUDGET_COLUMN, DAY_KEY, DAY_PLANS

STATUS_OK = "ok"


def validate_plans(plans: DataFrame) -> DataFrame:
    """Add ``forecast_date`` and ``status``: bad_date, bad_promo, negative_budget or ok.

    Dates may use slashes as separators. A null budget means not yet known; zero is a real value.
    """
    error_conditions = {
        "bad_date": F.col("forecast_date").isNull(),
        "bad_promo": F.col("promo").isNull() | ~F.col("promo").isin(0, 1),
        "negative_budget": F.col(BUDGET_COLUMN) < 0,
    }
    parsed_columns = {
        "forecast_date": cells.as_day(F.replace("plan_date", F.lit("/"), F.lit("-"))),
        BUDGET_COLUMN: F.nanvl(BUDGET_COLUMN, F.lit(None)),
    }
    return plans.withColumns(parsed_columns).withColumn(
        "status", first_matching_key(error_conditions, STATUS_OK)
    )


def is_valid() -> Column:
    """Return a predicate for rows that passed :func:`validate_plans`."""
    return F.col("status") == STATUS_OK


def forecast_plans(plans: DataFrame, model: Forecaster) -> DataFrame:
    """Validate plans and add ``forecast``; invalid plans get nulls. Supports streaming DataFrames.

    ``imputed`` flags a budget filled with the training median. ``extrapolated`` flags a budget above
    the training maximum: trees cannot extrapolate, so the forecast is that of the highest range.
    """
    budget = model.filled(BUDGET_COLUMN)
    output_columns = {
        "forecast_date": F.col("forecast_date"),
        "day_of_week": F.col("day_of_week"),
        "budget_used": budget,
        "imputed": F.col(BUDGET_COLUMN).isNull(),
        "extrapolated": budget > F.lit(model.largest.get(BUDGET_COLUMN)),
        "forecast": model.tree_prediction(),
    }
    validated_plans = validate_plans(plans).withColumn(
        "day_of_week", F.weekday("forecast_date")
    )
    return validated_plans.withColumns(
        {name: F.when(is_valid(), value) for name, value in output_columns.items()}
    )


def forecast_day(
    spark: SparkSession,
    model: Forecaster,
    day: date | str,
    promo: int,
    budget: float | None,
) -> Row:
    """Forecast a single day using the batch scoring logic, raising if the input is invalid."""
    plan_date = day if isinstance(day, str) else day.strftime("%Y-%m-%d")
    plan_df = create_small_df(
        spark,
        [{"plan_date": plan_date, "promo": promo, BUDGET_COLUMN: budget}],
        DAY_PLANS,
    )
    result = forecast_plans(plan_df, model).drop(*DAY_PLANS.names).first()
    if result.status != STATUS_OK:
        raise InputError(
            f"{result.status}: day {day!r}, promo {promo}, budget {budget}"
        )
    return result


def budget_flag() -> Column:
    """Classify a budget against ``budget_max``, the shop's training maximum.

    The flag is ``no_history``, ``imputed``, ``extrapolated`` or ``in_range``. There is no
    lower-bound check.
    """
    flags = {
        "no_history": F.col("budget_max").isNull(),
        "imputed": F.col(BUDGET_COLUMN).isNull(),
        "extrapolated": F.col(BUDGET_COLUMN) > F.col("budget_max"),
    }
    return first_matching_key(flags, "in_range").alias("flag")


def flag_budgets(plans: DataFrame, encodings: DataFrame) -> DataFrame:
    """Compare each valid plan's budget with its shop's training budgets."""
    valid_plans = (
        validate_plans(plans)
        .filter(is_valid())
        .select("plan_id", "shop_id", BUDGET_COLUMN)
        .distinct()
    )
    budget_stats = encodings.select("shop_id", "budget_median", "budget_max")
    return left_join_lookup(
        valid_plans, budget_stats, "shop_id", spread_by="plan_id"
    ).select(
        "plan_id",
        "shop_id",
        F.coalesce(BUDGET_COLUMN, "budget_median").alias("budget_used"),
        F.col("budget_max").alias("train_max"),
        budget_flag(),
    )


def get_latest_plans(plans: DataFrame) -> DataFrame:
    """Return the latest valid plan per shop and day, breaking ties by highest ``plan_id``."""
    valid_plans = validate_plans(plans).filter(is_valid())
    newest_first = [F.desc("submitted_at"), F.desc("plan_id")]
    return top_n_per_group(
        valid_plans, ["shop_id", "forecast_date"], newest_first, 1
    ).drop("place")


def plan_adherence(plans: DataFrame, actuals: DataFrame) -> DataFrame:
    """Measure per merchant how often the actual promo or budget differed from the latest plan.

    Models train on actual feature values but predict from planned ones. Differences indicate
    training-serving skew: the features were not known in advance, so measured errors are optimistic.
    """
    latest_plans = get_latest_plans(plans).select(
        "shop_id",
        F.col("forecast_date").alias("order_date"),
        F.col("promo").alias("plan_promo"),
        F.col(BUDGET_COLUMN).alias("plan_budget"),
    )
    budget_change = F.abs(F.col(BUDGET_COLUMN) - F.col("plan_budget"))
    return (
        actuals.join(latest_plans, list(DAY_KEY))
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("planned_days"),
            F.count_if(F.col("promo") != F.col("plan_promo")).alias(
                "promo_changed_days"
            ),
            F.count(budget_change).alias("budgeted_days"),
            F.count_if(budget_change > 0).alias("budget_changed_days"),
            F.avg(budget_change).alias("mean_budget_change"),
        )
    )


def forecast_workload(plans: DataFrame, model: Forecaster) -> DataFrame:
    """Forecast daily orders per merchant from each shop's latest valid plan."""
    return (
        get_latest_plans(plans)
        .withColumn("day_of_week", F.weekday("forecast_date"))
        .groupBy("merchant_id", "forecast_date")
        .agg(
            F.count("*").alias("shops"),
            F.count_if(F.col("promo") == 1).alias("promo_shops"),
            F.count_if(F.col(BUDGET_COLUMN).isNull()).alias("imputed_shops"),
            (F.count("*") * model.baseline_prediction()).alias("baseline_orders"),
            F.sum(model.tree_prediction()).alias("forecast_orders"),
        )
    )
