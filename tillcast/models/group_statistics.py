"""Compute training medians, ranges and weekday categories per shop or merchant, and apply them.

A shop has at most one training row per day, so Spark's built-in ``median`` is safe to use. Merchant
groups are unbounded in size and use :mod:`tillcast.operators.medians` instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.measures import abs_error
from tillcast.functions.periods import DEFAULT_PERIODS, WEEKDAYS, Periods
from tillcast.functions.shaping import (
    all_matching_keys,
    join_with_commas,
    assert_condition,
    alias_columns,
    explode_rows,
)
from tillcast.models.features import (
    FEATURES,
    TARGET,
    validate_features,
    filter_splits,
    filter_labelled,
    build_model_inputs,
    select_training_rows,
    with_day_of_week,
    with_split,
)
from tillcast.operators.lookups import left_join_lookup
from tillcast.operators.medians import compute_group_medians, recounted_median
from tillcast.schemas import BUDGET_COLUMN, DAY_KEY

# The quantile sketch has a relative rank error of at most 1 / accuracy.
SKETCH_ACCURACY = 1000


def learn_shop_encodings(
    days: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute ``budget_median``, ``budget_max`` and ``weekdays`` from each shop's training rows."""
    weekday_seen = {day: F.bool_or(F.col("day_of_week") == day) for day in WEEKDAYS}
    return (
        select_training_rows(days, periods=periods)
        .groupBy("shop_id")
        .agg(
            F.median(BUDGET_COLUMN).alias("budget_median"),
            F.max(BUDGET_COLUMN).alias("budget_max"),
            all_matching_keys(weekday_seen).alias("weekdays"),
        )
    )


def encode_days(
    days: DataFrame,
    features: Sequence[str] = FEATURES,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Encode daily rows as model inputs for shops with at least one non-null training budget.

    Null budgets are imputed with the shop's training median. Weekdays not seen in the shop's
    training data are encoded as all zeros.
    """
    validate_features(features)
    encodings = learn_shop_encodings(days, periods).filter(
        F.col("budget_median").isNotNull()
    )
    known_weekday = F.when(
        F.array_contains("weekdays", F.col("day_of_week")), F.col("day_of_week")
    )
    inputs = build_model_inputs(features, {BUDGET_COLUMN: F.col("budget_median")})
    return (
        with_day_of_week(with_split(days.join(encodings, "shop_id"), periods))
        .withColumn("day_of_week", known_weekday.otherwise(-1))
        .select(*DAY_KEY, "split", *alias_columns(inputs))
        .withColumnRenamed(BUDGET_COLUMN, "budget")
    )


def audit_shop_encodings(
    days: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Report each shop's fitted statistics and training row counts.

    Each budget median is verified by counting the budgets on either side; a mismatch fails the query.
    """
    budget = F.when(F.col(TARGET).isNotNull(), F.col(BUDGET_COLUMN))
    fitted_median = F.col("budget_median")
    recomputed_median = F.col("recounted")
    shop_stats = (
        filter_splits(days, "train", periods=periods)
        .join(learn_shop_encodings(days, periods), "shop_id", "left")
        .groupBy("shop_id", "budget_median", "weekdays")
        .agg(
            F.count("*").alias("total_train_rows"),
            F.count(TARGET).alias("valid_train_rows"),
            F.count(budget).alias("budget_non_null"),
            F.median(TARGET).alias("orders_median"),
            recounted_median(budget, fitted_median).alias("recounted"),
        )
    )
    median_matches = F.when(
        F.col("budget_non_null") == 0, fitted_median.isNull()
    ).otherwise(
        F.abs(recomputed_median - fitted_median) <= 1e-12 * F.abs(fitted_median)
    )
    message = F.format_string(
        "shop %s: %s is not its budget median", "shop_id", "budget_median"
    )
    weekdays = F.coalesce("weekdays", F.array())
    return shop_stats.filter(assert_condition(median_matches, message)).select(
        "shop_id",
        "total_train_rows",
        "valid_train_rows",
        "budget_non_null",
        (F.col("valid_train_rows") - F.col("budget_non_null")).alias("budget_nulls"),
        "budget_median",
        "orders_median",
        join_with_commas(weekdays).alias("weekday_categories"),
        (F.size(weekdays) + 2).alias("feature_count"),
    )


def impute_budgets(
    days: DataFrame, key: str = "merchant_id", periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return daily budgets with nulls imputed by the group's exact training median.

    Only rows with a null budget are joined; all other rows bypass the join.
    """
    medians = compute_group_medians(
        filter_labelled(filter_splits(days, "train", periods=periods)),
        [key],
        BUDGET_COLUMN,
    )
    non_null_df = days.filter(F.col(BUDGET_COLUMN).isNotNull()).select(
        *DAY_KEY,
        key,
        F.col(BUDGET_COLUMN).alias("budget_used"),
        F.lit(False).alias("imputed")
    )
    imputed_df = left_join_lookup(
        days.filter(F.col(BUDGET_COLUMN).isNull()), medians, key
    )
    return non_null_df.union(
        imputed_df.select(*DAY_KEY, key, "median", F.col("median").isNotNull())
    )


def forecast_with_median(
    days: DataFrame, key: str = "merchant_id", periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Forecast each validation and test day with its group's exact training median."""
    medians = compute_group_medians(
        filter_splits(days, "train", periods=periods), [key], TARGET
    )
    holdout_df = filter_splits(days, "validation", "test", periods=periods)
    return left_join_lookup(
        holdout_df, medians.withColumnRenamed("median", "baseline_pred"), key
    ).select(
        *DAY_KEY,
        "split",
        TARGET,
        "baseline_pred",
        abs_error("baseline_pred").alias("abs_error")
    )


def estimate_training_medians(
    days: DataFrame, key: str = "merchant_id", periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Approximate each group's budget and order medians with mergeable sketches in one shuffle."""
    measure_rows = explode_rows(
        {
            "measure": measure,
            "value_count": F.count(column),
            "approx_median": F.percentile_approx(column, 0.5, SKETCH_ACCURACY),
        }
        for measure, column in (("budget", BUDGET_COLUMN), ("orders", TARGET))
    )
    train_df = filter_labelled(filter_splits(days, "train", periods=periods))
    return train_df.groupBy(key).agg(measure_rows).filter(F.col("value_count") > 0)
