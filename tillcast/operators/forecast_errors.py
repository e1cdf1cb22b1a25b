"""Measure forecasts against actual orders.

The operators take *scored days*: rows with a known ``order_count`` beside ``baseline_pred`` and
``tree_pred``. These may come from a log of issued forecasts or straight from a model.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.measures import abs_error, round_half_even, percent, sum_columns
from tillcast.functions.shaping import explode_rows
from tillcast.operators.ranking import top_n_per_group
from tillcast.operators.series import shop_date_window
from tillcast.schemas import BUDGET_COLUMN, DAY_KEY

MODELS = ("baseline", "tree")
ORIGINAL_RUN = "original"
RERUN = "rerun"
# Two predictions that are no further apart than this count as the same.
PREDICTION_TOLERANCE = 1e-6
ERROR_TOTAL_COLUMNS = ("evaluated_days", "baseline_error", "tree_error")


def get_scored_days(
    days: DataFrame, forecast_log: DataFrame, run: str = ORIGINAL_RUN
) -> DataFrame:
    """The days that have both a known count and a forecast of the named run."""
    # The log has few distinct values, so its files look small enough to broadcast when it is not.
    forecasts = (
        forecast_log.filter(F.col("run_name") == run).drop("run_name").hint("merge")
    )
    return days.filter(F.col("order_count").isNotNull()).join(forecasts, list(DAY_KEY))


def get_scored_series(
    days: DataFrame, forecast_log: DataFrame, run: str = ORIGINAL_RUN
) -> DataFrame:
    """Key, count and ``tree_pred`` of the scored days, lined up by one shuffle on the shop.

    Windows over a shop's series can follow without another.
    """
    stacked = _stacked(days, forecast_log, [run]).repartition("shop_id")
    sides = [F.max(name).alias(name) for name in ("order_count", "tree_pred")]
    return stacked.groupBy(*DAY_KEY).agg(*sides).dropna()


def error_totals() -> list[Column]:
    """Days and both models' summed absolute errors, which add up across groups and batches."""
    errors = [
        F.sum(abs_error(f"{model}_pred")).alias(f"{model}_error") for model in MODELS
    ]
    return [F.count("*").alias("evaluated_days"), *errors]


def mean_errors() -> list[Column]:
    """``baseline_mae`` and ``tree_mae`` from :func:`error_totals`."""
    days = F.col("evaluated_days")
    return [(F.col(f"{model}_error") / days).alias(f"{model}_mae") for model in MODELS]


def build_prediction_table(scored: DataFrame) -> DataFrame:
    """Predictions and absolute errors per day: 4 decimals in the test split, 2 elsewhere.

    Errors are taken from the unrounded predictions.
    """

    def rounded(value: Column) -> Column:
        return F.when(F.col("split") == "test", round_half_even(value, 4)).otherwise(
            round_half_even(value, 2)
        )

    return scored.select(
        *DAY_KEY,
        "split",
        "order_count",
        *[rounded(F.col(f"{model}_pred")).alias(f"{model}_pred") for model in MODELS],
        *[
            rounded(abs_error(f"{model}_pred")).alias(f"{model}_abs_error")
            for model in MODELS
        ],
    )


def compute_model_mae(
    scored: DataFrame, keys: Sequence[str], models: Sequence[str] = MODELS
) -> DataFrame:
    """The mean absolute error, to 4 decimals, per group, model and split, on the same days."""
    table = explode_rows(
        {"model": model, "mae": round_half_even(F.col(f"{model}_mae"), 4)}
        for model in models
    )
    totals = (
        scored.groupBy(*keys, "split").agg(*error_totals()).select("*", *mean_errors())
    )
    return totals.select("*", table).select(
        *keys, "model", "split", "evaluated_days", "mae"
    )


def worst_errors(
    scored: DataFrame, keys: Sequence[str] = (), count: int = 5
) -> DataFrame:
    """The tree's largest errors with the features of those days, overall or ranked per group.

    Days are ordered by the error as it is shown, to 2 decimals, then by date and shop.
    """
    shown = [
        *DAY_KEY,
        F.weekday("order_date").alias("day_of_week"),
        "promo",
        BUDGET_COLUMN,
        "order_count",
        round_half_even(F.col("tree_pred"), 2).alias("tree_pred"),
        round_half_even(abs_error("tree_pred"), 2).alias("tree_abs_error"),
    ]
    rows = scored.select(*[key for key in keys if key not in DAY_KEY], *shown)
    order = [F.desc("tree_abs_error"), "order_date", "shop_id"]
    if not keys:
        return rows.orderBy(*order).limit(count)
    ranked = top_n_per_group(rows, keys, order, count)
    return ranked.select(*keys, "place", *rows.drop(*keys).columns)


def compute_errors_by_weekday(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Both models' errors per weekday and in ``total``; a negative difference favours the tree."""
    weekdays = scored.groupBy(*keys, F.weekday("order_date").alias("weekday")).agg(
        *error_totals()
    )
    own_and_total = F.explode(F.array(F.col("weekday").cast("string"), F.lit("total")))
    return (
        weekdays.withColumn("weekday_label", own_and_total)
        .groupBy(*keys, "weekday_label")
        .agg(*sum_columns(*ERROR_TOTAL_COLUMNS))
        .select(*keys, "weekday_label", "evaluated_days", *mean_errors())
        .withColumn("mae_difference", F.col("tree_mae") - F.col("baseline_mae"))
    )


def compute_forecast_bias(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The tree's shortfalls and surpluses, kept apart because they do not cost the same."""
    error = F.col("tree_pred") - F.col("order_count")
    return scored.groupBy(*keys).agg(
        F.count("*").alias("evaluated_days"),
        F.count_if(error < 0).alias("under_days"),
        F.sum(F.when(error < 0, -error).otherwise(0.0)).alias("under_orders"),
        F.count_if(error > 0).alias("over_days"),
        F.sum(F.when(error > 0, error).otherwise(0.0)).alias("over_orders"),
        F.avg(error).alias("mean_error"),
    )


def compute_rolling_errors(
    scored: DataFrame, spans: Sequence[int] = (7, 30)
) -> DataFrame:
    """The tree's mean error per shop over the last calendar days, ending with each scored day."""
    columns = []
    for span in spans:
        frame = shop_date_window(1 - span, 0)
        columns += [
            F.count("*").over(frame).alias(f"days_{span}"),
            F.avg("error").over(frame).alias(f"mae_{span}"),
        ]
    return scored.withColumn("error", abs_error("tree_pred")).select(*DAY_KEY, *columns)


def compare_runs(days: DataFrame, forecast_log: DataFrame) -> DataFrame:
    """Per shop, whether the rerun issued the same days and predictions as the original run."""
    runs = (ORIGINAL_RUN, RERUN)
    side_by_side = {
        f"{run}_{model}": F.when(F.col("run_name") == run, F.col(f"{model}_pred"))
        for run in runs
        for model in MODELS
    }
    pairs = _align_forecasts_with_actuals(
        days, forecast_log, runs, side_by_side
    ).filter(F.col("runs") > 0)
    distance = F.greatest(
        *[F.abs(F.col(f"{ORIGINAL_RUN}_{m}") - F.col(f"{RERUN}_{m}")) for m in MODELS]
    )
    shops = pairs.groupBy("shop_id").agg(
        F.count(distance).alias("matched_days"),
        F.count_if(F.col(f"{RERUN}_tree").isNull()).alias("only_original"),
        F.count_if(F.col(f"{ORIGINAL_RUN}_tree").isNull()).alias("only_rerun"),
        F.count_if(distance > PREDICTION_TOLERANCE).alias("changed_days"),
        F.max(distance).alias("max_abs_diff"),
        *[F.avg(abs_error(f"{run}_tree")).alias(f"{run}_mae") for run in runs],
    )
    differences = F.col("only_original") + F.col("only_rerun") + F.col("changed_days")
    return shops.withColumn("reproduced", differences == 0)


def coverage(
    days: DataFrame, forecast_log: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """How many days each group's errors rest on, and how many lack a forecast or a count.

    Errors are measured only where both exist, so a model that skips hard days looks better than it
    is. ``coverage_pct`` is the share of the days with a count that were forecast.
    """
    forecast = F.col("runs") > 0
    counted = F.col("order_count").isNotNull()
    scored = F.count_if(forecast & counted)
    return (
        _align_forecasts_with_actuals(days, forecast_log, [ORIGINAL_RUN], {})
        .groupBy(*keys)
        .agg(
            scored.alias("evaluated_days"),
            F.count_if(~forecast).alias("days_without_forecast"),
            F.count_if(~counted).alias("forecasts_without_count"),
            percent(scored, F.count_if(counted)).alias("coverage_pct"),
        )
    )


def _stacked(
    days: DataFrame, forecast_log: DataFrame, runs: Sequence[str]
) -> DataFrame:
    actuals = days.filter(F.col("order_count").isNotNull()).select(
        *DAY_KEY, "order_count"
    )
    forecasts = forecast_log.filter(F.col("run_name").isin(*runs))
    return forecasts.unionByName(actuals, allowMissingColumns=True)


def _align_forecasts_with_actuals(
    days: DataFrame,
    forecast_log: DataFrame,
    runs: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """One row per day with a count or a forecast, and the number of ``runs`` that forecast it.

    Stacking the actuals under the log lines any number of runs up in one shuffle.
    """
    return (
        _stacked(days, forecast_log, runs)
        .groupBy(*DAY_KEY)
        .agg(
            F.count("run_name").alias("runs"),
            F.max("order_count").alias("order_count"),
            *[F.max(value).alias(name) for name, value in values.items()],
        )
    )
