"""Compute the cost of forecast errors. Under-forecasts cost a warehouse more than over-forecasts.

Both operators aggregate the scored days before joining each merchant's unit costs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.measures import percent
from tillcast.functions.shaping import alias_columns
from tillcast.operators.forecast_errors import MODELS
from tillcast.operators.lookups import left_join_lookup

_SIGNS = {"shortfall": 1, "surplus": -1}


def compute_forecast_costs(scored_df: DataFrame, costs_df: DataFrame) -> DataFrame:
    """Compute each model's shortfall and surplus costs, and the saving, per merchant and split.

    Errors are not netted across days. Monetary columns are null if either unit cost is missing.
    """
    error_aggs = {
        f"{model}_{side}": F.sum(
            _one_sided_error(F.col("order_count") - F.col(f"{model}_pred"), side)
        )
        for model in MODELS
        for side in _SIGNS
    }
    evaluated_days = F.count("*").alias("evaluated_days")
    totals_df = scored_df.groupBy("merchant_id", "split").agg(
        evaluated_days, *alias_columns(error_aggs)
    )
    cost_cols = {}
    for model in MODELS:
        side_costs = {
            f"{model}_{s}_pln": F.col(f"{model}_{s}") * _unit_cost(s) for s in _SIGNS
        }
        cost_cols |= {**side_costs, f"{model}_cost_pln": sum(side_costs.values())}
    saving = cost_cols["baseline_cost_pln"] - cost_cols["tree_cost_pln"]
    cost_cols |= {
        "saving_pln": saving,
        "saving_pct": percent(saving, cost_cols["baseline_cost_pln"]),
    }
    joined_df = totals_df.join(costs_df.dropna(), "merchant_id", "left")
    return joined_df.select(
        "merchant_id", "split", "evaluated_days", *alias_columns(cost_cols)
    )


def compute_safety_margins(scored_df: DataFrame, costs_df: DataFrame) -> DataFrame:
    """Compute the constant to add to each shop's tree forecast to minimize validation cost.

    The margin is the smallest validation residual at which the marginal surplus cost is at least
    the marginal shortfall saving. The test split is only used to evaluate the margin. Shops are
    dropped unless both unit costs are positive.
    """
    residual = F.col("order_count") - F.col("tree_pred")
    residual_aggs = {
        split: F.sort_array(F.collect_list(F.when(F.col("split") == split, residual)))
        for split in ("validation", "test")
    }
    validation_days, test_days = (F.size(split).cast("long") for split in residual_aggs)
    shops_df = (
        scored_df.groupBy("merchant_id", "shop_id")
        .agg(*alias_columns(residual_aggs))
        .filter(validation_days > 0)
    )

    def reaches_critical_ratio(_: Column, index: Column) -> Column:
        return _unit_cost("surplus") * (index + 1) >= _unit_cost("shortfall") * (
            validation_days - index - 1
        )

    def compute_test_cost(margin: Column) -> Column:
        def add_daily_cost(acc: Column, residual: Column) -> Column:
            return acc + sum(
                _one_sided_error(residual - margin, side) * _unit_cost(side)
                for side in _SIGNS
            )

        return F.when(test_days > 0, F.aggregate("test", F.lit(0.0), add_daily_cost))

    return (
        left_join_lookup(shops_df, costs_df, "merchant_id")
        .filter((_unit_cost("shortfall") > 0) & (_unit_cost("surplus") > 0))
        .withColumn("margin", F.get(F.filter("validation", reaches_critical_ratio), 0))
        .select(
            "merchant_id",
            "shop_id",
            validation_days.alias("validation_days"),
            "margin",
            test_days.alias("test_days"),
            compute_test_cost(F.lit(0.0)).alias("plain_cost_pln"),
            compute_test_cost(F.col("margin")).alias("margin_cost_pln"),
        )
    )


def _unit_cost(side: str) -> Column:
    return F.col(f"{side}_cost_pln")


def _one_sided_error(residual: Column, side: str) -> Column:
    """Return the shortfall or surplus in orders for a residual (actual minus forecast)."""
    return F.greatest(residual * _SIGNS[side], F.lit(0.0))
