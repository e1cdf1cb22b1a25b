"""Fit a like-for-like monthly demand index.

Daily orders are modelled as a shop effect times a monthly index, such that fitted and actual totals
match for every shop and every month. Shop effects follow from the indexes, which leaves one
equation per month. Spark aggregates the Newton system by month, and only that system is solved on
the driver. Unlike iterative proportional fitting, this also converges when months are linked by
single days.

The history is read once. Each iteration runs over one row per reporting pattern.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.errors import IntegrityError
from tillcast.execution import cached
from tillcast.functions.arrays import constant_array
from tillcast.functions.measures import mean_orders, order_totals, sum_columns
from tillcast.functions.periods import month_label, month_number
from tillcast.models.features import filter_labelled
from tillcast.sources.files import checkpoint_dataframe

# Maximum relative index change in the final Newton step, which approximates the remaining error.
TOLERANCE = 1e-6
MAX_PASSES = 200
# Regularisation term that keeps an otherwise undetermined index fixed.
_ANCHOR = 1e-10


def demand_index(days: DataFrame) -> DataFrame:
    """Return each month's labelled day count, mean orders and demand index (normalised to mean 1).

    Months not linked by any shop have no common scale, and get arbitrary indexes that match the
    totals. Raises ``IntegrityError`` if the fit does not converge.
    """
    shop_months = checkpoint_dataframe(
        filter_labelled(days)
        .groupBy("shop_id", F.trunc("order_date", "month").alias("month"))
        .agg(*order_totals())
        .withColumn("slot", F.year("month") * 12 + F.month("month"))
    )
    reporting_hash = F.bit_xor(F.xxhash64("shop_id", "valid_orders_days")).alias(
        "reporters"
    )
    months = shop_months.groupBy("month", "slot")
    months = months.agg(*sum_columns("valid_orders_days", "sum_orders"), reporting_hash)
    totals = months.select("slot", "sum_orders", "reporters").toArrow().to_pandas()
    index = F.lit(1.0)
    if totals.sum_orders.any():
        first_slot = int(totals.slot.min())
        slot = F.col("slot") - first_slot
        totals = totals.set_index(totals.slot - first_slot)
        indexes = _fit_monthly_indexes(shop_months.withColumn("slot", slot), totals)
        index = F.get(constant_array(indexes * len(totals) / indexes.sum()), slot)
    return months.select(
        month_label(month_number("month")).alias("order_month"),
        "valid_orders_days",
        mean_orders(),
        index.alias("demand_index"),
    )


def _fit_monthly_indexes(shop_months: DataFrame, months: pd.DataFrame) -> np.ndarray:
    """Return the unnormalised index of every month slot, or 0 for a month without orders.

    Months in which the same shops report the same number of days have indexes proportional to their
    orders, so they share one parameter. This keeps the system small if one series is very long.
    """
    active_months = months[months.sum_orders > 0].sort_index()
    param_ids = np.unique(active_months.reporters, return_inverse=True)[1]
    actual = np.bincount(param_ids, active_months.sum_orders)
    param_id_by_slot = np.full(months.index.max() + 1, -1)
    param_id_by_slot[active_months.index] = param_ids
    param_id = F.get(constant_array(param_id_by_slot), "slot").cast("int")
    with cached(
        _aggregate_reporting_patterns(shop_months.withColumn("unknown", param_id))
    ) as patterns:
        solution = _solve_newton(
            patterns, actual, start=np.bincount(param_ids).astype(float)
        )
    indexes = np.zeros(len(param_id_by_slot))
    indexes[active_months.index] = (solution / actual)[
        param_ids
    ] * active_months.sum_orders
    return indexes


def _aggregate_reporting_patterns(shop_months: DataFrame) -> DataFrame:
    """Sum ``orders`` over shops with the same pattern of days ``reported`` per parameter."""
    shop_totals = shop_months.where(F.col("unknown") >= 0).groupBy("shop_id", "unknown")
    shop_totals = shop_totals.agg(
        F.max("valid_orders_days").alias("days"), *sum_columns("sum_orders")
    )
    entry = F.struct("unknown", "days", (F.col("sum_orders") > 0).alias("sold"))
    shops = shop_totals.groupBy("shop_id").agg(
        F.sort_array(F.collect_list(entry)).alias("reported"),
        F.sum("sum_orders").alias("orders"),
    )
    return (
        shops.where(F.col("orders") > 0).groupBy("reported").agg(*sum_columns("orders"))
    )


def _solve_newton(
    patterns: DataFrame, actual: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Run Newton's method in log space, fixing the parameter with most orders to set the scale."""
    index = start
    is_free = np.arange(len(actual)) != actual.argmax()
    for _ in range(MAX_PASSES):
        overlap, adjacency = _compute_month_overlap(patterns, index)
        residual = actual - overlap.sum(axis=1)
        # The solution is unique if the graph of months is strongly connected.
        is_unique = _all_reachable(adjacency) and _all_reachable(adjacency.T)
        if not is_unique and np.abs(residual / actual).max() < TOLERANCE:
            return index
        np.fill_diagonal(overlap, 0)
        jacobian = (
            np.diag(overlap.sum(axis=1) + (0 if is_unique else _ANCHOR * actual))
            - overlap
        )
        step = np.zeros(len(actual))
        step[is_free] = np.linalg.solve(
            jacobian[np.ix_(is_free, is_free)], residual[is_free]
        )
        # Damping by the largest step difference between linked months ensures the fit improves.
        max_step_diff = np.abs(np.subtract.outer(step, step))[overlap > 0].max(
            initial=TOLERANCE
        )
        index = index * np.exp(step * math.log1p(max_step_diff) / max_step_diff)
        if np.ptp(step) < TOLERANCE:
            return index
    raise IntegrityError(f"the demand index did not settle in {MAX_PASSES} passes")


def _compute_month_overlap(
    patterns: DataFrame, index: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlap and adjacency matrices for all pairs of months.

    Overlap is the sum over shops of their orders times their fitted shares in both months.
    Adjacency is true if any shop with orders in the first month reported in the second.
    """
    indexes = constant_array(index)
    exposure = F.aggregate(
        "reported",
        F.lit(0.0),
        lambda acc, entry: acc + entry.days * F.get(indexes, entry.unknown),
    )
    pairs = (
        patterns.withColumn("weight", F.col("orders") / F.pow(exposure, 2))
        .withColumn("a", F.explode("reported"))
        .withColumn("b", F.explode("reported"))
        .groupBy(F.col("a.unknown").alias("first"), F.col("b.unknown").alias("second"))
        .agg(
            F.sum(F.col("weight") * F.col("a.days") * F.col("b.days")),
            F.bool_or("a.sold"),
        )
    )
    i, j, weights, has_orders = (
        column.to_numpy() for column in pairs.toArrow().columns
    )
    overlap = np.zeros((len(index),) * 2)
    adjacency = np.zeros((len(index),) * 2, bool)
    overlap[i, j], adjacency[i, j] = weights * index[i] * index[j], has_orders
    return overlap, adjacency


def _all_reachable(adjacency: np.ndarray) -> bool:
    visited = frontier = np.arange(len(adjacency)) == 0
    while frontier.any():
        frontier = adjacency[frontier].any(axis=0) & ~visited
        visited = visited | frontier
    return visited.all()
