"""Fit and score a small regression tree per shop.

MLlib runs a series of jobs for each model, which does not scale to millions of shops. Instead,
Spark groups the training rows by shop (at most one row per day) and NumPy runs an exhaustive split
search within the task. Models are stored one row per shop and scored with a join and array lookups.

Trees are stored in heap order: the children of node ``i`` are ``2i + 1`` and ``2i + 2``. A leaf
above the last level propagates its mean to its descendants, so every row traverses the same number
of levels.
"""

import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from tillcast.functions.shaping import alias_columns
from tillcast.models.features import (
    FEATURES,
    TARGET,
    get_numeric_features,
    validate_features,
    build_model_inputs,
    with_day_of_week,
)
from tillcast.operators.ledger import CHOSEN_DEPTH
from tillcast.schemas import DOUBLE, INT, LONG, build_schema

SHOP_TREES_SCHEMA = build_schema(
    shop_id=LONG,
    baseline=DOUBLE,
    fills=ArrayType(DOUBLE),
    inputs=ArrayType(INT),
    thresholds=ArrayType(DOUBLE),
    means=ArrayType(DOUBLE),
)

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_shop_trees(
    train_df: DataFrame,
    features: Sequence[str] = FEATURES,
    max_depth: int = CHOSEN_DEPTH,
) -> DataFrame:
    """Fit a median baseline and an exact least-squares tree for each shop.

    Null numeric features are imputed with the shop's median for that feature.
    """
    validate_features(features)
    inputs = _build_unimputed_inputs(features)
    input_names = list(inputs)
    num_numeric = len(get_numeric_features(features))
    arrow_schema = to_arrow_schema(SHOP_TREES_SCHEMA)

    def fit_shop(shop_table: pa.Table) -> pa.Table:
        values = np.array(
            [shop_table[name].to_numpy() for name in input_names], dtype=float
        )
        fill_values = np.zeros(len(input_names))
        for i in range(num_numeric):
            is_missing = np.isnan(values[i])
            fill_values[i] = (
                0.0 if is_missing.all() else np.median(values[i, ~is_missing])
            )
            values[i, is_missing] = fill_values[i]
        targets = shop_table[TARGET].to_numpy()
        model_fields = (
            np.median(targets),
            fill_values,
            *grow_tree(values, targets, max_depth),
        )
        return pa.table(
            [shop_table["shop_id"][:1], *[[field] for field in model_fields]],
            schema=arrow_schema,
        )

    encoded_df = train_df.select("shop_id", TARGET, *alias_columns(inputs))
    return encoded_df.groupBy("shop_id").applyInArrow(fit_shop, SHOP_TREES_SCHEMA)


def score_with_shop_trees(
    df: DataFrame,
    trees: DataFrame,
    features: Sequence[str] = FEATURES,
    max_depth: int = CHOSEN_DEPTH,
) -> DataFrame:
    """Add ``baseline_pred`` and ``tree_pred``, dropping rows for shops without a tree.

    ``features`` must match those used in training, and ``max_depth`` must not exceed the fitted depth.
    """
    return score_at_depths(df, trees, features, {"tree_pred": max_depth})


def score_at_depths(
    df: DataFrame, trees: DataFrame, features: Sequence[str], depths: Mapping[str, int]
) -> DataFrame:
    """Add ``baseline_pred`` and a tree prediction for each column name and depth in ``depths``."""
    values = F.array(*_build_unimputed_inputs(features).values())
    joined_df = with_day_of_week(df.join(trees, "shop_id"))
    joined_df = joined_df.withColumns({"values": values, "node_0": F.lit(0)})
    for level in range(max(depths.values())):
        node = F.col(f"node_{level}")
        input_idx = F.get("inputs", node)
        value = F.coalesce(F.get("values", input_idx), F.get("fills", input_idx))
        exceeds_threshold = (value > F.get("thresholds", node)).cast("int")
        joined_df = joined_df.withColumn(
            f"node_{level + 1}", 2 * node + 1 + exceeds_threshold
        )
    predictions = {
        name: F.get("means", F.col(f"node_{depth}")) for name, depth in depths.items()
    }
    return joined_df.select(
        *df.columns,
        F.col("baseline").alias("baseline_pred"),
        *alias_columns(predictions),
    )


def cut_to(trees: DataFrame, depth: int) -> DataFrame:
    """Truncate the trees to ``depth``. Splitting is greedy, so this matches a fit at that depth."""
    num_internal_nodes = 2**depth - 1
    lengths = {
        "inputs": num_internal_nodes,
        "thresholds": num_internal_nodes,
        "means": 2 * num_internal_nodes + 1,
    }
    return trees.withColumns(
        {name: F.slice(name, 1, length) for name, length in lengths.items()}
    )


def grow_tree(
    values: np.ndarray, targets: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit one tree and return its split input indices, thresholds and node means.

    ``values`` has shape ``(num_inputs, num_samples)``.
    """
    num_internal_nodes = 2**max_depth - 1
    split_inputs = np.zeros(num_internal_nodes, dtype=np.int32)
    thresholds = np.zeros(num_internal_nodes)
    means = np.zeros(2 * num_internal_nodes + 1)
    sample_nodes = np.zeros(len(targets), dtype=int)
    for node in range(len(means)):
        indices = np.flatnonzero(sample_nodes == node)
        means[node] = (
            targets[indices].sum() / indices.size
            if indices.size
            else means[(node - 1) // 2]
        )
        split = (
            _find_best_split(values[:, indices], targets[indices])
            if node < num_internal_nodes
            else None
        )
        if split is not None:
            split_inputs[node], thresholds[node] = split
            sample_nodes[indices] = (
                2 * node + 1 + (values[split_inputs[node], indices] > thresholds[node])
            )
    return split_inputs, thresholds, means


def _find_best_split(
    values: np.ndarray, targets: np.ndarray
) -> tuple[int, float] | None:
    """Return the input index and midpoint threshold minimising squared error, or None for a leaf."""
    num_samples = len(targets)
    if num_samples < 2 or targets.min() == targets.max():
        return None
    sort_order = values.argsort(axis=1)
    sorted_values = np.take_along_axis(values, sort_order, axis=1)
    lower_counts = np.arange(1, num_samples)
    imbalance = (
        targets[sort_order].cumsum(axis=1)[:, :-1] * num_samples
        - lower_counts * targets.sum()
    )
    gain = imbalance**2 / (lower_counts * (num_samples - lower_counts))
    gain[sorted_values[:, 1:] == sorted_values[:, :-1]] = -1.0
    input_idx, split_idx = divmod(int(gain.argmax()), num_samples - 1)
    if gain[input_idx, split_idx] < 0:
        return None
    lower_max, upper_min = sorted_values[input_idx, split_idx : split_idx + 2]
    return input_idx, min((lower_max + upper_min) / 2, np.nextafter(upper_min, -np.inf))


def _build_unimputed_inputs(features: Sequence[str]) -> dict[str, Column]:
    return build_model_inputs(features, dict.fromkeys(get_numeric_features(features)))
