"""A global regression tree for all shops, fitted with MLlib.

A least-squares split depends only on the row count and order total on each side. Rows with the same
binned inputs are therefore aggregated into weighted *cells*, from which MLlib finds the same splits
as it would from the binned rows. Thresholds are then mapped from bin indices back to original units.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillcast.errors import IntegrityError
from tillcast.functions.arrays import count_edges_below
from tillcast.functions.measures import sum_columns
from tillcast.functions.shaping import alias_columns

SEED = 42
BINS_PER_PARTITION = 1024
# The largest maxBins that works in MLlib. It stops MLlib from merging our bins or sampling cells
# when finding split candidates.
_MLLIB_MAX_BINS = 46_340

_TOTAL_COLUMNS = ("days", "orders", "squares")
_NODE_LINE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict:")


@dataclass(frozen=True)
class Node:
    """A tree node with the count (``days``) and target sum (``orders``) of its training rows.

    At an internal node, rows with ``input <= threshold`` go to ``lower`` and the rest to ``upper``.
    """

    days: int
    orders: float
    input: str | None = None
    threshold: float | None = None
    lower: "Node | None" = None
    upper: "Node | None" = None

    @classmethod
    def from_dict(cls, fields: Mapping) -> "Node":
        children = {
            side: cls.from_dict(fields[side])
            for side in ("lower", "upper")
            if fields[side]
        }
        return cls(**{**fields, **children})

    @property
    def mean(self) -> float | None:
        return self.orders / self.days if self.days else None

    def cut_to(self, depth: int) -> "Node":
        """Truncate the tree to ``depth``. Splitting is greedy, so this matches a fit at that depth."""
        if self.input is None or depth == 0:
            return Node(self.days, self.orders)
        children = self.lower.cut_to(depth - 1), self.upper.cut_to(depth - 1)
        return Node(self.days, self.orders, self.input, self.threshold, *children)

    def predict(self, inputs: Mapping[str, Column]) -> Column:
        """Build a nested ``when`` expression that returns the mean orders of each row's leaf."""
        if self.input is None:
            return F.lit(self.mean) if self.days else F.lit(None).cast("double")
        return F.when(
            inputs[self.input] <= self.threshold, self.lower.predict(inputs)
        ).otherwise(self.upper.predict(inputs))

    def leaf_bounds(self) -> Iterator[dict[str, tuple[float, float]]]:
        """Yield each leaf's ``(lower, upper]`` bounds for the inputs on its decision path."""
        if self.input is None:
            yield {}
            return
        branches = (
            (self.lower, -math.inf, self.threshold),
            (self.upper, self.threshold, math.inf),
        )
        for child, lower_bound, upper_bound in branches:
            for bounds in child.leaf_bounds():
                low, high = bounds.get(self.input, (lower_bound, upper_bound))
                yield {
                    **bounds,
                    self.input: (max(low, lower_bound), min(high, upper_bound)),
                }


def aggregate_by_bins(
    totals: DataFrame,
    inputs: Mapping[str, Column],
    edges: Mapping[str, Sequence[float]],
) -> DataFrame:
    """Aggregate ``totals`` by binned inputs, keeping each input's original minimum and maximum.

    Inputs with ``edges`` are replaced by their bin index. With at most one such input there are few
    cells, so they are aggregated and sorted to make the summation order deterministic. With several,
    the bin combinations outnumber the rows, so the rows are passed to MLlib without a shuffle.
    """
    binned_inputs = {
        **inputs,
        **{name: count_edges_below(inputs[name], edges[name]) for name in edges},
    }
    bounds = {
        f"{prefix}_{name}": inputs[name]
        for name in inputs
        for prefix in ("low", "high")
    }
    binned_df = totals.select(
        *_TOTAL_COLUMNS, *alias_columns(binned_inputs), *alias_columns(bounds)
    )
    if len(edges) <= 1:
        min_max_exprs = [
            (F.min if name.startswith("low") else F.max)(name).alias(name)
            for name in bounds
        ]
        num_partitions = 1 + sum(map(len, edges.values())) // BINS_PER_PARTITION
        binned_df = binned_df.groupBy(*inputs).agg(
            *sum_columns(*_TOTAL_COLUMNS), *min_max_exprs
        )
        binned_df = binned_df.repartition(num_partitions, *inputs).sortWithinPartitions(
            *inputs
        )
    return binned_df.withColumn("mean", F.col("orders") / F.col("days"))


def fit_tree(
    binned_df: DataFrame, input_names: Sequence[str], max_depth: int
) -> tuple[Node, dict[str, float]]:
    """Fit a greedy least-squares tree and return it with each input's training maximum."""
    estimator = DecisionTreeRegressor(
        labelCol="mean",
        weightCol="days",
        maxDepth=max_depth,
        maxBins=_MLLIB_MAX_BINS,
        seed=SEED,
    )
    assembled_df = VectorAssembler(
        inputCols=list(input_names), outputCol="features"
    ).transform(binned_df)
    splits = _parse_splits(estimator.fit(assembled_df), input_names)
    leaves = (
        binned_df.groupBy(F.expr(_leaf_path_sql(splits)).alias("path"))
        .agg(
            *sum_columns("days", "orders"),
            *[F.min(f"low_{name}").alias(f"low_{name}") for name in input_names],
            *[F.max(f"high_{name}").alias(f"high_{name}") for name in input_names],
        )
        .collect()
    )
    max_values = {
        name: float(max(leaf[f"high_{name}"] for leaf in leaves))
        for name in input_names
    }
    return _build_tree(splits, sorted(leaves)), max_values


def _parse_splits(
    model: DecisionTreeRegressionModel, input_names: Sequence[str]
) -> dict[str, tuple[str, float]]:
    """Parse the splits from MLlib's debug string, which lists nodes in pre-order.

    Splits are keyed by node path, a string of L (lower) and U (upper) steps.
    """
    nodes = _NODE_LINE_PATTERN.findall(model.toDebugString)
    if len(nodes) != model.numNodes:
        raise IntegrityError(
            f"could read {len(nodes)} of the tree's {model.numNodes} nodes"
        )
    splits, stack = {}, [""]
    for input_idx, threshold in nodes:
        path = stack.pop()
        if input_idx:
            splits[path] = input_names[int(input_idx)], float(threshold)
            stack += [path + "U", path + "L"]
    return splits


def _leaf_path_sql(splits: Mapping[str, tuple[str, float]], path: str = "") -> str:
    """Build a SQL expression that returns the leaf path for each binned row."""
    if path not in splits:
        return f"'{path}'"
    name, threshold = splits[path]
    lower = _leaf_path_sql(splits, path + "L")
    upper = _leaf_path_sql(splits, path + "U")
    return f"if(`{name}` <= {threshold!r}D, {lower}, {upper})"


def _build_tree(
    splits: Mapping[str, tuple[str, float]], leaves: Sequence[Row], path: str = ""
) -> Node:
    """Build the tree in original units, with each threshold midway between the values it separates."""
    days = sum(leaf.days for leaf in leaves)
    orders = sum(leaf.orders for leaf in leaves)
    if path not in splits:
        return Node(days, orders)
    name, _ = splits[path]
    lower_leaves, upper_leaves = (
        [leaf for leaf in leaves if leaf.path[len(path)] == step] for step in "LU"
    )
    lower_max = max(leaf[f"high_{name}"] for leaf in lower_leaves)
    upper_min = min(leaf[f"low_{name}"] for leaf in upper_leaves)
    # The midpoint of two adjacent doubles can round up to the larger one.
    threshold = min((lower_max + upper_min) / 2, math.nextafter(upper_min, -math.inf))
    children = _build_tree(splits, lower_leaves, path + "L"), _build_tree(
        splits, upper_leaves, path + "U"
    )
    return Node(days, orders, name, threshold, *children)
