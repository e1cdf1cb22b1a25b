"""Bin numeric features to get candidate split thresholds for regression trees.

Bin edges are based on rank rather than value, so they are robust to outliers and narrow clusters.
Half of the bins are allocated by day count, and half by squared error about the overall mean. A
value that accounts for a full bin's share of either gets its own bin: for example a frequent
budget, a day with a spike, or every value in a small table.

If much of a fitted tree's residual error falls in one bin, the best split may lie inside it. Such
a bin is subdivided and the tree is refitted.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.bands import holds_middle, compute_refined_bands

DEFAULT_BINS = 2048
MAX_BIN_ERROR_SHARE = 0.01
# Errors below this fraction of the sum of squared counts are treated as rounding noise.
_ROUNDING_TOLERANCE = 1e-13


def compute_numeric_bands(
    totals_df: DataFrame, numeric_cols: Sequence[str], n_bins: int
) -> dict[str, pd.DataFrame]:
    """Compute bands fine enough for binning and an exact median, for each feature with values."""

    def needs_refinement(bands: pd.DataFrame) -> pd.Series:
        return holds_middle(bands) | (_allocate_bins(bands, n_bins) > 1)

    measures = {
        "rows": F.col("days"),
        "orders": F.col("orders"),
        "squares": F.col("squares"),
    }
    return compute_refined_bands(
        totals_df, dict.fromkeys(numeric_cols, needs_refinement), measures
    )


def compute_bin_edges(
    bands: pd.DataFrame, fill_value: float, n_bins: int
) -> np.ndarray:
    """Return each bin's upper edge. ``fill_value``, used to impute nulls, gets its own bin."""
    return np.union1d(
        _select_edges(bands, n_bins), [np.nextafter(fill_value, -np.inf), fill_value]
    )


def refine_bin_edges(
    totals_df: DataFrame,
    cells_df: DataFrame,
    prediction: Column,
    edges: Mapping[str, Sequence],
    n_bins: int,
) -> dict[str, np.ndarray]:
    """Return finer edges for features where a bin holds much of the prediction's squared error."""
    squared_error = F.col("squares") - F.col("mean") * (
        2 * F.col("orders") - F.col("mean") * F.col("days")
    )
    cells_df = cells_df.withColumn("mean", prediction)
    refined_edges = {}
    for feature in edges:
        agg_exprs = (
            F.min(f"low_{feature}"),
            F.max(f"high_{feature}"),
            F.sum(squared_error),
            F.sum("squares"),
        )
        _, low, high, errors, squares = map(
            np.asarray, cells_df.groupBy(feature).agg(*agg_exprs).toArrow()
        )
        needs_split = (low < high) & (
            errors > MAX_BIN_ERROR_SHARE * errors.sum() + _ROUNDING_TOLERANCE * squares
        )
        if needs_split.any():
            in_split_bins = reduce(
                or_, map(F.col(feature).between, low[needs_split], high[needs_split])
            )
            bands = compute_numeric_bands(
                totals_df.where(in_split_bins), [feature], n_bins
            )[feature]
            refined_edges[feature] = np.union1d(
                edges[feature], [*_select_edges(bands, n_bins), *low[needs_split]]
            )
    return refined_edges


def _select_edges(bands: pd.DataFrame, n_bins: int) -> pd.Series:
    allocation = _allocate_bins(bands, n_bins).to_numpy()
    completes_bin = np.diff(np.floor(allocation.cumsum()), prepend=0) > 0
    precedes_full_bin = np.append(allocation[1:] >= 1, False)
    return bands.high[completes_bin | precedes_full_bin]


def _allocate_bins(bands: pd.DataFrame, n_bins: int) -> pd.Series:
    mean = bands.orders.sum() / bands.rows.sum()
    squared_error = (
        bands.squares - 2 * mean * bands.orders + mean**2 * bands.rows
    ).clip(lower=0)
    return (
        (bands.rows / bands.rows.sum() + squared_error / (squared_error.sum() or 1))
        * n_bins
        / 2
    )
