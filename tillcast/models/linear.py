"""Ordinary least squares on budget, promo and weekday.

Spark aggregates the normal equations, and only that small system is solved on the driver. Unlike
MLlib's solver, this stays exact for rank-deficient inputs, for example when promo is always zero,
and supports per-shop intercepts (fixed effects) without a dummy column per shop.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.models.features import (
    FEATURES,
    TARGET,
    WEEKDAY_INPUTS,
    get_numeric_features,
    validate_features,
    build_model_inputs,
)
from tillcast.operators.medians import column_spreads

INTERCEPT = "intercept"
# Singular values of the scaled Gram matrix below this relative cutoff are treated as zero.
RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with Monday as the reference weekday.

    Coefficients are in the original units, or null if there were no training rows.
    """

    features: tuple[str, ...]
    fills: Mapping[str, float]
    coefficients: Mapping[str, float | None]

    def prediction(self) -> Column:
        """Return the prediction without rounding or clipping. Requires a global intercept."""
        regressors = _build_regressors(self.features, self.fills)
        intercept = F.lit(self.coefficients[INTERCEPT]).cast("double")
        return sum(
            (
                value * F.lit(self.coefficients[name])
                for name, value in regressors.items()
            ),
            intercept,
        )


def fit_linear(
    train_df: DataFrame,
    features: Sequence[str] = FEATURES,
    intercept_per: str | None = None,
) -> LinearModel:
    """Fit with a global intercept, or with one intercept per value of the ``intercept_per`` column.

    Group intercepts are absorbed by demeaning and are not returned. Rows are pre-aggregated into
    moments per group, weekday and promo, so a group's raw rows are never shuffled to one partition.
    """
    validate_features(features)
    numeric_features = get_numeric_features(features)
    fill_values = {
        name: stats.median or 0.0
        for name, stats in column_spreads(train_df, numeric_features).items()
    }
    group_columns = [intercept_per] if intercept_per else []
    moments = _compute_moments(
        train_df.fillna(fill_values),
        [*group_columns, *features],
        [*numeric_features, TARGET],
    )
    regressors = _build_regressors(features, fill_values)
    if intercept_per:
        window = Window.partitionBy(intercept_per)
        columns = {**regressors, TARGET: F.col(TARGET)}
        for name, value in columns.items():
            group_mean = F.sum(value * F.col("days")).over(window) / F.sum("days").over(
                window
            )
            columns[name] = value - group_mean
    else:
        columns = {INTERCEPT: F.lit(1.0), **regressors, TARGET: F.col(TARGET)}
    cross_products = _compute_gram_matrix(moments.withColumns(columns), list(columns))
    solution = (
        [None] * len(columns)
        if np.isnan(cross_products).any()
        else _solve_normal_equations(cross_products).tolist()
    )
    return LinearModel(
        tuple(features), fill_values, dict(zip(list(columns)[:-1], solution))
    )


def _build_regressors(
    features: Sequence[str], fill_values: Mapping[str, float]
) -> dict[str, Column]:
    inputs = build_model_inputs(features, fill_values)
    return {name: value for name, value in inputs.items() if name != WEEKDAY_INPUTS[0]}


def _compute_moments(
    df: DataFrame, columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Compute row counts, means and covariances of ``value_columns``, grouped by the other columns."""
    covariances = [
        F.covar_pop(a, b).alias(f"{a}*{b}")
        for a, b in combinations_with_replacement(value_columns, 2)
    ]
    return df.groupBy([name for name in columns if name not in value_columns]).agg(
        F.count("*").alias("days"),
        *[F.avg(name).alias(name) for name in value_columns],
        *covariances,
    )


def _compute_gram_matrix(moments: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Compute the matrix of pairwise column products summed over all training rows."""
    sum_exprs = []
    for a, b in combinations_with_replacement(columns, 2):
        covariance_term = f" + `{a}*{b}`" if f"{a}*{b}" in moments.columns else ""
        sum_exprs.append(f"sum(days * (`{a}` * `{b}`{covariance_term}))")
    cross_products = np.zeros((len(columns), len(columns)))
    cross_products[np.triu_indices(len(columns))] = np.array(
        moments.selectExpr(*sum_exprs).first(), dtype=float
    )
    return cross_products + np.triu(cross_products, 1).T


def _solve_normal_equations(cross_products: np.ndarray) -> np.ndarray:
    """Solve the normal equations with inputs scaled to unit norm. The last column is the target."""
    xtx = cross_products[:-1, :-1]
    xty = cross_products[:-1, -1]
    norms = np.sqrt(xtx.diagonal())
    scale = np.divide(
        1.0, norms, out=np.zeros_like(norms), where=norms**2 > RANK_TOLERANCE
    )
    scaled_solution = np.linalg.lstsq(
        xtx * np.outer(scale, scale), xty * scale, RANK_TOLERANCE
    )[0]
    return scaled_solution * scale
