"""Measure feature drift relative to the training period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tillcast.functions.periods import DEFAULT_PERIODS, SPLITS, Periods
from tillcast.functions.shaping import explode_rows
from tillcast.operators.medians import with_cumulative_weights
from tillcast.schemas import BUDGET_COLUMN

_HOLDOUT_SPLITS = SPLITS[1:]


def feature_drift(
    daily_df: DataFrame, key: str = "merchant_id", periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compare each group's validation and test periods with its training period.

    Returns the change in the promo rate and the missing-budget rate, and the exact
    Kolmogorov-Smirnov (KS) distance between the budget distributions.
    """
    conditions = {
        "days": F.lit(True),
        "promos": F.col("promo") == 1,
        "blanks": F.col(BUDGET_COLUMN).isNull(),
    }
    counts_df = daily_df.groupBy(key).agg(
        *[
            F.count_if(periods.in_any(split) & condition).alias(f"{split}_{name}")
            for split in SPLITS
            for name, condition in conditions.items()
        ]
    )

    def compute_rate(split: str, name: str) -> Column:
        return F.try_divide(f"{split}_{name}", f"{split}_days")

    drift_rows = explode_rows(
        {
            "split": split,
            "train_days": F.col("train_days"),
            "split_days": F.col(f"{split}_days"),
            "promo_share_change": compute_rate(split, "promos")
            - compute_rate("train", "promos"),
            "missing_budget_change": compute_rate(split, "blanks")
            - compute_rate("train", "blanks"),
            "budget_distance": F.col(f"{split}_distance"),
        }
        for split in _HOLDOUT_SPLITS
    )
    return (
        counts_df.join(
            _compute_budget_ks_distances(daily_df, key, periods), key, "left"
        )
        .select(key, drift_rows)
        .filter((F.col("train_days") > 0) & (F.col("split_days") > 0))
    )


def _compute_budget_ks_distances(
    daily_df: DataFrame, key: str, periods: Periods
) -> DataFrame:
    """Compute the maximum difference between the training and each holdout split's budget CDF."""
    value_counts_df = (
        daily_df.filter(F.col(BUDGET_COLUMN).isNotNull())
        .groupBy(key, F.col(BUDGET_COLUMN).alias("value"))
        .agg(*[F.count_if(periods.in_any(split)).alias(split) for split in SPLITS])
    )

    def cdf_exclusive(split: str) -> Column:
        return F.try_divide(f"{split}_before", f"{split}_total")

    def cdf(split: str) -> Column:
        return F.try_divide(F.col(f"{split}_before") + F.col(split), f"{split}_total")

    cdf_diffs = {split: F.abs(cdf(split) - cdf("train")) for split in _HOLDOUT_SPLITS}

    def may_contain_max_diff(parent_window: WindowSpec) -> Column:
        """Prune bands by upper bound, reached if one split's budgets all precede the other's."""
        return F.greatest(
            *[
                F.greatest(
                    cdf(split) - cdf_exclusive("train"),
                    cdf("train") - cdf_exclusive(split),
                )
                >= F.max(diff).over(parent_window)
                for split, diff in cdf_diffs.items()
            ]
        )

    candidates_df = with_cumulative_weights(
        value_counts_df, [key], SPLITS, keep=may_contain_max_diff
    )
    distances = [
        F.max(diff).alias(f"{split}_distance") for split, diff in cdf_diffs.items()
    ]
    return candidates_df.groupBy(key).agg(*distances)
