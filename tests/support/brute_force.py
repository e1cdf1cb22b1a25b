"""Brute-force reference implementations used to verify the distributed models."""

import numpy as np
import pandas as pd

from tillcast.schemas import BUDGET_COLUMN


def load_history(data_dir):
    """Load daily orders sorted by shop and date, and add the ``split`` column."""
    df = pd.read_parquet(f"{data_dir}/daily_orders.parquet")
    df = sort_by_key(df.astype({BUDGET_COLUMN: float, "order_count": float}))
    dates = df.order_date.astype(str)
    df["split"] = np.select(
        [dates < "2024-09-09", dates < "2024-12-02"], ["train", "validation"], "test"
    )
    return df


def sort_by_key(df):
    return df.sort_values(["shop_id", "order_date"], ignore_index=True)


def filter_training_days(df):
    return df[(df.split == "train") & df.order_count.notna()]


def encode(df, train_df):
    """Build the feature matrix: budget, one-hot weekday, promo and, if present, ``recent_avg``."""
    budgets = train_df[BUDGET_COLUMN].dropna()
    weekday = pd.to_datetime(df.order_date).dt.weekday
    columns = [
        df[BUDGET_COLUMN].fillna(budgets.median() if len(budgets) else 0.0),
        *[weekday == day for day in range(7)],
        df.promo,
    ]
    if "recent_avg" in df:
        columns.append(df.recent_avg.fillna(train_df.order_count.median()))
    return np.column_stack(columns).astype(float)


def predict_with_exact_tree(train_df, df, depth=3):
    """Fit a regression tree on ``train_df`` by exhaustive split search and predict for ``df``."""
    return _predict_subtree(
        encode(train_df, train_df),
        train_df.order_count.to_numpy(),
        encode(df, train_df),
        depth,
    )


def mae(df, predictions):
    return np.nanmean(np.abs(df.order_count.to_numpy() - predictions))


def _predict_subtree(x_train, y_train, x_eval, depth):
    predictions = np.full(len(x_eval), y_train.mean())
    splits = [
        _find_best_split(x_train[:, feature], y_train) + (feature,)
        for feature in range(x_train.shape[1])
    ]
    error, threshold, feature = min(splits, key=lambda split: round(split[0], 6))
    if depth > 0 and np.isfinite(error) and np.ptp(y_train) > 0:
        for compare in (np.less_equal, np.greater):
            train_mask = compare(x_train[:, feature], threshold)
            eval_mask = compare(x_eval[:, feature], threshold)
            predictions[eval_mask] = _predict_subtree(
                x_train[train_mask], y_train[train_mask], x_eval[eval_mask], depth - 1
            )
    return predictions


def _find_best_split(feature_values, targets):
    """Return the sum of squared errors and the threshold of the best split on one feature."""
    distinct, bin_indices = np.unique(feature_values, return_inverse=True)
    if len(distinct) == 1:
        return np.inf, None
    cum_count, cum_sum = (
        np.bincount(bin_indices, weights).cumsum() for weights in (None, targets)
    )
    explained = cum_sum[:-1] ** 2 / cum_count[:-1] + (
        cum_sum[-1] - cum_sum[:-1]
    ) ** 2 / (cum_count[-1] - cum_count[:-1])
    best = explained.argmax()
    return (targets**2).sum() - explained[best], (
        distinct[best] + distinct[best + 1]
    ) / 2
