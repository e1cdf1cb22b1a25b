"""Order metrics and rounding rules for reports.

Spark's ``round`` and ``bround`` use a double's shortest decimal representation. These helpers scale
first and then round to an integer, which is exact for a quotient of integers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_TOTALS = ("total_days", "valid_orders_days", "sum_orders")


def order_totals() -> list[Column]:
    """Aggregate total days, non-null days and total orders. Nulls are never treated as zero."""
    return [
        F.count("*").alias("total_days"),
        F.count("order_count").alias("valid_orders_days"),
        F.sum("order_count").alias("sum_orders"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name, to roll up partial aggregates."""
    return [F.sum(name).alias(name) for name in columns]


def mean_orders() -> Column:
    """Compute the unrounded mean from :func:`order_totals`, aliased as ``avg_orders``."""
    return F.try_divide("sum_orders", "valid_orders_days").alias("avg_orders")


def mean_orders_half_up() -> Column:
    """Return the mean rounded half up to 2 decimals: 41 orders in 40 days give 1.03."""
    return (F.round(_mean_in_hundredths()) / 100).alias("avg_orders")


def mean_orders_half_even() -> Column:
    """Return the mean rounded half to even to 2 decimals: 41 orders in 40 days give 1.02."""
    return (F.rint(_mean_in_hundredths()) / 100).alias("avg_orders")


def _mean_in_hundredths() -> Column:
    return F.try_divide(F.col("sum_orders") * 100, F.col("valid_orders_days"))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round ``value`` to ``decimals`` places using half-to-even rounding, matching NumPy."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return F.try_divide(numerator * 100.0, denominator)


def abs_error(prediction_col: str) -> Column:
    """Return the absolute error between ``order_count`` and a prediction column."""
    return F.abs(F.col("order_count") - F.col(prediction_col))
