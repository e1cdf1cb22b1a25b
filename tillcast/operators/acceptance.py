"""Validate delivered files and splits before they are used for training and testing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.errors import InputError
from tillcast.functions.periods import DEFAULT_PERIODS, SPLITS
from tillcast.functions.shaping import first_matching_key, alias_columns, explode_rows
from tillcast.operators.ranking import MAX_EXAMPLES, top_n_per_group
from tillcast.schemas import DATASET_KEY

RELEASED = "released"


@dataclass(frozen=True)
class SplitSizes:
    """Expected total and labelled days for a shop's three splits in time order; None means any."""

    expected_days: Sequence[int | None] = (None, None, None)
    expected_known: Sequence[int | None] = (None, None, None)

    def of_split(self) -> dict[str, Column]:
        """Return columns with both expected sizes for a row's ``split``."""
        return {
            name: F.coalesce(
                *[
                    F.when(F.col("split") == split, size)
                    for split, size in zip(SPLITS, sizes)
                ]
            ).cast("long")
            for name, sizes in vars(self).items()
        }


ANY_SIZE = SplitSizes()
FULL_SIZE = SplitSizes(
    (DEFAULT_PERIODS.train_days, *[DEFAULT_PERIODS.holdout_days] * 2)
)


def require_split_sizes(
    days: DataFrame, sizes: SplitSizes, splits: Sequence[str]
) -> None:
    """Raise ``InputError`` if any of a shop's ``splits`` differs from its expected size.

    A missing split counts as having zero days.
    """
    if all(size is None for size in (*sizes.expected_days, *sizes.expected_known)):
        return
    actual_sizes = explode_rows(
        {
            "split": split,
            "days": F.count_if(F.col("split") == split),
            "known": F.count(F.when(F.col("split") == split, F.col("order_count"))),
        }
        for split in splits
    )
    shop_sizes = days.groupBy("shop_id").agg(actual_sizes).withColumns(sizes.of_split())
    mismatches = shop_sizes.filter("days != expected_days OR known != expected_known")
    errors = [
        f"shop {row.shop_id}, {row['split']}: {row.days} days ({row.known} with a count), "
        f"expected {_format_size(row.expected_days)} ({_format_size(row.expected_known)})"
        for row in mismatches.orderBy(*DATASET_KEY).take(MAX_EXAMPLES)
    ]
    if errors:
        raise InputError("; ".join(errors))


def with_unused_reason(files: DataFrame) -> DataFrame:
    """Add the reason a file is unused: ``unknown_shop``, ``unknown_split`` or ``superseded``.

    The ``reason`` is null for the latest file of each shop and split, whether it is valid or not.
    """
    newest_first = [F.desc("received_at"), F.desc("file_id")]
    latest = top_n_per_group(files, DATASET_KEY, newest_first, 1).select(
        "file_id", "place"
    )
    reasons = {
        "unknown_shop": F.col("shop_id").isNull(),
        "unknown_split": F.col("split").isNull() | ~F.col("split").isin(*SPLITS),
        "superseded": F.col("place").isNull(),
    }
    joined = files.join(latest, "file_id", "left")
    return joined.withColumn("reason", first_matching_key(reasons)).drop("place")


def assign_file_statuses(
    files: DataFrame, prepared: DataFrame, sizes: SplitSizes
) -> DataFrame:
    """Add ``status`` and actual and expected sizes to the output of :func:`with_unused_reason`.

    A shop's three latest files are ``released`` together or not at all. Unless ``expected_known``
    is set, a validation or test file must have an order count for every day.
    """
    file_stats = prepared.groupBy("file_id").agg(
        F.count("*").alias("total_days"),
        F.count("order_count").alias("valid_orders_days"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    latest = files.filter(F.col("reason").isNull()).join(file_stats, "file_id", "left")
    total_days = F.col("total_days")
    valid_days = F.col("valid_orders_days")
    shop_window = Window.partitionBy("shop_id")
    ordered_window = shop_window.orderBy(
        F.array_position(F.lit(list(SPLITS)), F.col("split"))
    )
    prev_end = F.max("last_date").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    required_days = F.coalesce(
        "expected_known", F.when(F.col("split") != "train", total_days)
    )
    faults = {
        "rejected": total_days.isNull(),
        "wrong_size": total_days != F.col("expected_days"),
        "missing_target": valid_days != required_days,
        "out_of_order": F.col("first_date") <= prev_end,
    }
    valid_file_count = F.count_if(F.col("reason").isNull()).over(shop_window)
    release_status = F.when(valid_file_count == len(SPLITS), RELEASED).otherwise("held")
    validated = latest.select("*", *alias_columns(sizes.of_split()))
    validated = validated.withColumn("reason", first_matching_key(faults))
    validated = validated.withColumn("reason", F.coalesce("reason", release_status))
    unused = files.filter(F.col("reason").isNotNull())
    all_files = validated.unionByName(unused, allowMissingColumns=True)
    return all_files.withColumnRenamed("reason", "status")


def _format_size(size: int | None) -> int | str:
    return "any" if size is None else size
