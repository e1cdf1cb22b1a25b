"""Join days to the stored calendar, and check that the join neither drops nor duplicates rows.

No join here forces a broadcast. Spark broadcasts the calendar when its files are under the
session's broadcast threshold, and shuffles otherwise. With one row per date, the calendar is always
under the threshold in practice.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.errors import InputError, IntegrityError
from tillcast.functions import cells
from tillcast.operators.ranking import MAX_EXAMPLES


def require_valid_calendar(calendar: DataFrame) -> None:
    """Raise ``InputError`` for duplicate dates or missing weekdays, listing up to five dates."""
    date_counts = calendar.groupBy("calendar_date").agg(
        F.count("*").alias("rows"), F.count("day_of_week").alias("weekdays")
    )
    invalid = (
        date_counts.filter("rows > 1 OR weekdays = 0")
        .orderBy("calendar_date")
        .take(MAX_EXAMPLES)
    )
    if invalid:
        errors = [
            f"{row.calendar_date} {'is repeated' if row.rows > 1 else 'has no weekday'}"
            for row in invalid
        ]
        raise InputError(f"the calendar cannot be joined: {', '.join(errors)}")


def require_same_totals(before: DataFrame, after: DataFrame, step: str) -> None:
    """Raise ``IntegrityError`` if a step changed the row count or the sum of orders."""
    totals = [
        df.agg(
            F.lit(side).alias("side"), F.count("*").alias("rows"), F.sum("order_count")
        )
        for side, df in enumerate((before, after))
    ]
    (_, old_rows, old_sum), (_, new_rows, new_sum) = sorted(
        totals[0].union(totals[1]).collect()
    )
    if old_rows != new_rows or not math.isclose(
        old_sum or 0.0, new_sum or 0.0, rel_tol=1e-12
    ):
        raise IntegrityError(
            f"{step} turned {old_rows} rows with {old_sum} orders "
            f"into {new_rows} rows with {new_sum} orders"
        )


def with_calendar(days: DataFrame, calendar: DataFrame, *attributes: str) -> DataFrame:
    """Add calendar attributes, replacing columns of the same name. Unmatched days get nulls."""
    lookup = calendar.select("calendar_date", *attributes)
    join_condition = F.col("order_date") == F.col("calendar_date")
    return (
        days.drop(*attributes)
        .join(lookup, join_condition, "left")
        .drop("calendar_date")
    )


def with_weekday(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the calendar's ``day_of_week``. ``is_weekend`` is redundant with it and is omitted."""
    return with_calendar(days, calendar, "day_of_week")


def find_unmatched_days(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the rows whose ``order_date`` is not in the calendar."""
    return days.join(
        calendar, F.col("order_date") == F.col("calendar_date"), "left_anti"
    )


def find_shops_with_unmatched_days(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return shops with unmatched dates, with the date count and the first five as ``examples``."""
    dates = F.sort_array(F.collect_set("order_date"))
    return (
        find_unmatched_days(days, calendar)
        .groupBy("shop_id")
        .agg(
            F.size(dates).alias("uncovered_dates"),
            F.slice(dates, 1, MAX_EXAMPLES).alias("examples"),
        )
    )


def count_unmatched_rows(
    days: DataFrame, calendar: DataFrame, key: str = "merchant_id"
) -> DataFrame:
    """Count total rows, rows with no calendar match and affected shops per ``key``."""
    is_unmatched = F.col("calendar_date").isNull()
    return (
        days.join(calendar, F.col("order_date") == F.col("calendar_date"), "left")
        .groupBy(key)
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(is_unmatched).alias("missing_dates_in_calendar"),
            F.count_distinct(F.when(is_unmatched, F.col("shop_id"))).alias(
                "affected_shops"
            ),
        )
    )


def find_missing_calendar_dates(
    stored: DataFrame, raw: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return stored or raw dates missing from the calendar, with their row and shop counts."""
    shop_dates = stored.select(
        "shop_id", "order_date", F.lit(True).alias("is_stored")
    ).union(raw.select("shop_id", cells.as_day(F.col("order_date")), F.lit(False)))
    return (
        find_unmatched_days(shop_dates, calendar)
        .groupBy("order_date")
        .agg(
            F.count_if("is_stored").alias("stored_rows"),
            F.count_if(~F.col("is_stored")).alias("raw_rows"),
            F.count_distinct("shop_id").alias("shops"),
        )
        .filter(F.col("order_date").isNotNull())
    )
