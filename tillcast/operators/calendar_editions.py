"""Validate delivered calendar editions against the stored history before adopting one.

Nearly every edition has exactly one valid row for nearly every date. The audits therefore join days
only to missing, duplicate or invalid entries, avoiding a cross join of days and editions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import cells
from tillcast.functions.measures import sum_columns
from tillcast.functions.periods import WEEKDAYS
from tillcast.functions.shaping import first_matching_key, or_zero

SUM_TOLERANCE = 1e-5


def parse_calendar(raw_calendar: DataFrame) -> DataFrame:
    """Parse raw calendar rows into typed columns, setting out-of-domain values to null."""
    domains = {"day_of_week": WEEKDAYS, "is_weekend": (0, 1)}
    numeric_cols = {name: cells.as_number(F.col(name)) for name in domains}
    validated_cols = {
        name: F.when(F.col(name).isin(*allowed), F.col(name).cast("int"))
        for name, allowed in domains.items()
    }
    parsed = raw_calendar.withColumn(
        "calendar_date", cells.as_day(F.col("calendar_date"))
    )
    return parsed.withColumns(numeric_cols).withColumns(validated_cols)


def check_join_safety(
    days: DataFrame, raw_calendar: DataFrame, key: str = "merchant_id"
) -> DataFrame:
    """Report, per edition and ``key``, whether the weekday join is safe and the reason if not."""
    editions = _edition_names(raw_calendar)
    entries = _summarise_edition_dates(raw_calendar)
    dates = days.select(key, "order_date").distinct()
    invalid_counts = (
        _find_invalid_matches(dates, entries, editions)
        .groupBy("edition", key)
        .agg(
            F.count_if(F.col("calendar_rows") == 0).alias("uncovered_dates"),
            F.count_if("bad_weekday").alias("bad_weekday_dates"),
        )
    )
    duplicate_counts = entries.groupBy("edition").agg(
        F.count_if(F.col("calendar_rows") > 1).alias("repeated_dates")
    )
    count_cols = {
        "repeated_date": "repeated_dates",
        "uncovered_date": "uncovered_dates",
        "bad_weekday": "bad_weekday_dates",
    }
    status = first_matching_key(
        {name: F.col(count) > 0 for name, count in count_cols.items()}, "ok"
    )
    return (
        _explode_editions(dates.select(key).distinct(), editions)
        .join(invalid_counts, ["edition", key], "left")
        .join(duplicate_counts, "edition", "left")
        .select(
            "edition", key, *map(or_zero, count_cols.values()), status.alias("verdict")
        )
    )


def measure_join_fan_out(
    days: DataFrame, raw_calendar: DataFrame, key: str = "merchant_id"
) -> DataFrame:
    """Return row counts and order totals per ``key`` before and after a left join to each edition.

    The full join is never executed: a date listed n times adds its rows and orders n - 1 times.
    """
    editions = _edition_names(raw_calendar)
    daily_totals = days.groupBy(key, "order_date").agg(
        F.count("*").alias("rows_before"), F.sum("order_count").alias("sum_before")
    )
    extra_rows = F.col("calendar_rows") - 1
    fan_out = (
        daily_totals.join(
            _summarise_edition_dates(raw_calendar).filter(extra_rows > 0), "order_date"
        )
        .groupBy("edition", key)
        .agg(
            F.sum(F.col("rows_before") * extra_rows).alias("rows_difference"),
            F.sum(F.col("sum_before") * extra_rows).alias("sum_difference"),
        )
    )
    totals = daily_totals.groupBy(key).agg(*sum_columns("rows_before", "sum_before"))
    is_identical = (F.col("rows_difference") == 0) & (
        F.abs("sum_difference") < SUM_TOLERANCE
    )
    return (
        _explode_editions(totals, editions)
        .join(fan_out, ["edition", key], "left")
        .fillna(0, ["rows_difference", "sum_difference"])
        .select(
            "edition",
            key,
            "rows_before",
            (F.col("rows_before") + F.col("rows_difference")).alias("rows_after"),
            "sum_before",
            (F.col("sum_before") + F.col("sum_difference")).alias("sum_after"),
            "rows_difference",
            "sum_difference",
            F.when(is_identical, "identical").otherwise("fan_out").alias("status"),
        )
    )


def find_days_without_weekday(days: DataFrame, raw_calendar: DataFrame) -> DataFrame:
    """Return, per edition, the days that have no calendar row or a null weekday."""
    matches = _find_invalid_matches(
        days, _summarise_edition_dates(raw_calendar), _edition_names(raw_calendar)
    )
    reason = first_matching_key(
        {
            "no_calendar_row": F.col("calendar_rows") == 0,
            "null_weekday": F.col("null_weekday"),
        }
    )
    return matches.select(
        "edition", "shop_id", "order_date", "order_count", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def _edition_names(raw_calendar: DataFrame) -> Column:
    """Return the array of distinct edition names as a scalar subquery."""
    return raw_calendar.agg(F.collect_set("edition")).scalar()


def _explode_editions(df: DataFrame, editions: Column) -> DataFrame:
    return df.withColumn("editions", editions).withColumn(
        "edition", F.explode("editions")
    )


def _summarise_edition_dates(raw_calendar: DataFrame) -> DataFrame:
    """Return the row count and the null and invalid weekday flags per edition and date."""
    weekday = F.col("weekday")
    parsed = raw_calendar.select(
        "edition",
        cells.as_day(F.col("calendar_date")).alias("order_date"),
        cells.as_number(F.col("day_of_week")).alias("weekday"),
    )
    return (
        parsed.filter(F.col("order_date").isNotNull())
        .groupBy("edition", "order_date")
        .agg(
            F.count("*").alias("calendar_rows"),
            F.bool_or(weekday.isNull()).alias("null_weekday"),
            F.bool_or(weekday.isNull() | ~weekday.isin(*WEEKDAYS)).alias("bad_weekday"),
        )
    )


def _find_invalid_matches(
    df: DataFrame, entries: DataFrame, editions: Column
) -> DataFrame:
    """Pair each row with the editions in which its date is missing or has an invalid weekday."""

    def missing_entry(edition: Column) -> Column:
        return F.struct(
            edition.alias("edition"),
            F.lit(0).cast("long").alias("calendar_rows"),
            F.lit(False).alias("null_weekday"),
            F.lit(False).alias("bad_weekday"),
        )

    entry = F.struct("edition", "calendar_rows", "null_weekday", "bad_weekday")
    by_date = entries.groupBy("order_date").agg(
        F.collect_list(F.when(F.col("bad_weekday"), entry)).alias("unusable"),
        F.collect_list("edition").alias("listing"),
    )
    invalid = F.concat(
        "unusable", F.transform(F.array_except("editions", "listing"), missing_entry)
    )
    by_date = by_date.withColumn("editions", editions).withColumn("irregular", invalid)
    joined = df.join(by_date.select("order_date", "irregular"), "order_date", "left")
    return joined.withColumn("editions", editions).select(
        *df.columns,
        F.inline(F.coalesce("irregular", F.transform("editions", missing_entry)))
    )
