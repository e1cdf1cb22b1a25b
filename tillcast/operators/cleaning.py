"""Clean raw rows and decide which datasets are accepted.

A dataset is one sender's data for one split. There are two severities. A *fault*, such as an
invalid promo or conflicting rows for one day, rejects the entire dataset. An invalid order count is
only set to null and flagged. Values are never imputed.

Clean rows are ``select_accepted_days(validate_days(raw))``, and the reports are built on the same
day summaries. Rows are first reduced to one per dataset and day with map-side aggregation, so
duplicate, conflicting or undated rows cannot cause task skew.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import cells
from tillcast.functions.measures import sum_columns
from tillcast.functions.shaping import first_matching_key
from tillcast.operators.calendar_joins import with_weekday
from tillcast.operators.ranking import MAX_EXAMPLES, top_n_per_group
from tillcast.schemas import BUDGET_COLUMN, DATA_COLUMNS, DATASET_KEY, NUMERIC_COLUMNS

# A rejected dataset is reported with the first of these faults that any of its rows has.
FAULTS = (
    "bad_promo",
    "bad_date",
    "date_conflict",
    "budget_text",
    "negative_budget",
    "count_text",
    "uncovered_date",
)
# Maps each cell-level fault to its column. The other faults are detected at day level.
FAULT_COLUMNS = {
    "bad_promo": "promo",
    "bad_date": "order_date",
    "budget_text": BUDGET_COLUMN,
    "negative_budget": BUDGET_COLUMN,
    "count_text": "order_count",
}


@dataclass(frozen=True)
class CleaningRules:
    """The promo parser, the cell faults to check, and whether order counts must be integers."""

    read_promo: Callable[[Column], Column]
    cell_faults: tuple[str, ...]
    whole_counts: bool

    def faults(self) -> dict[str, Column]:
        """Return each enabled cell fault's condition, over the columns of :func:`parse_cells`."""
        conditions = {
            "bad_promo": F.col("promo").isNull(),
            "bad_date": F.col("order_date").isNull(),
            "budget_text": junk(BUDGET_COLUMN).isNotNull(),
            "negative_budget": F.col(BUDGET_COLUMN) < 0,
            "count_text": junk("order_count").isNotNull(),
        }
        return {name: conditions[name] for name in self.cell_faults}

    def count_is_invalid(self) -> Column:
        """Return whether ``order_count`` is invalid. A null count is not considered invalid."""
        count = F.col("order_count")
        is_invalid = (
            (count < 0) | ~cells.is_whole(count) if self.whole_counts else count < 0
        )
        return F.coalesce(is_invalid, F.lit(False))

    def repaired_count(self) -> dict[str, Column]:
        """Return ``order_count`` with invalid values nulled, and the ``orders_invalid`` flag."""
        is_invalid = self.count_is_invalid()
        return {
            "order_count": F.when(~is_invalid, F.col("order_count")),
            "orders_invalid": is_invalid.cast("int"),
        }


STRICT_RULES = CleaningRules(
    cells.as_promo_flag, tuple(FAULT_COLUMNS), whole_counts=True
)
LENIENT_RULES = CleaningRules(
    cells.as_promo_code, ("bad_promo", "bad_date"), whole_counts=False
)


@cache
def sent(name: str) -> Column:
    """Return a cell's raw text, as preserved by :func:`parse_cells`."""
    return F.col(f"sent_{name}")


@cache
def junk(name: str) -> Column:
    """Return the raw text of a numeric cell that is present but unparseable, otherwise null."""
    return F.when(F.col(name).isNull() & ~cells.is_missing(sent(name)), sent(name))


def is_missing(name: str) -> Column:
    """Return whether a numeric cell is missing, as opposed to a number or unparseable text."""
    return F.col(name).isNull() & cells.is_missing(sent(name))


def parse_cells(raw: DataFrame, rules: CleaningRules = STRICT_RULES) -> DataFrame:
    """Parse the six string columns, with null for unparseable values, and keep the raw text."""
    passthrough_cols = [name for name in raw.columns if name not in DATA_COLUMNS]
    return raw.select(*passthrough_cols, *_typed_cells(rules))


def drop_duplicates(parsed: DataFrame, keys: Sequence[str] = DATASET_KEY) -> DataFrame:
    """Deduplicate parsed rows, recording the number of occurrences in ``copies``.

    Duplicates have the same date text and promo text, and their other cells are equal numbers, both
    missing, or the same text: ``85`` matches ``85.0``, but ``yes`` does not match ``1``. The raw
    text of a numeric cell is kept only if it is unparseable.
    """
    return parsed.groupBy(
        *keys,
        sent("order_date"),
        sent("promo"),
        *[junk(name).alias(f"sent_{name}") for name in NUMERIC_COLUMNS],
        *DATA_COLUMNS,
    ).agg(F.count("*").alias("copies"))


@cache
def fingerprint() -> Column:
    """Return a 64-bit row hash that is equal for duplicates, as defined by :func:`drop_duplicates`.

    Hashes are only compared within one dataset and day, so the chance of a collision hiding a
    conflict is 2**-64 regardless of table size. Nulls are replaced with sentinel values because the
    hash skips them.
    """
    text_cols = [sent("order_date"), sent("promo"), *map(junk, NUMERIC_COLUMNS)]
    return F.xxhash64(
        *[F.coalesce(text, F.lit("")) for text in text_cols],
        *[F.coalesce(name, F.lit(math.nan)) for name in NUMERIC_COLUMNS],
    )


def summarise_days(
    raw: DataFrame,
    calendar: DataFrame | None = None,
    keys: Sequence[str] = DATASET_KEY,
    rules: CleaningRules = STRICT_RULES,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate raw rows to one per dataset and day; undated rows are grouped under a null date.

    ``fault`` is the index in ``FAULTS`` of the day's first fault; ``uncovered_date`` is only
    checked if a ``calendar`` is given. The parsed values and ``passthrough_cols`` are only
    meaningful where ``fault`` is null.
    """
    values = {
        name: F.col(name) for name in (*passthrough_cols, "promo", *NUMERIC_COLUMNS)
    }
    values["visits"] = cells.as_long(sent("visits"), F.col("visits"))
    values["text_promo"] = cells.is_yes(sent("promo"))
    conflict = F.min("fingerprint") != F.max("fingerprint")
    fault = F.least(
        F.min(_first_fault_index(rules.faults())),
        _first_fault_index({"date_conflict": conflict}),
    )
    days = (
        parse_cells(raw, rules)
        .withColumn("fingerprint", fingerprint())
        .groupBy(*keys, "order_date")
        .agg(
            F.count("*").alias("raw_rows"),
            fault.alias("fault"),
            *[F.max(value).alias(name) for name, value in values.items()],
        )
    )
    if calendar is None:
        return days
    calendar_fault = _first_fault_index(
        {"uncovered_date": F.col("day_of_week").isNull()}
    )
    joined = with_weekday(days, calendar)
    return joined.withColumn("fault", F.coalesce("fault", calendar_fault)).drop(
        "day_of_week"
    )


def validate_days(
    raw: DataFrame,
    calendar: DataFrame | None = None,
    keys: Sequence[str] = DATASET_KEY,
    rules: CleaningRules = STRICT_RULES,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return day summaries with an ``accepted`` flag, true if no day in the dataset has a fault."""
    days = summarise_days(raw, calendar, keys, rules, passthrough_cols)
    # Partitioning by sender avoids a shuffle in the cross-split checks, and here too if the input
    # is already partitioned by sender. The range frame covers exactly the current row's dataset.
    sender_window = Window.partitionBy(keys[0]).orderBy(*keys)
    dataset_window = sender_window.rangeBetween(Window.currentRow, Window.currentRow)
    return days.withColumn("accepted", F.count("fault").over(dataset_window) == 0)


def select_accepted_days(
    days: DataFrame,
    columns: Sequence[str] = DATASET_KEY,
    rules: CleaningRules = STRICT_RULES,
) -> DataFrame:
    """Return clean rows of datasets accepted by :func:`validate_days`, with ``columns`` first."""
    cleaned = days.filter("accepted").withColumns(rules.repaired_count())
    return cleaned.select(*columns, *DATA_COLUMNS, "orders_invalid")


def aggregate_accepted_datasets(
    days: DataFrame, *measures: Column, keys: Sequence[str] = DATASET_KEY
) -> DataFrame:
    """Aggregate day summaries per dataset, and keep the datasets without a fault."""
    datasets = days.groupBy(*keys).agg(F.count("fault").alias("faulty_days"), *measures)
    return datasets.filter(F.col("faulty_days") == 0).drop("faulty_days")


def dataset_verdicts(
    raw: DataFrame, calendar: DataFrame, keys: Sequence[str] = DATASET_KEY
) -> DataFrame:
    """Return each dataset's first fault, or ``ok``, and the count of deduplicated rows with it."""
    days = (
        drop_duplicates(parse_cells(raw), keys)
        .groupBy(*keys, "order_date")
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.count("order_date").alias("versions"),
            *[
                F.count_if(fault).alias(name)
                for name, fault in STRICT_RULES.faults().items()
            ],
        )
    )
    versions = F.col("versions")
    day_faults = {
        "date_conflict": F.when(versions > 1, versions),
        "uncovered_date": F.when(F.col("day_of_week").isNull(), versions),
    }
    totals = {name: F.sum(name) for name in FAULTS}
    status = first_matching_key(
        {name: count > 0 for name, count in totals.items()}, "ok"
    )
    faulty_rows = F.coalesce(
        *[F.when(count > 0, count) for count in totals.values()], F.lit(0)
    )
    return (
        with_weekday(days, calendar)
        .withColumns(day_faults)
        .groupBy(*keys)
        .agg(
            *sum_columns("raw_rows"),
            status.alias("verdict"),
            faulty_rows.alias("faulty_rows"),
        )
    )


def cleaning_counts(
    days: DataFrame,
    keys: Sequence[str] = DATASET_KEY,
    rules: CleaningRules = STRICT_RULES,
) -> DataFrame:
    """Count the changes made by each rule and the remaining nulls per accepted dataset."""
    count = F.col("order_count")
    is_invalid = rules.count_is_invalid()
    return aggregate_accepted_datasets(
        days,
        *sum_columns("raw_rows"),
        F.count("*").alias("cleaned_rows"),
        (F.sum("raw_rows") - F.count("*")).alias("duplicates_removed"),
        F.count_if("text_promo").alias("promo_modified"),
        F.count_if(count < 0).alias("negative_orders_modified"),
        F.count_if(is_invalid & ~cells.is_whole(count)).alias(
            "fractional_orders_modified"
        ),
        F.count_if(is_invalid).alias("orders_invalid_count"),
        F.count_if(F.col(BUDGET_COLUMN).isNull()).alias("missing_budget"),
        F.count_if(is_invalid | count.isNull()).alias("missing_orders"),
        keys=keys,
    )


def count_faulty_cells(
    raw: DataFrame,
    keys: Sequence[str] = DATASET_KEY,
    rules: CleaningRules = STRICT_RULES,
) -> DataFrame:
    """Count faulty ``rows`` per group, cell-level ``fault`` and raw ``cell_text``."""
    fault_cols = [
        F.when(fault, F.struct(sent(FAULT_COLUMNS[name]).alias("cell_text"))).alias(
            name
        )
        for name, fault in rules.faults().items()
    ]
    return (
        parse_cells(raw, rules)
        .select(*keys, *fault_cols)
        .unpivot(list(keys), list(rules.cell_faults), "fault", "hit")
        .filter(F.col("hit").isNotNull())
        .groupBy(*keys, "fault", "hit.cell_text")
        .agg(F.count("*").alias("rows"))
    )


def find_datasets_with_faulty_cells(
    days: DataFrame, keys: Sequence[str] = DATASET_KEY
) -> DataFrame:
    """Return keys of rejected datasets that may need examples from :func:`count_faulty_cells`."""
    return (
        days.filter(F.col("fault").isin(*map(FAULTS.index, FAULT_COLUMNS)))
        .select(*keys)
        .distinct()
    )


def fault_name() -> Column:
    """Map a day summary's ``fault`` index to its name."""
    return F.get(F.lit(list(FAULTS)), F.col("fault"))


def rejected_datasets(
    cell_faults: DataFrame, days: DataFrame, keys: Sequence[str] = DATASET_KEY
) -> DataFrame:
    """Return each rejected dataset with its first ``fault`` and up to five offending ``examples``.

    Day summaries omit raw text to stay small, so the text comes from :func:`count_faulty_cells`.
    """
    name = fault_name()
    day_faults = days.filter(~name.isin(*FAULT_COLUMNS)).select(
        *keys, name, days.order_date.cast("string")
    )
    rank = F.array_position(F.lit(list(FAULTS)), F.col("fault"))
    all_faults = cell_faults.drop("rows").union(day_faults).withColumn("rank", rank)
    top_faults = top_n_per_group(all_faults, keys, ["rank", "cell_text"], MAX_EXAMPLES)
    sorted_faults = F.sort_array(
        F.collect_list(F.struct("place", "fault", "cell_text"))
    )
    first_fault = F.col("hits")[0]["fault"]
    examples = F.filter("hits", lambda entry: entry["fault"] == first_fault)[
        "cell_text"
    ]
    datasets = top_faults.groupBy(*keys).agg(sorted_faults.alias("hits"))
    return datasets.select(
        *keys, first_fault.alias("fault"), examples.alias("examples")
    )


@cache
def _typed_cells(rules: CleaningRules) -> tuple[Column, ...]:
    return (
        *[F.col(name).alias(f"sent_{name}") for name in DATA_COLUMNS],
        cells.as_day(F.col("order_date")).alias("order_date"),
        rules.read_promo(F.col("promo")).alias("promo"),
        *[cells.as_number(F.col(name)).alias(name) for name in NUMERIC_COLUMNS],
    )


def _first_fault_index(faults: Mapping[str, Column]) -> Column:
    """Return the index in ``FAULTS`` of the first given fault whose condition is true."""
    return first_matching_key(
        {FAULTS.index(name): condition for name, condition in faults.items()}
    )
