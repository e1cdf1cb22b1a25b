"""Column expression helpers for conditional labels, arrays and row expansion."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its mapping key."""
    return [column.alias(name) for name, column in columns.items()]


def first_matching_key(cases: Mapping[Any, Column], otherwise: Any = None) -> Column:
    """Return the key of the first true condition. Null conditions are treated as false."""
    (label, condition), *rest = cases.items()
    result = F.when(condition, label)
    for label, condition in rest:
        result = result.when(condition, label)
    return result.otherwise(otherwise)


def all_matching_keys(cases: Mapping[Any, Column]) -> Column:
    """Return an array of the keys of all true conditions, in mapping order."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in cases.items()])
    )


def join_with_commas(values: Column) -> Column:
    """Format an array as a comma-separated string."""
    return F.array_join(values.cast("array<string>"), ",")


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Generate one output row per mapping of column names to expressions or literals."""
    structs = [
        F.struct([F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return F.inline(F.array(*structs))


def with_pushdown_barrier(**columns: Column) -> Column:
    """Select expensive columns so that predicate pushdown cannot cause them to be recomputed.

    Spark pushes a filter through a projection by inlining the expression of each referenced column,
    once per reference. It never does this through a generator, even one that emits a single row.
    """
    return explode_rows([columns])


def or_zero(name: str) -> Column:
    """Replace nulls with zero, preserving the column name."""
    return F.coalesce(name, F.lit(0)).alias(name)


def assert_condition(condition: Column, message: Column) -> Column:
    """Build a filter that keeps every row but fails the query if one violates ``condition``.

    This must be a filter: column pruning removes a check in a column that is not read downstream.
    """
    return F.when(condition, True).otherwise(F.raise_error(message).cast("boolean"))
