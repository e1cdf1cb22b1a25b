"""Column expressions for building and searching numeric array literals."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(numbers: Sequence[float]) -> Column:
    """Build a non-empty constant array, passed to the JVM as one string rather than per element."""
    serialised = ",".join(repr(float(number)) for number in numbers)
    return F.split(F.lit(serialised), ",").cast("array<double>")


def count_edges_below(value: Column, edges: Sequence[float]) -> Column:
    """Count the ``edges`` below ``value`` by binary search. Edges must be sorted ascending."""
    if not len(edges):
        return F.lit(0)
    edge_array = constant_array(edges)
    steps = constant_array(
        [2**power for power in reversed(range(len(edges).bit_length()))]
    )

    def advance(offset: Column, step: Column) -> Column:
        return F.when(
            F.get(edge_array, offset + step - 1) < value, offset + step
        ).otherwise(offset)

    return F.aggregate(steps.cast("array<int>"), F.lit(0), advance)
