"""Week and month expressions, and the chronological train, validation and test splits."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLITS = ("train", "validation", "test")
WEEKDAYS = tuple(range(7))
# Polish weekday names used in reports, from Monday (0) to Sunday (6).
WEEKDAY_NAMES = (
    "poniedziałek",
    "wtorek",
    "środa",
    "czwartek",
    "piątek",
    "sobota",
    "niedziela",
)


@dataclass(frozen=True)
class Periods:
    """Split boundaries and the expected days per split for a shop with complete history.

    Boundaries are fixed dates shared by all shops, so missing days and null counts never shift them.
    The predicates compare ``order_date`` directly to allow predicate pushdown.
    """

    validation_start: date = date(2024, 9, 9)
    test_start: date = date(2024, 12, 2)
    train_days: int = 252
    holdout_days: int = 84

    def __post_init__(self) -> None:
        if self.validation_start > self.test_start:
            raise ValueError(
                "the validation period must not start after the test period"
            )

    def in_train(self) -> Column:
        return F.col("order_date") < F.lit(self.validation_start)

    def in_validation(self) -> Column:
        return ~self.in_train() & ~self.in_test()

    def in_test(self) -> Column:
        return F.col("order_date") >= F.lit(self.test_start)

    def in_any(self, *splits: str) -> Column:
        predicates = dict(
            zip(SPLITS, (self.in_train, self.in_validation, self.in_test))
        )
        return reduce(or_, [predicates[split]() for split in splits])

    def split(self) -> Column:
        """Return the name of the split containing ``order_date``, aliased as ``split``."""
        name = (
            F.when(self.in_train(), "train")
            .when(self.in_test(), "test")
            .otherwise("validation")
        )
        return name.alias("split")


DEFAULT_PERIODS = Periods()


def week_start(date_col: str) -> Column:
    """Return the Monday of the week containing the date."""
    return F.date_sub(date_col, F.weekday(date_col))


def month_number(date_col: str) -> Column:
    """Return the month as a YYYYMM integer, which is much cheaper to group by than a string."""
    return F.year(date_col) * 100 + F.month(date_col)


def month_label(number: Column) -> Column:
    """Format a :func:`month_number` as ``YYYY-MM``."""
    digits = F.lpad(number.cast("string"), 6, "0")
    return F.concat(F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 2))


def weekday_name(weekday: Column, names: Sequence[str] = WEEKDAY_NAMES) -> Column:
    """Return the name for a weekday index from 0 to 6, or null for any other value."""
    return F.get(F.lit(list(names)), weekday)
