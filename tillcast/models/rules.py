"""Extract human-readable decision rules from a fitted tree."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.periods import WEEKDAYS
from tillcast.functions.shaping import first_matching_key
from tillcast.models.features import TARGET, WEEKDAY_INPUTS
from tillcast.models.forecaster import Forecaster
from tillcast.schemas import BUDGET_COLUMN


@dataclass(frozen=True)
class Rule:
    """The conditions that define one leaf. A budget bound of None means unbounded."""

    budget_above: float | None
    budget_up_to: float | None
    weekdays: tuple[int, ...]
    promos: tuple[int, ...]

    @classmethod
    def from_bounds(cls, bounds: Mapping[str, tuple[float, float]]) -> "Rule":
        unbounded = (-math.inf, math.inf)

        def is_in_bounds(name: str, value: int) -> bool:
            lower_bound, upper_bound = bounds.get(name, unbounded)
            return lower_bound < value <= upper_bound

        def allows_weekday(day: int) -> bool:
            return all(
                is_in_bounds(name, int(i == day))
                for i, name in enumerate(WEEKDAY_INPUTS)
            )

        return cls(
            *[
                None if math.isinf(bound) else bound
                for bound in bounds.get(BUDGET_COLUMN, unbounded)
            ],
            weekdays=tuple(filter(allows_weekday, WEEKDAYS)),
            promos=tuple(promo for promo in (0, 1) if is_in_bounds("promo", promo)),
        )

    def covers(self, budget: Column) -> Column:
        predicate = F.col("day_of_week").isin(*self.weekdays) & F.col("promo").isin(
            *self.promos
        )
        if self.budget_above is not None:
            predicate &= budget > self.budget_above
        if self.budget_up_to is not None:
            predicate &= budget <= self.budget_up_to
        return predicate


def build_rule_table(model: Forecaster, train_df: DataFrame) -> DataFrame:
    """Return one row per leaf of a tree fitted on budget, weekday and promo.

    ``train_rows`` and ``prediction`` are recomputed by applying each extracted rule to the training
    rows rather than copied from the tree.
    """
    rules = [Rule.from_bounds(bounds) for bounds in model.tree.leaf_bounds()]
    budget = model.filled(BUDGET_COLUMN)
    leaf_id = first_matching_key(
        {i: rule.covers(budget) for i, rule in enumerate(rules, start=1)}
    )

    def get_leaf_value(values: list, data_type: str) -> Column:
        return F.element_at(F.lit(values), F.col("leaf")).cast(data_type)

    def format_list(values: tuple[int, ...]) -> str:
        return ",".join(map(str, values))

    leaf_stats = train_df.groupBy(leaf_id.alias("leaf")).agg(
        F.count("*").alias("train_rows"), F.avg(TARGET).alias("prediction")
    )
    return leaf_stats.select(
        "leaf",
        get_leaf_value([rule.budget_above for rule in rules], "double").alias(
            "budget_above"
        ),
        get_leaf_value([rule.budget_up_to for rule in rules], "double").alias(
            "budget_up_to"
        ),
        get_leaf_value([format_list(rule.weekdays) for rule in rules], "string").alias(
            "weekdays"
        ),
        get_leaf_value([format_list(rule.promos) for rule in rules], "string").alias(
            "promos"
        ),
        "train_rows",
        "prediction",
    )
