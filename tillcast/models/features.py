"""Feature definitions, leakage checks, training row selection and feature encoding."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import LeakageError
from tillcast.functions.periods import DEFAULT_PERIODS, WEEKDAYS, Periods
from tillcast.schemas import BUDGET_COLUMN, DAY_KEY
from tillcast.sources.tables import require_columns

TARGET = "order_count"
# Features available at prediction time, the evening before the forecast date.
FEATURES = ("day_of_week", "promo", BUDGET_COLUMN)
# Columns only available after the day ends: the target, its alias and related outcomes.
LEAKING_COLUMNS = (TARGET, "orders", "orders_invalid", "visits", "revenue_pln")
WEEKDAY_INPUTS = tuple(f"dow_{day}" for day in WEEKDAYS)


def validate_features(features: Sequence[str]) -> None:
    """Raise if the feature list is empty or would leak the target."""
    leaking_features = [name for name in features if name.lower() in LEAKING_COLUMNS]
    if leaking_features:
        raise LeakageError(
            f"not known in advance, so not a feature: {', '.join(leaking_features)}"
        )
    if not features:
        raise ValueError("a model needs at least one feature")


def get_numeric_features(features: Sequence[str]) -> list[str]:
    """Return the numeric features, such as budget, that use median imputation."""
    return [name for name in features if name not in ("day_of_week", "promo")]


def get_required_columns(features: Sequence[str]) -> list[str]:
    """Return the columns required for modelling, excluding the derivable ``day_of_week``."""
    return [*DAY_KEY, *[name for name in features if name != "day_of_week"], TARGET]


def with_day_of_week(df: DataFrame) -> DataFrame:
    """Derive ``day_of_week`` from the date if the column is missing."""
    if "day_of_week" in df.columns:
        return df
    return df.withColumn("day_of_week", F.weekday("order_date"))


def with_split(df: DataFrame, periods: Periods = DEFAULT_PERIODS) -> DataFrame:
    """Derive ``split`` from the date if the column is missing."""
    return df if "split" in df.columns else df.withColumn("split", periods.split())


def filter_splits(
    df: DataFrame, *splits: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Filter to ``splits`` using predicate pushdown, adding ``split`` and ``day_of_week``."""
    predicate = (
        F.col("split").isin(*splits)
        if "split" in df.columns
        else periods.in_any(*splits)
    )
    return with_day_of_week(with_split(df.filter(predicate), periods))


def filter_labelled(df: DataFrame) -> DataFrame:
    """Drop rows with a null target. The target is never imputed."""
    return df.filter(F.col(TARGET).isNotNull())


def select_training_rows(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Select the key, feature and target columns of the labelled training rows."""
    validate_features(features)
    require_columns(df, get_required_columns(features), "the training data")
    return filter_labelled(filter_splits(df, "train", periods=periods)).select(
        *DAY_KEY, *features, TARGET
    )


def build_model_inputs(
    features: Sequence[str], fill_values: Mapping[str, Column | float]
) -> dict[str, Column]:
    """Build input expressions by name: imputed numeric features, one-hot weekdays, then promo."""
    inputs = {
        name: F.coalesce(name, F.lit(fill_values[name]))
        for name in get_numeric_features(features)
    }
    if "day_of_week" in features:
        for day, name in zip(WEEKDAYS, WEEKDAY_INPUTS):
            inputs[name] = (F.col("day_of_week") == day).cast("int")
    if "promo" in features:
        inputs["promo"] = F.col("promo")
    return inputs
