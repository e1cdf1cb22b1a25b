"""Global models shared by all shops: a median baseline and a regression tree."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import IntegrityError, NoTrainingDaysError
from tillcast.execution import cached, run_concurrently, timed
from tillcast.functions.measures import sum_columns
from tillcast.functions.periods import WEEKDAYS
from tillcast.functions.shaping import alias_columns
from tillcast.models.binning import (
    DEFAULT_BINS,
    compute_numeric_bands,
    compute_bin_edges,
    refine_bin_edges,
)
from tillcast.models.features import (
    FEATURES,
    TARGET,
    WEEKDAY_INPUTS,
    get_numeric_features,
    validate_features,
    build_model_inputs,
    with_day_of_week,
)
from tillcast.models.tree import Node, aggregate_by_bins, fit_tree
from tillcast.operators.bands import median_from_bands
from tillcast.operators.ledger import CHOSEN_DEPTH
from tillcast.operators.medians import column_spreads, recounted_median
from tillcast.sources import files
from tillcast.sources.versions import Version, get_latest_version, publish

MODEL_FILE = "model.json"
TRAINING_RECORD_FILE = "training.json"


@dataclass(frozen=True)
class Forecaster:
    """The fitted baseline and tree, with their training statistics.

    ``baseline`` is the median order count. ``fills`` and ``largest`` hold the imputation value and
    maximum of each numeric feature, and ``weekdays`` lists the weekdays seen in training. If the
    training set is empty or a numeric feature is entirely null, the affected statistics and
    predictions are null.
    """

    features: tuple[str, ...]
    max_depth: int
    baseline: float | None
    tree: Node
    fills: Mapping[str, float | None]
    largest: Mapping[str, float | None]
    weekdays: tuple[int, ...]
    fit_seconds: Mapping[str, float] = field(compare=False)

    def cut_to(self, depth: int) -> "Forecaster":
        """Return a copy with the tree truncated to ``depth``, as if fitted at that depth."""
        return replace(
            self, max_depth=min(depth, self.max_depth), tree=self.tree.cut_to(depth)
        )

    def filled(self, amount: str) -> Column:
        """Return the numeric column ``amount`` with the same imputation the tree uses."""
        return F.coalesce(amount, F.lit(self.fills.get(amount)))

    def baseline_prediction(self) -> Column:
        return F.lit(self.baseline).cast("double")

    def tree_prediction(self) -> Column:
        """Return the tree's prediction as an expression over the feature columns."""
        return self.tree.predict(build_model_inputs(self.features, self.fills))

    def score(self, days: DataFrame) -> DataFrame:
        """Add ``baseline_pred`` and ``tree_pred``."""
        predictions = {
            "baseline_pred": self.baseline_prediction(),
            "tree_pred": self.tree_prediction(),
        }
        return with_day_of_week(days).withColumns(predictions)


def aggregate_training_totals(
    train_df: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate labelled rows into sufficient statistics for fitting, in a single scan.

    Two grouping sets are returned, both including the ``by`` columns: one per feature combination,
    with ``days``, ``orders`` and ``squares`` (count, sum and sum of squares), and one per
    ``order_count``, with its frequency in ``days``. With multiple numeric features, combinations
    are nearly unique, so aggregation is skipped and each row serves both purposes.
    """
    validate_features(features)
    target = F.col(TARGET)
    measures = {"orders": target, "squares": target * target}
    if len(get_numeric_features(features)) > 1:
        return train_df.select(
            *by, *features, TARGET, F.lit(1).alias("days"), *alias_columns(measures)
        )
    measures_df = train_df.withColumns(measures)
    grouped = measures_df.groupingSets(
        [[*by, *features], [*by, TARGET]], *by, *features, TARGET
    )
    totals = grouped.agg(F.count("*").alias("days"), *sum_columns(*measures))
    return totals.withColumns(
        {name: F.when(target.isNull(), F.col(name)) for name in measures}
    )


def fit_forecaster(
    train_df: DataFrame,
    features: Sequence[str] = FEATURES,
    max_depth: int = CHOSEN_DEPTH,
    bins: int = DEFAULT_BINS,
    filled_by_baseline: Sequence[str] = (),
) -> Forecaster:
    """Fit the baseline and tree on labelled training rows.

    Numeric features are imputed with their exact median, or with the baseline if listed in
    ``filled_by_baseline``.
    """
    with cached(aggregate_training_totals(train_df, features)) as totals:
        totals.count()
        return fit_on_totals(totals, features, [max_depth], bins, filled_by_baseline)[0]


def fit_on_totals(
    totals: DataFrame,
    features: Sequence[str] = FEATURES,
    depths: Sequence[int] = (CHOSEN_DEPTH,),
    bins: int = DEFAULT_BINS,
    filled_by_baseline: Sequence[str] = (),
) -> list[Forecaster]:
    """Fit the baseline and one tree per depth on cached :func:`aggregate_training_totals` output.

    ``fit_seconds`` is measured separately for each model. A tree's time includes computing the
    medians and bins, which is done once for all depths.
    """
    spark = totals.sparkSession
    numeric_features = get_numeric_features(features)
    feature_totals = totals.filter(F.col("orders").isNotNull())
    (baseline, baseline_seconds), (bands, bands_seconds) = run_concurrently(
        spark,
        timed(lambda: column_spreads(totals, [TARGET], "days")[TARGET].median),
        timed(lambda: compute_numeric_bands(feature_totals, numeric_features, bins)),
    )
    medians = {
        name: median_from_bands(bands[name]) if name in bands else None
        for name in numeric_features
    }
    fill_values = medians | dict.fromkeys(filled_by_baseline, baseline)

    fit_results = [((Node(0, 0.0), {}), 0.0)] * len(depths)
    if baseline is not None:
        inputs = build_model_inputs(
            features, {name: value or 0.0 for name, value in fill_values.items()}
        )
        edges = {
            name: compute_bin_edges(bands[name], fill_values[name], bins)
            for name in bands
        }
        with cached(aggregate_by_bins(feature_totals, inputs, edges)) as binned_df:
            fit_at_depth = partial(
                _fit_tree_with_refinement,
                feature_totals,
                inputs,
                bins,
                binned_df,
                edges,
            )
            fit_results = run_concurrently(
                spark, *[timed(partial(fit_at_depth, depth)) for depth in depths]
            )
    return [
        Forecaster(
            features=tuple(features),
            max_depth=depth,
            baseline=baseline,
            tree=tree,
            fills=fill_values,
            largest={
                name: float(bands[name].high.max()) if name in bands else None
                for name in numeric_features
            },
            weekdays=tuple(
                day for day in WEEKDAYS if max_values.get(WEEKDAY_INPUTS[day])
            ),
            fit_seconds={
                "baseline": baseline_seconds,
                "tree": bands_seconds + tree_seconds,
            },
        )
        for depth, ((tree, max_values), tree_seconds) in zip(depths, fit_results)
    ]


def verify_medians(model: Forecaster, train_df: DataFrame) -> None:
    """Verify each fitted median by counting training values on either side; raise on a mismatch."""
    fitted_medians = {TARGET: model.baseline, **model.fills}
    agg_exprs = [
        F.struct(
            F.count(name), recounted_median(F.col(name), F.lit(median).cast("double"))
        )
        for name, median in fitted_medians.items()
    ]
    for (name, median), (value_count, recomputed) in zip(
        fitted_medians.items(), train_df.agg(*agg_exprs).first()
    ):
        if value_count and (recomputed is None or not math.isclose(recomputed, median)):
            raise IntegrityError(f"{median} is not the training median of {name}")


def write_model(version: Version, model: Forecaster) -> None:
    """Write the model and a separate training metadata file to an open version."""
    if model.baseline is None:
        raise NoTrainingDaysError(
            "no training day has a known order count; if the data was just prepared, "
            "see its tables rejected_datasets and disordered_shops"
        )
    files.write_json(version.spark, version.path(MODEL_FILE), asdict(model))
    metadata = {"training_days": model.tree.days, "medians": model.fills}
    files.write_json(version.spark, version.path(TRAINING_RECORD_FILE), metadata)


def read_model(version: Version) -> Forecaster:
    """Read a model, raising on target leakage or medians that differ from the training metadata."""
    fields = files.read_json(version.spark, version.path(MODEL_FILE))
    fields.update(
        features=tuple(fields["features"]),
        weekdays=tuple(fields["weekdays"]),
        tree=Node.from_dict(fields["tree"]),
    )
    model = Forecaster(**fields)
    validate_features(model.features)
    recorded_medians = files.read_json(
        version.spark, version.path(TRAINING_RECORD_FILE)
    )["medians"]
    if model.fills != recorded_medians:
        raise IntegrityError(
            f"the model fills in {model.fills}, but training recorded {recorded_medians}"
        )
    return model


def publish_model(spark: SparkSession, model: Forecaster, location: str) -> None:
    """Publish ``model`` as the latest version at ``location``.

    The model is stored as plain JSON, so loading it does not execute code.
    """
    with publish(spark, location) as version:
        write_model(version, model)


def load_published_model(spark: SparkSession, location: str) -> Forecaster:
    """Load the latest model at ``location``. Raise if none exists; there is no default forecast."""
    return read_model(get_latest_version(spark, location))


def _fit_tree_with_refinement(
    totals: DataFrame,
    inputs: Mapping[str, Column],
    bins: int,
    cells: DataFrame,
    edges: dict[str, Sequence[float]],
    depth: int,
) -> tuple[Node, dict[str, float]]:
    """Fit a tree on the binned ``cells``, refining and refitting while the bins are too coarse."""
    tree, max_values = fit_tree(cells, list(inputs), depth)
    prediction = tree.predict({name: F.col(f"low_{name}") for name in inputs})
    refined_edges = refine_bin_edges(totals, cells, prediction, edges, bins)
    if not refined_edges:
        return tree, max_values
    with cached(
        aggregate_by_bins(totals, inputs, edges | refined_edges)
    ) as rebinned_df:
        return _fit_tree_with_refinement(
            totals, inputs, bins, rebinned_df, edges | refined_edges, depth
        )
