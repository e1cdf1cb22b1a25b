"""A document quality classifier co-trained on content and metadata features.

One classifier per view is fitted on the labelled sample. In each round, both score unlabelled
documents and pass their high-confidence predictions to each other as pseudo-labels (Blum and
Mitchell, 1998). A labelled holdout set is used to calibrate both classifiers and fit their ensemble
weights. The texts are read once; all later passes use their compact feature vectors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import map_arrow_chunks
from tillcast.llm.logistic import Logistic, get_valid_labels, sigmoid
from tillcast.llm.quality_views import extract_content_features, metadata_view
from tillcast.llm.staging import bounded_sample, checkpoint_to_parquet
from tillcast.llm.texts import select_id_and_text, valid_text
from tillcast.operators.lookups import join_narrow

VIEWS = ("content", "metadata")
_L2_PENALTY = 0.03
_CALIBRATION_MODULUS = 4
_SAMPLING_BUCKETS = 2**40
_FEATURE_DTYPE = np.float16
_FEATURES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "blank": pa.bool_(),
        "content": pa.binary(),
        "metadata": pa.binary(),
    }
)
_SCORES_SCHEMA = pa.schema(
    dict.fromkeys(["score", "content_score", "metadata_score"], pa.float64())
)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Configuration for :func:`score_quality`."""

    categories: Sequence[str] = ("source", "lang")
    """The categorical metadata columns of the documents."""
    max_labelled: int = 20_000
    """The maximum number of labelled documents used to fit the model."""
    exchanges: int = 3
    labels_per_exchange: int = 2_000
    """The target number of pseudo-labels per view and round, capped at twice this value."""
    confidence: float = 0.95
    threshold: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, their ensemble, and how many pseudo-labels each received."""

    views: dict[str, Logistic]
    combination: Logistic
    pseudo_labels: dict[str, int]

    def scores(self, features: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Return the probability that each document is high quality, per view and combined."""
        logits = _view_logits(self.views, features)
        view_scores = {
            f"{view}_score": sigmoid(column) for view, column in zip(VIEWS, logits.T)
        }
        return {"score": sigmoid(self.combination.logits(logits)), **view_scores}


def score_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Train on ``labels.quality`` and score ``docs`` (``doc_id``, ``text``, category columns).

    The result has ``doc_id``, ``score`` (the probability of label 1), ``kept`` (whether the score
    meets the threshold), ``content_score`` and ``metadata_score``.

    Null or blank texts score 0, long texts are not truncated, and null is treated as its own
    category. Duplicate rows are all scored but deduplicated for training; rows with a null id are
    scored but excluded from training. Labels that are null, conflicting or have no matching
    document are ignored. With no labels, all non-blank texts score 0.5. Empty input returns an
    empty result.
    """
    features = checkpoint_to_parquet(
        extract_features(docs, config.categories), "descriptions"
    )
    model = co_train(features, labels, config)
    if model is None:
        scored = features.withColumns(dict.fromkeys(_SCORES_SCHEMA.names, F.lit(0.5)))
    else:
        scored = _with_scores(features, model, ["doc_id", "blank"])
    score = F.when(F.col("blank"), 0.0).otherwise(F.col("score"))
    meets_threshold = (score >= config.threshold).alias("kept")
    return scored.select(
        "doc_id",
        score.alias("score"),
        meets_threshold,
        "content_score",
        "metadata_score",
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Drop the ids that :func:`score_quality` rejects from ``docs``. Rows with a null id are kept."""
    rejected_ids = (
        score_quality(docs, labels, config).filter(~F.col("kept")).select("doc_id")
    )
    return join_narrow(
        docs, checkpoint_to_parquet(rejected_ids, "rejected"), "doc_id", "left_anti"
    ).to(docs.schema)


def extract_features(docs: DataFrame, category_cols: Sequence[str]) -> DataFrame:
    """Extract each document's content and metadata features, packed in half precision."""

    def extract_views(chunk: pa.RecordBatch) -> dict:
        texts = chunk["text"].cast(pa.binary()).to_pylist()
        metadata = map(metadata_view, texts, chunk["categories"].to_pylist())
        return {
            "doc_id": chunk["doc_id"],
            "blank": [not text.strip() for text in texts],
            "content": [
                extract_content_features(text).astype(_FEATURE_DTYPE).tobytes()
                for text in texts
            ],
            "metadata": [
                features.astype(_FEATURE_DTYPE).tobytes() for features in metadata
            ],
        }

    category_values = (
        F.array(*map(valid_text, category_cols))
        .cast("array<string>")
        .alias("categories")
    )
    return map_arrow_chunks(
        select_id_and_text(docs, category_values),
        extract_views,
        _FEATURES_SCHEMA,
        "text",
    )


def co_train(
    features: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> QualityModel | None:
    """Co-train both views by exchanging pseudo-labels. Return None if no document has a label."""
    features = features.filter(~F.col("blank") & F.col("doc_id").isNotNull())
    labels = checkpoint_to_parquet(
        get_valid_labels(labels, "quality").join(features, "doc_id", "semi"), "labels"
    )
    sample = bounded_sample(labels, "doc_id", config.max_labelled, config.seed)
    sample = F.broadcast(checkpoint_to_parquet(sample, "labelled-sample"))
    labelled = _collect_examples(features.join(sample, "doc_id"), config.max_labelled)
    if not labelled.num_rows:
        return None
    is_holdout = np.arange(1, labelled.num_rows + 1) % _CALIBRATION_MODULUS == 0
    training = labelled.filter(~is_holdout)
    calibration = labelled.filter(is_holdout)

    pseudo_labels = dict.fromkeys(VIEWS, training.slice(0, 0))
    model = _fit_quality_model(training, pseudo_labels, calibration)
    positive_rate = float(np.mean(labelled["label"]))
    unlabelled = features.join(sample, "doc_id", "left_anti")
    # Each round samples from a disjoint fold, so no document is pseudo-labelled in two rounds.
    fold = F.pmod(
        F.xxhash64("doc_id", F.lit(config.seed)), F.lit(max(config.exchanges, 1))
    )
    for round_idx in range(config.exchanges):
        round_labels = _sample_pseudo_labels(
            unlabelled.filter(fold == round_idx), model, positive_rate, config
        )
        for teacher, student in zip(VIEWS, reversed(VIEWS)):
            teacher_labels = round_labels.filter(
                pc.field("teacher") == teacher
            ).drop_columns("teacher")
            pseudo_labels[student] = pa.concat_tables(
                [pseudo_labels[student], teacher_labels], promote_options="default"
            )
        model = _fit_quality_model(training, pseudo_labels, calibration)
    return model


def _collect_examples(df: DataFrame, max_rows: int, *extra_cols: str) -> pa.Table:
    """Collect up to ``max_rows`` distinct labelled examples to the driver in deterministic order."""
    columns = [*extra_cols, "label", "doc_id", *VIEWS]
    return df.select(columns).distinct().orderBy(columns).limit(max_rows).toArrow()


def _unpack_features(
    rows: pa.Table | pa.RecordBatch, view: str, num_features: int = -1
) -> np.ndarray:
    packed = np.frombuffer(b"".join(rows[view].to_pylist()), _FEATURE_DTYPE)
    return packed.reshape(rows.num_rows, num_features).astype(np.float32)


def _view_logits(
    view_models: dict[str, Logistic], rows: pa.Table | pa.RecordBatch
) -> np.ndarray:
    return np.column_stack(
        [
            model.logits(_unpack_features(rows, view, len(model.weights)))
            for view, model in view_models.items()
        ]
    )


def _fit_quality_model(
    training: pa.Table, pseudo_labels: dict[str, pa.Table], calibration: pa.Table
) -> QualityModel:
    y_true = calibration["label"].to_numpy()
    view_models = {}
    for view in VIEWS:
        examples = pa.concat_tables(
            [training, pseudo_labels[view]], promote_options="default"
        )
        base_model = Logistic.fit(
            _unpack_features(examples, view), examples["label"].to_numpy(), _L2_PENALTY
        )
        calibrator = Logistic.calibrate(
            _view_logits({view: base_model}, calibration), y_true
        )
        view_models[view] = Logistic(
            base_model.weights * calibrator.weights,
            calibrator.logits(np.array([base_model.intercept])),
        )
    ensemble = Logistic.calibrate(_view_logits(view_models, calibration), y_true)
    return QualityModel(
        view_models,
        ensemble,
        {view: len(examples) for view, examples in pseudo_labels.items()},
    )


def _with_scores(
    features: DataFrame, model: QualityModel, columns: list[str]
) -> DataFrame:
    def score_chunk(chunk: pa.RecordBatch) -> dict:
        return {name: chunk[name] for name in columns} | model.scores(chunk)

    return map_arrow_chunks(
        features,
        score_chunk,
        pa.schema([*map(_FEATURES_SCHEMA.field, columns), *_SCORES_SCHEMA]),
    )


def _sample_pseudo_labels(
    unlabelled: DataFrame,
    model: QualityModel,
    positive_rate: float,
    config: CoTrainingConfig,
) -> pa.Table:
    """Sample each ``teacher`` view's confident predictions, stratified to the true class balance."""

    def get_confident_predictions(columns: list[str]) -> DataFrame:
        view_scores = F.create_map(
            *[c for v in VIEWS for c in (F.lit(v), F.col(f"{v}_score"))]
        )
        predictions = _with_scores(unlabelled, model, columns)
        predictions = predictions.select(
            *columns, F.explode(view_scores).alias("teacher", "chance")
        )
        predictions = predictions.filter(
            F.greatest("chance", 1 - F.col("chance")) >= config.confidence
        )
        return predictions.withColumn("label", (F.col("chance") >= 0.5).cast("int"))

    is_sampled = F.lit(False)
    uniform_hash = (
        F.pmod(F.xxhash64("teacher", "doc_id"), F.lit(_SAMPLING_BUCKETS))
        / _SAMPLING_BUCKETS
    )
    candidate_counts = (
        get_confident_predictions(["doc_id"]).groupBy("teacher", "label").count()
    )
    for teacher, label, count in candidate_counts.collect():
        target_count = config.labels_per_exchange * (
            positive_rate if label else 1 - positive_rate
        )
        is_sampled |= (
            (F.col("teacher") == teacher)
            & (F.col("label") == label)
            & (uniform_hash < target_count / count)
        )
    max_rows = 2 * len(VIEWS) * config.labels_per_exchange
    return _collect_examples(
        get_confident_predictions(["doc_id", *VIEWS]).filter(is_sampled),
        max_rows,
        "teacher",
    )
