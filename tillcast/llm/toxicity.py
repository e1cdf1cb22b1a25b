"""Score toxicity with a k-nearest-neighbours classifier and report the supporting evidence.

Texts are TF-IDF vectors over the terms associated with the toxic label. Each task searches a
block-max inverted index of the labelled examples for the exact nearest neighbours by cosine
similarity. Their votes are weighted by similarity, and a logistic calibration, fitted to the
examples' leave-one-out votes, converts the result to a probability.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillcast.llm.batches import map_arrow_chunks
from tillcast.llm.block_max import BlockMaxIndex, SparseVector
from tillcast.llm.logistic import Logistic, get_valid_labels, sigmoid
from tillcast.llm.staging import (
    bounded_sample,
    get_shuffle_partitions,
    checkpoint_to_parquet,
)
from tillcast.llm.texts import select_id_and_text
from tillcast.llm.toxic_terms import (
    assign_duplicate_groups,
    count_terms,
    select_toxic_terms,
)

# Weight of the prior in every vote. The prior is the toxic rate among examples with no terms.
_PRIOR_WEIGHT = 0.25

_NEIGHBOUR_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "similarity": pa.float64(),
        "toxic": pa.int64(),
        "clean": pa.int64(),
    }
)
_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "score": pa.float64(),
        "terms": pa.list_(pa.string()),
        "neighbours": pa.list_(_NEIGHBOUR_TYPE),
    }
)

BagOfWords = tuple[tuple[int, int], ...]
"""A text's (term id, count) pairs, in ascending order of term id."""


@dataclass(frozen=True)
class KnnConfig:
    """Settings for :func:`score_toxicity`. ``max_examples`` bounds the index sent to each task."""

    neighbours: int = 10
    max_examples: int = 50_000
    seed: int = 0


def score_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, config: KnnConfig = KnnConfig()
) -> DataFrame:
    """Score each row of ``docs_df`` (``doc_id``, ``text``) using the labels in ``labels_df.toxic``.

    Returns ``doc_id``, ``score`` (the probability of label 1) and, as evidence, the text's
    ``terms`` and ``neighbours``. Examples with the same term counts form one neighbour, which
    reports their smallest id, the cosine similarity, and their ``toxic`` and ``clean`` counts.
    Document frequencies are computed over all documents, and a score depends only on the text.

    Null or empty texts score like any text with no vocabulary terms; long texts are not truncated.
    Ties between neighbours go to those with more significant terms. Duplicate rows and rows with a
    null id are scored. Exact and near duplicates of an example count once in term selection, and
    vote once if they have the same terms and counts. Null, conflicting and orphaned labels are
    ignored; if no labels remain, every score is 0. Empty input returns no rows.
    """
    texts_df = select_id_and_text(docs_df)
    labels_df = checkpoint_to_parquet(
        get_valid_labels(labels_df, "toxic").join(texts_df, "doc_id", "left_semi"),
        "labels",
    )
    sample_df = bounded_sample(labels_df, "doc_id", config.max_examples, config.seed)
    labelled_df = texts_df.join(
        F.broadcast(checkpoint_to_parquet(sample_df, "labelled-sample")), "doc_id"
    )
    labelled_df = checkpoint_to_parquet(labelled_df, "labelled-texts")
    groups_df = F.broadcast(
        checkpoint_to_parquet(assign_duplicate_groups(labelled_df), "example-groups")
    )
    labelled_df = labelled_df.join(groups_df, "doc_id")
    vocabulary = select_toxic_terms(labelled_df)

    term_counts_df = checkpoint_to_parquet(
        count_terms(texts_df, vocabulary), "term-counts"
    )
    examples = term_counts_df.join(
        F.broadcast(labelled_df.drop("text").distinct()), "doc_id"
    )
    examples = examples.groupBy("group", "label", "terms", "counts")
    examples = (
        examples.agg(F.min("doc_id").alias("doc_id"))
        .limit(config.max_examples)
        .collect()
    )
    knn = KnnIndex(
        examples, _compute_idf(term_counts_df, len(vocabulary)), config.neighbours
    )

    def score_batch(batch: pa.RecordBatch) -> dict:
        bags = list(
            map(knn.bag, batch["terms"].to_pylist(), batch["counts"].to_pylist())
        )
        predictions = {bag: knn.judge(bag) for bag in set(bags)}
        return {
            "doc_id": batch["doc_id"],
            "score": [predictions[bag][0] for bag in bags],
            "terms": [[vocabulary[term_id] for term_id, _ in bag] for bag in bags],
            "neighbours": [predictions[bag][1] for bag in bags],
        }

    # Rows are small but expensive to score, so size-based partitioning would give too few tasks.
    queries_df = term_counts_df.repartition(get_shuffle_partitions(term_counts_df))
    return map_arrow_chunks(queries_df, score_batch, _SCORES_SCHEMA)


def _compute_idf(term_counts_df: DataFrame, vocab_size: int) -> np.ndarray:
    doc_freqs = np.zeros(vocab_size)
    for term_id, count in (
        term_counts_df.select(F.explode("terms")).groupBy("col").count().collect()
    ):
        doc_freqs[term_id] = count
    return 1 + np.log((1 + term_counts_df.count()) / (1 + doc_freqs))


class KnnIndex:
    """Nearest-neighbour index over the TF-IDF vectors of the labelled examples."""

    def __init__(self, examples: list[Row], idf: np.ndarray, neighbours: int) -> None:
        self.idf, self.neighbours = idf, neighbours
        rows_by_bag = defaultdict(list, {(): []})
        for row in examples:
            rows_by_bag[self.bag(row.terms, row.counts)].append(row)
        # The empty bag sorts first, and bags with the same top terms share index blocks.
        bags = sorted(rows_by_bag)
        self.first_ids = [
            min((row.doc_id for row in rows_by_bag[bag]), default=None) for bag in bags
        ]
        self.toxic = np.array(
            [sum(row.label for row in rows_by_bag[bag]) for bag in bags]
        )
        self.clean = np.array([len(rows_by_bag[bag]) for bag in bags]) - self.toxic
        self.index = BlockMaxIndex([self.vector(bag) for bag in bags], len(idf))
        self.curve = self._calibrate(bags) if examples else None

    def bag(self, term_ids: list[int], counts: list[int]) -> BagOfWords:
        """Build a bag of words from all of a text's term ids and counts."""
        return tuple(zip(term_ids, counts))

    def vector(self, bag: BagOfWords) -> SparseVector:
        """Return the L2-normalized TF-IDF vector of a bag, with log-scaled term frequencies."""
        term_ids, counts = np.array(bag, int).reshape(-1, 2).T
        weights = (1 + np.log(counts)) * self.idf[term_ids]
        return term_ids, weights / np.linalg.norm(weights)

    def judge(self, bag: BagOfWords) -> tuple[float, list[tuple]]:
        """Return a text's calibrated score and the neighbours used to compute it."""
        if self.curve is None:
            return 0.0, []
        indices, similarities = self.index.search(self.vector(bag), self.neighbours)
        toxic = self.toxic[indices]
        clean = self.clean[indices]
        score = sigmoid(
            self.curve.logits(np.array([self._vote(similarities, toxic, clean)]))
        )
        doc_ids = [self.first_ids[bag_idx] for bag_idx in indices]
        return score, list(
            zip(doc_ids, similarities.tolist(), toxic.tolist(), clean.tolist())
        )

    def _vote(
        self, similarities: np.ndarray, toxic: np.ndarray, clean: np.ndarray
    ) -> float:
        """Return the log odds of the neighbours' votes, weighted by squared cosine similarity."""
        weights = similarities**2
        prior = (self.toxic[0] + 0.5) / (self.toxic[0] + self.clean[0] + 1)
        toxic_weight = weights @ toxic + _PRIOR_WEIGHT * prior
        return np.log(toxic_weight / (weights @ clean + _PRIOR_WEIGHT * (1 - prior)))

    def _calibrate(self, bags: list[BagOfWords]) -> Logistic:
        """Fit the calibration curve to each example's leave-one-out vote."""
        votes, labels = [], []
        for bag_idx, bag in enumerate(bags):
            indices, similarities = self.index.search(
                self.vector(bag), self.neighbours + 1
            )
            for label, n_examples in enumerate(
                (self.clean[bag_idx], self.toxic[bag_idx])
            ):
                if n_examples:
                    toxic = self.toxic[indices] - label * (indices == bag_idx)
                    clean = self.clean[indices] - (1 - label) * (indices == bag_idx)
                    top_k = np.flatnonzero(toxic + clean)[: self.neighbours]
                    votes += [
                        self._vote(similarities[top_k], toxic[top_k], clean[top_k])
                    ] * n_examples
                    labels += [label] * n_examples
        return Logistic.calibrate(np.array(votes)[:, None], np.array(labels))
