"""Tests for the co-trained quality classifier on held-out labels. Low-quality text is synthetic."""

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpora import (
    documents,
    create_labels_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support.rows import values
from tillcast.llm import queries
from tillcast.llm.logistic import Logistic, get_valid_labels, sigmoid
from tillcast.llm.quality import (
    CoTrainingConfig,
    co_train,
    extract_features,
    drop_low_quality,
    score_quality,
)

FAST_CO_TRAINING = CoTrainingConfig(exchanges=1)


def make_corpus(num_docs):
    """Yield document rows where every third is low quality and comes from a separate source."""
    for doc_id in range(num_docs):
        if doc_id % 3:
            yield doc_id, generate_text(
                doc_id, 40 + doc_id % 50
            ).capitalize() + ".", "library", "en"
        else:
            yield doc_id, "!!! ".join(
                words(doc_id, 40 + doc_id % 50)
            ).upper(), "farm", "en"


def create_true_labels_df(spark, num_docs):
    return create_labels_df(
        spark, [(n, int(n % 3 > 0)) for n in range(num_docs)], "quality"
    )


def test_query_is_accurate_and_calibrated_on_held_out_labels(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir).toPandas()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    assert (held_out.kept == held_out.quality).mean() >= 0.96
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.03


def test_co_training_views_learn_from_exchanged_pseudo_labels(spark):
    config = CoTrainingConfig(
        max_labelled=60, exchanges=2, labels_per_exchange=60, confidence=0.8
    )
    features_df = extract_features(
        documents(spark, make_corpus(600)), config.categories
    )
    model = co_train(features_df, create_true_labels_df(spark, 100), config)
    assert all(60 < count <= 240 for count in model.pseudo_labels.values())
    features = features_df.toArrow()
    for scores in model.scores(features).values():
        assert ((scores >= 0.5) == (features["doc_id"].to_numpy() % 3 > 0)).all()


def test_scores_and_filters_edge_case_rows(spark):
    good_text = generate_text("good", 60).capitalize() + "."
    edge_case_rows = [
        (100, None),
        (101, " \n"),
        *[(102, good_text, None, None)] * 2,
        (None, good_text),
        (104, "x"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*make_corpus(90), *edge_case_rows, (103, "$$$ " * 200_000)])
    )
    filtered_df = drop_low_quality(
        docs,
        with_conflicting_columns(create_true_labels_df(spark, 60)),
        FAST_CO_TRAINING,
    )
    assert filtered_df.columns == docs.columns
    ids = [
        doc_id
        for (doc_id,) in values(filtered_df, "doc_id")
        if doc_id not in (103, 104)
    ]
    assert ids == [None, *[n for n in range(90) if n % 3], 102, 102]


@pytest.mark.parametrize(
    ("rows", "known", "expected"),
    [
        ([], [(1, 1)], []),
        ([(1, "text"), (2, "")], [(9, 1)], [(0, False), (0.5, True)]),
        ([(1, "text"), (2, "more")], [(1, 1)], [(0.5, True)] * 2),
    ],
)
def test_keeps_non_blank_texts_when_labels_are_insufficient(
    spark, rows, known, expected
):
    scored_df = score_quality(
        documents(spark, rows),
        create_labels_df(spark, known, "quality"),
        FAST_CO_TRAINING,
    )
    assert values(scored_df, "score", "kept") == expected


def test_ignores_invalid_and_conflicting_labels(spark):
    labels_df = create_labels_df(
        spark, [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (None, 0)], "quality"
    )
    assert values(get_valid_labels(labels_df, "quality")) == [(1, 1)]


def test_logistic_regression_recovers_known_coefficients():
    features = np.random.default_rng(0).normal(size=(500, 2))
    model = Logistic.fit(features, sigmoid(features @ [2, -1] + 0.5), ridge=1e-9)
    assert [*model.weights, model.intercept] == pytest.approx([2, -1, 0.5], abs=1e-3)
