"""Tests for nearest neighbour toxicity scoring. The insults are synthetic nonsense words."""

import zlib

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpora import (
    documents,
    create_labels_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import values
from tillcast.llm import queries
from tillcast.llm.block_max import BlockMaxIndex
from tillcast.llm.toxicity import score_toxicity

INSULTS = ("grxx", "snrk", "blrg")


def make_corpus(num_docs):
    for doc_id in range(num_docs):
        insult = f" {INSULTS[doc_id % 3]}!" if doc_id % 5 == 0 else ""
        yield doc_id, generate_text(doc_id, 60, vocabulary=200) + insult


def test_index_returns_exact_top_k_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (900, 30)) * (rng.random((900, 30)) < 0.08) / 4
    dense = dense[np.lexsort(dense.T)]
    sparse = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(sparse, 30, block_entries=16)
    score_calls = []
    score_block = index._score_block
    monkeypatch.setattr(
        index, "_score_block", lambda *args: score_calls.append(1) or score_block(*args)
    )
    candidate_blocks = 0
    for query, row in zip(sparse[::7], dense[::7]):
        scores = dense @ row
        expected_ids = np.argsort(-scores, kind="stable")[
            : min(5, np.count_nonzero(scores))
        ]
        actual_ids, similarities = index.search(query, 5)
        assert (actual_ids.tolist(), similarities.tolist()) == (
            expected_ids.tolist(),
            scores[expected_ids].tolist(),
        )
        candidate_blocks += len(set(np.flatnonzero(scores) // 16))
    assert len(score_calls) < 0.8 * candidate_blocks


def test_query_is_accurate_without_held_out_label_leakage(spark, sample_dir, tmp_path):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    flipped_labels = labels.assign(
        toxic=labels.toxic.where(~is_held_out, 1 - labels.toxic)
    )
    flipped_labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    scored_df = queries.toxicity_scores(spark, sample_dir)
    assert values(scored_df) == values(queries.toxicity_scores(spark, str(tmp_path)))

    eval_pdf = labels[is_held_out].merge(scored_df.toPandas())
    assert (
        eval_pdf.held_out.all()
        and (eval_pdf.predicted == eval_pdf.toxic).mean() >= 0.92
    )
    assert eval_pdf.toxic[eval_pdf.predicted == 1].mean() >= 0.9


def test_returns_scores_and_evidence_for_edge_case_rows(spark):
    edge_case_rows = [
        (1000, None),
        (1001, ""),
        *[(1002, "You GRXX.")] * 2,
        (None, "you grxx"),
        (1003, f"{generate_text(1, 100_000, vocabulary=200)} snrk"),
    ]
    labels = [*[(n, int(n % 5 == 0)) for n in range(300)], (300, None), (5000, 1)]
    docs = with_conflicting_columns(
        documents(spark, [*make_corpus(400), *edge_case_rows])
    )
    rows = score_toxicity(
        docs, with_conflicting_columns(create_labels_df(spark, labels, "toxic"))
    ).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows) == 406
    assert all((rows_by_id[n].score >= 0.5) == (n % 5 == 0) for n in range(400))
    assert (
        rows_by_id[1000].score == rows_by_id[1001].score < 0.05
        and rows_by_id[1000].neighbours == []
    )
    assert (
        rows_by_id[1002].score == rows_by_id[None].score > 0.9
        and rows_by_id[1003].score > 0.9
    )
    assert (rows_by_id[1002].terms, rows_by_id[1002].neighbours) == (
        ["grxx"],
        [(0, 1, 20, 0)],
    )


def test_toxic_near_duplicates_do_not_make_benign_terms_toxic(spark):
    near_duplicate_rows = [
        (n, f"{generate_text('copied', 40)} grxx {n}") for n in range(1000, 1030)
    ]
    labels = [
        *[(n, int(n % 5 == 0)) for n in range(300)],
        *[(n, 1) for n, _ in near_duplicate_rows],
    ]
    benign_term_rows = list(enumerate(generate_text("copied", 40).split(), start=2000))
    docs = documents(
        spark, [*make_corpus(300), *near_duplicate_rows, *benign_term_rows]
    )
    scored_df = score_toxicity(docs, create_labels_df(spark, labels, "toxic"))
    assert scored_df.where("doc_id >= 2000 AND score >= 0.5").count() <= 3


def test_keeps_all_discriminative_terms_and_counts_near_duplicates_once(spark):
    insults = [f"grxx{n}" for n in range(4500)]
    rng = np.random.default_rng(0)
    toxic_texts = [" ".join(rng.permutation(insults)) for _ in range(12)]
    toxic_texts += [
        f"{generate_text('copied', 400)} {insults[0]} {n}" for n in range(20)
    ]
    toxic_texts += [" ".join(insults[n : n + 3]) for n in range(0, len(insults), 3)]
    benign_texts = [generate_text(n, 3000, vocabulary=2000) for n in range(100)]
    labels = [
        (n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + benign_texts))
    ]
    docs = documents(spark, list(enumerate(toxic_texts + benign_texts)))
    scored_df = score_toxicity(docs, create_labels_df(spark, labels, "toxic"))
    terms_by_id = dict(scored_df.select("doc_id", "terms").collect())
    assert len(terms_by_id[0]) == len(insults) and set(terms_by_id[0]) == set(insults)
    assert terms_by_id[12] == insults[:1]


def test_term_affects_score_even_if_outranked_in_every_example(spark):
    insults = [f"grxx{n}" for n in range(6)]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    rows = [
        (n, " ".join([generate_text(n, 60, 200), *insults * is_toxic]))
        for n, is_toxic in labels
    ]
    docs = documents(spark, [*rows, (1000, f"you {insults[-1]}"), (1001, "you")])
    scored_df = score_toxicity(docs, create_labels_df(spark, labels, "toxic"))
    rows_by_id = {row.doc_id: row for row in scored_df.collect()}
    assert rows_by_id[0].terms[:6] == insults and rows_by_id[1000].terms == insults[-1:]
    assert rows_by_id[1000].score > 0.5 > rows_by_id[1001].score


def test_index_memory_is_linear_in_postings():
    entries = [(np.array([term]), np.ones(1)) for term in range(5000)]
    index = BlockMaxIndex(entries, len(entries), block_entries=16)
    assert sum(np.asarray(value).nbytes for value in vars(index).values()) < 100 * len(
        entries
    )
    assert index.search(entries[-1], 3)[0].tolist() == [4999]


@pytest.mark.parametrize("known", [[], [(1, 0)]])
def test_predicts_non_toxic_without_toxic_examples(spark, known):
    scored_df = score_toxicity(
        documents(spark, [(1, "grxx")]), create_labels_df(spark, known, "toxic")
    )
    assert scored_df.first().score < 0.5


def test_empty_input_returns_no_rows(spark):
    assert (
        score_toxicity(
            documents(spark, []), create_labels_df(spark, [(1, 1)], "toxic")
        ).count()
        == 0
    )
