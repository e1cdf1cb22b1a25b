"""Tests for quota apportionment and source mixing."""

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tests.support.rows import values
from tillcast.llm import queries
from tillcast.llm.apportionment import allocate_capped_shares, sainte_lague
from tillcast.llm.mixing import assign_weights_round_robin, mix_sources, apply_mix_plan


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 12), min_size=1, max_size=6).filter(any), st.integers(0, 80)
)
def test_sainte_lague_matches_sequential_allocation(votes, seats):
    allocated = [0] * len(votes)
    for _ in range(seats):
        allocated[
            max(
                range(len(votes)),
                key=lambda i: Fraction(votes[i], 2 * allocated[i] + 1),
            )
        ] += 1
    assert sainte_lague(votes, seats) == allocated


def test_redistributes_excess_until_no_share_exceeds_cap():
    assert allocate_capped_shares(100, [1, 2, 3, 0], [300, 54, 10, 9]) == [
        36,
        54,
        10,
        0,
    ]
    assert allocate_capped_shares(100, [1, 1], [20, 30]) == [20, 30]


def test_query_meets_source_targets(spark, sample_dir):
    mix_pdf = queries.source_mix(spark, sample_dir).toPandas()
    source_stats = mix_pdf.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    weights = [1 + i % 3 for i in range(len(source_stats))]
    shares = [weight / sum(weights) for weight in weights]
    assert list(source_stats.target / mix_pdf["size"].sum()) == pytest.approx(shares)
    assert list(source_stats.taken) == pytest.approx(
        list(source_stats.target), rel=0.005
    )
    assert (mix_pdf.taken <= 3 * mix_pdf["size"]).all()
    assert (mix_pdf.source_size == mix_pdf.source.map(source_stats["size"])).all()


def test_shards_meet_quotas_and_sampling_is_deterministic_per_seed(spark):
    rows = [(n, generate_text(n, 20), "abc"[min(n % 6, 2)]) for n in range(300)]
    weights = {"a": 5, "b": 3, "c": 2}
    size_kwargs = {"block_words": 50, "shard_words": 1000}
    mix_plan = mix_sources(documents(spark, rows), weights, **size_kwargs)
    quotas = [
        (shard, source, 2 * weight)
        for shard in range(6)
        for source, weight in weights.items()
    ]
    assert values(mix_plan.quotas) == quotas
    word_counts_df = (
        mix_plan.spans.join(mix_plan.documents, "doc_id")
        .groupBy("shard", "source")
        .sum("words")
    )
    assert values(word_counts_df) == [
        (shard, source, 50 * blocks) for shard, source, blocks in quotas
    ]

    repartitioned_plan = mix_sources(
        documents(spark, rows[::-1]).repartition(3), weights, **size_kwargs
    )
    reseeded_plan = mix_sources(documents(spark, rows), weights, seed=1, **size_kwargs)
    assert (
        values(mix_plan.spans)
        == values(repartitioned_plan.spans)
        != values(reseeded_plan.spans)
    )


def test_handles_edge_case_rows_and_capped_source(spark):
    rows = [
        (1, "word " * 199_990, "Z"),
        (2, "one two\tthree\n", None),
        (3, None, None),
        (4, " \r\n", "é"),
        *[(5, "left right", "a")] * 2,
        (6, "x y z", "a"),
        (None, "no id", "a"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    weights = assign_weights_round_robin(docs, (1, 2, 3))
    assert weights == {"Z": 1, "a": 2, "é": 3, None: 1}
    mix_plan = mix_sources(docs, weights, shard_words=70_000)
    assert values(mix_plan.documents.drop("source")) == [
        (None, 2, 7, 21, 0),
        (1, 199_990, 199_990, 199_970, 199_970),
        (2, 3, 3, 9, 9),
        (3, 0, 3, 9, 0),
        (4, 0, 0, 0, 0),
        *[(5, 2, 7, 21, 6)] * 2,
        (6, 3, 7, 21, 9),
    ]
    mixed_df = apply_mix_plan(docs, mix_plan)
    assert mixed_df.columns == docs.columns
    assert values(mixed_df.groupBy("doc_id").count()) == [
        (1, 1),
        (2, 3),
        (5, 6),
        (6, 3),
    ]


@pytest.mark.parametrize("rows", [[], [(1, "", "a"), (2, "without a weight", "b")]])
def test_samples_nothing_without_eligible_documents(spark, rows):
    mix_plan = mix_sources(documents(spark, rows), {"a": 1})
    assert values(mix_plan.documents, "taken") == [(0,)] * len(rows)
