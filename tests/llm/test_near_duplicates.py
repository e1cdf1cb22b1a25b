"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    create_df,
    generate_text,
    run_sql,
    with_conflicting_columns,
    words,
)
from tests.support.comparing import assert_same_rows
from tests.support.rows import values
from tillcast.llm import minhash, queries
from tillcast.llm.components import connected_components, contract_edges
from tillcast.llm.expected import NEAR_DUPLICATES_SQL
from tillcast.llm.near_duplicates import near_duplicates
from tillcast.llm.set_tiles import find_cross_component_edges


def brute_force_near_duplicates(rows):
    shingle_sets = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - 4, min(len(tokens), 1)))
        shingle_sets[doc_id] = {tuple(tokens[start : start + 5]) for start in starts}
    component = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * len(left & right) >= 75 * len(left | right):
            low, high = sorted((component[left_id], component[right_id]))
            component = {
                doc: low if root == high else root for doc, root in component.items()
            }
    return sorted(
        (doc, len(shingle_sets[doc]), component[doc], doc == component[doc])
        for doc, _ in rows
    )


def make_adversarial_texts():
    """Yield word lists forming large buckets with poor pivots, chains and near-threshold pairs."""
    rng = random.Random(4)
    prefix = words(1, 64)
    base_words = words(2, 150)
    chain_words = words(3, 400)
    for i in range(120):
        yield prefix + words(f"tail {i}", rng.randint(6, 40))
    for _ in range(100):
        edit_positions = rng.sample(range(len(base_words)), rng.randint(2, 5))
        yield [
            f"{rng.random()}" if pos in edit_positions else word
            for pos, word in enumerate(base_words)
        ]
    for start in range(0, 300, 12):
        yield chain_words[start : start + 100]
    for seed, num_shared_shingles in ((5, 30), (6, 29)):
        yield words(seed, 44)
        yield words(seed, 44)[: num_shared_shingles + 4]


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.near_copies(spark, sample_dir).toArrow()
    assert_same_rows(result, run_sql(NEAR_DUPLICATES_SQL, sample_dir))


def test_components_match_brute_force_on_adversarial_and_edge_case_rows(spark):
    long_text = generate_text(7, 60_000)
    texts = [
        *map(" ".join, make_adversarial_texts()),
        long_text,
        f"{generate_text(8, 5000)} {long_text}",
    ]
    texts += [
        None,
        "",
        " \n",
        "",
        "One Two",
        "one\ttwo ",
        "one two three",
        "École",
        "école",
    ]
    texts += [generate_text(9, 30)] * 80
    random.Random(5).shuffle(texts)
    rows = [*enumerate(texts), *[(3, texts[3])] * 2]
    result = near_duplicates(
        with_conflicting_columns(documents(spark, [*rows, (None, "one two")]))
    )
    assert values(result) == [(None, 1, None, True), *brute_force_near_duplicates(rows)]


def test_tiled_comparison_finds_all_cross_component_edges(spark):
    texts = [" ".join(tokens) for tokens in make_adversarial_texts()]
    shingles = [minhash.hash_shingles(text.encode(), 5) for text in texts]
    shingles_df = create_df(
        spark,
        enumerate(shingles),
        {"node": pa.int64(), "shingles": pa.list_(pa.int64())},
    )
    members_df = shingles_df.selectExpr(
        "0 AS group",
        "node",
        "size(shingles) AS size",
        "node AS component",
        "node > 0 AS outsider",
    )
    edges = find_cross_component_edges(
        members_df, shingles_df, 75, block_sets=40
    ).toArrow()
    actual = contract_edges(np.stack([edges["node"], edges["parent"]])).to_pydict()
    expected = [
        (doc, root)
        for doc, _, root, is_root in brute_force_near_duplicates([*enumerate(texts)])
        if not is_root
    ]
    assert list(zip(actual["node"], actual["parent"])) == expected


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_signatures_use_circulant_permutation_and_estimate_jaccard_similarity():
    initial_perm, circulant_perm = minhash.generate_permutations(512, seed=0)
    hashes = minhash.hash_shingles(generate_text(1, 3000).encode(), 1)
    left = hashes[np.arange(len(hashes)) % 4 != 0]
    right = hashes[np.arange(len(hashes)) % 4 != 1]
    signatures = minhash.compute_signatures([left, right], initial_perm, circulant_perm)
    positions = initial_perm[(left >> 32) % minhash.HASH_SPACE_SIZE]
    for shift in (0, 1, 511):
        assert (
            signatures[0, shift]
            == np.roll(circulant_perm[: minhash.HASH_SPACE_SIZE], -shift)[
                positions
            ].min()
        )
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(0.5, abs=0.08)


def test_connected_components_handles_path_and_star_graphs_across_partitions(
    spark, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.shuffle.partitions", "3")
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    path = random.Random(1).sample(range(40), 40)
    edges = [*pairwise(path), *[(999, leaf) for leaf in range(100, 300)], (50, 50)]
    edges = create_df(spark, edges, {"a": pa.int64(), "b": pa.int64()})
    components_df = connected_components(edges, max_links_in_memory=20)
    expected_star = [(node, 100) for node in (*range(101, 300), 999)]
    assert values(components_df) == [(node, 0) for node in range(1, 40)] + expected_star
