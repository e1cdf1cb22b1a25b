"""Tests for exact deduplication against reference SQL and hand-written duplicate groups."""

import hashlib
import re

import pytest

from tests.llm.corpora import (
    documents,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support.comparing import assert_same_rows
from tests.support.rows import values
from tillcast.llm import queries
from tillcast.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from tillcast.llm.expected import EXACT_DUPLICATES_SQL
from tillcast.llm.staging import checkpoint_to_parquet

LONG_TEXT = generate_text(1, 100_000)
EDGE_CASE_ROWS = [
    (7, "a \t\r\n b"),
    (3, "a b"),
    (3, "a b"),
    (9, "a\vb"),
    (4, " a b"),
    (5, "a\N{NO-BREAK SPACE}b"),
    (6, "A b"),
    (11, None),
    (10, ""),
    (None, "a b"),
    (12, LONG_TEXT),
    (13, LONG_TEXT),
    (14, LONG_TEXT + "!"),
]


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir, plans):
    result = checkpoint_to_parquet(queries.exact_copies(spark, sample_dir), "result")
    assert_same_rows(result.toArrow(), run_sql(EXACT_DUPLICATES_SQL, sample_dir))
    assert not re.search("Python|Arrow|Pandas|Cartesian", "".join(plans))


@pytest.mark.parametrize("hash_bytes", [16, 0])
def test_groups_edge_cases_by_content_despite_hash_collisions(spark, hash_bytes):
    result = exact_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), hash_bytes
    )
    rows = values(result)
    assert [row[:4] for row in rows] == [
        (None, None, 1, True),
        (3, 3, 4, True),
        (3, 3, 4, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 6, 1, True),
        (7, 3, 4, False),
        (9, 3, 4, False),
        (10, 10, 2, True),
        (11, 10, 2, False),
        (12, 12, 2, True),
        (13, 12, 2, False),
        (14, 14, 1, True),
    ]
    assert rows[6][4] == hashlib.sha256(b"a b").hexdigest()


def test_deduplication_preserves_columns_and_collapses_identical_rows(spark):
    hot_key_rows = [(doc_id, "hot") for doc_id in range(20, 520)]
    docs = with_conflicting_columns(documents(spark, [*EDGE_CASE_ROWS, *hot_key_rows]))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [doc_id for (doc_id,) in values(deduped_df, "doc_id")] == [
        None,
        3,
        4,
        5,
        6,
        10,
        12,
        14,
        20,
    ]


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0
