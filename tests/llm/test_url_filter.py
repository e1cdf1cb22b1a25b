"""Tests for URL rules and their blocked Bloom filter prefilter. All sites are synthetic."""

import re

import pyarrow as pa
import pytest

from tests.llm.corpora import create_df, pages, run_sql, with_conflicting_columns
from tests.support.comparing import assert_same_rows
from tests.support.rows import values
from tillcast.errors import InputError
from tillcast.llm import queries
from tillcast.llm.bloom import BloomFilter
from tillcast.llm.expected import URL_VERDICTS_SQL
from tillcast.llm.staging import checkpoint_to_parquet
from tillcast.llm.url_filter import apply_url_rules

RULES = [
    *[tuple(rule.values()) for rule in queries.URL_RULES],
    ("Shop.test", "/one.html", "block"),
    ("twice.test", None, "allow"),
    ("twice.test", "/", "block"),
    ("a.tie.test", "/", "allow"),
    ("tie.test", "/a/", "block"),
    (None, "/", "block"),
    *[(f"site{number}.test", "/", "block") for number in range(300)],
]
CASES = {
    "https://WWW.Example.com/en/1?q#f": ("www.example.com/en/", "allow"),
    "http://a.www.example.com/en/": ("www.example.com/en/", "allow"),
    "http://m.example.com/en/x/y": ("example.com/en/", "block"),
    "http://notexample.com/en/": ("com/", "allow"),
    "http://example.com/EN/": ("com/", "allow"),
    "http://example.com/en": ("com/", "allow"),
    "http://example.com?/en/": (None, "allow"),
    "http://example.com:80/en/": (None, "allow"),
    "x://net/fr/http://example.com/en/": ("net/fr/", "block"),
    "http://shop.test/one.html?page=2": ("shop.test/one.html", "block"),
    "http://shop.test/one.html.bak": (None, "allow"),
    "http://twice.test/": ("twice.test/", "block"),
    "http://a.tie.test/a/": ("tie.test/a/", "block"),
    f"http://{'a.' * 5000}net/es/{'b/' * 5000}": ("net/es/", "block"),
    "http:///en/": (None, "allow"),
    "example.com/en/": (None, "allow"),
    "": (None, "allow"),
    None: (None, "allow"),
}


def create_rules_df(spark, rows):
    return create_df(
        spark, rows, dict.fromkeys(["host", "path", "verdict"], pa.string())
    )


def test_url_verdicts_matches_reference_sql_without_python_udfs(
    spark, sample_dir, plans
):
    result_df = checkpoint_to_parquet(queries.url_verdicts(spark, sample_dir), "result")
    assert_same_rows(result_df.toArrow(), run_sql(URL_VERDICTS_SQL, sample_dir))
    assert "ShuffledHashJoin" in plans[-1]
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


@pytest.mark.parametrize("bits_per_key", [16, 0.01])
def test_longest_match_wins_regardless_of_false_positive_rate(spark, bits_per_key):
    urls = [
        *enumerate(CASES),
        (None, "http://É.NET/es/?a"),
        (None, "http://É.NET/es/?a"),
    ]
    result_df = apply_url_rules(
        with_conflicting_columns(pages(spark, urls)),
        create_rules_df(spark, RULES),
        bits_per_key=bits_per_key,
    )
    rows = values(result_df)
    assert rows[:2] == [(None, "É.net", "/es/", "net/es/", "block")] * 2
    assert [row[3:] for row in rows[2:]] == list(CASES.values())
    assert [row[1:3] for row in rows[-3:]] == [("", "")] * 3


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter.of(spark.range(5000), "id")
    candidates_df = bloom.possible_hits(spark.range(105_000), "id")
    assert candidates_df.where("id < 5000").count() == 5000
    assert candidates_df.count() < 5000 + 300


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    single_page_df = pages(spark, [(1, "http://a.test/")])
    assert values(
        apply_url_rules(single_page_df, create_rules_df(spark, []), "block"), "verdict"
    ) == [("block",)]
    assert apply_url_rules(pages(spark, []), create_rules_df(spark, RULES)).count() == 0
    with pytest.raises(InputError, match="2 URL rules"):
        apply_url_rules(
            single_page_df,
            create_rules_df(spark, [("a.test", "/", "deny"), ("b.test", "/", None)]),
        )
