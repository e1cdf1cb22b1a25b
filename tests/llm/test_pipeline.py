"""End-to-end tests for the corpus pipeline, using synthetic low-quality and duplicate documents."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    create_labels_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support.rows import values
from tillcast.sources.versions import get_latest_version

GOOD, JUNK = range(60), range(60, 90)


def make_high_quality_text(seed, num_words=80):
    return generate_text(seed, num_words).capitalize() + "."


def write_tables(spark, input_dir, rows):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in GOOD)) for doc_id in (*GOOD, *JUNK)]
    create_labels_df(spark, [*labels, (104, 1)], "quality").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rows = [
        *[(n, make_high_quality_text(n), ("a", "b", None)[n % 3]) for n in GOOD],
        *[
            (n, "$$$ ".join(words(n, 80)).upper(), ("a", "b", None)[n % 3])
            for n in JUNK
        ],
        (0, make_high_quality_text(0), "a"),
        (100, make_high_quality_text(1).replace(" ", "  ", 1), "a"),
        (101, make_high_quality_text(2) + " More", "a"),
        (102, None, "a"),
        (103, "", "b"),
        (104, make_high_quality_text(104, 4800), "a"),
    ]
    input_dir = write_tables(spark, tmp_path, rows)
    output_dir = str(tmp_path / "output")
    result = corpus_pipeline.run(spark, input_dir, output_dir)
    stage_dfs = [
        get_latest_version(spark, f"{output_dir}/{name}").read("rows")
        for name, _ in corpus_pipeline.STAGES
    ]
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, encoded_ids = (
        [doc_id for (doc_id,) in values(df, "doc_id")] for df in stage_dfs
    )
    assert filtered_ids == [0, *GOOD, 100, 101, 104]
    assert exact_dedup_ids == [*GOOD, 101, 104]
    assert near_dedup_ids == [*GOOD, 104]
    id_counts = Counter(mixed_ids)
    assert [{id_counts[n] for n in GOOD[source::3]} for source in (1, 2)] == [{2}, {3}]
    assert encoded_ids == mixed_ids and result.filter(
        "n_tokens = size(ids)"
    ).count() == len(mixed_ids)
    input_columns = spark.read.parquet(f"{tmp_path}/documents.parquet").columns
    assert all(df.columns == input_columns for df in stage_dfs[:-1])
    assert values(corpus_pipeline.run(spark, "unused", output_dir, "bpe")) == values(
        result
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, make_high_quality_text(1), None), (1, None, None)]]
)
def test_empty_or_fully_filtered_input_returns_no_rows(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows)).count() == 0
