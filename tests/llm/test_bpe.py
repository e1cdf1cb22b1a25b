"""Tests for BPE encoding and decoding against the tokenizers library run on unsplit texts."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from tests.llm.corpora import (
    documents,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import read_table, values
from tillcast.llm import bpe, queries

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's we'll DON'T 'sup 12,345.6",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>",
    "ΟΔΥΣΣΕΥΣ İstanbul e\u0301 \u0301x 漢字かな 🙂👍🏽",
    "no\u00a0break\u2003em\u0085next\x1cfile\x00null\u200bzero",
    "x" * 20_000,
    generate_text(1, 30_000, vocabulary=3000),
]


def get_tokenizer_path(name=queries.TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_query_digests_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for row in read_table(sample_dir, "documents"):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (row["doc_id"], len(ids), digest(" ".join(map(str, ids))), digest(decoded))
        )
    assert values(queries.token_digests(spark, sample_dir)) == sorted(expected)


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_edge_cases_match_reference_with_small_blocks_and_batches(
    spark, settings, name
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(2)
    symbols = [*"aA'sß1.é \n\t\v", "\u0301", "\u00a0", "  ", "<|endoftext|>"]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(symbols, k=12)) for _ in range(300)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    encoded_df = bpe.encode(
        with_conflicting_columns(documents(spark, rows)), get_tokenizer_path(name), 40
    )
    decoded_df = bpe.decode(
        with_conflicting_columns(encoded_df), get_tokenizer_path(name)
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    assert sorted(values(decoded_df, "doc_id", "ids", "text"), key=repr) == sorted(
        expected, key=repr
    )


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(1, None, "old"), (2, [], "old"), (3, [0, None, 10**9, 1, 0], "old")]
    schema = {"n": pa.int64(), "ids": pa.list_(pa.int32()), "text": pa.string()}
    decoded_df = bpe.decode(create_df(spark, rows, schema), get_tokenizer_path())
    assert values(decoded_df, "n", "text") == [(1, ""), (2, ""), (3, '! " !')]


def test_skipped_ids_preserve_row_alignment_within_batch(spark):
    rows = [(1, [None, 0, 2**40]), (2, None), (3, [-1]), (4, [1, 0]), (5, [])]
    encoded_df = create_df(
        spark, rows, {"n": pa.int64(), "ids": pa.list_(pa.int64())}
    ).coalesce(1)
    decoded_df = bpe.decode(encoded_df, get_tokenizer_path())
    assert values(decoded_df, "n", "text") == [
        (1, "!"),
        (2, ""),
        (3, ""),
        (4, '" !'),
        (5, ""),
    ]


def test_decode_and_digest_share_one_python_worker(spark, capsys):
    encoded_df = create_df(
        spark, [(1, [0, 1])], {"n": pa.int64(), "ids": pa.list_(pa.int32())}
    )
    queries.with_digests(encoded_df, get_tokenizer_path()).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "sha256(spell(" in plan
    assert "Exchange" not in plan


def test_empty_input_returns_no_rows(spark):
    encoded_df = bpe.encode(documents(spark, []), get_tokenizer_path())
    assert queries.with_digests(encoded_df, get_tokenizer_path()).count() == 0


def test_rejects_tokenizer_that_merges_across_word_boundaries(spark, tmp_path):
    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])).save(
        str(tmp_path / "t.json")
    )
    with pytest.raises(ValueError, match="word by word"):
        bpe.encode(documents(spark, []), str(tmp_path / "t.json"))
