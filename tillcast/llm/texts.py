"""Text normalization, word splitting and hashing shared by the corpus operators."""

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def valid_text(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(name).cast("string"))


def select_id_and_text(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls as empty strings, and any extra columns."""
    text = F.coalesce(valid_text("text"), F.lit(""))
    return docs_df.select(F.col("doc_id").cast("long"), text.alias("text"), *extra_cols)


def word_count(text: Column | str) -> Column:
    """Count the whitespace-separated words in a text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def hash_words(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word in order, after lowercasing ASCII letters."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def combine_hashes(hash_arrays: list[np.ndarray]) -> np.ndarray:
    """Combine hash arrays of the same shape element-wise, using a polynomial hash."""
    combined = np.zeros(hash_arrays[0].shape, np.uint64)
    for hashes in hash_arrays:
        combined += hashes
        combined *= _HASH_MULTIPLIER
    return combined.view(np.int64)
