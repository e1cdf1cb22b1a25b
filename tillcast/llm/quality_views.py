"""Two compact, disjoint feature views of a document for co-training.

The content view covers character class bigrams, word frequencies and repetition. The metadata view
covers only the page's source and layout.
"""

from collections.abc import Sequence

import numpy as np
import xxhash
import zstandard

from tillcast.llm.texts import hash_words

# Character classes by byte value. All other ASCII characters form an extra class of symbols.
_CHAR_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\v\f\r",
    b"\n",
    b".,;:",
    b"!?",
    b"'\"()-",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (class_id for class_id, chars in enumerate(_CHAR_CLASSES) if byte in chars),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
_WORD_HASH_BUCKETS = 96
_CATEGORY_HASH_BUCKETS = 64
# Scales log sizes to roughly 0 to 1, the range of the other features.
_LOG_SCALE = 10


def extract_content_features(text: bytes) -> np.ndarray:
    """Return square-root relative frequencies of character class bigrams, hashed words and repeats."""
    class_ids = np.frombuffer(text.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    bigram_counts = np.bincount(
        class_ids[:-1] * _NUM_CHAR_CLASSES + class_ids[1:],
        minlength=_NUM_CHAR_CLASSES**2,
    )
    word_hashes = hash_words(text)
    bucket_counts = np.bincount(
        (word_hashes % _WORD_HASH_BUCKETS).astype(int), minlength=_WORD_HASH_BUCKETS
    )
    trigrams = word_hashes[:-2] * 3 + word_hashes[1:-1] * 5 + word_hashes[2:] * 7
    repeat_counts = [
        _count_adjacent_duplicates(values)
        for values in (word_hashes, np.sort(word_hashes), np.sort(trigrams))
    ]
    word_features = np.append(bucket_counts, repeat_counts) / max(len(word_hashes), 1)
    return np.sqrt(np.append(bigram_counts / max(len(text), 1), word_features))


def metadata_view(text: bytes, categories: Sequence[str | None]) -> np.ndarray:
    """Return hashed categories and log-scaled size, line count, compression ratio and word length."""
    category_features = np.zeros(_CATEGORY_HASH_BUCKETS)
    for col_idx, value in enumerate(categories):
        category_features[
            xxhash.xxh32_intdigest(repr(value).encode(), col_idx)
            % _CATEGORY_HASH_BUCKETS
        ] = 1
    size = len(text) + 1
    num_lines = text.count(b"\n") + 1
    num_spaces = text.count(b" ")
    ratios = [len(zstandard.compress(text, 1)) / size, size / (num_spaces + num_lines)]
    return np.concatenate(
        [category_features, np.log([size, num_lines]) / _LOG_SCALE, np.log(ratios)]
    )


def _count_adjacent_duplicates(values: np.ndarray) -> int:
    return np.count_nonzero(values[1:] == values[:-1])
