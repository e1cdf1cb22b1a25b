"""Represent parsed pages as a single stream of hashed tags and words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillcast.llm.suffix_array import count_distinct_pages, find_repeated_substrings
from tillcast.llm.texts import combine_hashes


class TokenStream:
    """Concatenated page blocks (``tags``, ``text``), with each page's ``key`` as its end sentinel.

    Substrings have ``length`` tokens and are identified by a 64-bit hash, stable across streams.
    """

    def __init__(self, pages: pa.Table, length: int) -> None:
        tags, texts = (
            pc.list_flatten(pages[name]).combine_chunks() for name in ("tags", "text")
        )
        blocks = pc.split_pattern(pc.binary_join_element_wise(tags, texts, " "), " ")
        encoded = blocks.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )

        keys = pages["key"].to_numpy()
        blocks_per_page = np.asarray(pc.list_value_length(pages["text"]), np.int64)
        page_ends = blocks.offsets.to_numpy()[np.cumsum(blocks_per_page)]
        page_ids = np.unique(keys, return_inverse=True)[1]
        self.length = length
        self.block_tokens = blocks.value_lengths().to_numpy()
        self.block_words = pc.count_substring(texts, " ").to_numpy() + 1
        self.closers = page_ends + np.arange(len(keys))
        self.tokens = np.insert(
            hashes[encoded.indices.to_numpy()], page_ends, keys.view(np.uint64)
        )
        self.pages = np.repeat(page_ids, np.diff(self.closers, prepend=-1))
        padded = np.pad(self.tokens, (0, length))
        self.substrings = combine_hashes(
            [padded[i : i - length] for i in range(length)]
        )

    def repeated(self, min_pages: float) -> np.ndarray:
        """Return the hashes of substrings that occur on at least ``min_pages`` pages."""
        return self.substrings[
            find_repeated_substrings(self.tokens, self.pages, self.length, min_pages)
        ]

    def pages_with(self, substring_hashes: np.ndarray) -> np.ndarray:
        """Count the distinct pages that contain each of the given substrings."""
        starts, substring_ids = self._occurrences(substring_hashes)
        counts = count_distinct_pages(substring_ids, self.pages[starts])
        return np.pad(counts, (0, len(substring_hashes) - len(counts)))

    def coverage(
        self,
        substring_hashes: np.ndarray,
        page_counts: np.ndarray,
        min_pages: np.ndarray,
    ) -> np.ndarray:
        """Return the fraction of each block's words in substrings that meet its ``min_pages``."""
        starts, substring_ids = self._occurrences(substring_hashes)
        max_counts = np.zeros(len(self.tokens) + self.length, np.int64)
        for i in range(self.length):
            max_counts[starts + i] = np.maximum(
                max_counts[starts + i], page_counts[substring_ids]
            )
        max_counts = np.delete(max_counts[: len(self.tokens)], self.closers)
        covered_cumsum = np.append(
            0, np.cumsum(max_counts >= np.repeat(min_pages, self.block_tokens))
        )
        ends = np.cumsum(self.block_tokens)
        return (
            covered_cumsum[ends] - covered_cumsum[ends - self.block_words]
        ) / self.block_words

    def _occurrences(
        self, substring_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = pc.index_in(self.substrings, pa.array(substring_hashes, pa.int64()))
        return np.flatnonzero(
            indices.is_valid()
        ), indices.drop_null().to_numpy().astype(np.int64)
