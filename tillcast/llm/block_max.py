"""Exact top-k cosine search over sparse unit vectors, with a block-max inverted index.

Entries are numbered and split into blocks. Alongside its postings, each term stores its maximum
weight in every block that contains it, giving an upper bound on the block's scores (Ding and Suel,
2011). Blocks are scored in descending order of upper bound, until none can reach the k-th best
score. Index size scales with the number of postings, not with the product of terms and blocks.
"""

import math
from collections.abc import Sequence

import numpy as np

BLOCK_ENTRIES = 128

SparseVector = tuple[np.ndarray, np.ndarray]
"""Term ids in ascending order, and their positive weights."""


class BlockMaxIndex:
    """Inverted index of one or more entries. Pruning works best if similar entries are adjacent."""

    def __init__(
        self,
        entries: Sequence[SparseVector],
        terms: int,
        block_entries: int = BLOCK_ENTRIES,
    ) -> None:
        self.block_entries = block_entries
        term_ids, weights = (np.concatenate(column) for column in zip(*entries))
        entry_ids = np.repeat(
            np.arange(len(entries)), [len(entry_terms) for entry_terms, _ in entries]
        )
        self.blocks = math.ceil(len(entries) / block_entries)
        cell_ids = term_ids.astype(np.int64) * self.blocks + entry_ids // block_entries
        order = np.argsort(cell_ids, kind="stable")
        self.posted_entry = entry_ids[order]
        self.posted_weight = weights[order]
        self.posted_cell = cell_ids[order]
        unique_cells, starts = np.unique(self.posted_cell, return_index=True)
        self.term_starts = np.searchsorted(
            unique_cells, np.arange(terms + 1) * self.blocks
        )
        self.cell_block = unique_cells % self.blocks
        self.cell_max = np.maximum.reduceat(self.posted_weight, starts)

    def search(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` entries that share a term with the query.

        Ties go to the lowest entry id.
        """
        terms, weights = query
        cells, lengths = _expand_ranges(
            self.term_starts[terms], self.term_starts[terms + 1]
        )
        products = self.cell_max[cells] * weights.repeat(lengths)
        upper_bounds = np.bincount(self.cell_block[cells], products) * (1 + 1e-12)
        entry_ids, scores = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]:
            if len(scores) == k and upper_bounds[block] < scores[-1]:
                break
            block_scores = self._score_block(terms, weights, block)
            matches = np.flatnonzero(block_scores)
            entry_ids = np.concatenate(
                [entry_ids, matches + block * self.block_entries]
            )
            scores = np.concatenate([scores, block_scores[matches]])
            top_k = np.lexsort((entry_ids, -scores))[:k]
            entry_ids = entry_ids[top_k]
            scores = scores[top_k]
        return entry_ids, scores

    def _score_block(
        self, terms: np.ndarray, weights: np.ndarray, block: int
    ) -> np.ndarray:
        cell_ids = terms * self.blocks + block
        postings, lengths = _expand_ranges(
            *self.posted_cell.searchsorted([cell_ids, cell_ids + 1])
        )
        products = self.posted_weight[postings] * weights.repeat(lengths)
        return np.bincount(self.posted_entry[postings] % self.block_entries, products)


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated indices of all ``[start, end)`` ranges, and each range's length."""
    lengths = ends - starts
    offsets = (ends - lengths.cumsum()).repeat(lengths)
    return offsets + np.arange(len(offsets)), lengths
