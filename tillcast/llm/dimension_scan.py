"""Scan blocks of vectors a few dimensions at a time, pruning unlikely candidates early.

After a random rotation, the leading dimensions of the difference between two vectors are an
unbiased sample of their squared distance: the fraction they contribute follows a beta distribution.
A partial distance therefore tests the hypothesis that a candidate is close enough to enter the
current top k. If it is rejected, the remaining dimensions are skipped (Gao and Long, 2023).
"""

from dataclasses import dataclass

import numpy as np

COLUMN_BLOCK = 16
# In standard deviations. Gives a false rejection rate of about 0.1% per test.
REJECTION_THRESHOLD = 3.0
# Above this fraction of active pairs, a dense matrix product is faster than indexing each pair.
_DENSE_FRACTION = 1 / 32
# Allows for float32 rounding error in squared distances, so that ties reach exact scoring.
_ROUNDING_TOLERANCE = 1e-4


def normalise_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float32 unit vectors and the original norms. Input vectors must be non-zero."""
    scale = np.abs(vectors).max(axis=1, keepdims=True)
    norms = np.linalg.norm(vectors / scale, axis=1, keepdims=True)
    return (vectors / scale / norms).astype(np.float32), (scale * norms).ravel()


@dataclass(frozen=True)
class Vectors:
    """Original vectors with their ids, norms and rotated unit vectors (one per column)."""

    ids: np.ndarray
    original: np.ndarray
    lengths: np.ndarray
    rotated: np.ndarray

    @classmethod
    def rotate(
        cls, ids: np.ndarray, original: np.ndarray, rotation: np.ndarray
    ) -> "Vectors":
        """Normalise and rotate the rows of ``original`` for scanning."""
        unit_vectors, norms = normalise_vectors(original)
        return cls(ids, original, norms, rotation @ unit_vectors.T)


class TopKNeighbours:
    """Track the top ``k`` candidates by inner product for each query."""

    def __init__(self, queries: Vectors, k: int) -> None:
        self.queries, self.k = queries, k
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros(self.scores.shape, np.int64)

    def scan(
        self,
        active_queries: np.ndarray,
        block: Vectors,
        rejection_threshold: float = REJECTION_THRESHOLD,
    ) -> None:
        """Scan a candidate block and update the top k of queries indexed by ``active_queries``."""
        # Convert the k-th best score to the maximum squared unit-vector distance that can match it.
        min_cosine = (
            self.scores[active_queries, -1:]
            / self.queries.lengths[active_queries, None]
            / block.lengths
        )
        max_sq_dist = 2 - 2 * np.clip(min_cosine, -1e9, 1e9).astype(np.float32)
        rotated = self.queries.rotated[:, active_queries]
        query_idx, candidate_idx = prune_candidate_pairs(
            rotated, block.rotated, max_sq_dist, rejection_threshold
        )
        not_self_match = (
            self.queries.ids[active_queries[query_idx]] != block.ids[candidate_idx]
        )
        query_idx = active_queries[query_idx[not_self_match]]
        candidate_idx = candidate_idx[not_self_match]
        if len(query_idx):
            # Sum in a fixed order so that identical vectors get identical scores.
            scores = np.zeros(len(query_idx))
            for query_dim, candidate_dim in zip(
                self.queries.original.T, block.original.T
            ):
                scores += query_dim[query_idx] * candidate_dim[candidate_idx]
            self._admit(query_idx, block.ids[candidate_idx], scores)

    def _admit(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        updated_idx = np.unique(query_idx)
        query_idx = np.append(query_idx, np.repeat(updated_idx, self.k))
        ids = np.append(ids, self.ids[updated_idx])
        scores = np.append(scores, self.scores[updated_idx])
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(self.k)
        ]
        self.ids[updated_idx], self.scores[updated_idx] = ids[top_k], scores[top_k]


def prune_candidate_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    max_sq_dist: np.ndarray,
    rejection_threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate column indices of the pairs that remain after pruning.

    A pair is pruned when a test indicates that its squared distance exceeds ``max_sq_dist``.
    """
    num_dims = len(queries)
    sq_dist = np.zeros(max_sq_dist.shape, np.float32)
    is_active = np.ones(max_sq_dist.shape, bool)
    for start in range(0, num_dims, COLUMN_BLOCK):
        query_slice, candidate_slice = (
            matrix[start : start + COLUMN_BLOCK] for matrix in (queries, candidates)
        )
        scanned_fraction = (start + len(query_slice)) / num_dims
        std_dev = (
            2 * scanned_fraction * (1 - scanned_fraction) / (num_dims + 2)
        ) ** 0.5
        max_fraction = min(1.0, scanned_fraction + rejection_threshold * std_dev)
        if np.count_nonzero(is_active) > _DENSE_FRACTION * is_active.size:
            sq_dist += (-2 * query_slice).T @ candidate_slice
            sq_dist += np.square(query_slice).sum(axis=0)[:, None] + np.square(
                candidate_slice
            ).sum(axis=0)
            is_active &= sq_dist <= max_fraction * max_sq_dist + _ROUNDING_TOLERANCE
        else:
            pairs = np.nonzero(is_active)
            sq_dist[pairs] += np.square(
                query_slice[:, pairs[0]] - candidate_slice[:, pairs[1]]
            ).sum(axis=0)
            is_active[pairs] = (
                sq_dist[pairs]
                <= max_fraction * max_sq_dist[pairs] + _ROUNDING_TOLERANCE
            )
    return np.nonzero(is_active)
