"""Compute shingle sets and their circulant MinHash signatures.

Classic MinHash needs one permutation per hash value. Circulant MinHash (Li and Li, 2022) needs only
two: the first shuffles the elements, and the second ranks them, shifted by one position for each
hash value. All hash values for an element are then a contiguous slice of a single lookup table.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillcast.llm.texts import combine_hashes, hash_words

HASH_SPACE_SIZE = 2**22
_SHINGLES_PER_BATCH = 1024


def hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles of ``shingle_size`` words.

    A shorter text yields a single shingle of all its words. A text with no words yields none.
    """
    word_hashes = hash_words(text)
    if not len(word_hashes):
        return word_hashes.view(np.int64)
    shingle_size = min(shingle_size, len(word_hashes))
    hashes = combine_hashes(
        [
            word_hashes[i : len(word_hashes) - shingle_size + 1 + i]
            for i in range(shingle_size)
        ]
    )
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def generate_permutations(n_hashes: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate both permutations, padding the second with its own prefix to avoid wraparound."""
    rng = np.random.default_rng(seed)
    initial_perm, rank_perm = (
        rng.permutation(np.arange(HASH_SPACE_SIZE, dtype=np.uint32)) for _ in range(2)
    )
    return initial_perm, np.append(rank_perm, rank_perm[: n_hashes - 1])


def compute_signatures(
    shingle_sets: list[np.ndarray], initial_perm: np.ndarray, rank_perm: np.ndarray
) -> np.ndarray:
    """Return a matrix with one MinHash signature per shingle set.

    The probability that two signatures match at a position is the Jaccard similarity of their sets.
    """
    shifts = sliding_window_view(rank_perm, len(rank_perm) - HASH_SPACE_SIZE + 1)
    signatures = np.full(
        (len(shingle_sets), shifts.shape[1]), HASH_SPACE_SIZE, np.uint32
    )
    for signature, shingles in zip(signatures, shingle_sets):
        indices = initial_perm[(shingles >> 32) & (HASH_SPACE_SIZE - 1)]
        for start in range(0, len(indices), _SHINGLES_PER_BATCH):
            np.minimum(
                signature,
                shifts[indices[start : start + _SHINGLES_PER_BATCH]].min(axis=0),
                out=signature,
            )
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash the index and values of each LSH band into a 64-bit key, for every signature."""
    band_values = signatures.astype(np.uint64).reshape(len(signatures), n_bands, -1)
    band_indices = np.broadcast_to(
        np.arange(n_bands, dtype=np.uint64), (len(signatures), n_bands)
    )
    return combine_hashes([band_indices, *np.moveaxis(band_values, 2, 0)])
