"""Find substrings repeated across the pages of a token stream, using a suffix array."""

import numpy as np


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of a stream by their first ``depth`` tokens, using prefix doubling.

    Returns the start offsets in sorted order and each suffix's LCP interval id. An interval is a
    run of adjacent suffixes with a common prefix of at least ``depth`` tokens. Sorting deeper is
    unnecessary, because a longer repeat is a chain of repeats of that length.
    """
    keys, prefix_length = tokens, 1
    while True:
        order = np.argsort(keys)
        interval_ids = np.cumsum(_run_start_mask(keys[order]))
        if prefix_length >= depth or interval_ids.max(initial=0) == len(keys):
            return order, interval_ids - 1
        ranks = np.empty_like(interval_ids)
        ranks[order] = interval_ids
        step = min(prefix_length, depth - prefix_length)
        keys = ranks * (len(ranks) + 1)
        keys[:-step] += ranks[step:]
        prefix_length += step


def find_repeated_substrings(
    tokens: np.ndarray, page_ids: np.ndarray, length: int, min_pages: float
) -> np.ndarray:
    """Return one offset per ``length``-token substring on at least ``min_pages`` distinct pages.

    ``page_ids`` gives each token's page number. Every page must end in a unique sentinel token, so
    that no repeat crosses a page boundary.
    """
    order, interval_ids = build_suffix_array(tokens, length)
    return order[_run_start_mask(interval_ids)][
        count_distinct_pages(interval_ids, page_ids[order]) >= min_pages
    ]


def count_distinct_pages(substring_ids: np.ndarray, page_ids: np.ndarray) -> np.ndarray:
    """Count the distinct pages per substring, given parallel arrays of substring and page ids."""
    base = int(page_ids.max(initial=0)) + 1
    pair_keys = np.sort(substring_ids * base + page_ids)
    return np.bincount(pair_keys[_run_start_mask(pair_keys)] // base)


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    return np.append(True, sorted_values[1:] != sorted_values[:-1])[
        : len(sorted_values)
    ]
