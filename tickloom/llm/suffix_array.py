"""Suffix array and longest common prefix (LCP) array construction by prefix doubling."""

import numpy as np

from tickloom.llm.spans import differs_from_previous


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array, which holds each suffix's common prefix length with its predecessor.

    The last symbol must be unique. Each round sorts only the suffixes that are still tied, so typical text needs
    little more than one sort, and the worst case needs a logarithmic number of them.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    # Two suffixes have the same rank in ranks[k] if their first 2**k symbols are equal.
    ranks: list[np.ndarray] = []
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = suffix_array[tied] = suffix_array[tied[key_order]]
        is_group_start = differs_from_previous(keys[key_order])
        rank = ranks[-1].copy() if ranks else np.empty(size, np.int32)
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        keys = rank[suffixes].astype(np.int64) * size + rank[suffixes + 2 ** len(ranks)]
        ranks.append(rank)

    match_indices = np.flatnonzero(~differs_from_previous(symbols[suffix_array]))
    left = suffix_array[match_indices - 1]
    right = suffix_array[match_indices]
    for level in reversed(range(len(ranks) - 1)):
        step = (ranks[level][left] == ranks[level][right]) * 2**level
        left, right = left + step, right + step
    lcp = np.zeros(size, np.int64)
    lcp[match_indices] = right - suffix_array[match_indices]
    return suffix_array, lcp


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and lengths of repeated substrings that are not contained in a longer repeat.

    Suffixes that start with the same repeated substring form an LCP interval of the suffix array. The depth of the
    innermost interval around a suffix is the larger of its two adjacent LCP values, which is the length of the longest
    repeat starting there. That repeat is maximal unless the one starting one symbol earlier contains it.
    """
    suffix_array, lcp = build_suffix_array(symbols)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (repeat_lengths >= np.append(0, repeat_lengths[:-1]))
    )
    return starts, repeat_lengths[starts]
