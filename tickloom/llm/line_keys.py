"""Hashed blocking keys for matching lines by edit similarity, regardless of how their words were changed.

Two lines within ``k`` edits become equal after deleting up to ``k`` characters from each, so short lines are keyed by
all their deletion variants and similar ones always share a key. Longer lines have too many variants. They are treated
as circular strings, in which ``e`` edited positions leave ``e`` intact substrings, and are keyed by a MinHash sample of
their character n-grams.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations

import numpy as np

from tickloom.llm.spans import counts_to_offsets, positions_within_groups, mix64

# Parallel arrays of unsigned 64-bit hashes and their line indices.
Keys = tuple[np.ndarray, np.ndarray]

# The longer line of a pair determines the key type. Deletion variants are used up to this length.
_MAX_SHORT_LINE_LENGTH = 19
# Longer lines use n-grams. Each entry is (max line length, n); n grows to keep accidental matches rare.
_NGRAM_SIZES = ((39, 10), (79, 12), (159, 14), (np.inf, 16))

_HASH_BASE = 0x9E3779B97F4A7C15

# Sized so that a batch's hashes fit in the fastest CPU caches.
_CHARACTERS_PER_BATCH = 2**15


def generate_blocking_keys(
    lines: list[str], max_edit_ratio: Fraction, n_samples: int
) -> Iterator[Keys]:
    """Yield keys for non-empty ``lines``, allowing an edit distance up to ``max_edit_ratio`` of the longer line."""
    lengths = np.array([len(line) for line in lines], np.int64)
    numerator, denominator = max_edit_ratio.as_integer_ratio()
    max_match_lengths = lengths * denominator // (denominator - numerator)
    for length in np.unique(lengths[lengths <= _MAX_SHORT_LINE_LENGTH]).tolist():
        selected = np.flatnonzero(lengths == length)
        code_points = _code_points([lines[i] for i in selected]).reshape(-1, length)
        match_lengths = range(
            length, min(max_match_lengths[selected[0]], _MAX_SHORT_LINE_LENGTH) + 1
        )
        for size in sorted(
            {
                match_length - match_length * numerator // denominator
                for match_length in match_lengths
            }
        ):
            keys, line_indices = _hash_deletion_variants(code_points, size)
            yield keys, selected[line_indices]
    prev_max_length = _MAX_SHORT_LINE_LENGTH
    for max_length, size in _NGRAM_SIZES:
        selected = np.flatnonzero(
            (max_match_lengths > prev_max_length)
            & (lengths <= max_length)
            & (lengths >= size)
        )
        split_points = (
            np.flatnonzero(
                np.diff(np.cumsum(lengths[selected]) // _CHARACTERS_PER_BATCH)
            )
            + 1
        )
        for batch in filter(len, np.split(selected, split_points)):
            keys, line_indices = _minhash_ngrams(
                [lines[i] for i in batch], size, n_samples
            )
            yield keys, batch[line_indices]
        prev_max_length = max_length


def _code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.uint64)


def _hash_deletion_variants(code_points: np.ndarray, size: int) -> Keys:
    """Hash every distinct subsequence of length ``size`` in each row of ``code_points``."""
    variant_positions = np.array(list(combinations(range(code_points.shape[1]), size)))
    hashes = np.zeros((len(code_points), len(variant_positions)), np.uint64)
    for positions in variant_positions.T:
        hashes += code_points[:, positions]
        hashes *= np.uint64(_HASH_BASE)
    hashes.sort()
    is_first = np.ones(hashes.shape, bool)
    is_first[:, 1:] = hashes[:, 1:] != hashes[:, :-1]
    return mix64(hashes[is_first]), np.nonzero(is_first)[0]


def _hash_ngrams(code_points: np.ndarray, size: int) -> np.ndarray:
    """Compute the polynomial hash of each n-gram of length ``size`` by recursively combining half-length hashes."""
    if size == 1:
        return code_points
    half_size = size // 2
    half_hashes = _hash_ngrams(code_points, half_size)
    hashes = half_hashes[:-half_size] * np.uint64(pow(_HASH_BASE, half_size, 2**64))
    hashes += half_hashes[half_size:]
    return (
        hashes[:-1] * np.uint64(_HASH_BASE) + code_points[size - 1 :]
        if size % 2
        else hashes
    )


def _minhash_ngrams(lines: list[str], size: int, n_bins: int) -> Keys:
    """Sample each line's circular n-grams using one-permutation MinHash with ``n_bins`` bins (Li et al., 2012)."""
    hashes = mix64(
        _hash_ngrams(
            _code_points([f"{line}\n{line[: size - 1]}" for line in lines]), size
        )
    )
    padded_lengths = np.array([len(line) + size for line in lines])
    sentinel = np.iinfo(np.uint64).max
    # Mask out n-grams that span two adjacent lines.
    hashes[counts_to_offsets(padded_lengths)[1:-1, None] - np.arange(1, size)] = (
        sentinel
    )
    bins = np.repeat(np.arange(len(lines)) * n_bins, padded_lengths)[: len(hashes)]
    bins += ((hashes >> 32) * n_bins >> 32).view(np.int64)
    min_hashes = np.full(len(lines) * n_bins, sentinel, np.uint64)
    np.minimum.at(min_hashes, bins, hashes)
    non_empty_bins = np.flatnonzero(min_hashes != sentinel)
    return mix64(min_hashes[non_empty_bins]), non_empty_bins // n_bins
