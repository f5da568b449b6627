"""Compute word shingle sets for a batch of texts, as 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.spans import (
    counts_to_offsets,
    differs_from_previous,
    positions_within_groups,
    mix64,
    sum_segments,
    split_words,
)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and the per-text offsets into them.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text's shingle is complete without crossing into the next text.
    padded = np.insert(words.hashes(), np.repeat(words.firsts[1:], width - 1), 0)
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        window_hashes = mix64(
            window_hashes + padded[offset : offset + len(window_hashes)]
        )

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = window_hashes[
        np.repeat(words.firsts[:-1] + (width - 1) * np.arange(len(texts)), counts)
        + positions_within_groups(counts)
    ]
    text_offsets = counts_to_offsets(counts)
    for start, end in pairwise(text_offsets.tolist()):
        hashes[start:end].sort()
    is_first = differs_from_previous(hashes)
    is_first[text_offsets[:-1][counts > 0]] = True
    return hashes[is_first], counts_to_offsets(sum_segments(is_first, text_offsets))
