"""Vectorised pruning of candidate line pairs by their prefixes, with no false negatives.

Removing the same number of characters from the ends of two lines never increases their edit distance, and every
remaining character outside the longest common subsequence (LCS) costs an edit. Unrelated lines exceed the edit limit
well before their midpoint. Only a line's prefix therefore needs to be shuffled to its buckets, where pairs that merely
share a phrase are dropped.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.edits import within_edits
from tickloom.llm.spans import counts_to_offsets, positions_within_groups

# Characters are compared by code point modulo this value. Collisions can only make lines look more similar.
_ALPHABET_SIZE = 32

# Characters per 64-bit word. The top bit is reserved for the carry.
_WORD_BITS = 63
_LOW_BIT_MASKS = np.array([2**count - 1 for count in range(_WORD_BITS + 1)], np.uint64)

# Number of pairs buffered in memory, and number of bit-vector words processed per batch.
_MAX_BUFFERED_PAIRS = 2**19
_WORDS_PER_BATCH = 2**14

# Below this batch size, comparing pairs individually is faster.
_MIN_BATCH_PAIRS = 24


def get_line_prefix(line: str, max_edit_ratio: Fraction) -> str:
    """Return a prefix of ``line`` that is usually long enough to distinguish it from an unrelated line."""
    return line[
        : 2 * len(line) * max_edit_ratio.numerator // max_edit_ratio.denominator + 32
    ]


class LinePrefixes:
    """Edit distance filter over line ``prefixes``, allowing edits up to ``max_edit_ratio`` of the full ``lengths``."""

    def __init__(
        self, prefixes: list[str], lengths: np.ndarray, max_edit_ratio: Fraction
    ):
        self.texts = prefixes
        self.lengths = lengths.astype(np.int64)
        self.limits = (
            self.lengths * max_edit_ratio.numerator // max_edit_ratio.denominator
        )
        self.sizes = np.array([len(prefix) for prefix in prefixes], np.int64)
        padding = " " * (int(self.sizes.max()) + _WORD_BITS + 1)
        self.starts = counts_to_offsets(self.sizes)[:-1] + len(padding)
        padded = "".join([padding, *prefixes, padding])
        self.symbols = (
            np.frombuffer(padded.encode("utf-32-le"), np.uint8)[::4]
            & _ALPHABET_SIZE - 1
        )

        word_counts = -(-self.sizes // _WORD_BITS)
        self.first_words = counts_to_offsets(word_counts)[:-1]
        word_symbols = sliding_window_view(self.symbols, 64)[
            np.repeat(self.starts, word_counts)
            + _WORD_BITS * positions_within_groups(word_counts)
        ]
        # Bitmask of each symbol's positions in each word. One extra symbol never matches and is used as padding.
        self.places = np.zeros((len(word_symbols), _ALPHABET_SIZE + 1), np.uint64)
        for symbol in range(_ALPHABET_SIZE):
            self.places[:, symbol] = np.packbits(
                word_symbols == symbol, bitorder="little"
            ).view("<u8")

    def of_like_length(
        self, tiles: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index arrays pairing each line with every earlier line in its tile that passes the length filter.

        Lines must be sorted by ``tiles`` and then by length.
        """
        sort_keys = tiles * (self.lengths.max() + 1) + self.lengths
        indices = np.arange(len(tiles))
        starts = np.searchsorted(sort_keys, sort_keys - self.limits)
        counts = indices - starts
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(counts) // _MAX_BUFFERED_PAIRS)) + 1
        )
        for batch_indices, batch_starts, batch_counts in zip(
            *(np.split(values, split_points) for values in (indices, starts, counts))
        ):
            yield np.repeat(batch_indices, batch_counts), np.repeat(
                batch_starts, batch_counts
            ) + positions_within_groups(batch_counts)

    def may_be_similar(self, longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Return a mask over pairs of line indices that is false only where the edit limit is definitely exceeded."""
        length_diff = self.lengths[longer] - self.lengths[shorter]
        edit_budget = self.limits[longer] - length_diff
        available_lengths = np.minimum(
            self.sizes[shorter], self.sizes[longer] - length_diff
        )
        is_candidate = edit_budget >= 0
        # A cheap LCS bound rejects most pairs. The rest are checked by edit distance over a typical prefix length.
        for distance_fn, lookahead in (
            (self._unmatched, length_diff // 2 + 24),
            (self._edits, length_diff + 80),
        ):
            scan_lengths = np.minimum(available_lengths, 2 * edit_budget + lookahead)
            selected = np.flatnonzero(is_candidate & (scan_lengths > edit_budget))
            distances = self._in_batches(
                distance_fn,
                longer[selected],
                shorter[selected],
                (scan_lengths + length_diff)[selected],
                scan_lengths[selected],
            )
            is_candidate[selected] = distances <= self.limits[longer[selected]]
        for pair in selected[distances < 0]:
            left = self.texts[longer[pair]][: scan_lengths[pair] + length_diff[pair]]
            right = self.texts[shorter[pair]][: scan_lengths[pair]]
            is_candidate[pair] = within_edits(
                left, right, self.limits.item(longer[pair])
            )
        return is_candidate

    def may_be_similar_in_full(
        self, longer: np.ndarray, shorter: np.ndarray
    ) -> np.ndarray:
        """Like :meth:`may_be_similar`, but for untruncated lines. Compares them in full where batching is worthwhile."""
        sizes = self.sizes[longer], self.sizes[shorter]
        return (
            self._in_batches(self._edits, longer, shorter, *sizes)
            <= self.limits[longer]
        )

    def _in_batches(
        self,
        distance_fn: Callable,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> np.ndarray:
        """Apply ``distance_fn`` to prefixes of the given sizes, returning -1 where too few pairs have a similar size."""
        word_counts = -(-left_sizes // _WORD_BITS)
        largest_first = np.argsort(-(word_counts << 32 | right_sizes >> 4), stable=True)
        distances = np.full_like(left_sizes, -1)
        offset = 0
        while offset < len(left_sizes):
            batch = largest_first[
                offset : offset
                + max(
                    _WORDS_PER_BATCH // word_counts[largest_first[offset]],
                    _MIN_BATCH_PAIRS,
                )
            ]
            batch = batch[2 * word_counts[batch] > word_counts[batch[0]]]
            if len(batch) >= _MIN_BATCH_PAIRS:
                word_indices = np.arange(word_counts[batch[0]])[:, None]
                row_offsets = (self.first_words[left[batch]] + word_indices) * (
                    _ALPHABET_SIZE + 1
                )
                pattern_mask = _LOW_BIT_MASKS[
                    np.clip(
                        left_sizes[batch] - _WORD_BITS * word_indices, 0, _WORD_BITS
                    )
                ]
                distances[batch] = distance_fn(
                    row_offsets,
                    pattern_mask,
                    self._facing(right[batch], right_sizes[batch], len(word_indices)),
                )
            offset += len(batch)
        return distances

    def _facing(
        self, line_indices: np.ndarray, sizes: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Return symbols indexed by (step, word, pair). Lines are right-aligned; each word lags the previous by a step."""
        n_steps = sizes.max()
        text_symbols = np.full(
            (n_steps + 2 * (n_words - 1), len(line_indices)), _ALPHABET_SIZE, np.uint8
        )
        aligned = sliding_window_view(self.symbols, n_steps)[
            self.starts[line_indices] + sizes - n_steps
        ]
        aligned[
            np.arange(n_steps, dtype=np.int32)
            < (n_steps - sizes).astype(np.int32)[:, None]
        ] = _ALPHABET_SIZE
        text_symbols[n_words - 1 : n_words - 1 + n_steps] = aligned.T
        return sliding_window_view(text_symbols, n_words, axis=0).transpose(0, 2, 1)[
            :, ::-1
        ]

    def _unmatched(
        self,
        row_offsets: np.ndarray,
        pattern_mask: np.ndarray,
        text_symbols: np.ndarray,
    ) -> np.ndarray:
        """Count the characters selected by ``pattern_mask`` that are outside the LCS (Crochemore et al., 2001)."""
        unmatched = np.full(row_offsets.shape, _LOW_BIT_MASKS[_WORD_BITS])
        carries = np.zeros_like(pattern_mask[1:])
        lookup_indices = np.empty_like(row_offsets)
        matches = np.empty_like(unmatched)
        sums = np.empty_like(unmatched)
        for symbols in text_symbols:
            np.add(row_offsets, symbols, out=lookup_indices)
            self.places.take(lookup_indices, out=matches, mode="clip")
            matches &= unmatched
            np.add(unmatched, matches, out=sums)
            sums[1:] += carries
            np.right_shift(sums[:-1], _WORD_BITS, out=carries)
            unmatched ^= matches
            unmatched |= sums
            unmatched &= _LOW_BIT_MASKS[_WORD_BITS]
        return np.bitwise_count(unmatched & pattern_mask).sum(axis=0, dtype=np.int64)

    def _edits(
        self,
        row_offsets: np.ndarray,
        pattern_mask: np.ndarray,
        text_symbols: np.ndarray,
    ) -> np.ndarray:
        """Compute the bit-parallel edit distance between the masked pattern and ``text_symbols`` (Myers, 1999)."""
        has_started = text_symbols[:, 0] != _ALPHABET_SIZE
        distances = has_started.sum(axis=0)
        vert_neg, pos_carry, neg_carry = (np.zeros_like(pattern_mask) for _ in range(3))
        vert_pos = ~vert_neg
        for step, symbols in enumerate(text_symbols):
            pos_carry[0], finished_word = has_started[step], step + len(
                row_offsets
            ) - len(text_symbols)
            matches = (
                self.places.take(row_offsets + symbols, mode="clip")
                | vert_neg
                | neg_carry
            )
            diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
            horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | pos_carry
            horiz_neg = (vert_pos & diag_zero) << 1 | neg_carry
            np.right_shift(horiz_pos[:-1], _WORD_BITS, out=pos_carry[1:])
            np.right_shift(horiz_neg[:-1], _WORD_BITS, out=neg_carry[1:])
            vert_pos = horiz_neg | ~(diag_zero | horiz_pos)
            vert_neg = horiz_pos & diag_zero
            if finished_word >= 0:
                distances += np.bitwise_count(
                    vert_pos[finished_word] & pattern_mask[finished_word]
                )
                distances -= np.bitwise_count(
                    vert_neg[finished_word] & pattern_mask[finished_word]
                )
        return distances
