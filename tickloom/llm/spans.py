"""Vectorised NumPy operations on words and other byte spans in a batch of texts, with no per-word Python overhead."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups with sizes ``counts``, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, for consecutive groups with sizes ``counts``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between each pair of consecutive ``offsets``. Hashes are summed modulo 2**64."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, dtype=prefix_sums.dtype, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def occurrence_numbers(sorted_values: np.ndarray) -> np.ndarray:
    """Return the number of equal values preceding each element of a sorted array."""
    indices = np.arange(len(sorted_values))
    return indices - np.maximum.accumulate(
        indices * differs_from_previous(sorted_values)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of :func:`to_byte_buffer`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask marking ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Spans:
    """Ordered, non-empty byte ranges of ``data``. The spans of text ``i`` are at ``firsts[i]:firsts[i + 1]``."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.firsts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading it in eight-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        block_counts = (self.ends - self.starts + 7) >> 3
        block_starts = np.repeat(
            self.starts, block_counts
        ) + 8 * positions_within_groups(block_counts)
        remaining = np.repeat(self.ends, block_counts) - block_starts
        blocks = windows[block_starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return sum_segments(
            mix64(mix64(blocks) + remaining.view(np.uint64)),
            counts_to_offsets(block_counts),
        )


def find_runs(data: np.ndarray, text_offsets: np.ndarray, mask: np.ndarray) -> Spans:
    """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
    current = np.append(mask, False)
    previous = np.append(False, mask)
    continues_run = current & previous
    continues_run[text_offsets] = False
    starts = np.flatnonzero(current ^ continues_run)
    ends = np.flatnonzero(previous ^ continues_run)
    return Spans(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def split_words(texts: pa.Array) -> Spans:
    """Split ``texts`` into words on ASCII whitespace."""
    data, offsets = to_byte_buffer(texts)
    return find_runs(data, offsets, ~is_space(data))
