"""Vectorised line normalisation and SimHash (Charikar, 2002)."""

from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.spans import (
    Spans,
    counts_to_offsets,
    to_byte_buffer,
    differs_from_previous,
    positions_within_groups,
    find_runs,
    mix64,
)

_SPACE = ord(" ")

# Byte translation table: lowercases letters, maps digits to 0 and maps all other ASCII to a space.
_NORMALISATION_TABLE = bytes(
    (
        byte
        if byte >= 0x80 or chr(byte) in ascii_letters
        else ord("0") if chr(byte) in digits else _SPACE
    )
    for byte in range(256)
).lower()
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"

# Each uint64 accumulator packs eight one-byte vote counters (SWAR). Words per accumulator are capped to avoid overflow.
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_MAX_WEIGHT = 4
_WORDS_PER_ACCUMULATOR = 255 // _MAX_WEIGHT

_FEATURE_BITS = 36


def _folded(lines: pa.Array) -> tuple[bytes, np.ndarray]:
    is_non_ascii = pc.invert(pc.string_is_ascii(lines))
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(lines.filter(is_non_ascii)), _NON_ASCII_PUNCTUATION, " "
    )
    data, offsets = to_byte_buffer(pc.replace_with_mask(lines, is_non_ascii, cleaned))
    return data.tobytes().translate(_NORMALISATION_TABLE), offsets


def extract_normalised_words(lines: pa.Array) -> Spans:
    """Tokenise ``lines`` into lowercase alphanumeric words, replacing every ASCII digit with 0."""
    normalised, offsets = _folded(lines)
    data = np.frombuffer(normalised, np.uint8)
    return find_runs(data, offsets, data != _SPACE)


def normalise_lines(lines: pa.Array) -> list[str]:
    """Return each line's normalised words (see :func:`extract_normalised_words`), joined by single spaces."""
    normalised, offsets = _folded(lines)
    return [
        b" ".join(normalised[start:end].split()).decode()
        for start, end in zip(offsets[:-1], offsets[1:])
    ]


def simhashes(words: Spans, hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a SimHash of ``length`` 64-bit integers for each line that has ``words``, given the word ``hashes``.

    Each bit is a weighted majority vote over the hashes of the line's distinct words. Weights grow with word length,
    so short, common words have little influence. Lines that share most of their words have a small Hamming distance.
    """
    weights = np.minimum((words.ends - words.starts + 2) // 3, _MAX_WEIGHT).view(
        np.uint64
    )
    features = (
        (hashes >> (64 - _FEATURE_BITS)) // _MAX_WEIGHT * _MAX_WEIGHT + weights - 1
    )
    line_features = np.sort(words.owners.view(np.uint64) << _FEATURE_BITS | features)
    line_features = line_features[differs_from_previous(line_features)]
    features = line_features % 2**_FEATURE_BITS
    weights = features % _MAX_WEIGHT + 1

    line_starts = np.flatnonzero(differs_from_previous(line_features >> _FEATURE_BITS))
    chunk_counts = -(
        -np.diff(line_starts, append=len(line_features)) // _WORDS_PER_ACCUMULATOR
    )
    chunk_starts = np.repeat(
        line_starts, chunk_counts
    ) + _WORDS_PER_ACCUMULATOR * positions_within_groups(chunk_counts)
    votes = np.empty((len(chunk_starts), length, 8), np.uint64)
    weighted_bits = np.empty_like(features)
    for part in range(length):
        feature_hashes = mix64(features + np.uint64(part + 1 << _FEATURE_BITS))
        for shift in range(8):
            np.right_shift(feature_hashes, shift, out=weighted_bits)
            weighted_bits &= _BYTE_LSB_MASK
            weighted_bits *= weights
            votes[:, part, shift] = np.add.reduceat(weighted_bits, chunk_starts)

    votes = votes.view(np.uint8).reshape(-1, 64 * length)
    is_long = chunk_counts > 1
    line_votes = votes[counts_to_offsets(chunk_counts)[:-1]].astype(np.int32)
    long_line_votes = votes[np.repeat(is_long, chunk_counts)].astype(np.int32)
    line_votes[is_long] = np.add.reduceat(
        long_line_votes, counts_to_offsets(chunk_counts[is_long])[:-1]
    )
    thresholds = np.add.reduceat(weights, line_starts).astype(np.int32)[:, None] // 2
    return np.packbits(line_votes > thresholds, axis=1).view(np.int64)
