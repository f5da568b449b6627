"""Document fingerprinting with closed syncmers (Edgar, 2021), and positional fingerprint matching.

A k-mer (a substring of ``k`` code points) is a closed syncmer if its first or last s-mer has the minimum hash.
Selection depends only on the k-mer itself. Unlike a minimiser, a syncmer is therefore selected in every text that
contains it, regardless of context, and an edit affects only the anchors it overlaps. Any ``k - s`` consecutive k-mers
include a syncmer, so two texts with a common substring of ``2k - s - 1`` code points share an anchor.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.llm.columns import whole_text, with_arrow_columns
from tickloom.llm.spans import (
    to_list_array,
    counts_to_offsets,
    differs_from_previous,
    occurrence_numbers,
)

# A fingerprint is a packed array of these records, ordered by position.
ANCHOR_DTYPE = np.dtype([("position", "<i4"), ("hash", "<i8")])

KMER, SMER = 24, 5

# Odd multipliers with well-mixed bits, derived from the golden ratio.
_SPREAD_32 = np.uint32(0x9E3779B1)
_SPREAD_64 = np.uint64(0x9E3779B97F4A7C15)

_PASSAGE_FIELDS = ("start", "other_start", "length")
_MATCH_SCHEMA = f"struct<likeness: double, passages: array<struct<{', '.join(f'{name}: int' for name in _PASSAGE_FIELDS)}>>>"


def with_fingerprints(
    df: DataFrame, k: int = KMER, s: int = SMER, **text_columns: str
) -> DataFrame:
    """Add a binary ``fingerprint`` column computed from ``text``. Does not shuffle.

    To fingerprint other columns, map outputs to inputs: ``with_fingerprints(df, old="old_text", new="new_text")``.

    A fingerprint holds the position and hash of every closed syncmer, about ``2 / (k - s + 1)`` of all k-mers, so
    identical texts have identical fingerprints. A text too short to contain a syncmer gets a single anchor for the
    whole text, and a null or empty text gets none. Fingerprints do not depend on document IDs.
    """
    if not 0 < s < k:
        raise ValueError("The inner length s must lie between 0 and k.")
    text_columns = text_columns or {"fingerprint": "text"}
    schema = ", ".join(f"{name} binary" for name in text_columns)
    return with_arrow_columns(
        df,
        partial(_fingerprint_batch, k, s),
        schema,
        *map(whole_text, text_columns.values()),
    )


def with_anchors(df: DataFrame, fingerprint_column: str = "fingerprint") -> DataFrame:
    """Add an ``anchors`` array column with each anchor's ``position`` and ``hash``, to explode and join on."""
    return with_arrow_columns(
        df,
        _to_anchor_lists,
        "anchors array<struct<position: int, hash: long>>",
        col(fingerprint_column),
    )


def with_matches(df: DataFrame, k: int = KMER, **pairs: tuple[str, str]) -> DataFrame:
    """Add a match result column for each named pair of fingerprint columns, e.g. ``match=("old", "new")``.

    The n-th anchor with a given hash in one text is paired with the n-th in the other. A pair is kept if its position
    shift is zero or equals that of an adjacent pair. Other pairs are discarded as spurious matches.

    * ``likeness``: the fraction of both texts' anchors in the kept pairs, from 0 to 1. Identical fingerprints score 1,
      including those of two empty texts. A null fingerprint is treated as empty.
    * ``passages``: the ``start``, ``other_start`` and ``length``, in code points, of each run of overlapping pairs.
      The fallback anchor of a text without syncmers is also reported with length ``k``.
    """
    schema = ", ".join(f"`{name}` {_MATCH_SCHEMA}" for name in pairs)
    columns = list(dict.fromkeys(column for pair in pairs.values() for column in pair))
    index_pairs = [tuple(map(columns.index, pair)) for pair in pairs.values()]
    return with_arrow_columns(
        df, partial(_match_batch, k, index_pairs), schema, *map(col, columns)
    )


def _fingerprint_batch(k: int, s: int, *columns: pa.Array) -> list[pa.Array]:
    return [
        pa.array(
            [_find_anchors(text, k, s).tobytes() for text in texts.to_pylist()],
            pa.binary(),
        )
        for texts in columns
    ]


def smer_hashes(text: str, s: int) -> np.ndarray:
    """Return the hash used to order each s-mer (substring of ``s`` code points) in ``text``."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    hashes = np.zeros(max(len(code_points) - s + 1, 0), np.uint32)
    for offset in range(s):
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= _SPREAD_32
        hashes ^= hashes >> 15
    return hashes


def _find_anchors(text: str, k: int, s: int) -> np.ndarray:
    smers = smer_hashes(text, s)
    window_size = k - s + 1
    minima, width = smers, 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    positions = np.flatnonzero(
        (minima == smers[: len(minima)]) | (minima == smers[window_size - 1 :])
    )
    if text and not len(positions):
        return np.array([(0, xxhash.xxh64_intdigest(text.encode()) >> 1)], ANCHOR_DTYPE)

    hashes = np.zeros(len(positions), np.uint64)
    for offset in (*range(0, k - s, s), k - s):
        hashes = (hashes + smers[positions + offset]) * _SPREAD_64
    anchors = np.empty(len(positions), ANCHOR_DTYPE)
    anchors["position"], anchors["hash"] = positions, hashes.view(np.int64)
    return anchors


def _decode_fingerprints(fingerprints: pa.Array) -> list[np.ndarray]:
    return [
        np.frombuffer(packed or b"", ANCHOR_DTYPE)
        for packed in fingerprints.to_pylist()
    ]


def _to_anchor_lists(fingerprints: pa.Array) -> list[pa.Array]:
    rows = _decode_fingerprints(fingerprints)
    anchors = np.concatenate(rows)
    records = pa.StructArray.from_arrays(
        [anchors[name].copy() for name in ANCHOR_DTYPE.names], ANCHOR_DTYPE.names
    )
    return [to_list_array(records, counts_to_offsets([len(row) for row in rows]))]


def _match_batch(
    k: int, pairs: list[tuple[int, int]], *columns: pa.Array
) -> list[pa.Array]:
    anchors = [_decode_fingerprints(column) for column in columns]
    results = []
    for left, right in pairs:
        scores, passages = zip(
            *map(partial(_match_fingerprints, k), anchors[left], anchors[right])
        )
        records = pa.StructArray.from_arrays(
            list(np.concatenate(passages, axis=1, dtype=np.int32)), _PASSAGE_FIELDS
        )
        lists = to_list_array(
            records,
            counts_to_offsets([row_passages.shape[1] for row_passages in passages]),
        )
        results.append(
            pa.StructArray.from_arrays(
                [pa.array(scores, pa.float64()), lists], ["likeness", "passages"]
            )
        )
    return results


def _match_fingerprints(
    k: int, anchors: np.ndarray, others: np.ndarray
) -> tuple[float, np.ndarray]:
    starts, shifts = _pair_anchors(anchors, others)
    has_same_shift = ~differs_from_previous(shifts)
    is_match = (shifts == 0) | has_same_shift
    is_match[:-1] |= has_same_shift[1:]
    starts = starts[is_match]
    shifts = shifts[is_match]
    if not len(starts):
        return float(len(anchors) == len(others) == 0), np.empty(
            (len(_PASSAGE_FIELDS), 0), np.int32
        )

    is_passage_start = differs_from_previous(shifts)
    is_passage_start[1:] |= starts[1:] - starts[:-1] > k
    first_starts = starts[is_passage_start]
    last_starts = starts[np.append(is_passage_start[1:], True)]
    passages = np.array(
        [
            first_starts,
            first_starts + shifts[is_passage_start],
            last_starts + k - first_starts,
        ]
    )
    return 2 * len(starts) / (len(anchors) + len(others)), passages


def _pair_anchors(
    anchors: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions of the anchors that have a match in ``others``, and each match's position shift."""
    order = anchors["hash"].argsort(stable=True)
    other_order = others["hash"].argsort(stable=True)
    hashes = anchors["hash"][order]
    other_hashes = others["hash"][other_order]
    match_indices = other_hashes.searchsorted(hashes) + occurrence_numbers(hashes)
    has_match = match_indices < other_hashes.searchsorted(hashes, "right")
    starts = anchors["position"][order[has_match]]
    shifts = others["position"][other_order[match_indices[has_match]]] - starts
    start_order = starts.argsort()
    return starts[start_order], shifts[start_order]
