"""Count, per owner, the hashed keys that occur more than once in a corpus.

Nearly all shingles in a corpus are unique and cannot match anything. Shuffling them as rows just to filter them out
would cost more than the rest of a similarity join, so they are shuffled as packed arrays, at a few bytes each.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.columns import split_batch, limit_arrow_batches
from tickloom.llm.spans import (
    to_list_array,
    differs_from_previous,
    occurrence_numbers,
    mix64,
)

# Parallel arrays of unsigned 64-bit hashes and signed 64-bit owner IDs.
Postings = tuple[np.ndarray, np.ndarray]

# Number of postings a task buffers in memory, on both the map and the reduce side of the shuffle.
_HELD_POSTINGS = 2**20

# Sentinel that replaces a key already known to be shared.
_KNOWN_SHARED = 0


def count_shared_keys(
    df: DataFrame, postings_of: Callable[[pa.RecordBatch], Postings], total: int
) -> DataFrame:
    """Return each ``owner`` that has shared keys, with ``n_shared``, a usually exact upper bound on their count.

    ``postings_of`` extracts the postings from a batch of ``df``, and ``total`` estimates their overall count. The key
    space is range-partitioned based on that estimate. Keys within a range are compared on 32 bits, so a hash collision
    can only cause a false positive. To limit skew, a hot key is sent to its range at most twice per million postings.
    """
    limit_arrow_batches(df.sparkSession)
    ranges = total // _HELD_POSTINGS + 1
    # Sort so that packing is deterministic across task retries.
    postings_df = df.sortWithinPartitions(*df.columns).mapInArrow(
        partial(_pack_batches, postings_of, ranges),
        "target long, keys array<int>, owners array<long>",
    )
    counts_df = postings_df.groupBy("target").applyInArrow(
        lambda packs: _count_shared(packs, ranges),
        "target long, owners array<long>, counts array<long>",
    )
    return counts_df.groupBy("target").applyInArrow(
        _sum_shared_counts, "owner long, n_shared long"
    )


def _pack_batches(
    postings_of: Callable, ranges: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[Postings] = []
    count = 0
    for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
        buffer.append(postings_of(chunk))
        count += len(buffer[-1][0])
        if count >= _HELD_POSTINGS:
            yield _pack_postings(buffer, ranges)
            buffer, count = [], 0
    if count:
        yield _pack_postings(buffer, ranges)


def _pack_postings(postings: list[Postings], ranges: int) -> pa.RecordBatch:
    keys, owners = map(np.concatenate, zip(*postings))
    key_order = np.argsort(keys)
    keys, owners = keys[key_order], owners[key_order]
    # Occurrences after the second only need to be counted, so salt them to spread them across ranges.
    is_excess = occurrence_numbers(keys) >= 2
    keys[is_excess] = (
        mix64(keys[is_excess] + np.flatnonzero(is_excess).view(np.uint64)) << 32
        | _KNOWN_SHARED
    )
    return _partition_by_hash_range(
        keys, ranges, keys=keys.astype(np.int32), owners=owners
    )


def _count_shared(packs: pa.Table, ranges: int) -> pa.Table:
    """Count shared keys per owner within one key range, and partition the counts by owner hash."""
    keys, owners = _unpack_columns(packs, "keys", "owners")
    key_order = np.argsort(keys)
    is_duplicate = ~differs_from_previous(keys[key_order])
    is_shared = (
        is_duplicate
        | np.append(is_duplicate[1:], False)
        | (keys[key_order] == _KNOWN_SHARED)
    )
    owner_ids, counts = np.unique(owners[key_order[is_shared]], return_counts=True)
    return pa.table(
        _partition_by_hash_range(
            mix64(owner_ids.view(np.uint64)), ranges, owners=owner_ids, counts=counts
        )
    )


def _sum_shared_counts(packs: pa.Table) -> pa.Table:
    counts = pa.table(_unpack_columns(packs, "owners", "counts"), ["owner", "n_shared"])
    totals = counts.group_by("owner", use_threads=False).aggregate(
        [("n_shared", "sum")]
    )
    return totals.rename_columns({"n_shared_sum": "n_shared"})


def _partition_by_hash_range(
    hashes: np.ndarray, ranges: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per non-empty ``target`` range of ``hashes``, with each column's values packed into a list."""
    targets = ((hashes >> 32) * np.uint64(ranges) >> 32).view(np.int64)
    order = np.argsort(targets.astype(np.min_scalar_type(ranges)), stable=True)
    offsets = np.append(
        np.flatnonzero(differs_from_previous(targets[order])), len(order)
    )
    list_arrays = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch({"target": targets[order[offsets[:-1]]], **list_arrays})


def _unpack_columns(packs: pa.Table, *names: str) -> list[np.ndarray]:
    return [packs[name].combine_chunks().flatten().to_numpy() for name in names]
