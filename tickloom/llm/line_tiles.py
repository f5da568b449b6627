"""Compare lines that Spark has grouped into tiles, without emitting every pair in a large near-duplicate cluster.

When both lines are untruncated, their edit distance is verified locally. Lines that are already connected are skipped,
so a tile emits fewer links between untruncated lines than it has lines, no matter how many of them are similar.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tickloom.llm.edits import is_evidently_within, within_edits
from tickloom.llm.line_heads import LinePrefixes
from tickloom.llm.spans import differs_from_previous, occurrence_numbers, mix64

# Each line's candidates are checked in rounds, delimited by these attempt counts.
_ROUND_BOUNDS = (0, 1, 8, np.inf)

# Every nth pair is probed first to connect near-duplicates. Probing repeats while it prunes more pairs than it checks.
_PROBE_STRIDE = 61


def find_candidate_pairs(max_edit_ratio: Fraction, table: pa.Table) -> pa.Table:
    """Return enough (``node``, ``other``) candidate pairs to preserve group connectivity in each tile of ``table``.

    Each member is compared with the partners from other groups whose ``keys`` bitmask overlaps its own.
    """
    table = table.sort_by([(name, "ascending") for name in ("tile", "length", "node")])
    columns = (
        "tile",
        "node",
        "length",
        "group",
        "keys",
        "is_minor",
        "is_member",
        "is_partner",
    )
    tiles, nodes, lengths, groups, keys, is_minor, is_member, is_partner = (
        table[name].to_numpy() for name in columns
    )
    ranks = np.where(is_minor, groups, np.iinfo(np.int64).max)
    union_find = _UnionFind(table["head"].to_pylist(), lengths, groups, max_edit_ratio)
    pair_batches = []
    for longer, shorter in union_find.heads.of_like_length(
        np.cumsum(differs_from_previous(tiles))
    ):
        should_compare = (
            is_member[longer] & is_partner[shorter] & (ranks[longer] < ranks[shorter])
        )
        should_compare |= (
            is_member[shorter] & is_partner[longer] & (ranks[shorter] < ranks[longer])
        )
        should_compare &= keys[longer] & keys[shorter] != 0
        pair_batches += union_find.needed(
            np.stack([longer[should_compare], shorter[should_compare]])
        )
    pairs = nodes[np.concatenate(pair_batches, axis=1)]
    return pa.table({"node": pairs.min(axis=0), "other": pairs.max(axis=0)})


class _UnionFind:
    """Disjoint sets of lines or line prefixes, initialised from ``groups`` and merged as links are found."""

    def __init__(
        self,
        texts: list[str],
        lengths: np.ndarray,
        groups: np.ndarray,
        max_edit_ratio: Fraction,
    ):
        self.texts = texts
        self.heads = LinePrefixes(texts, lengths, max_edit_ratio)
        self.is_whole = self.heads.sizes == lengths
        _, first_indices, inverse = np.unique(
            groups, return_index=True, return_inverse=True
        )
        self.parents = first_indices[inverse]

    def needed(self, pairs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the (longer, shorter) ``pairs`` that merge two groups or cannot be decided from their prefixes."""
        both_complete = self.is_whole[pairs].all(axis=0)
        complete_pairs = self._apart(pairs[:, both_complete])
        keep_probing = True
        while keep_probing and complete_pairs.shape[1] > _PROBE_STRIDE:
            probes = complete_pairs[:, ::_PROBE_STRIDE]
            remaining = np.delete(complete_pairs, np.s_[::_PROBE_STRIDE], axis=1)
            yield from self._links(self._hopeful(probes))
            complete_pairs = self._apart(remaining)
            keep_probing = remaining.size - complete_pairs.size > probes.size
        pairs = self._hopeful(
            self._apart(
                np.concatenate([pairs[:, ~both_complete], complete_pairs], axis=1)
            )
        )
        both_complete = self.is_whole[pairs].all(axis=0)
        yield pairs[:, ~both_complete]
        yield from self._links(pairs[:, both_complete])

    def _hopeful(self, pairs: np.ndarray) -> np.ndarray:
        return pairs[:, self.heads.may_be_similar(*pairs)]

    def _links(self, pairs: np.ndarray) -> Iterator[np.ndarray]:
        pair_hashes = mix64((pairs[0] << 32 | pairs[1]).view(np.uint64))
        pairs = pairs[:, np.lexsort((pair_hashes, pairs[0]))]
        attempts = occurrence_numbers(pairs[0])
        for start, end in pairwise(_ROUND_BOUNDS):
            candidates = self._apart(pairs[:, (start <= attempts) & (attempts < end)])
            yield self._merging(candidates, is_evidently_within)
            candidates = self._apart(candidates)
            yield self._merging(
                candidates[:, self.heads.may_be_similar_in_full(*candidates)],
                within_edits,
            )

    def _apart(self, pairs: np.ndarray) -> np.ndarray:
        while ((grandparents := self.parents[self.parents]) != self.parents).any():
            self.parents = grandparents
        return pairs[:, self.parents[pairs[0]] != self.parents[pairs[1]]]

    def _merging(
        self, pairs: np.ndarray, is_match: Callable[[str, str, int], bool]
    ) -> np.ndarray:
        merged = np.zeros(pairs.shape[1], bool)
        for i, (longer, shorter) in enumerate(zip(*pairs.tolist())):
            root_a = self._root(longer)
            root_b = self._root(shorter)
            if root_a != root_b and is_match(
                self.texts[longer], self.texts[shorter], self.heads.limits.item(longer)
            ):
                self.parents[max(root_a, root_b)], merged[i] = min(root_a, root_b), True
        return pairs[:, merged]

    def _root(self, index: int) -> int:
        while (parent := self.parents.item(index)) != index:
            self.parents[index] = self.parents[parent]
            index = parent
        return index
