"""Assign documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, a hash of the document id and child name gives every child an exponential variate with a rate equal to
its weight, and the smallest is selected (the straw draw of CRUSH, Weil et al., 2006). A child's value is independent
of its siblings, so changing one weight only moves documents into or out of that subtree, never between two unchanged
subtrees.
"""

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    from_json,
    get,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tickloom.llm.ranking import with_offsets

# The node names from the root to a region, rack or shard.
Path = tuple[str | int, ...]

_TREE_DEPTH = 3
_CHILDREN_SCHEMA = "array<array<struct<name: string, weight: double, target: int>>>"


class Shard(NamedTuple):
    """A shard's location, number and relative capacity."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A shard topology. The weight of a region or rack is the sum of its children's, unless ``pinned`` overrides it."""

    shards: tuple[Shard, ...]
    pinned: Mapping[Path, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Two shards have the same number.")
        weights = [*(shard.weight for shard in self.shards), *self.pinned.values()]
        if not all(0 <= weight < math.inf for weight in weights) or not self.weights(1):
            raise ValueError(
                "Weights must be finite and not negative, and some shard must be able to take documents."
            )

    @classmethod
    def regular(cls, regions: int, racks_per_region: int, shards_per_rack: int) -> Self:
        """Build a tree of equal-weight shards. Shards, regions (``region-N``) and racks (``rack-N``) count from 0."""
        shards = []
        for number in range(regions * racks_per_region * shards_per_rack):
            region, rack = divmod(number // shards_per_rack, racks_per_region)
            shards.append(Shard(f"region-{region}", f"rack-{rack}", number))
        return cls(tuple(shards))

    def with_shard(self, shard: Shard) -> Self:
        """Return a copy of this tree with ``shard`` added. Documents move only to the new shard.

        If its rack or region already exists, that weight is pinned, so documents move only within the nearest existing
        subtree. A shard in a new region takes its share from all other shards.
        """
        current_weights = self.weights(1) | self.weights(2)
        ancestor_weights = {
            path: current_weights[path]
            for path in (shard[:1], shard[:2])
            if path in current_weights
        }
        return type(self)((*self.shards, shard), {**self.pinned, **ancestor_weights})

    def weights(self, depth: int) -> dict[Path, float]:
        """Return the weights of the regions (depth 1), racks (2) or shards (3) that can receive documents."""
        if depth == _TREE_DEPTH:
            return {
                shard[:depth]: shard.weight for shard in self.shards if shard.weight
            }
        sums: dict[Path, float] = {}
        for path, weight in self.weights(depth + 1).items():
            sums[path[:depth]] = sums.get(path[:depth], 0) + weight
        return {
            path: weight
            for path, total in sums.items()
            if (weight := self.pinned.get(path, total))
        }

    def shard_of(self, key: Column) -> Column:
        """Return the shard for the integer ``key``. Only children along its path are scored, regardless of tree size."""
        key, node, parents = key.cast("long"), lit(0), [()]
        for depth in range(1, _TREE_DEPTH + 1):
            level_weights = self.weights(depth)
            children: dict[Path, list] = {parent: [] for parent in parents}
            for index, (path, weight) in enumerate(level_weights.items()):
                target = path[-1] if depth == _TREE_DEPTH else index
                children.get(path[:-1], []).append(
                    {"name": json.dumps(path), "weight": weight, "target": target}
                )
            # Encode the level as one JSON literal, so it adds a single node to the query plan regardless of size.
            node = _select_child(
                get(
                    from_json(
                        lit(json.dumps(list(children.values()))), _CHILDREN_SCHEMA
                    ),
                    node,
                ),
                key,
            )
            parents = list(level_weights)
        return node


def _select_child(children: Column, key: Column) -> Column:
    def score_child(child: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, child["name"]), 12) + 0.5) / 2.0**52
        return struct(
            (-log(uniform) / child["weight"]).alias("wait"),
            child["target"].alias("target"),
        )

    return array_min(transform(children, score_child))["target"]


def assign_shards(docs: DataFrame, tree: ShardTree) -> DataFrame:
    """Add each document's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    The shard depends only on the id and the tree, so duplicate texts and large sources do not cause skew. Rows with
    the same id, including null, share a shard but get distinct slots. Slots follow a reproducible random order, so a
    shard can be read sequentially for training. The text only serves as a tie-breaker.
    """
    # The coalesce makes the column non-nullable. Otherwise Spark would traverse the tree again for a null check.
    sharded = docs.withColumn("shard", coalesce(tree.shard_of(col("doc_id")), lit(-1)))
    return with_offsets(sharded, "slot", "shard", xxhash64("doc_id", "text"), lit(1))


def write_shards(docs: DataFrame, tree: ShardTree, output_dir: str) -> None:
    """Write ``docs`` with their slots as Parquet, partitioned by shard. ``output_dir`` must not already exist."""
    assign_shards(docs, tree).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(output_dir)
