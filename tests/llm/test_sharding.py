"""Shard sizes are proportional to weights, slots are contiguous, and rebalancing minimises data movement."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    has_passthrough_columns,
    with_passthrough_columns,
)
from tickloom.llm.sharding import Shard, ShardTree, assign_shards, write_shards

TREE = ShardTree.regular(3, 2, 4)
NUM_KEYS = 48_000


def count_shard_moves(spark, old_tree: ShardTree, new_tree: ShardTree) -> Counter:
    counts = (
        spark.range(NUM_KEYS)
        .groupBy(*(tree.shard_of(col("id")) for tree in (old_tree, new_tree)))
        .count()
        .collect()
    )
    return Counter(
        {
            (source, target): count
            for source, target, count in counts
            if source != target
        }
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = ShardTree(
        (
            Shard("a", "x", 0, 1),
            Shard("a", "x", 1, 3),
            Shard("a", "y", 2, 2),
            Shard("b", "x", 9, 4),
        )
    )
    tree = replace(tree, shards=(*tree.shards, Shard("c", "x", 5, 0)))
    counts = dict(
        spark.range(NUM_KEYS).groupBy(tree.shard_of(col("id"))).count().collect()
    )
    assert counts == pytest.approx(
        {0: 0.1 * NUM_KEYS, 1: 0.3 * NUM_KEYS, 2: 0.2 * NUM_KEYS, 9: 0.4 * NUM_KEYS},
        rel=0.05,
    )


def test_adding_shard_moves_rows_only_to_new_shard(spark):
    new_region_tree = TREE.with_shard(Shard("region-3", "rack-0", 24))
    moves = count_shard_moves(spark, TREE, new_region_tree)
    assert set(moves) == {
        (source, 24) for source in range(24)
    } and moves.total() == pytest.approx(NUM_KEYS / 25, rel=0.1)
    expanded_rack_tree = new_region_tree.with_shard(Shard("region-0", "rack-1", 25))
    assert set(count_shard_moves(spark, new_region_tree, expanded_rack_tree)) == {
        (source, 25) for source in (4, 5, 6, 7)
    }


def test_reducing_weight_moves_rows_only_out_of_affected_subtree(spark):
    drained_tree = replace(TREE, pinned={("region-1",): 8, ("region-1", "rack-0"): 0})
    assert set(count_shard_moves(spark, TREE, drained_tree)) == {
        (source, target) for source in range(8, 12) for target in range(12, 16)
    }
    moves = count_shard_moves(spark, TREE, replace(TREE, pinned={("region-2",): 4}))
    assert all(source >= 16 > target for source, target in moves)


def test_slots_are_contiguous_from_zero_and_independent_of_row_order(spark):
    texts = [*EDGE_CASE_TEXTS, "x" * 2_000_000, *["same"] * 589]
    doc_ids = [*range(400), *[None] * 100, *[7] * 100]
    docs_df = with_passthrough_columns(
        make_documents_df(spark, texts, doc_ids),
        "shard",
        "slot",
        "slot_draw",
        "slot_before",
    )
    rows = assign_shards(docs_df, TREE).collect()
    sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }
    assert (
        len(rows) == 600
        and set(sizes) == set(range(24))
        and has_passthrough_columns(rows, "slot_draw", "slot_before")
    )
    repartitioned_rows = assign_shards(docs_df.repartition(5), TREE).collect()
    assert Counter(repartitioned_rows) == Counter(rows)
    assert assign_shards(make_documents_df(spark, []), TREE).count() == 0


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(
        make_documents_df(spark, ["a"] * 50),
        ShardTree.regular(1, 1, 3),
        str(tmp_path / "shards"),
    )
    assert sorted(
        shard_dir.name for shard_dir in (tmp_path / "shards").glob("shard=*")
    ) == ["shard=0", "shard=1", "shard=2"]
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 50


@pytest.mark.parametrize(
    "shards", [(), (Shard("a", "x", 0, -1),), (Shard("a", "x", 0), Shard("b", "x", 0))]
)
def test_rejects_invalid_shard_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
