"""Find connected components of similar items that share buckets, without an all-pairs comparison in each bucket.

A bucket with a million near-duplicates has far too many pairs, but a group only needs enough links to be connected.
Each member is first compared with two hubs from its bucket, which connects almost all near-duplicates. After that,
only pairs from different groups can change the result, and all of those are compared. The resulting groups are
therefore identical to those of an all-pairs comparison.
"""

from collections.abc import Callable, Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    nullif,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.staging import materialise, materialise_result
from tickloom.operators.components import connected_components
from tickloom.session import get_shuffle_partitions

# Cheap predicate on two bucket members. Every linked pair must satisfy it in at least one shared bucket.
CandidatePredicate = Callable[[Column, Column], Column]

# Filters a DataFrame of (``node``, ``other``) candidates down to the linked pairs.
PairVerifier = Callable[[DataFrame], DataFrame]

# Maps the output of :func:`open_postings` to enough pairs (``node`` < ``other``) to preserve group connectivity.
CandidateFilter = Callable[[DataFrame], DataFrame]

# Large buckets are split into tiles with about this many members per side.
TILE_MEMBERS = 512

# Once a bucket has one tile per task, tiles grow in size rather than number, up to this many members per side.
_MAX_BUFFERED_MEMBERS = 2**13

# Number of links a task buffers in memory before flushing.
_MAX_BUFFERED_LINKS = 2**21


def linked_groups(
    postings: DataFrame,
    could_link: CandidatePredicate,
    verify: PairVerifier,
    screen: CandidateFilter | None = None,
) -> DataFrame:
    """Return each linked ``node`` with the minimum node of its connected component as ``root``.

    ``postings`` is a materialised DataFrame of ``bucket`` and ``member``, a struct with a ``node`` field. A bucket's
    hubs are its minimum member and one pseudo-random member, so the struct's leading fields should sort good hubs
    first.

    If given, ``screen`` generates the cross-group candidate pairs. ``could_link`` then only selects which members are
    compared with a hub first, and may be a heuristic.
    """
    random_member = min_by("member", xxhash64("member.node"))
    hubs = postings.groupBy("bucket").agg(
        array(F.min("member"), random_member).alias("hubs"), F.count("*").alias("size")
    )
    hubs = hubs.filter("size > 1").select(
        "bucket", explode(array_distinct("hubs")).alias("partner")
    )
    hub_pairs = materialise(
        _select_candidate_pairs(
            postings.join(materialise(hubs, "hubs"), "bucket"), could_link
        ),
        "hub-pairs",
    )
    roots = _find_components(verify(hub_pairs))

    labelled = postings.join(roots, col("member.node") == col("node"), "left")
    labelled = labelled.select(
        "bucket", "member", coalesce("root", "member.node").alias("group")
    )
    unsettled = materialise_result(
        postings.sparkSession,
        lambda: open_postings(materialise(labelled, "postings")),
        "open-postings",
    )
    candidates = (
        screen(unsettled)
        if screen
        else _select_candidate_pairs(_pair_across_groups(unsettled), could_link)
    )
    candidates = candidates.join(hub_pairs, ["node", "other"], "left_anti")
    cross_group_links = _replace_with_roots(
        _replace_with_roots(verify(candidates).select("node", "other"), "node", roots),
        "other",
        roots,
    )
    merged_roots = _find_components(cross_group_links)
    roots = _replace_with_roots(roots, "root", merged_roots).unionByName(merged_roots)
    return roots.union(roots.select("root", "root").distinct())


def find_all_links(
    postings: DataFrame, could_link: CandidatePredicate, verify: PairVerifier
) -> DataFrame:
    """Return each linked pair once, as output by ``verify``. The result can grow quadratically with group size."""
    unsettled = materialise(
        open_postings(postings.withColumn("group", col("member.node"))), "open-postings"
    )
    return verify(_select_candidate_pairs(_pair_across_groups(unsettled), could_link))


def _find_components(links: DataFrame) -> DataFrame:
    """Find connected components, first contracting each partition into star graphs to save distributed iterations."""
    # Sort so that a retried task produces the same star graphs.
    partitioned = (
        links.select("node", "other")
        .hint("rebalance", "node")
        .sortWithinPartitions("node", "other")
    )
    return connected_components(
        partitioned.mapInArrow(_contract_partition_links, "node long, other long")
    )


def _contract_partition_links(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, count = [], 0
    for batch in batches:
        buffer.append(np.stack(batch.columns))
        count += len(batch)
        if count >= _MAX_BUFFERED_LINKS:
            yield _to_star_edges(np.concatenate(buffer, axis=1))
            buffer, count = [], 0
    if count:
        yield _to_star_edges(np.concatenate(buffer, axis=1))


def _to_star_edges(links: np.ndarray) -> pa.RecordBatch:
    """Map each node in the (2, n) array ``links`` to the minimum node of its connected component."""
    nodes, endpoints = np.unique(links, return_inverse=True)
    parents = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    return pa.record_batch({"node": nodes, "other": nodes[parents]})


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving nodes without a root unchanged."""
    joined = df.join(roots.toDF(column, "its_root"), column, "left")
    return joined.withColumn(column, coalesce("its_root", column)).select(*df.columns)


def _select_candidate_pairs(
    pairs: DataFrame, could_link: CandidatePredicate
) -> DataFrame:
    nodes = col("member.node"), col("partner.node")
    candidates = pairs.filter(
        (nodes[0] != nodes[1]) & could_link(col("member"), col("partner"))
    )
    return candidates.select(
        least(*nodes).alias("node"), greatest(*nodes).alias("other")
    ).distinct()


def open_postings(postings: DataFrame) -> DataFrame:
    """Keep postings in buckets with more than one ``group``, adding ``size``, ``largest`` group and tile counts."""
    target_tiles_per_side = lit(
        isqrt(get_shuffle_partitions(postings.sparkSession) - 1) + 1
    )

    def count_tiles(n_members: Column) -> Column:
        return greatest(
            least(ceil(n_members / TILE_MEMBERS), target_tiles_per_side),
            ceil(n_members / _MAX_BUFFERED_MEMBERS),
        )

    group_sizes = postings.groupBy("bucket", "group").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.sum("count").alias("size"), F.max(struct("count", "group")).alias("top")
    )
    multi_group_buckets = bucket_stats.filter("size > top.count").select(
        "bucket",
        "size",
        col("top.group").alias("largest"),
        count_tiles(col("size") - col("top.count")).alias("tile_rows"),
        count_tiles(col("size")).alias("tile_columns"),
    )
    return postings.join(materialise(multi_group_buckets, "buckets"), "bucket")


def in_tiles(unsettled: DataFrame) -> DataFrame:
    """Replicate :func:`open_postings` rows to each tile (``row``, ``column``) where ``is_member`` or ``is_partner``.

    Any two postings from different groups in a bucket appear as member and partner in some tile. ``is_minor`` is false
    for the largest group, whose postings are only ever partners. For any two other groups, either can be the member
    side.
    """
    row = _member_salt("tile_rows")
    column = _member_salt("tile_columns")
    is_minor = expr("group != largest")
    exploded = unsettled.withColumn("row", explode(_all_salts("tile_rows"))).withColumn(
        "is_member", is_minor & (col("row") == row)
    )
    columns = when(col("is_member"), _all_salts("tile_columns")).otherwise(
        array(column)
    )
    return exploded.withColumn("column", explode(columns)).withColumns(
        {"is_partner": col("column") == column, "is_minor": is_minor}
    )


def _member_salt(count: str) -> Column:
    return pmod(xxhash64("member.node"), col(count))


def _all_salts(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)


def _pair_across_groups(unsettled: DataFrame) -> DataFrame:
    """Pair each ``member`` once with every ``partner`` from another ``group`` in its bucket, using a salted join.

    Postings in a bucket's largest group appear only as partners, so they are never paired with each other.
    """
    members = unsettled.filter("group != largest").select(
        "bucket",
        _member_salt("tile_rows").alias("row"),
        explode(_all_salts("tile_columns")).alias("column"),
        "member",
        "group",
    )
    partners = unsettled.select(
        "bucket",
        explode(_all_salts("tile_rows")).alias("row"),
        _member_salt("tile_columns").alias("column"),
        col("member").alias("partner"),
        nullif("group", "largest").alias("minor_group"),
    )
    return members.join(partners, ["bucket", "row", "column"]).filter(
        "minor_group IS NULL OR group < minor_group"
    )
