"""Exact Jaccard similarity self-join on word shingles using vertical partitioning (Rong et al., 2017).

All shingles in the corpus are ordered by ascending frequency, and that global order is split into fragments. Each
document's shingle set is split into one segment per fragment. Fragments are disjoint, so a pair's partial overlap is
computed independently in each fragment, and the partial overlaps sum to the exact intersection size.

Four optimisations avoid an all-pairs comparison without introducing false negatives:

* Documents with identical shingle sets are deduplicated into one node.
* The first fragment holds the shingles that occur only once, which cannot contribute to any overlap. Sets with too
  many of their shingles in it are pruned.
* Shingles that occur in exactly the same sets are adjacent in the order and are merged into one weighted bundle.
* Overlaps are computed only for pairs that pass the prefix and positional filters (Xiao et al., 2008) and the parity
  bitmap filter (Sandes et al., 2020).

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    log,
    map_from_entries,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
)

from tickloom.llm.columns import whole_text, with_arrow_columns
from tickloom.llm.linking import find_all_links, linked_groups
from tickloom.llm.sharing import Postings, count_shared_keys
from tickloom.llm.shingles import compute_shingle_sets
from tickloom.llm.spans import to_list_array
from tickloom.llm.staging import materialise, materialise_result

# A new fragment starts wherever shingle frequency (the number of sets containing it) reaches a power of this value.
_FRAGMENT_GROWTH = 4

_PARITY_COLUMNS = [f"parity_{word}" for word in range(4)]


class JaccardJoin:
    """Link pairs of ``docs`` whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width`` words yields a single
    shingle. Null, empty and blank texts have no shingles and never match, not even each other.
    Each row is a separate document, even if its id is null or duplicated. Other columns are ignored.

    The constructor eagerly reads the documents and writes an index to the shared checkpoint directory.
    """

    def __init__(self, docs: DataFrame, width: int = 5, threshold: float = 0.75):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle has at least one word, and the threshold lies above 0 and at most at 1."
            )
        self._width = width
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

        texts = docs.select(
            "doc_id", xxhash64("text").alias("text_hash"), whole_text().alias("text")
        )
        texts = texts.withColumn(
            "owner", coalesce(col("doc_id").cast("long"), "text_hash")
        )
        summaries = with_arrow_columns(
            texts,
            partial(_summarise_shingle_sets, width),
            "size long, digest binary",
            col("text"),
        )
        self._members = materialise(summaries.drop("text"), "shingled")
        sets = self._members.filter("size > 0").groupBy("digest", "size")
        sets = sets.agg(
            F.min("doc_id").alias("first_id"),
            F.min(struct("owner", "text_hash")).alias("example"),
        )
        self._sets = materialise(
            sets.withColumn("node", monotonically_increasing_id()), "sets"
        )

        bundles = _build_shingle_bundles(self._sets_that_may_link(texts))
        self._segments = materialise(_segments(bundles), "segments")
        self._prefixes = materialise(self._prefix_postings(bundles), "prefixes")

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id``, ``representative_id`` and ``text_hash`` for each row.

        ``component_id`` is the minimum id in the row's connected component, and ``representative_id`` is the minimum
        id with an identical shingle set. Each is null only if all of those ids are null. ``text_hash``, the
        ``xxhash64`` of the text, distinguishes rows with the same id. Cost is linear in the size of a near-duplicate
        group.
        """
        groups = materialise(
            linked_groups(self._prefixes, self._could_link, self._linked), "groups"
        )
        sets = self._sets.join(groups, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        min_ids = (
            self._sets.join(groups, "node")
            .groupBy("root")
            .agg(F.min("first_id").alias("least_id"))
        )
        labels = sets.join(materialise(min_ids, "least-ids"), "root", "left").select(
            "digest", "first_id", "least_id"
        )
        return self._members.join(labels, "digest", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("least_id", "first_id", "doc_id").alias("component_id"),
            coalesce("first_id", "doc_id").alias("representative_id"),
            "text_hash",
        )

    def links(self) -> DataFrame:
        """Return ``doc_id``, ``other_id``, ``overlap`` and ``jaccard`` once for each linked pair of distinct sets.

        Each set is identified by its representative id. The number of links is quadratic in the size of a
        near-duplicate group, so prefer :meth:`components` when only the groups are needed.
        """
        links = find_all_links(self._prefixes, self._could_link, self._linked)
        for side in ("node", "other"):
            links = links.join(
                self._sets.select(
                    col("node").alias(side), col("first_id").alias(f"{side}_id")
                ),
                side,
            )
        ids = "node_id", "other_id"
        return links.select(
            least(*ids).alias("doc_id"),
            greatest(*ids).alias("other_id"),
            "overlap",
            "jaccard",
        )

    def _is_enough(self, overlap: Column, union: Column) -> Column:
        return overlap * self._whole >= union * self._part

    def _sets_that_may_link(self, texts: DataFrame) -> DataFrame:
        """Return ``node``, ``size`` and ``shingles`` for sets with enough shared shingles to reach the threshold."""
        total_shingles = self._members.agg(F.sum("size")).first()[0] or 0
        shared_counts = count_shared_keys(
            texts.select("owner", "text"),
            partial(_build_postings, self._width),
            total_shingles,
        )
        candidates = self._sets.select("node", "size", "example.*").join(
            shared_counts, "owner"
        )
        candidates = materialise(
            candidates.filter(self._is_enough(col("n_shared"), col("size"))),
            "hopeful-sets",
        )
        # Use a shuffle hash join to avoid sorting the texts, which would spill to disk.
        candidate_texts = texts.join(
            candidates.hint("shuffle_hash"), ["owner", "text_hash"]
        )
        candidate_texts = candidate_texts.select("node", "size", "text").distinct()
        shingled = with_arrow_columns(
            candidate_texts,
            partial(_compute_shingles, self._width),
            "shingles array<long>",
            col("text"),
        )
        return materialise(shingled.drop("text"), "shingles")

    def _prefix_postings(self, bundles: DataFrame) -> DataFrame:
        """Build a posting for each bundle in a set's prefix, with the size and parity of the suffix starting there."""
        suffix_window = Window.partitionBy("node").orderBy(
            desc("frequency"), desc("bundle")
        )
        suffix_window = suffix_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        parities = {name: bit_xor(name).over(suffix_window) for name in _PARITY_COLUMNS}
        suffix_stats = bundles.withColumns(
            {"left": F.sum("weight").over(suffix_window), **parities}
        )
        relative_position = (1 - col("left") / col("size")).alias("passed")
        member = struct(relative_position, "node", "size", "left", *_PARITY_COLUMNS)
        in_prefix = self._is_enough(col("left"), col("size"))
        return suffix_stats.filter(in_prefix).select(
            col("bundle").alias("bucket"), member.alias("member")
        )

    def _could_link(self, member: Column, partner: Column) -> Column:
        # Each differing parity bit implies at least one shingle in the symmetric difference of the sets.
        hamming_distance = sum(
            bit_count(member[name].bitwiseXOR(partner[name]))
            for name in _PARITY_COLUMNS
        )
        max_overlap = least(
            member["left"],
            partner["left"],
            shiftright(member["left"] + partner["left"] - hamming_distance, 1),
        )
        return self._is_enough(
            max_overlap, member["size"] + partner["size"] - max_overlap
        )

    def _linked(self, pairs: DataFrame) -> DataFrame:
        """Sum the per-fragment overlaps of ``pairs`` and keep the pairs that meet the threshold."""
        other_segments = self._segments.toDF(
            "other", "other_size", "fragment", "other_weights"
        )
        segment_pairs = pairs.join(self._segments, "node").join(
            other_segments, ["other", "fragment"]
        )
        shared_weights_sql = "map_zip_with(weights, other_weights, (bundle, own, theirs) -> IF(own = theirs, own, 0))"
        partial_overlap = expr(
            f"aggregate(map_values({shared_weights_sql}), 0L, (total, weight) -> total + weight)"
        )
        overlaps = segment_pairs.groupBy("node", "other", "size", "other_size").agg(
            F.sum(partial_overlap).alias("overlap")
        )
        union = col("size") + col("other_size") - col("overlap")
        links = overlaps.filter(self._is_enough(col("overlap"), union))
        return links.select(
            "node", "other", "overlap", (col("overlap") / union).alias("jaccard")
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Deduplicate ``docs``, keeping the document with the minimum id in each :class:`JaccardJoin` component.

    Texts without words belong to no component and are always kept. All rows tied for their component's minimum id are
    kept, as are all rows of a component in which every id is null.
    """

    def find_duplicates() -> DataFrame:
        members = JaccardJoin(docs, width, threshold).components()
        return (
            members.filter("doc_id IS DISTINCT FROM component_id")
            .select("doc_id", "text_hash")
            .distinct()
        )

    duplicates = materialise_result(
        docs.sparkSession, find_duplicates, "near-duplicates"
    )
    join_condition = docs["doc_id"].eqNullSafe(duplicates["doc_id"]) & (
        xxhash64(docs["text"]) == duplicates["text_hash"]
    )
    return docs.join(duplicates, join_condition, "left_anti")


def _build_shingle_bundles(sets: DataFrame) -> DataFrame:
    """Compute the ``frequency``, shingle count (``weight``) and parity bitmap for each ``node`` and ``bundle``."""
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    aggregations = count("*").alias("frequency"), bit_xor(xxhash64("node")).alias(
        "bundle"
    )
    shingle_order = materialise(
        postings.groupBy("shingle").agg(*aggregations).filter("frequency > 1"),
        "shingle-order",
    )
    parities = [
        expr(
            f"bit_xor(IF(shingle >> 6 & 3 = {index}, 1L << int(shingle & 63), 0L))"
        ).alias(name)
        for index, name in enumerate(_PARITY_COLUMNS)
    ]
    bundles = postings.join(shingle_order, "shingle").groupBy(
        "node", "size", "frequency", "bundle"
    )
    return materialise(bundles.agg(count("*").alias("weight"), *parities), "bundles")


def _segments(bundles: DataFrame) -> DataFrame:
    """Collect a bundle-to-weight map (``weights``) for each ``node``, ``size`` and ``fragment``."""
    fragment = floor(log(float(_FRAGMENT_GROWTH), "frequency")).alias("fragment")
    weights = map_from_entries(collect_list(struct("bundle", "weight")))
    return bundles.groupBy("node", "size", fragment).agg(weights.alias("weights"))


def _summarise_shingle_sets(width: int, texts: pa.Array) -> list:
    hashes, offsets = compute_shingle_sets(texts, width)
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    return [np.diff(offsets), pa.array(digests, pa.binary())]


def _build_postings(width: int, batch: pa.RecordBatch) -> Postings:
    hashes, offsets = compute_shingle_sets(batch["text"], width)
    return hashes, np.repeat(batch["owner"].to_numpy(), np.diff(offsets))


def _compute_shingles(width: int, texts: pa.Array) -> list:
    hashes, offsets = compute_shingle_sets(texts, width)
    return [to_list_array(hashes.view(np.int64), offsets)]
