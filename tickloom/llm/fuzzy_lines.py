"""Exact and fuzzy line deduplication across a corpus.

Lines are bucketed by SimHash blocks (Manku et al., 2007) and character-based blocking keys. Edit distance alone then
decides whether they match. Most lines in a bucket only share a phrase. An exact bound on the distance prunes such pairs
within the bucket, so they are never materialised as rows. A skewed bucket emits just enough edges to connect it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.columns import (
    split_batch,
    limit_arrow_batches,
    unique_column_name,
    whole_text,
    with_arrow_columns,
)
from tickloom.llm.edits import within_edits
from tickloom.llm.line_heads import get_line_prefix
from tickloom.llm.line_keys import generate_blocking_keys
from tickloom.llm.line_tiles import find_candidate_pairs
from tickloom.llm.linking import in_tiles, linked_groups, open_postings
from tickloom.llm.sharing import Postings, count_shared_keys
from tickloom.llm.simhash import normalise_lines, simhashes
from tickloom.llm.spans import (
    to_list_array,
    counts_to_offsets,
    positions_within_groups,
    mix64,
    split_words,
)
from tickloom.llm.staging import materialise, materialise_result
from tickloom.operators.barrier import evaluate_once
from tickloom.session import get_shuffle_partitions

_OCCURRENCES_SCHEMA = (
    "doc_id long, text_hash long, line int, digest long, second_digest long"
)

# The columns that identify a normalised line.
_DIGEST_COLUMNS = ["digest", "second_digest"]

# Each key gets a tag derived from its value, so one 64-bit mask records which of a line's keys may be shared. The
# lowest tags are reserved for SimHash blocks.
_NUM_TAGS = 64
_NUM_BLOCK_TAGS = 4

# Lines whose first 64 SimHash bits are within this Hamming distance are likely to be near-duplicates.
_NEAR_BITS = 12

# Approximate number of prefix characters compared per call (one bundle). Each task processes a few bundles.
_BUNDLE_CHARACTERS = 2**23
_BUNDLES_PER_TASK = 2

# A bucket with more lines than this is skewed: it has too many pairs to emit all that pass the prefix filter.
_FEW_LINES = 32

# Maximum number of buckets merged into one, since each takes one bit of a mask.
_MERGED_BUCKETS = 64

_CANDIDATE_LINES_SCHEMA = (
    "node long, length int, sketch long, head_size int, buckets array<long>"
)
_TILE_ASSIGNMENT_COLUMNS = [
    "node",
    "length",
    "group",
    "tile",
    "keys",
    "is_minor",
    "is_member",
    "is_partner",
]

# A hash join avoids sorting the larger side, and the spill that the sort would cause.
_SHUFFLE_HASH_HINT = "shuffle_hash"


@dataclass(frozen=True)
class LineMatchConfig:
    """Fuzzy match settings. Distinct normalised lines are compared if they share a key, and match if similar enough.

    Similar lines of up to 19 characters always share a blocking key. Longer ones nearly always do, unless their edits
    are so dense that hardly any n-gram is left intact: see :mod:`tickloom.llm.line_keys`.
    """

    blocks: int = 12
    """Number of blocks in a line's word-level SimHash, each used as a blocking key. By the pigeonhole principle, two
    lines share a block if their Hamming distance is less than the number of blocks."""
    block_bits: int = 32
    """Bits per block, 16 or 32. Using 16 improves recall but fills buckets with random collisions on a large corpus."""
    gram_samples: int = 32
    """Maximum number of character n-grams of one size sampled from a line as additional blocking keys."""
    min_similarity: float = 0.8
    """Minimum similarity for a match, defined as one minus the edit distance divided by the longer line's length."""

    def __post_init__(self) -> None:
        if (
            self.block_bits not in (16, 32)
            or self.blocks < 1
            or self.blocks * self.block_bits % 64
        ):
            raise ValueError(
                "Blocks have 16 or 32 bits each, and a multiple of 64 together."
            )
        if self.gram_samples < 1:
            raise ValueError("At least one n-gram is sampled.")
        if not 0 < self.min_similarity <= 1:
            raise ValueError("The similarity lies above 0 and at most at 1.")

    @property
    def length(self) -> int:
        """The SimHash length in 64-bit words."""
        return self.blocks * self.block_bits // 64

    @property
    def edit_share(self) -> Fraction:
        """The maximum edit distance as a fraction of the longer line's length."""
        return 1 - Fraction(self.min_similarity).limit_denominator(10**6)

    def edit_limit(self, length: Column, other_length: Column) -> Column:
        """Return the maximum edit distance allowed between two lines of these lengths."""
        numerator, denominator = self.edit_share.as_integer_ratio()
        return call_function(
            "div",
            greatest(length, other_length).cast("long") * numerator,
            lit(denominator),
        ).cast("int")

    def could_link(self, one: Column, other: Column) -> Column:
        """Check whether two lines' ``length`` fields are close enough to match. Never rejects a similar pair."""
        return F.abs(one["length"] - other["length"]) <= self.edit_limit(
            one["length"], other["length"]
        )

    def length_bands(self, length: Column) -> Column:
        """Return the length bands from ``length`` up to its longest possible match. Similar lines share a band."""
        numerator, denominator = self.edit_share.as_integer_ratio()
        max_length = call_function(
            "div", length.cast("long") * denominator, lit(denominator - numerator)
        )
        ratio = denominator / (denominator - numerator) if numerator else 2.0
        return sequence(*(floor(log(ratio, bound)) for bound in (length, max_length)))

    def are_similar(self, lines: pa.Array, other_lines: pa.Array) -> list[pa.Array]:
        """Check whether each pair of normalised lines meets the edit similarity threshold."""
        numerator, denominator = self.edit_share.as_integer_ratio()
        pairs = zip(lines.to_pylist(), other_lines.to_pylist())
        return [
            pa.array(
                [
                    within_edits(
                        left,
                        right,
                        max(len(left), len(right)) * numerator // denominator,
                    )
                    for left, right in pairs
                ]
            )
        ]


def dedupe_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Keep one occurrence of each group of similar lines in ``docs`` and add an ``n_lines_removed`` count.

    Texts are split on line feeds. Lines are normalised before comparison: lower case, every digit replaced by 0, and
    non-alphanumeric characters collapsed to one space. Lines are grouped if they are equal after normalisation or match
    transitively under :class:`LineMatchConfig`. The first occurrence in the document with the lowest ``doc_id`` is kept
    verbatim; the rest are removed, including those in the same document. Lines without letters or digits are always kept.

    No row is dropped, even if all its lines are removed. A null text stays null. Null ids sort last. Rows that share an
    id are ordered by a hash of their text; if that also ties, they are treated as one document and get the same result.
    """
    return _remove_lines(
        docs,
        materialise_result(
            docs.sparkSession,
            lambda: _find_lines_to_remove(docs, matching),
            "removed-lines",
        ),
    )


def _find_lines_to_remove(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return each ``document`` that has duplicates to remove, with their line numbers as ``lines``."""
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(_document_key(docs).alias("document"), "text")
    texts = texts.select("document.*", whole_text().alias("text"))
    groups = materialise_result(
        docs.sparkSession,
        lambda: _find_duplicate_groups(texts, matching),
        "line-groups",
    )

    occurrences = texts.mapInArrow(partial(_hash_lines, False), _OCCURRENCES_SCHEMA)
    duplicates = occurrences.join(groups.hint(_SHUFFLE_HASH_HINT), _DIGEST_COLUMNS)
    positions = materialise(
        duplicates.drop(*_DIGEST_COLUMNS), "contested-lines"
    ).select("root", _place().alias("place"))
    first_positions = materialise(
        positions.groupBy("root").agg(F.min("place").alias("keeper")), "kept-lines"
    )
    removals = positions.join(first_positions.hint(_SHUFFLE_HASH_HINT), "root").filter(
        "place != keeper"
    )
    return removals.groupBy("place.document").agg(
        collect_set("place.line").alias("lines")
    )


def _place() -> Column:
    return struct(struct("doc_id", "text_hash").alias("document"), "line")


def _document_key(docs: DataFrame) -> Column:
    """Build the composite key used to identify and sort documents."""
    doc_id = coalesce(docs["doc_id"].cast("long"), lit(np.iinfo(np.int64).max))
    return struct(doc_id.alias("doc_id"), xxhash64(docs["text"]).alias("text_hash"))


def _find_duplicate_groups(texts: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return the digests and group ``root`` of each normalised line that has an exact or fuzzy duplicate."""
    lines = texts.mapInArrow(
        partial(_hash_lines, True), f"{_OCCURRENCES_SCHEMA}, form string"
    )
    forms = lines.groupBy(*_DIGEST_COLUMNS, "form").agg(count("*").alias("copies"))
    forms = materialise(
        forms.withColumn("node", monotonically_increasing_id()), "line-forms"
    )
    exact_duplicates = forms.filter("copies > 1").select(
        *_DIGEST_COLUMNS, col("node").alias("root")
    )
    near_duplicates = (
        _cluster_similar_forms(forms.select("node", "form"), matching)
        .join(forms, "node")
        .select(*_DIGEST_COLUMNS, "root")
    )
    return (
        near_duplicates.union(exact_duplicates)
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.min("root").alias("root"))
    )


def _cluster_similar_forms(forms: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return the ``node`` and connected component ``root`` of each normalised line that matches another."""
    lines = materialise_result(
        forms.sparkSession, lambda: _find_candidate_lines(forms, matching), "line-keys"
    )
    postings = materialise_result(
        forms.sparkSession, lambda: _build_postings(lines), "line-buckets"
    )

    def is_likely_match(one: Column, other: Column) -> Column:
        return matching.could_link(one, other) & (
            bit_count(one["sketch"].bitwiseXOR(other["sketch"])) <= _NEAR_BITS
        )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return materialise_result(
            forms.sparkSession, lambda: _links(pairs, forms, matching), "line-links"
        )

    def generate_candidates(unsettled: DataFrame) -> DataFrame:
        return materialise_result(
            forms.sparkSession,
            lambda: _screen(matching, forms, lines, unsettled),
            "open-pairs",
        )

    return linked_groups(postings, is_likely_match, verify_pairs, generate_candidates)


def _links(pairs: DataFrame, forms: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Filter node ``pairs`` to those whose full normalised lines are similar."""
    pairs = materialise(pairs, "line-pairs")
    paired_nodes = pairs.select(
        explode(array("node", "other")).alias("node")
    ).distinct()
    node_forms = materialise(
        forms.join(paired_nodes.hint(_SHUFFLE_HASH_HINT), "node"), "line-texts"
    )
    form_pairs = pairs.join(node_forms, "node").join(
        node_forms.toDF("other", "other_form"), "other"
    )
    compared_pairs = with_arrow_columns(
        form_pairs,
        matching.are_similar,
        "similar boolean",
        col("form"),
        col("other_form"),
    )
    return compared_pairs.filter("similar").select("node", "other")


def _find_candidate_lines(forms: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return each normalised line that may share a blocking key with another, with those keys as ``buckets``."""
    estimated_keys = forms.count() * (matching.blocks + matching.gram_samples)
    shared_tags = count_shared_keys(
        forms, partial(_build_key_postings, matching), estimated_keys
    )
    shared_tags = shared_tags.groupBy(expr(f"owner DIV {_NUM_TAGS}").alias("node"))
    shared_tags = shared_tags.agg(
        expr(f"bit_or(shiftleft(1L, int(owner % {_NUM_TAGS})))").alias("tags")
    )
    candidates = forms.join(
        materialise(shared_tags, "hopeful-lines").hint(_SHUFFLE_HASH_HINT), "node"
    )
    return candidates.mapInArrow(
        partial(_with_shared_keys, matching), _CANDIDATE_LINES_SCHEMA
    )


def _build_postings(lines: DataFrame) -> DataFrame:
    """Build ``(bucket, member)`` postings for lines that share a key, deduplicating buckets with identical members."""
    postings = lines.select(
        explode("buckets").alias("bucket"), "node", "length", "sketch"
    )
    digests = [
        bit_xor(xxhash64(lit(name), "node")).alias(name) for name in _DIGEST_COLUMNS
    ]
    # Few postings within a task share a bucket, so partial aggregation before the shuffle would only widen the rows.
    buckets = (
        postings.repartition("bucket")
        .groupBy("bucket")
        .agg(count("*").alias("size"), *digests)
    )
    buckets = (
        buckets.filter("size > 1")
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.min("bucket").alias("bucket"))
    )
    postings = postings.join(
        materialise(buckets, "distinct-buckets").hint(_SHUFFLE_HASH_HINT), "bucket"
    )
    return postings.select("bucket", struct("node", "length", "sketch").alias("member"))


def _screen(
    matching: LineMatchConfig, forms: DataFrame, lines: DataFrame, unsettled: DataFrame
) -> DataFrame:
    """Generate cross-group candidate pairs from the ``unsettled`` postings, with enough matches to connect the groups.

    A line's prefix is shuffled to each of its tiles; tiles of skewed buckets get the full line. Tiles are processed in
    enough passes to limit the text shuffled per pass to half the total size of ``lines``.
    """
    spark = lines.sparkSession
    sizes = lines.select("node", "length", "head_size")
    assignments = materialise_result(
        spark,
        lambda: _assign_tiles(matching, unsettled).join(sizes, "node"),
        "line-seats",
    )
    assigned_lines = materialise(
        forms.join(assignments.hint(_SHUFFLE_HASH_HINT), "node"), "seated-lines"
    )
    payload_size = when(col("is_crowded"), col("length")).otherwise(col("head_size"))
    shuffle_chars = (
        assignments.select("*", inline("seats")).agg(F.sum(payload_size)).first()[0]
        or 0
    )
    n_passes = (
        shuffle_chars
        // max((lines.agg(F.sum("length")).first()[0] or 0) // 2, _BUNDLE_CHARACTERS)
        + 1
    )
    n_tasks = max(
        get_shuffle_partitions(spark),
        shuffle_chars // (n_passes * _BUNDLES_PER_TASK * _BUNDLE_CHARACTERS),
    )
    n_bundles = n_tasks * max(
        shuffle_chars // (n_passes * n_tasks * _BUNDLE_CHARACTERS), 1
    )
    payload_columns = {
        "head": F.left("form", payload_size),
        "bundle": pmod(xxhash64("tile"), lit(n_bundles)).cast("int"),
    }

    def run_pass(pass_index: int) -> DataFrame:
        pass_lines = assigned_lines.select(
            "*",
            inline(
                F.filter(
                    "seats",
                    lambda assignment: pmod(assignment["tile"], lit(n_passes))
                    == pass_index,
                )
            ),
        )
        bundled = pass_lines.withColumns(payload_columns).select(
            *_TILE_ASSIGNMENT_COLUMNS, *payload_columns
        )
        groups = bundled.repartitionById(n_tasks, "bundle").groupBy("bundle")
        pairs = groups.applyInArrow(
            lambda bundle: find_candidate_pairs(matching.edit_share, bundle),
            "node long, other long",
        )
        return materialise(pairs, "screened-pairs")

    return reduce(DataFrame.union, map(run_pass, range(n_passes))).distinct()


def _assign_tiles(matching: LineMatchConfig, unsettled: DataFrame) -> DataFrame:
    """Return each ``node`` that needs comparing, with its ``group`` and its tile assignments (``seats``)."""
    is_skewed = col("size") > _FEW_LINES
    # A line's host is its largest skewed bucket. Lines with the same host are compared there and need no other bucket.
    host = F.max(struct("size", "bucket"))["bucket"].alias("host")
    hosts = (
        unsettled.filter(is_skewed)
        .groupBy("member.node")
        .agg(host)
        .hint(_SHUFFLE_HASH_HINT)
    )
    postings = materialise(
        unsettled.join(hosts, expr("member.node = node"), "left").drop("node"),
        "hosted-postings",
    )
    unskewed = postings.filter(~is_skewed)
    other_postings = unskewed.selectExpr(
        "bucket AS its_bucket",
        "group AS its_group",
        "host AS its_host",
        "member AS rival",
    )
    join_condition = expr(
        "bucket = its_bucket AND group != its_group AND (host = its_host) IS NOT TRUE"
    )
    join_condition &= matching.could_link(col("member"), col("rival"))
    unskewed = (
        unskewed.join(other_postings, join_condition, "left_semi")
        .drop("host")
        .selectExpr("*", "1L AS keys", "false AS is_crowded")
    )
    skewed = open_postings(
        materialise(
            _rebucket_skewed_postings(matching, postings.filter(is_skewed)),
            "line-crowds",
        )
    )
    tiles = in_tiles(unskewed.unionByName(skewed.withColumn("is_crowded", lit(True))))
    tile = xxhash64("bucket", "row", "column").alias("tile")
    assignment = struct(
        tile, "keys", "is_crowded", "is_minor", "is_member", "is_partner"
    ).alias("seat")
    by_node = (
        tiles.select("member.node", "group", assignment)
        .repartition("node")
        .groupBy("node", "group")
    )
    return by_node.agg(collect_list("seat").alias("seats"))


def _rebucket_skewed_postings(
    matching: LineMatchConfig, skewed_postings: DataFrame
) -> DataFrame:
    """Reassign ``skewed_postings`` to new buckets, with each member's original buckets in the ``keys`` bitmask.

    Lines with a common passage share dozens of buckets. To shuffle and compare them only once, buckets are merged if
    most of their members have the same ``host``. Buckets that overflow a tile are then split into length bands.
    """
    host_counts = skewed_postings.groupBy(
        "bucket", "size", "tile_columns", "host"
    ).count()
    buckets = host_counts.groupBy("bucket", "size", "tile_columns").agg(
        F.max(struct("count", "host")).alias("top")
    )
    buckets = buckets.withColumn(
        "host", expr("IF(2 * top.count > size, top.host, bucket)")
    )
    bucket_rank = (
        row_number().over(Window.partitionBy("host").orderBy(desc("size"), "bucket"))
        - 1
    )
    buckets = buckets.withColumn("place", bucket_rank).select(
        "bucket",
        xxhash64("host", expr(f"place DIV {_MERGED_BUCKETS}")).alias("crowd"),
        expr(f"shiftleft(1L, place % {_MERGED_BUCKETS})").alias("key"),
        (F.max("tile_columns").over(Window.partitionBy("host")) > 1).alias("overflows"),
    )
    merged = skewed_postings.join(buckets, "bucket").groupBy(
        "crowd", "overflows", "member", "group"
    )
    bands = when(col("overflows"), matching.length_bands(col("member.length")))
    banded = merged.agg(bit_or("key").alias("keys")).withColumn(
        "band", explode_outer(bands)
    )
    return banded.select(
        xxhash64("crowd", "band").alias("bucket"), "member", "group", "keys"
    )


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    document_col, removed_col, lines_col = (
        unique_column_name(docs, name) for name in ("document", "removed", "lines")
    )
    removals = removals.toDF(document_col, removed_col).hint(_SHUFFLE_HASH_HINT)
    joined = docs.join(removals, _document_key(docs) == col(document_col), "left")
    split_docs = evaluate_once(
        joined, when(isnotnull(removed_col), split("text", "\n")).alias(lines_col)
    )
    retained_indices = array_except(sequence(lit(0), size(lines_col) - 1), removed_col)
    deduped_text = array_join(
        transform(retained_indices, lambda index: get(lines_col, index)), "\n"
    )
    output_columns = {
        "text": when(isnotnull(removed_col), deduped_text).otherwise(col("text")),
        "n_lines_removed": coalesce(array_size(removed_col), lit(0)).cast("long"),
    }
    return split_docs.withColumns(output_columns).drop(
        document_col, removed_col, lines_col
    )


def _hash_lines(
    with_forms: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        line_lists = pc.split_pattern(batch["text"], "\n")
        line_numbers = positions_within_groups(
            line_lists.value_lengths().to_numpy()
        ).astype(np.int32)
        lines = batch.drop_columns("text").take(pc.list_parent_indices(line_lists))
        for chunk in split_batch(
            lines.append_column("line", line_numbers).append_column(
                "text", line_lists.flatten()
            )
        ):
            forms = normalise_lines(chunk["text"])
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, forms)), np.int64
            ).reshape(-1, 2)
            columns = [*chunk.columns[:-1], *digests.T, pa.array(forms, pa.string())]
            hashed = pa.record_batch(
                columns, [*chunk.schema.names[:-1], *_DIGEST_COLUMNS, "form"]
            )
            yield (hashed if with_forms else hashed.drop_columns("form")).filter(
                pc.not_equal(hashed["form"], "")
            )


def _compute_simhashes(forms: pa.Array, length: int) -> np.ndarray:
    words = split_words(forms)
    return simhashes(words, words.hashes(), length)


def _compute_tagged_keys(
    matching: LineMatchConfig, forms: pa.Array, simhash_rows: np.ndarray
) -> list[np.ndarray]:
    """Return keys, row indices and tags for the character keys of ``forms`` and SimHash blocks of ``simhash_rows``."""
    ngram_keys = generate_blocking_keys(
        forms.to_pylist(), matching.edit_share, matching.gram_samples
    )
    tagged_keys = [
        (
            keys,
            rows,
            _NUM_BLOCK_TAGS + ((keys >> 32) * (_NUM_TAGS - _NUM_BLOCK_TAGS) >> 32),
        )
        for keys, rows in ngram_keys
    ]
    if len(simhash_rows):
        hashes = _compute_simhashes(forms.take(simhash_rows), matching.length)
        n_blocks = matching.blocks
        block_values = hashes.view(f"u{matching.block_bits // 8}").astype(np.int64)
        keys = mix64(
            (block_values * n_blocks + np.arange(n_blocks)).ravel().view(np.uint64)
        )
        tagged_keys.append(
            (keys, np.repeat(simhash_rows, n_blocks), keys % _NUM_BLOCK_TAGS)
        )
    return [np.concatenate(parts) for parts in zip(*tagged_keys)]


def _build_key_postings(matching: LineMatchConfig, batch: pa.RecordBatch) -> Postings:
    """Return every blocking key of each normalised line, with an owner id that encodes the node and the key's tag."""
    keys, rows, tags = _compute_tagged_keys(
        matching, batch["form"], np.arange(len(batch))
    )
    return keys, batch["node"].to_numpy()[rows] * _NUM_TAGS + tags.view(np.int64)


def _with_shared_keys(
    matching: LineMatchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
        forms, masks, max_edit_ratio = (
            chunk["form"].to_pylist(),
            chunk["tags"].to_numpy().view(np.uint64),
            matching.edit_share,
        )
        keys, rows, tags = _compute_tagged_keys(
            matching, chunk["form"], np.flatnonzero(masks % 2**_NUM_BLOCK_TAGS)
        )
        is_shared = (masks[rows] >> tags & 1).astype(bool)
        keys = keys[is_shared].view(np.int64)
        rows = rows[is_shared]
        columns = {
            "node": chunk["node"],
            "length": pa.array(map(len, forms), pa.int32()),
            "sketch": _compute_simhashes(chunk["form"], 1).ravel(),
            "head_size": pa.array(
                [len(get_line_prefix(form, max_edit_ratio)) for form in forms],
                pa.int32(),
            ),
            "buckets": to_list_array(
                keys[np.argsort(rows)],
                counts_to_offsets(np.bincount(rows, minlength=len(forms))),
            ),
        }
        yield pa.record_batch(columns)
