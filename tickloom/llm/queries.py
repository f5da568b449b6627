"""Predefined corpus queries. Each applies one operator with standard settings to a full table in a data directory.

The directory holds ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels.parquet``
(``doc_id``, and ``quality`` and ``toxic`` as 0 or 1) and ``pages.parquet`` (``page_id``, ``url``, ``html``).
"""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    try_element_at,
    when,
)

from tickloom.llm.fuzzy_lines import dedupe_lines
from tickloom.llm.grading import GradeModel
from tickloom.llm.jaccard import JaccardJoin
from tickloom.llm.mixing import compute_capped_weights, mix_sources
from tickloom.llm.page_archive import read_pages, write_pages
from tickloom.llm.pieces import PieceTokenizer
from tickloom.llm.pseudonyms import pseudonymise
from tickloom.llm.repetition import evaluate_repetition
from tickloom.llm.sharding import Shard, ShardTree, assign_shards
from tickloom.sources.scratch import new_scratch_path

# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.tickloom.pseudonymSecret"
_DEMO_KEY = "a public key, fit for trial runs only"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document using the key in ``spark.tickloom.pseudonymSecret``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if key is None:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can reverse these pseudonyms.",
            stacklevel=2,
        )
    docs = pseudonymise(
        read_table(spark, data_dir, "documents"),
        (_DEMO_KEY if key is None else key).encode(),
    )
    return docs.select(
        "doc_id", "text", size("replaced").alias("n_replaced"), "replaced"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, digests of its SentencePiece ids and decoded text, and bytes spanned."""
    tokenizer = PieceTokenizer.load()
    encoded = tokenizer.encode(read_table(spark, data_dir, "documents"))
    spanned_bytes = coalesce(try_element_at("ends", lit(-1)) - get("starts", 0), lit(0))
    return tokenizer.decode(
        encoded.select(
            "doc_id", "ids", spanned_bytes.cast("long").alias("spanned_bytes")
        )
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "spanned_bytes",
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    evaluated = evaluate_repetition(read_table(spark, data_dir, "documents"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
        "repeat_spans",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade (0 junk, 1 toxic prose, 2 clean prose) and whether it is likely clean."""
    docs = read_table(spark, data_dir, "documents")
    grade = when(col("quality") == 0, 0).when(col("quality") == 1, 2 - col("toxic"))
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    graded = GradeModel.fit(docs, labels, n_grades=3).grade(docs)
    return graded.select(
        "doc_id", "score", "expected_grade", "tail_probability", "kept"
    )


def deduped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return dedupe_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_lines_removed"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.75."""
    components = JaccardJoin(read_table(spark, data_dir, "documents")).components()
    return components.select("doc_id", "n_shingles", "component_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, storing duplicate payloads as revisit records, and read them back."""
    archive_dir = new_scratch_path(spark, "archives")
    write_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return read_pages(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard (of 24 in three regions), its slot, and its shard after adding a one-shard region."""
    tree = ShardTree.regular(regions=3, racks_per_region=2, shards_per_rack=4)
    expanded_tree = tree.with_shard(Shard("region-3", "rack-0", len(tree.shards)))
    content = coalesce("text", lit("")).cast("binary")
    metadata_cols = {
        "size": length(content).cast("long") + 8,
        "text_crc32": crc32(content),
        "law": lit("key"),
    }
    sharded = assign_shards(
        read_table(spark, data_dir, "documents").withColumns(metadata_cols), tree
    )
    return sharded.select(
        "doc_id",
        *metadata_cols,
        "shard",
        "slot",
        expanded_tree.shard_of(col("doc_id")).alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in an evenly interleaved mix that downsamples only the dominant sources."""
    docs = read_table(spark, data_dir, "documents")
    docs_per_block = 8
    # Round weights up to whole blocks so that each source's final partial block stays in the mix.
    weights = compute_capped_weights(docs).withColumn(
        "weight", ceil(col("weight") / docs_per_block)
    )
    mixed = mix_sources(docs, weights, docs_per_block)
    return mixed.select(
        "doc_id",
        "source",
        "weight",
        "block",
        "place",
        "release",
        "deadline",
        "slot",
        "in_mix",
    )
