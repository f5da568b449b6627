"""Write web pages to WARC archives with payload deduplication, and read them back."""

from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    isnotnull,
    length,
    lit,
    lpad,
    map_from_arrays,
    nullif,
    regexp_replace,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from tickloom.llm.staging import materialise
from tickloom.llm.warc_source import read_warc, write_warc
from tickloom.operators.barrier import evaluate_once

RESPONSE, REVISIT = "response", "revisit"

_PAGE_ID_HEADER = "X-Page-ID"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_PLACEHOLDER_URL = "about:blank"


def write_pages(
    pages: DataFrame, path: str, min_revisit_bytes: int = 0, **options: object
) -> None:
    """Append one WARC record per (``page_id``, ``url``, ``html``) row to ``path``, passing ``options`` to the writer.

    The payload is the UTF-8 encoded html, or empty if that is null. Among pages with identical payloads of at least
    ``min_revisit_bytes``, the one with the highest id is written as a response and the rest as revisits without a
    payload. Smaller pages are always responses. Null ids sort lowest, and rows tied for the highest id are all
    responses. A null url is written as ``about:blank``. Other columns are ignored.
    """
    payload = coalesce("html", lit("")).cast("binary")
    hashed = evaluate_once(
        pages.select("page_id", "url", payload.alias("payload")),
        F.sha1("payload").alias("sha1"),
    )
    hashed = hashed.withColumns(
        {
            "url": coalesce("url", lit(_PLACEHOLDER_URL)),
            "size": length("payload"),
            "check": xxhash64("payload"),
        }
    )
    record_ref = struct("page_id", _record_id().alias("record_id"), "url")

    # Group by a second hash as well to guard against crafted SHA-1 collisions.
    groups = hashed.filter(col("size") >= min_revisit_bytes).groupBy("sha1", "check")
    duplicates = groups.agg(
        F.max(record_ref).alias("original"), count("*").alias("copies")
    ).filter("copies > 1")
    joined = hashed.join(
        materialise(duplicates, "repeated-payloads"), ["sha1", "check"], "left"
    )

    is_revisit = isnotnull("original") & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    headers = {
        _PAGE_ID_HEADER: col("page_id").cast("string"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
    }
    records = joined.select(
        when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        _record_id().alias("record_id"),
        col("url").alias("target_uri"),
        when(is_revisit, col("original.record_id")).alias("refers_to"),
        concat(lit("sha1:"), _base32(col("sha1"))).alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        concat(lit(_HTTP_HEADER_PREFIX), "size").alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records, path, **options)


def read_pages(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Read one row per response or revisit record under ``path``, passing ``options`` to the reader.

    The columns are ``page_id``, ``url``, ``html``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1),
    ``record_type`` and ``refers_to``, the id of a revisit's original page. A revisit gets that page's payload, or nulls
    if its record is not under ``path``. Sizes and digests are computed from the bytes read, not taken from headers.
    """

    def read_records(record_type: str, *columns: str) -> DataFrame:
        raw = read_warc(
            spark, path, ("record_type", "target_uri", "headers", *columns), **options
        )
        page_id = col("headers")[_PAGE_ID_HEADER.lower()].try_cast("long")
        parsed = raw.withColumns(
            {"page_id": page_id, "url": nullif("target_uri", lit(_PLACEHOLDER_URL))}
        )
        return parsed.filter(col("record_type") == record_type)

    def read_responses() -> DataFrame:
        hashed = evaluate_once(
            read_records(RESPONSE, "record_id", "payload"),
            F.sha1("payload").alias("sha1"),
        )
        return hashed.withColumns(
            {
                "html": col("payload").cast("string"),
                "payload_bytes": length("payload").cast("long"),
                "payload_digest": _base32(col("sha1")),
            }
        )

    payload_cols = ("html", "payload_bytes", "payload_digest")
    originals = read_responses().select(
        "record_id", col("page_id").alias("refers_to"), *payload_cols
    )
    revisits = read_records(REVISIT, "refers_to").withColumnRenamed(
        "refers_to", "record_id"
    )
    # The extra join key forces a separate shuffle of the originals, which Spark needs to split a skewed partition.
    originals = originals.dropDuplicates(["record_id"]).withColumn(
        "spread", xxhash64("record_id")
    )
    resolved = revisits.withColumn("spread", xxhash64("record_id")).join(
        originals, ["record_id", "spread"], "left"
    )
    columns = ("page_id", "url", *payload_cols, "record_type")
    return resolved.select(*columns, "refers_to").unionByName(
        read_responses().select(*columns), allowMissingColumns=True
    )


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that revisit references stay valid across task retries."""
    digest = F.sha1(
        concat_ws(" ", coalesce(col("page_id").cast("string"), lit("")), "sha1", "url")
    )
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )


def _base32(sha1: Column) -> Column:
    """Convert the 40-digit hex digest ``sha1`` to RFC 4648 base32, ten digits at a time."""
    chunks = [
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    return translate(
        concat(*chunks), (digits + ascii_uppercase)[:32], ascii_uppercase + "234567"
    )
