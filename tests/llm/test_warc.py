"""Tests for WARC round trips, filter pushdown and skipping unneeded payloads.

All pages and records here are synthetic, and any corruption is intentional.
"""

import base64
import gzip
import hashlib
import io
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import get_physical_plan, generate_text, with_passthrough_columns
from tickloom.llm.page_archive import read_pages, write_pages
from tickloom.llm.warc_format import (
    MAX_DECOMPRESSED_BYTES,
    encode_record,
    encode_gzip_member,
    read_records,
)
from tickloom.llm.warc_source import read_warc, write_warc

PAGES_SCHEMA = "page_id long, url string, html string"
HTTP_RESPONSE_HEADERS = {"Content-Type": "application/http; msgtype=response"}


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_third_party_records() -> list[bytes]:
    compressed = gzip.compress(b"hello")
    chunked_body = b"%x\r\n%b\r\n%x;note\r\n%b\r\n0\r\n\r\n" % (
        4,
        compressed[:4],
        len(compressed) - 4,
        compressed[4:],
    )
    http_headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    return [
        b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: two\r\n\tlines\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n",
        encode_record(
            {"WARC-Type": "response", "WARC-Target-URI": "http://a.example/"}
            | HTTP_RESPONSE_HEADERS,
            http_headers + chunked_body,
        ),
        encode_record(
            {"WARC-Type": "response", "WARC-Target-URI": "https://b.example/"}
            | HTTP_RESPONSE_HEADERS,
            http_headers + b"no chunks",
        ),
        encode_record(
            {"WARC-Type": "request", "WARC-Target-URI": "http://a.example/"}, b""
        ),
    ]


@pytest.mark.parametrize("level", [0, 6])
def test_pages_round_trip_with_revisit_records_for_duplicate_payloads(
    spark, tmp_path, level
):
    warc_like_text = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    long_text = generate_text(1, 400_000)
    rows = [
        (1, "http://a.example/1", warc_like_text, 9),
        (9, "http://a.example/9", warc_like_text, None),
        (9, "http://a.example/9", warc_like_text, None),
        (None, None, warc_like_text, 9),
        (2, "http://a.example/é", None, 3),
        (3, None, "", None),
        (4, "http://a.example/4", long_text, None),
        (None, "", "alone", None),
    ]
    pages_df = with_passthrough_columns(
        spark.createDataFrame([row[:3] for row in rows], PAGES_SCHEMA),
        "payload",
        "sha1",
        "original",
    )
    write_pages(pages_df, tmp_path.as_uri(), compression_level=level)
    assert Counter(
        tuple(row) for row in read_pages(spark, str(tmp_path)).collect()
    ) == Counter(
        (
            page_id,
            url,
            html or "",
            len((html or "").encode()),
            digest(html),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, url, html, refers_to in rows
    )
    archive_bytes = b"".join(
        (gzip.decompress if level else bytes)(file.read_bytes())
        for file in tmp_path.iterdir()
    )
    assert (
        archive_bytes.count(warc_like_text.encode()) == 2
        and archive_bytes.count(f"sha1:{digest(warc_like_text)}".encode()) == 4
    )


def test_small_payloads_skip_deduplication_and_urls_cannot_inject_headers(
    spark, tmp_path
):
    rows = [
        (1, "http://a.example/\r\nWARC-Type: revisit", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (4, "u", "abc"),
    ]
    write_pages(
        spark.createDataFrame(rows, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=3
    )
    actual_rows = read_pages(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [row.record_type for row in actual_rows] == [
        "response",
        "response",
        "revisit",
        "response",
    ]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_pages(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "none"))
    assert read_pages(spark, str(tmp_path / "none")).count() == 0


def test_reads_third_party_archives(spark, tmp_path):
    records = make_third_party_records()
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "unfinished.warc.open").write_bytes(b"WARC/1.1\r\n")
    rows = (
        read_warc(spark, str(tmp_path), partition_bytes=1)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(
        (row.record_type, row.payload, row.headers.get("x-note")) for row in rows
    ) == dict.fromkeys(
        [
            ("warcinfo", b"hi", "two lines"),
            ("response", b"hello", None),
            ("response", b"no chunks", None),
        ],
        3,
    ) | {
        ("request", b"", None): 3
    }
    assert (
        len({(row.file, row.task) for row in rows})
        == len({row.task for row in rows})
        == 3
    )


def test_decompression_supports_all_deflate_wrappers_and_enforces_size_limit():
    def read_payload(body: bytes) -> bytes:
        record = encode_record(
            HTTP_RESPONSE_HEADERS,
            b"HTTP/1.1 200 OK\r\nContent-Encoding: deflate\r\n\r\n" + body,
        )
        return next(read_records(io.BytesIO(record), len(record))).read()[1]

    assert {
        read_payload(zlib.compress(b"hello", wbits=wbits)) for wbits in (-15, 15, 31)
    } == {b"hello"}
    for body in (
        zlib.compress(bytes(MAX_DECOMPRESSED_BYTES + 1), 1),
        zlib.compress(b"hello")[:-6],
        b"<html>",
        b"",
    ):
        assert read_payload(body) == body


def test_filter_pushdown_matches_spark_semantics(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(make_third_party_records()))
    warc_df = read_warc(
        spark, str(tmp_path), ["record_type", "target_uri", "content_length", "payload"]
    )
    reference_df = spark.createDataFrame(warc_df.collect(), warc_df.schema)
    conditions = [
        "record_type = 'response' AND target_uri LIKE 'https%'",
        "target_uri != 'http://a.example/'",
        "NOT target_uri <=> 'http://a.example/'",
        "record_type IN ('request', 'warcinfo') AND content_length < 2",
        "target_uri IS NULL OR length(payload) = 5",
        "true",
    ]
    for condition in conditions:
        assert Counter(warc_df.filter(condition).collect()) == Counter(
            reference_df.filter(condition).collect()
        ), condition
    assert "Filter " not in get_physical_plan(warc_df.filter(conditions[0]))


def test_skips_decompressing_unneeded_payloads_and_reports_corruption(spark, tmp_path):
    large_member = encode_gzip_member(
        encode_record({"WARC-Type": "resource"}, generate_text(1, 200_000).encode()), 6
    )
    corrupt_member = large_member[:300_000] + b"\xff" * (len(large_member) - 300_000)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_member
        + encode_gzip_member(encode_record({"WARC-Type": "metadata"}, b"fine"), 6)
    )
    assert (
        read_warc(spark, str(tmp_path))
        .filter("record_type = 'metadata'")
        .first()
        .payload
        == b"fine"
    )
    assert read_warc(spark, str(tmp_path), ["record_type"]).count() == 2
    with pytest.raises(Exception, match="a.warc.gz is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_files_roll_over_at_target_size_and_records_round_trip(spark, tmp_path):
    records_df = spark.createDataFrame(
        [(f"u{n}", b"x" * 100) for n in range(6)], "target_uri string, payload binary"
    )
    write_warc(
        records_df.coalesce(1),
        str(tmp_path / "first"),
        compression_level=0,
        file_bytes=500,
    )
    assert len(list((tmp_path / "first").glob("*.warc"))) == 3
    write_warc(read_warc(spark, str(tmp_path / "first")), str(tmp_path / "second"))
    original_df, copied_df = (
        read_warc(spark, str(tmp_path / name)).drop("file")
        for name in ("first", "second")
    )
    assert (
        copied_df.orderBy("target_uri").collect()
        == original_df.orderBy("target_uri").collect()
    )
