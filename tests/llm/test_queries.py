"""Check the built-in corpus queries on a full dataset against plain Python reference implementations."""

import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import find_connected_components
from tests.llm.test_jaccard import links_by_brute_force, shingles
from tests.llm.test_pseudonyms import passes_luhn
from tests.llm.test_repetition import words_in_repeated_windows
from tests.llm.test_warc import digest
from tickloom.llm import queries
from tickloom.llm.pieces import DEFAULT_MODEL


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def pair_rows_with_texts(df, texts: dict) -> list[tuple]:
    """Pair each result row with its source text, asserting exactly one row per document."""
    rows = sorted(df.collect(), key=lambda row: row.doc_id)
    assert [row.doc_id for row in rows] == list(texts)
    return list(zip(rows, texts.values()))


def test_replaces_pii_and_preserves_other_text(spark, folder, texts):
    pii_pattern = re.compile(
        r'(?i)(?<=token = ")[0-9a-f]{40}|[\w.]+@[\w.]+|\b\d{16}\b|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+'
    )
    with pytest.warns(UserWarning, match=queries.PSEUDONYM_KEY_SETTING):
        rows = pair_rows_with_texts(
            queries.pseudonymised_documents(spark, folder), texts
        )
    for row, text in rows:
        pii_values = [
            value
            for value in pii_pattern.findall(text)
            if not value.isdigit() or passes_luhn(value)
        ]
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_pattern.sub("", row.text) == pii_pattern.sub("", text)
    assert sum(row.n_replaced for row, _ in rows) > 50


def test_token_digests_match_sentencepiece(spark, folder, texts):
    tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    for row, text in pair_rows_with_texts(
        queries.piece_round_trip(spark, folder), texts
    ):
        token_ids = tokenizer.encode(text)
        digests = [
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, token_ids)), tokenizer.decode(token_ids))
        ]
        assert row[1:] == (len(token_ids), *digests, len(text.encode()))


def test_repetition_filter_matches_reference_counts_and_keeps_most_documents(
    spark, folder, texts
):
    rows = pair_rows_with_texts(queries.repetition_verdicts(spark, folder), texts)
    assert all(
        row.n_repeat_words == len(words_in_repeated_windows(text.split(), 3))
        for row, text in rows
    )
    outcome_counts = Counter((row.base_failed, row.kept) for row, _ in rows)
    assert outcome_counts[True, True] == 0 and outcome_counts[False, True] > 0.8 * len(
        rows
    )


def test_quality_filter_keeps_documents_labelled_clean(spark, folder):
    rows = (
        queries.quality_grades(spark, folder)
        .join(queries.read_table(spark, folder, "labels"), "doc_id")
        .collect()
    )
    assert sum(row.kept == (row.quality > row.toxic) for row in rows) > 0.93 * len(rows)


def test_removes_duplicate_lines(spark, folder, texts):
    rows = pair_rows_with_texts(queries.deduped_lines(spark, folder), texts)
    line_counts = Counter(
        line
        for row, _ in rows
        for line in row.text.split("\n")
        if re.search(r"\w", line)
    )
    input_lines = {line for text in texts.values() for line in text.split("\n")}
    assert (
        set(line_counts.values()) == {1}
        and line_counts.keys() <= input_lines
        and len(line_counts) > 0.9 * len(input_lines)
    )


def test_near_duplicate_groups(spark, folder, texts):
    doc_ids = list(texts)
    shingle_sets = [shingles(text) for text in texts.values()]
    groups = find_connected_components(
        range(len(doc_ids)),
        links_by_brute_force(
            [frozenset(map(hash, shingle_set)) for shingle_set in shingle_sets], 0.75
        ),
    )
    expected = [
        (doc_id, len(shingle_sets[index]), doc_ids[min(groups[index])])
        for index, doc_id in enumerate(doc_ids)
    ]
    assert [
        tuple(row)
        for row, _ in pair_rows_with_texts(
            queries.near_duplicate_groups(spark, folder), texts
        )
    ] == expected


def test_archived_pages(spark, folder):
    pages = pq.read_table(f"{folder}/pages.parquet").to_pylist()
    assert sorted(
        row[:3] for row in queries.archived_pages(spark, folder).collect()
    ) == sorted(
        (page["page_id"], len(page["html"].encode()), digest(page["html"]))
        for page in pages
    )


def test_shard_placement(spark, folder, texts):
    rows = pair_rows_with_texts(queries.shard_placement(spark, folder), texts)
    assert all(
        row[1:4] == (len(text.encode()) + 8, zlib.crc32(text.encode()), "key")
        for row, text in rows
    )
    assert {row.shard for row, _ in rows} == set(range(24))
    assert {row.grown_shard for row, _ in rows if row.grown_shard != row.shard} == {24}


def test_source_mix_includes_all_documents_when_sources_are_balanced(
    spark, folder, texts
):
    rows = [
        row for row, _ in pair_rows_with_texts(queries.source_mix(spark, folder), texts)
    ]
    assert all(row.in_mix and row.release <= row.slot < row.deadline for row in rows)
