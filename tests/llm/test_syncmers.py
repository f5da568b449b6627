"""Check that anchors are closed syncmers, are context-independent, and locate shared passages."""

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    has_passthrough_columns,
    generate_text,
    with_passthrough_columns,
)
from tickloom.llm.syncmers import (
    KMER,
    SMER,
    smer_hashes,
    with_anchors,
    with_fingerprints,
    with_matches,
)


def compare_pairs(spark, pairs) -> list:
    fingerprints_df = with_fingerprints(
        spark.createDataFrame(pairs, "one string, other string"), a="one", b="other"
    )
    return [
        row.match for row in with_matches(fingerprints_df, match=("a", "b")).collect()
    ]


@pytest.mark.parametrize("k, s", [(KMER, SMER), (6, 2), (2, 1)])
def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark, k, s):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 40,
        *(generate_text(seed, seed) for seed in range(1, 40)),
        "😀 " + generate_text(30, 30),
    ]
    hash_by_kmer = {}
    for row in with_anchors(
        with_fingerprints(make_documents_df(spark, texts), k, s)
    ).collect():
        text = row.text or ""
        smer_hashes_by_start = {
            start: smer_hashes(text[start : start + k], s)
            for start in range(len(text) - k + 1)
        }
        expected = [
            start
            for start, hashes in smer_hashes_by_start.items()
            if hashes.min() in (hashes[0], hashes[-1])
        ]
        assert [anchor.position for anchor in row.anchors] == (
            expected or [0] * bool(text)
        )
        assert all(
            next_start - start <= k - s
            for start, next_start in zip(expected, expected[1:])
        )
        for anchor in row.anchors if expected else ():
            assert (
                hash_by_kmer.setdefault(
                    text[anchor.position : anchor.position + k], anchor.hash
                )
                == anchor.hash
            )
    assert len(set(hash_by_kmer.values())) == len(hash_by_kmer)


def test_reordered_passages_are_matched_at_correct_offsets(spark):
    first = generate_text(1, 80)
    second = generate_text(2, 80)
    left_text, right_text = (
        f"{first}|{second}",
        f"{generate_text(3, 10)}/{second}#{first}",
    )
    (match,) = compare_pairs(spark, [(left_text, right_text)])
    matched_texts = [
        left_text[passage.start :][: passage.length] for passage in match.passages
    ]
    assert matched_texts == [
        right_text[passage.other_start :][: passage.length]
        for passage in match.passages
    ]
    assert (
        len(matched_texts) == 2
        and matched_texts[0] in first
        and matched_texts[1] in second
    )
    assert len(matched_texts[0]) > len(first) - 2 * KMER and 0.85 < match.likeness < 1


def test_similarity_is_proportional_to_overlap(spark):
    long_text = generate_text(1, 100_000)
    half_shared_text = long_text[: len(long_text) // 2] + generate_text(2, 50_000)
    pairs = [
        (long_text, long_text),
        (long_text, half_shared_text),
        (long_text, generate_text(3, 500)),
        (None, ""),
        ("", "a"),
        ("a", "a"),
        ("a", "b"),
    ]
    similarities = [
        match.likeness
        for match in compare_pairs(spark, [*pairs, ("z" * 100_000, "z" * 50_000)])
    ]
    assert similarities == pytest.approx([1, 0.5, 0, 1, 0, 1, 0, 2 / 3], abs=0.01)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = with_passthrough_columns(
        make_documents_df(spark, [generate_text(1, 30)] * 3, [None, 7, 7]),
        "result",
        "fingerprint",
    )
    rows = with_fingerprints(docs_df).collect()
    assert (
        len(rows) == 3
        and len({row.fingerprint for row in rows}) == 1
        and has_passthrough_columns(rows, "result")
    )
    assert with_fingerprints(make_documents_df(spark, [])).count() == 0
    null_fingerprint_df = spark.createDataFrame(
        [(None, rows[0].fingerprint)], "a binary, b binary"
    )
    assert (
        with_matches(null_fingerprint_df, match=("a", "b")).first().match.likeness == 0
    )
