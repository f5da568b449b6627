"""Test the Jaccard join's similar pairs and connected components against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    find_connected_components,
    make_documents_df,
    has_passthrough_columns,
    generate_text,
    with_passthrough_columns,
    with_words_changed,
)
from tickloom.llm import linking, sharing
from tickloom.llm.jaccard import JaccardJoin, drop_near_duplicates


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def links_by_brute_force(
    shingle_sets: list[frozenset], threshold: float
) -> list[tuple[int, int]]:
    return [
        (left, right)
        for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Build edge cases, borderline and chained near-duplicates, texts sharing a passage, and low-vocabulary texts."""
    rng = random.Random(1)
    base = generate_text(1, 120)
    passage = generate_text(2, 60)
    chain_words = generate_text(3, 600).split()
    return [
        *EDGE_CASE_TEXTS * 2,
        *(with_words_changed(base, 1 + seed % 5, seed) for seed in range(60)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 500, 12)),
        *(f"{passage} {generate_text(100 + size, size)}" for size in range(3, 30)),
        *(" ".join(rng.choices("abAé", k=rng.randint(1, 12))) for _ in range(150)),
        *(" ".join(rng.choices("ab", k=rng.randint(20, 70))) for _ in range(60)),
    ]


@pytest.mark.parametrize("width, threshold", [(5, 0.75), (2, 0.9)])
def test_components_and_links_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(linking, "TILE_MEMBERS", 7)
    monkeypatch.setattr(sharing, "_HELD_POSTINGS", 200)
    texts = make_near_duplicate_texts()
    random.Random(2).shuffle(texts)
    shingle_sets = [shingles(text, width) for text in texts]
    similar_pairs = links_by_brute_force(shingle_sets, threshold)
    components = find_connected_components(range(len(texts)), similar_pairs)
    canonical_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]

    join = JaccardJoin(make_documents_df(spark, texts), width, threshold)
    assert sorted(
        tuple(row) for row in join.components().drop("text_hash").collect()
    ) == [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            canonical_ids[doc_id],
        )
        for doc_id in range(len(texts))
    ]
    assert sorted(tuple(row) for row in join.links().collect()) == [
        (
            left,
            right,
            len(shingle_sets[left] & shingle_sets[right]),
            len(shingle_sets[left] & shingle_sets[right])
            / len(shingle_sets[left] | shingle_sets[right]),
        )
        for left, right in similar_pairs
        if (canonical_ids[left], canonical_ids[right]) == (left, right)
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = generate_text(1, 104).split()
    long_text = generate_text(2, 60_000)
    texts = [
        " ".join(words),
        " ".join(words[:79]),
        " ".join(words[-78:]),
        long_text,
        f"{long_text} {generate_text(3, 20_000)}",
    ]
    rows = (
        JaccardJoin(make_documents_df(spark, [*texts, f"x {long_text}"]))
        .components()
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 4, 3]
    assert [row.n_shingles for row in rows[:3]] == [100, 75, 74]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    base = generate_text(1, 150)
    original_linked = JaccardJoin._linked
    pair_counts = []

    def linked_spy(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_linked(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_linked", linked_spy)
    docs_df = make_documents_df(
        spark, [with_words_changed(base, 1, seed) for seed in range(1000)]
    )
    assert {
        row.component_id for row in JaccardJoin(docs_df).components().collect()
    } == {0}
    assert sum(pair_counts) < 10_000


def test_drop_near_duplicates_handles_edge_case_rows_and_passthrough_columns(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    text_c = generate_text(3, 50)
    rows = [
        (1, text_a),
        (1, text_a),
        (None, text_a),
        (5, f"{text_a} x"),
        (5, text_b),
        (6, text_b),
        (None, text_c),
        (7, None),
        (8, None),
    ]
    ids, texts = zip(*rows)
    passthrough_columns = "text_hash", "size", "owner", "node", "component_id"
    deduped = drop_near_duplicates(
        with_passthrough_columns(
            make_documents_df(spark, texts, ids), *passthrough_columns
        )
    ).collect()
    expected = [
        (1, text_a),
        (1, text_a),
        (5, text_b),
        (None, text_c),
        (7, None),
        (8, None),
    ]
    assert Counter((row.doc_id, row.text) for row in deduped) == Counter(
        expected
    ) and has_passthrough_columns(deduped, *passthrough_columns)


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
