"""Test fuzzy line deduplication and its building blocks against brute-force reference implementations."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    find_connected_components,
    make_documents_df,
    has_passthrough_columns,
    generate_text,
    with_passthrough_columns,
    with_words_changed,
)
from tickloom.llm import linking
from tickloom.llm.edits import edit_distance, within_edits
from tickloom.llm.fuzzy_lines import LineMatchConfig, dedupe_lines
from tickloom.llm.simhash import normalise_lines, extract_normalised_words, simhashes


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def compute_simhash_blocks(lines: list[str]) -> np.ndarray:
    words = extract_normalised_words(pa.array(lines))
    return simhashes(words, words.hashes(), LineMatchConfig().blocks // 2).view(
        np.uint32
    )


def normalise_line(line: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", re.sub("[0-9]", "0", line.lower())))


def dedupe_by_brute_force(texts: list[str]) -> list[str]:
    normalised_lines = sorted(
        {normalise_line(line) for text in texts for line in text.split("\n")} - {""}
    )
    similar_pairs = [
        (left, right)
        for left, right in combinations(normalised_lines, 2)
        if 5 * abs(len(left) - len(right)) <= max(len(left), len(right))
        and 5 * edit_distance(left, right) <= max(len(left), len(right))
    ]
    components = find_connected_components(normalised_lines, similar_pairs)
    seen = set()
    results = []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if normalise_line(line) not in seen:
                retained_lines.append(line)
                seen |= components.get(normalise_line(line), set())
        results.append("\n".join(retained_lines))
    return results


@given(
    st.text("abé", max_size=80),
    st.text("abé", max_size=80),
    st.text("abcdefg", max_size=40),
)
def test_edit_distance_matches_reference(left, right, common_substring):
    left = left[:9] + common_substring + left[9:]
    right = right[:5] + common_substring + right[5:]
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right) == distance
    assert within_edits(left, right, distance) and not within_edits(
        left, right, distance - 1
    )


def test_lines_are_normalised():
    assert normalise_lines(
        pa.array(["  © 2024 ÉCOLE — «Tous» droits_réservés!\r", "--- ***", ""])
    ) == [
        "0000 école tous droits réservés",
        "",
        "",
    ]


def test_simhash_blocks_match_most_near_duplicates_and_no_unrelated_lines():
    lines = [generate_text(seed, 60) for seed in range(300)]
    blocks = compute_simhash_blocks(lines)
    edited_blocks = compute_simhash_blocks(
        [with_words_changed(line, 1, 1) for line in lines]
    )
    assert (blocks == edited_blocks).any(axis=1).mean() > 0.75
    assert not (blocks[1:] == edited_blocks[:-1]).any()
    assert 0.48 < np.bitwise_count(blocks[1:] ^ blocks[:-1]).mean() / 32 < 0.52


def test_dedupe_lines_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_MEMBERS", 5)
    rng = random.Random(4)
    lines = ["", " ", "* * *", "Page 1 of 9", "PAGE 2 of 9.", "Home", "home!"] * 5
    for seed in range(25):
        base = generate_text(seed, 8 + 6 * seed)
        reordered = [
            " ".join(rng.sample(base.split(), len(base.split()))) for _ in range(2)
        ]
        lines += [
            base,
            base,
            *(
                with_words_changed(line, 1, n)
                for line in (base, *reordered)
                for n in range(4)
            ),
        ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    rows = dedupe_lines(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == dedupe_by_brute_force(texts)
    assert sum(row.n_lines_removed for row in rows) > len(lines) - len(set(lines)) + 100


def with_typos(line: str, count: int, seed: int) -> str:
    """Return ``line`` with ``count`` synthetic typos (deletions, substitutions or insertions) at random positions."""
    rng, characters = random.Random(seed), list(line)
    for index in rng.sample(range(len(line)), count):
        characters[index] = rng.choice(["", "ß", f"{line[index]}ß"])
    return "".join(characters)


def test_near_duplicate_recall_is_at_least_90_percent(spark):
    cases = [
        (num_words, with_words_changed, count)
        for num_words, count in ((8, 1), (20, 1), (36, 1), (100, 10), (100, 18))
    ]
    cases += [
        (num_words, with_typos, count)
        for num_words, count in ((2, 2), (5, 2), (10, 5), (60, 30))
    ]
    pairs = {}
    for case_index, (num_words, mutate, count) in enumerate(cases):
        for seed in range(100 * case_index + 1, 100 * case_index + 61):
            original = generate_text(seed, num_words)
            edited = normalise_line(mutate(original, count, seed))
            if (
                0
                < 5 * edit_distance(original, edited)
                <= max(len(original), len(edited))
            ):
                pairs[seed] = f"{original}\n{edited}"
    rows = dedupe_lines(make_documents_df(spark, list(pairs.values()), pairs)).collect()
    recalls = [
        np.mean([row.n_lines_removed for row in rows if row.doc_id // 100 == n])
        for n in range(len(cases))
    ]
    assert all(recall >= 0.9 for recall in recalls), recalls


def test_narrow_simhash_blocks_match_short_lines_with_typos(spark):
    lines = [generate_text(seed, 10) for seed in range(100)]
    docs_df = make_documents_df(
        spark, ["\n".join(lines), "\n".join(f"{line}s" for line in lines)]
    )
    rows = (
        dedupe_lines(docs_df, LineMatchConfig(blocks=48, block_bits=16))
        .orderBy("doc_id")
        .collect()
    )
    assert rows[0].n_lines_removed == 0 and rows[1].n_lines_removed > 80


def test_deduplicates_very_long_lines_and_documents(spark):
    long_line = generate_text(1, 30_000)
    texts = [
        long_line,
        f"start\n{with_words_changed(long_line, 30, 1)}",
        "again\n" * 100_000 + "end",
    ]
    rows = dedupe_lines(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    assert [(row.text, row.n_lines_removed) for row in rows] == [
        (long_line, 0),
        ("start", 1),
        ("again\nend", 99_999),
    ]


def test_handles_edge_case_rows_and_passthrough_columns(spark):
    rows = [
        (None, "menu\nown"),
        (1, "menu\n\nmenu"),
        (1, "menu\n\nmenu"),
        (2, "Menu."),
        (2, "new"),
        (3, None),
        (4, ""),
    ]
    ids, texts = zip(*rows)
    passthrough_columns = "document", "lines", "removed", "line", "digest"
    deduped = dedupe_lines(
        with_passthrough_columns(
            make_documents_df(spark, texts, ids),
            *passthrough_columns,
            "n_lines_removed",
        )
    ).collect()
    assert Counter(
        (row.doc_id, row.text, row.n_lines_removed) for row in deduped
    ) == Counter(
        [
            (None, "own", 1),
            (1, "menu\n", 1),
            (1, "menu\n", 1),
            (2, "", 1),
            (2, "new", 0),
            (3, None, 0),
            (4, "", 0),
        ]
    )
    assert has_passthrough_columns(deduped, *passthrough_columns)


def test_empty_input_and_documents_without_words_are_unchanged(spark):
    assert dedupe_lines(make_documents_df(spark, [])).count() == 0
    assert {
        row.text
        for row in dedupe_lines(
            make_documents_df(spark, [None, "", "\n-\n-"])
        ).collect()
    } == {None, "", "\n-\n-"}
