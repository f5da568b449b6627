"""Check the suffix array and repetition quality rules against brute-force implementations."""

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_documents_df,
    has_passthrough_columns,
    get_physical_plan,
    generate_text,
    with_passthrough_columns,
)
from tickloom.llm.repetition import RepetitionRules, evaluate_repetition
from tickloom.llm.suffix_array import build_suffix_array


def words_in_repeated_windows(words: list[str], ngram_size: int) -> set[int]:
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(ngram_size)
    }


def measure_by_brute_force(text: str | None) -> dict:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    longest_repeat = 0
    while words_in_repeated_windows(words, longest_repeat + 1):
        longest_repeat += 1
    n_repeat_words = len(words_in_repeated_windows(words, 3))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "longest_repeat": longest_repeat,
        "covered_chars": sum(
            len(words[index]) for index in words_in_repeated_windows(words, 8)
        ),
        "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    }


@given(st.lists(st.integers(0, 2), max_size=70))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, -1]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_array]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
    ]


def test_metrics_match_brute_force(spark):
    rng = random.Random(3)
    parts = ["a ", "a ", "a ", "b ", "é\n", "A\t", "#<> "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randint(1, 150))) for _ in range(150)),
    ] * 2
    for row in evaluate_repetition(make_documents_df(spark, texts)).collect():
        expected = measure_by_brute_force(row.text)
        assert {name: row[name] for name in expected} == expected
        repeated_text = " ".join(
            row.text.encode()[span.start : span.end].decode()
            for span in row.repeat_spans
        )
        assert sum(map(len, WORD_PATTERN.findall(repeated_text))) == row.covered_chars


def test_each_threshold_rejects_independently(spark):
    phrase = generate_text(1, 20)
    passage = generate_text(2, 201)
    texts = {
        "clean": generate_text(3, 100),
        "short": generate_text(4, 49),
        "covered": f"{phrase} {generate_text(5, 60)} {phrase}",
        "long repeat": f"{passage} {generate_text(6, 2000)} {passage}",
    }
    rows = dict(
        zip(
            texts,
            evaluate_repetition(make_documents_df(spark, list(texts.values())))
            .orderBy("doc_id")
            .collect(),
        )
    )
    assert {name: (row.base_failed, row.kept) for name, row in rows.items()} == {
        "clean": (False, True),
        "short": (True, False),
        "covered": (False, False),
        "long repeat": (False, False),
    }
    assert [
        texts["covered"].encode()[slice(*span)] for span in rows["covered"].repeat_spans
    ] == [phrase.encode()] * 2
    lenient_rules = RepetitionRules(
        min_words=1, max_covered_fraction=0.6, max_longest_repeat=201
    )
    assert (
        evaluate_repetition(
            make_documents_df(spark, list(texts.values())), lenient_rules
        )
        .filter("kept")
        .count()
        == 4
    )


def test_long_text_is_evaluated_without_truncation(spark):
    rows = evaluate_repetition(
        make_documents_df(
            spark,
            ["ha " * 300_000, f"{generate_text(1, 100_000)} {generate_text(1, 300)}"],
        )
    ).collect()
    assert [(row.n_words, row.longest_repeat, row.kept) for row in rows] == [
        (300_000, 299_999, False),
        (100_300, 300, False),
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = with_passthrough_columns(
        make_documents_df(spark, [generate_text(1, 60)] * 3, [None, 7, 7]),
        "result",
        "KEPT",
        "n_words",
    )
    rows = evaluate_repetition(docs_df).collect()
    assert [(row.doc_id, row.n_words, row.kept) for row in rows] == [
        (None, 60, True),
        (7, 60, True),
        (7, 60, True),
    ]
    assert has_passthrough_columns(rows, "result")
    assert evaluate_repetition(make_documents_df(spark, [])).count() == 0


def test_filter_evaluates_udf_once_without_shuffle(spark):
    plan = get_physical_plan(
        evaluate_repetition(make_documents_df(spark, ["a"])).filter("kept")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
