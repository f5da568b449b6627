"""Test that prefix filtering prunes line pairs that only share a phrase, with no false negatives."""

from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_documents_df, generate_text
from tickloom.llm import fuzzy_lines
from tickloom.llm.edits import edit_distance
from tickloom.llm.line_heads import LinePrefixes, get_line_prefix

LINES = st.builds(
    lambda fragment, repeats: fragment * repeats,
    st.text("ab é日", min_size=1, max_size=40),
    st.integers(1, 9),
)


@settings(deadline=None)
@given(LINES, LINES, st.integers(1, 360))
def test_pair_at_edit_threshold_passes_for_any_prefix_length(
    left, right, prefix_length
):
    lines = sorted([left, right], key=len)
    max_edit_ratio = Fraction(edit_distance(*lines), len(lines[1]))
    prefixes = LinePrefixes(
        [line[:prefix_length] for line in lines],
        np.array([len(line) for line in lines]),
        max_edit_ratio,
    )
    (pair,) = prefixes.of_like_length(np.zeros(2, np.int64))
    assert prefixes.may_be_similar(*pair).tolist() == [True]


def test_rejects_unrelated_lines_and_accepts_shifted_lines_at_any_length():
    max_edit_ratio, lines = Fraction(1, 5), []
    for size in (30, 63, 64, 200, 1000, 5000):
        line = generate_text(size, size)[:size]
        lines += [
            line,
            line[size // 5 :],
            line[size // 10 :] + "#" * (size // 10),
            generate_text(size + 7, size)[:size],
        ]
    prefixes = LinePrefixes(
        [get_line_prefix(line, max_edit_ratio) for line in lines],
        np.array([len(line) for line in lines]),
        max_edit_ratio,
    )
    line_indices = np.arange(len(lines))
    assert (
        prefixes.may_be_similar(line_indices // 4 * 4, line_indices).tolist()
        == [True, True, True, False] * 6
    )


def test_pairs_sharing_only_a_phrase_are_pruned_before_verification(spark, monkeypatch):
    pair_counts = []
    original_linked_groups = fuzzy_lines.linked_groups

    def linked_groups_spy(postings_df, candidate_filter, verify, *args):
        return original_linked_groups(
            postings_df,
            candidate_filter,
            lambda pairs_df: pair_counts.append(pairs_df.count()) or verify(pairs_df),
            *args,
        )

    monkeypatch.setattr(fuzzy_lines, "linked_groups", linked_groups_spy)
    lines = [
        f"{generate_text(seed, 25)} as many other lines have said before"
        for seed in range(600)
    ]
    rows = (
        fuzzy_lines.dedupe_lines(make_documents_df(spark, [*lines, f"so {lines[0]}"]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [*lines, ""]
    assert sum(pair_counts) < len(lines)
