"""Quality filters that reject short or repetitive documents, using a suffix array to detect repeats."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from tickloom.llm.columns import whole_text, with_arrow_columns
from tickloom.llm.spans import (
    Spans,
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    differs_from_previous,
    is_space,
    find_runs,
    sum_segments,
    split_words,
)
from tickloom.llm.suffix_array import find_maximal_repeats

# Characters that are typical of markup and spam.
SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))

_WINDOW_WORDS = 3

_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    longest_repeat long, covered_chars long, repeat_spans array<struct<start: long, end: long>>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a document must meet to pass the filter."""

    min_words: int = 50
    max_repeat_words_percent: int = 50
    """Maximum percentage of words covered by repeated word trigrams."""
    min_repeat_words: int = 8
    """Minimum repeat length that counts towards the covered fraction. Shorter repeats are mostly common phrases."""
    max_covered_fraction: float = 0.3
    max_longest_repeat: int = 200
    """Maximum length of the longest repeat, in words."""


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and a ``kept`` flag to ``docs``, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. A repeat is a sequence of words that occurs at least
    twice in the same text; occurrences may overlap, and the first one counts too.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (occurrences of :data:`SYMBOLS`);
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words in repeats of three words or more;
    * ``longest_repeat``: the length of the longest repeat, in words;
    * ``repeat_spans``: the union of the repeats of ``min_repeat_words`` or more, as half-open UTF-8 byte ranges;
    * ``covered_chars`` and ``covered_fraction``: the count and fraction of ``word_chars`` in those spans;
    * ``base_failed``: the text has too few words or exceeds ``max_repeat_words_percent``;
    * ``kept``: not ``base_failed``, and within the limits on the covered fraction and the longest repeat.

    A null, empty or blank text has all-zero metrics and is not kept. Rows are evaluated independently, regardless of id.
    """
    with_metrics = with_arrow_columns(
        docs,
        partial(_compute_metrics, rules.min_repeat_words),
        _METRICS_SCHEMA,
        whole_text(),
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_words_percent * n_words
    )
    fraction = col("covered_chars") / greatest("word_chars", lit(1))
    within_limits = (fraction <= rules.max_covered_fraction) & (
        col("longest_repeat") <= rules.max_longest_repeat
    )
    return with_metrics.withColumns(
        {
            "covered_fraction": fraction,
            "base_failed": base_failed,
            "kept": ~base_failed & within_limits,
        }
    )


def _compute_metrics(min_repeat_words: int, texts: pa.Array) -> list:
    words = split_words(texts)
    word_bytes = to_binary_array(
        words.data[~is_space(words.data)], counts_to_offsets(words.ends - words.starts)
    )
    char_counts = pc.utf8_length(word_bytes.view(pa.large_string())).to_numpy()
    starts, lengths = _find_repeats(
        words, word_bytes.dictionary_encode().indices.to_numpy()
    )

    def build_coverage_mask(min_length: int) -> np.ndarray:
        repeat_ends = np.zeros(len(char_counts), np.int64)
        repeat_ends[starts] = (starts + lengths) * (lengths >= min_length)
        return np.maximum.accumulate(repeat_ends) > np.arange(len(char_counts))

    is_covered = build_coverage_mask(min_repeat_words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.owners[starts], lengths)
    return [
        words.counts,
        sum_segments(char_counts, words.firsts),
        np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL[words.data]), words.text_bounds)
        ),
        _count_duplicate_lines(texts),
        sum_segments(build_coverage_mask(_WINDOW_WORDS), words.firsts),
        longest_repeat,
        sum_segments(char_counts * is_covered, words.firsts),
        _byte_spans(words, is_covered),
    ]


def _find_repeats(words: Spans, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word indices and lengths of the maximal repeats in all texts, using a single suffix array.

    Each text gets a disjoint alphabet and a unique sentinel, so repeats never match across texts.
    """
    is_word = np.insert(np.ones(len(word_ids), bool), words.firsts[1:], False)
    symbols = -1 - np.arange(len(is_word))
    symbols[is_word] = words.owners * len(word_ids) + word_ids
    starts, lengths = find_maximal_repeats(symbols)
    return np.cumsum(is_word)[starts] - 1, lengths


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_indices = pc.list_parent_indices(line_lists).to_numpy()
    has_word = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    keys = np.sort(
        (text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy())[
            has_word
        ]
    )
    return np.bincount(
        keys[~differs_from_previous(keys)] // len(lines), minlength=len(texts)
    )


def _byte_spans(words: Spans, is_covered: np.ndarray) -> pa.ListArray:
    runs = find_runs(is_covered, words.firsts, is_covered)
    text_offsets = words.text_bounds[runs.owners]
    span_bounds = [
        words.starts[runs.starts] - text_offsets,
        words.ends[runs.ends - 1] - text_offsets,
    ]
    return to_list_array(
        pa.StructArray.from_arrays(span_bounds, ["start", "end"]), runs.firsts
    )
