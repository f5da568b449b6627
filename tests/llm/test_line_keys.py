"""Test character-level blocking keys for lines."""

import tracemalloc
from fractions import Fraction

from tests.llm.corpus import generate_text
from tickloom.llm.line_keys import generate_blocking_keys


def get_blocking_keys(lines: list[str]) -> list[set[int]]:
    keys_by_line = [set() for _ in lines]
    for keys, line_indices in generate_blocking_keys(lines, Fraction(1, 5), 32):
        for key, line_index in zip(keys.tolist(), line_indices):
            keys_by_line[line_index].add(key)
    return keys_by_line


def test_blocking_keys_are_independent_of_other_lines_in_batch():
    lines = [generate_text(seed, 1 + seed % 90) for seed in range(400)]
    assert get_blocking_keys(lines) == [get_blocking_keys([line])[0] for line in lines]


def test_hashing_peak_memory_is_below_input_size():
    lines = [generate_text(1, 100)] * 10_000
    tracemalloc.start()
    try:
        assert sum(
            len(keys) for keys, _ in generate_blocking_keys(lines, Fraction(1, 5), 32)
        ) == 32 * len(lines)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < sum(map(len, lines))
