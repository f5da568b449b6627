"""Test that bucketing lines avoids redundant normalisation and SimHash computation."""

import numpy as np
import pyarrow as pa

from tests.llm.corpus import generate_text
from tickloom.llm import fuzzy_lines, simhash
from tickloom.llm.fuzzy_lines import LineMatchConfig


def get_buckets(lines: list[str]) -> list[set[int]]:
    (hashed_batch,) = fuzzy_lines._hash_lines(
        True, [pa.record_batch({"node": range(len(lines)), "text": lines})]
    )
    keys, postings = fuzzy_lines._build_key_postings(LineMatchConfig(), hashed_batch)
    _, key_indices, key_counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    shared_postings = postings[key_counts[key_indices] > 1]
    tags = np.zeros(len(lines), np.int64)
    np.bitwise_or.at(tags, shared_postings // 64, 1 << shared_postings % 64)
    (keyed_batch,) = fuzzy_lines._with_shared_keys(
        LineMatchConfig(), [hashed_batch.append_column("tags", pa.array(tags))]
    )
    return [set(buckets) for buckets in keyed_batch["buckets"].to_pylist()]


def test_bucketing_normalises_each_line_once(monkeypatch):
    line_counts, original_folded = [], simhash._folded
    monkeypatch.setattr(
        simhash,
        "_folded",
        lambda lines: line_counts.append(len(lines)) or original_folded(lines),
    )
    get_buckets([generate_text(seed, 30) for seed in range(100)])
    assert sum(line_counts) == 100


def test_full_simhash_is_recomputed_only_for_lines_sharing_a_block(monkeypatch):
    line_counts = []

    def simhashes_spy(words, hashes, length):
        line_counts.append(len(words.counts) * (length > 1))
        return simhash.simhashes(words, hashes, length)

    monkeypatch.setattr(fuzzy_lines, "simhashes", simhashes_spy)
    lines = [
        f"{generate_text(seed, 30)} as many other lines have said before"
        for seed in range(100)
    ]
    buckets = get_buckets([*lines, " ".join(reversed(lines[0].split()))])
    assert len(buckets[0] & buckets[-1]) == LineMatchConfig().blocks
    assert sum(line_counts) == 101 + 2
