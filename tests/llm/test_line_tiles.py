"""Test that intermediate row counts scale linearly for lines sharing a passage, with no missed matches."""

import random
from fractions import Fraction

import numpy as np
from pyspark.sql.functions import col, lit, struct

from tests.llm.corpus import make_documents_df, generate_text
from tests.llm.test_fuzzy_lines import dedupe_by_brute_force
from tickloom.llm import fuzzy_lines, linking
from tickloom.llm.edits import edit_distance
from tickloom.llm.line_heads import LinePrefixes


def test_full_line_comparison_uses_exact_edit_distance():
    rng, lines = random.Random(1), []
    for size in [63, 126, 250] * 60:
        lines += [
            "".join(rng.choices("abc", k=size - trim))
            for trim in sorted(rng.sample(range(40), 2))
        ]
    prefixes = LinePrefixes(
        lines, np.array([len(line) for line in lines]), Fraction(1, 5)
    )
    longer_indices = np.arange(0, len(lines), 2)
    prefixes.limits[longer_indices] = [
        edit_distance(lines[i], lines[i + 1]) for i in longer_indices
    ]
    assert prefixes.may_be_similar_in_full(longer_indices, longer_indices + 1).all()
    prefixes.limits -= 1
    assert not prefixes.may_be_similar_in_full(longer_indices, longer_indices + 1).any()


def test_common_prefix_does_not_inflate_tiled_rows_or_candidate_pairs(
    spark, monkeypatch
):
    pair_counts = []
    tiled_row_counts = []
    original_screen = fuzzy_lines._screen
    original_in_tiles = fuzzy_lines.in_tiles

    def record_row_count(counts, df):
        counts.append(df.count())
        return df

    monkeypatch.setattr(
        fuzzy_lines,
        "_screen",
        lambda *args: record_row_count(pair_counts, original_screen(*args)),
    )
    monkeypatch.setattr(
        fuzzy_lines,
        "in_tiles",
        lambda postings_df: record_row_count(
            tiled_row_counts, original_in_tiles(postings_df)
        ),
    )
    similar_lines = [
        f"{generate_text(1, 30)} {generate_text(seed, 9)[:40]}"
        for seed in range(100, 250)
    ]
    dissimilar_lines = [
        f"{generate_text(2, 30)} {generate_text(seed, 30)[:110]}"
        for seed in range(300, 450)
    ]
    rows = (
        fuzzy_lines.dedupe_lines(
            make_documents_df(spark, similar_lines + dissimilar_lines)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        similar_lines[0],
        *[""] * 149,
        *dissimilar_lines,
    ]
    assert sum(pair_counts) < len(rows) and sum(tiled_row_counts) < 2 * len(rows)


def test_large_buckets_split_into_bands_and_tiles_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_MEMBERS", 10)
    monkeypatch.setattr(fuzzy_lines, "_MERGED_BUCKETS", 16)
    rng = random.Random(2)
    lines = [
        f"{generate_text(seed, rng.randrange(12))} {generate_text(seed % 2, 20)} {generate_text(seed + 1000, rng.randrange(12))}"
        for seed in range(10, 210)
    ]
    rows = (
        fuzzy_lines.dedupe_lines(make_documents_df(spark, lines))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == dedupe_by_brute_force(lines)
    assert 20 < sum(row.n_lines_removed for row in rows) < 180


def test_replication_factor_stops_growing_once_every_task_has_a_tile(spark):
    def get_replication_factor(bucket_size: int) -> float:
        postings_df = spark.range(bucket_size).select(
            lit(0), struct(col("id").alias("node")), "id"
        )
        return (
            linking.in_tiles(
                linking.open_postings(postings_df.toDF("bucket", "member", "group"))
            ).count()
            / bucket_size
        )

    assert get_replication_factor(20_000) < 1.01 * get_replication_factor(4_000)
