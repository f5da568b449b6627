"""Test that mixing follows an earliest-deadline-first schedule and keeps each source within one block of its share."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    has_passthrough_columns,
    get_physical_plan,
    with_passthrough_columns,
)
from tickloom.llm.mixing import compute_capped_weights, mix_sources
from tickloom.llm.queries import source_mix

SCHEMA = "doc_id long, text string, source string"


def make_corpus(spark, source_sizes: dict) -> DataFrame:
    rows = [
        (doc_id, "text", source)
        for doc_id, source in enumerate(Counter(source_sizes).elements())
    ]
    return spark.createDataFrame(rows, SCHEMA)


def reference_schedule(
    shares: dict[str, Fraction], block_counts: dict[str, int]
) -> list[tuple]:
    scheduled_counts, schedule = Counter(), []
    while True:
        windows = {
            name: (
                scheduled_counts[name] // share,
                math.ceil((scheduled_counts[name] + 1) / share),
            )
            for name, share in shares.items()
        }
        released = [
            (deadline, name)
            for name, (release, deadline) in windows.items()
            if release <= len(schedule)
        ]
        if any(scheduled_counts[name] == block_counts[name] for _, name in released):
            return schedule
        _, next_source = min(released)
        schedule.append(
            (
                len(schedule),
                next_source,
                scheduled_counts[next_source],
                *windows[next_source],
            )
        )
        scheduled_counts[next_source] += 1


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 1, "b": 2, "c": 4},
        # Sorting by deadline alone would put the highest-weight source several blocks ahead of its share here.
        {"a": 0.85, "b": 0.03, "c": 0.03, "d": 0.03, "e": 0.03, "f": 0.03},
    ],
)
def test_mix_matches_earliest_deadline_first_schedule(spark, weights):
    source_sizes = {name: 1001 if name == "a" else 200 for name in weights}
    exact_weights = {name: Fraction(str(weight)) for name, weight in weights.items()}
    shares = {
        name: weight / sum(exact_weights.values())
        for name, weight in exact_weights.items()
    }
    rows = mix_sources(
        make_corpus(spark, source_sizes), weights, block_docs=3
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(sum(source_sizes.values())))
    assert len({(row.slot, row.place) for row in rows}) == len(rows)

    schedule = sorted(
        {
            (row.slot, row.source, row.block, row.release, row.deadline)
            for row in rows
            if row.in_mix
        }
    )
    assert schedule == reference_schedule(
        shares, {name: math.ceil(size / 3) for name, size in source_sizes.items()}
    )
    scheduled_counts = Counter()
    for slot, source, *_ in schedule:
        scheduled_counts[source] += 1
        assert all(
            abs(scheduled_counts[name] - share * (slot + 1)) < 1
            for name, share in shares.items()
        )


def test_skewed_sources_with_large_total_weight_are_fully_scheduled(spark):
    source_sizes = {"a": 9001, "b": 7919, "c": 4001, "few": 4, "one": 1}
    total = sum(source_sizes.values())
    rows = (
        mix_sources(make_corpus(spark, source_sizes), source_sizes, block_docs=1)
        .filter("in_mix")
        .collect()
    )
    assert Counter(row.source for row in rows) == source_sizes
    schedule = sorted(
        (row.slot, row.source, row.block, row.release, row.deadline) for row in rows
    )
    assert schedule == reference_schedule(
        {name: Fraction(size, total) for name, size in source_sizes.items()},
        source_sizes,
    )
    assert all(
        row.release <= row.slot < row.deadline
        and row.weight == source_sizes[row.source] / total
        for row in rows
    )


def test_capped_weights_downsample_only_the_dominant_source(spark):
    docs_df = make_corpus(spark, {"huge": 900, "a": 100, "b": 199, None: 1})
    mixed_df = mix_sources(docs_df, compute_capped_weights(docs_df), block_docs=1)
    mix_counts = Counter(row.source for row in mixed_df.filter("in_mix").collect())
    assert mix_counts.keys() >= {"huge", "a", "b"}
    assert [mix_counts["huge"], mix_counts["a"], mix_counts["b"]] == pytest.approx(
        [300, 100, 199], abs=2
    )
    assert "Python" not in get_physical_plan(mixed_df)


def test_long_tail_of_small_sources_drops_no_documents(spark, tmp_path):
    source_sizes = {f"large-{i}": 203 for i in range(5)} | {
        f"tiny-{i}": 1 for i in range(100)
    }
    docs_df = make_corpus(spark, source_sizes)
    assert dict(compute_capped_weights(docs_df).collect()) == source_sizes
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        Counter(
            row.source
            for row in source_mix(spark, str(tmp_path)).filter("in_mix").collect()
        )
        == source_sizes
    )


def test_low_weight_sources_receive_their_combined_share(spark):
    weights = {"main": 10_000.5} | {f"small-{i}": 0.5 for i in range(400)}
    docs_df = make_corpus(
        spark, {"main": 1000} | {name: 1 for name in weights if name != "main"}
    )
    mix_counts = Counter(
        row.source == "main"
        for row in mix_sources(docs_df, weights, block_docs=1)
        .filter("in_mix")
        .collect()
    )
    assert mix_counts[True] == 1000 and mix_counts[False] in (19, 20, 21)


def test_handles_edge_case_rows_and_passthrough_columns(spark):
    rows = [(None, text, None) for text in [*EDGE_CASE_TEXTS[:5], "x" * 2_000_000]] + [
        (7, "same", "a")
    ] * 6
    rows += [(8, "text", "unweighted"), (9, "text", "zero")]
    docs_df = with_passthrough_columns(
        spark.createDataFrame(rows, SCHEMA),
        "lane",
        "rank",
        "plan",
        "count",
        "slot",
        "weight",
    )
    mixed_rows = mix_sources(
        docs_df, {None: 1, "a": 1, "zero": 0}, block_docs=2
    ).collect()
    assert has_passthrough_columns(mixed_rows, "lane", "rank", "plan", "count")
    ordered_rows = sorted(
        (row for row in mixed_rows if row.in_mix), key=lambda row: (row.slot, row.place)
    )
    assert [row.source for row in ordered_rows] == [None, None, "a", "a"] * 3
    assert sorted(
        (row.doc_id, row.slot, row.weight) for row in mixed_rows if not row.in_mix
    ) == [
        (8, None, None),
        (9, None, None),
    ]


def test_weighted_source_without_documents_leaves_no_empty_slots(spark):
    rows = mix_sources(
        make_corpus(spark, {"a": 4, "b": 2}),
        {"a": 2, "b": 1, "absent": 5},
        block_docs=1,
    ).collect()
    assert sorted(row.slot for row in rows if row.in_mix) == list(range(6))


def test_empty_input_or_weights_produce_empty_mix(spark):
    docs_df = make_corpus(spark, {})
    assert mix_sources(docs_df, compute_capped_weights(docs_df)).count() == 0
    assert mix_sources(make_corpus(spark, {"a": 2}), {}).filter("in_mix").count() == 0
