"""Test the generic operators against brute force on skewed data: a third of rows share a key, many a timestamp."""

import operator
import statistics
from datetime import timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, expr

from tests.builders import at, frame, make_quote, make_quotes_df, make_trade, values
from tickloom.functions.clock import MICROSECOND, MINUTE
from tickloom.operators import book, slices
from tickloom.operators.asof import asof_join
from tickloom.operators.components import connected_components
from tickloom.operators.measures import Frame, lead, greatest, least, lag, total
from tickloom.operators.quantiles import (
    median_price,
    percentile,
    build_ranked_histogram,
)
from tickloom.operators.sliced_window import SlicedWindow
from tickloom.operators.slices import SLICE, Slices
from tickloom.operators.trailing_histogram import (
    with_trailing_quote_coverage,
    with_trailing_median,
)
from tickloom.operators.versions import get_latest_versions, get_latest_deliveries

KEYS = ("first_key", "second_key")
SCHEMA = "id long, first_key string, second_key string, event_tm timestamp_ntz, trade_pr decimal(18,6), rare long"
SPAN = 10 * MINUTE
FRAME_COMPARATORS = {
    Frame.THROUGH: operator.le,
    Frame.BEFORE: operator.lt,
    Frame.FROM: operator.ge,
    Frame.AFTER: operator.gt,
    Frame.WHOLE: lambda other, current: True,
}


def _generate_rows() -> list[dict]:
    rng = Random(5)
    # Multi-column hashing skips nulls, so two of these groups have a hash collision.
    groups = [("hot", "a")] * 3 + [
        ("b", None),
        (None, "b"),
        ("b", None),
        (None, None),
        ("", ""),
        ("c", "d"),
    ]
    return [
        {
            "id": row_id,
            **dict(zip(KEYS, ("alone", "") if row_id == 0 else rng.choice(groups))),
            "event_tm": at("10:00")
            + rng.choice(
                [20 * MINUTE, rng.randrange(45) * MINUTE + row_id % 2 * MICROSECOND]
            ),
            "trade_pr": Decimal(rng.randrange(-5, 30)) / 4,
            "rare": rng.choice([None] * 7 + [row_id]),
        }
        for row_id in range(400)
    ]


ROWS = _generate_rows()


def get_group_rows(row: dict) -> list[dict]:
    return [other for other in ROWS if all(other[key] == row[key] for key in KEYS)]


def get_trailing_prices(row: dict, lookback: timedelta = SPAN) -> list[Decimal]:
    return [
        other["trade_pr"]
        for other in get_group_rows(row)
        if timedelta() <= row["event_tm"] - other["event_tm"] <= lookback
    ]


def pair_with_input_rows(result_df) -> list[tuple[dict, dict]]:
    """Pair each input row with exactly one result row, in ID order."""
    return list(
        zip(ROWS, sorted(result_df.collect(), key=lambda row: row.id), strict=True)
    )


@pytest.fixture
def rows(spark):
    return frame(ROWS, SCHEMA)


@pytest.fixture
def window(rows, either_way):
    return SlicedWindow.fit(rows, keys=KEYS)


@pytest.mark.parametrize("seen", Frame)
def test_aggregates_over_each_window_frame(rows, window, seen):
    sparse_col = col("rare")
    result_df = window.evaluate(
        rows,
        sum=total(sparse_col, seen),
        low=least(sparse_col, seen),
        high=greatest(sparse_col, seen),
    )
    for row, actual in pair_with_input_rows(result_df):
        frame_values = [
            other["rare"]
            for other in get_group_rows(row)
            if FRAME_COMPARATORS[seen](other["event_tm"], row["event_tm"])
        ]
        non_null = [value for value in frame_values if value is not None]
        assert (actual.sum, actual.low, actual.high) == (
            (sum(non_null), min(non_null), max(non_null)) if non_null else (None,) * 3
        )


@pytest.mark.usefixtures("either_way")
def test_lag_and_lead(rows):
    window = SlicedWindow.fit(rows, keys=KEYS, order=["event_tm", "id"])
    for row, actual in pair_with_input_rows(
        window.evaluate(rows, before=lag(col("id")), after=lead(col("id")))
    ):
        ids = [
            None,
            *(
                other["id"]
                for other in sorted(
                    get_group_rows(row), key=operator.itemgetter("event_tm", "id")
                )
            ),
            None,
        ]
        index = ids.index(row["id"])
        assert (actual.before, actual.after) == (ids[index - 1], ids[index + 1])


@pytest.mark.parametrize("seen", [Frame.THROUGH, Frame.AFTER])
def test_asof_join_matches_across_slices_without_right_rows(rows, window, seen):
    right_df = rows.filter("rare IS NOT NULL").select(*KEYS, "event_tm", "rare")
    for row, actual in pair_with_input_rows(
        asof_join(rows, window, seen, offer=right_df)
    ):
        right_rows = [
            (other["event_tm"], other["rare"])
            for other in get_group_rows(row)
            if other["rare"] is not None
        ]
        candidates = [
            right_row
            for right_row in right_rows
            if FRAME_COMPARATORS[seen](right_row[0], row["event_tm"])
        ]
        assert actual.offer == (min if seen.looks_ahead else max)(
            candidates, default=None
        )


def test_trailing_median(rows, window):
    for row, actual in pair_with_input_rows(with_trailing_median(rows, window, SPAN)):
        assert (actual.window_trades, actual.median_pr) == (
            len(get_trailing_prices(row)),
            statistics.median(get_trailing_prices(row)),
        )


def test_trailing_coverage_with_locked_and_crossed_quotes(rows, window):
    quotes_df = rows.withColumns(
        {"bid_pr": col("trade_pr"), "ask_pr": expr("trade_pr + id % 5 - 1")}
    )
    for row, actual in pair_with_input_rows(
        with_trailing_quote_coverage(rows, quotes_df, window, SPAN)
    ):
        recent_quotes = [
            other
            for other in get_group_rows(row)
            if timedelta() <= row["event_tm"] - other["event_tm"] <= SPAN
        ]
        covering_quotes = [
            other
            for other in recent_quotes
            if 0 <= row["trade_pr"] - other["trade_pr"] <= other["id"] % 5 - 1
        ]
        assert (actual.quote_count, actual.covering_count) == (
            len(recent_quotes),
            len(covering_quotes),
        )


@pytest.mark.usefixtures("either_way")
def test_exact_percentiles(rows):
    histogram_df = build_ranked_histogram(
        rows.select(*KEYS, "trade_pr"), KEYS, "trade_pr"
    )
    for actual in (
        histogram_df.groupBy(*KEYS)
        .agg(median_price("trade_pr"), percentile("trade_pr", 90))
        .collect()
    ):
        prices = sorted(row["trade_pr"] for row in get_group_rows(actual))
        assert actual[2:] == (
            statistics.median(prices),
            prices[-(-len(prices) * 90 // 100) - 1],
        )


def test_skewed_key_is_split_into_balanced_slices(spark):
    skewed_df = spark.range(600_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS key", "id * id AS place"
    )
    spark.conf.set(slices.SLICE_ROWS_SETTING, "10000")
    try:
        sliced_df = Slices.fit(skewed_df, keys=["key"], order=["place"]).numbered(
            skewed_df
        )
    finally:
        spark.conf.unset(slices.SLICE_ROWS_SETTING)
    slice_sizes = values(sliced_df.groupBy("key", SLICE).count(), "count")
    assert sum(slice_sizes) == 600_000
    assert max(slice_sizes) < 20_000


def test_stale_version_is_dropped_when_another_tick_shares_its_arrival_time(spark):
    stale = make_trade("10:00", 1, arrives="10:05")
    latest = make_trade("10:00", 2, arrives="10:09")
    ticks_df = frame([stale, latest, make_trade("10:01", 3, arrives="10:05")])
    assert (
        values(get_latest_versions(ticks_df), "trade_pr")
        == values(get_latest_deliveries(ticks_df), "trade_pr")
        == [2, 3]
    )


def test_ties_keep_one_intact_version_but_all_deliveries(spark):
    ticks_df = frame(
        [make_quote("10:00", 1, 9, symbol=None), make_quote("10:00", 2, 3, symbol=None)]
        * 2
    )
    assert values(get_latest_versions(ticks_df), "bid_pr", "ask_pr") == [(2, 3)]
    assert get_latest_deliveries(ticks_df).count() == 4


def test_withdrawn_quote_side_is_removed_from_book(spark):
    quotes_df = make_quotes_df(
        make_quote("10:00", 9, 12),
        make_quote("10:01", 10, 11, exchange="Y"),
        make_quote("10:02", 0, 11, exchange="Y"),
    )
    best_quotes_df = book.with_best_quotes(book.build_book_snapshots(quotes_df))
    assert [
        row[1:]
        for row in values(best_quotes_df, "event_tm", "best_bid_pr", "best_ask_pr")
    ] == [(9, 12), (10, 11), (9, 11)]


def test_connected_components_resolve_long_chains(spark):
    rng = Random(1)
    chains = [rng.sample(range(start, start + 70), 70) for start in (0, 100)]
    edges = [
        {"node": node, "other": other}
        for chain in chains
        for node, other in zip(chain, chain[1:])
    ]
    components_df = connected_components(
        frame([*edges, {"node": 500, "other": 500}], "node long, other long")
    )
    assert values(components_df, "node", "root") == [
        (node, min(chain)) for chain in chains for node in sorted(chain)[1:]
    ]
