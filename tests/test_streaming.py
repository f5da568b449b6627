"""Tests for streaming jobs under out-of-order delivery, failures and replayed batches."""

import os
import time
from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from tests.builders import (
    MONDAY,
    THURSDAY,
    TUESDAY,
    at,
    list_parquet_files,
    write_feed_file,
    frame,
    make_quote,
    make_trade,
    values,
)
from tests.faults import InjectedFailure, stopping_at
from tickloom.catalog import QUERIES
from tickloom.plain_sql import has_statement
from tickloom.sources.table import ParquetTable
from tickloom.streaming import replay
from tickloom.streaming.job import LiveJob
from tickloom.streaming.joined import LiveQuoteAnalytics, LiveQuoteMatches
from tickloom.streaming.loading import (
    LatestTicks,
    LiveIngestion,
    TickRouter,
    read_feed_stream,
)
from tickloom.streaming.quotes import LiveBestQuotes
from tickloom.streaming.trades import LiveAverages, LiveBars, LiveBursts

STREAMING_QUERIES = [
    name for name in QUERIES if name.startswith("stream_") and has_statement(name)
]


@pytest.fixture
def applied_batches(monkeypatch) -> list[int]:
    """Assign rows to random batches, and fail the stream once between processing and committing its second batch."""
    batch_ids = []
    original_process = LiveJob._process_and_tidy
    original_drain = LiveJob.drain

    def process_and_fail_once(job, batch_df, batch_id):
        original_process(job, batch_df, batch_id)
        batch_ids.append(batch_id)
        if batch_ids == [0, 1]:
            raise InjectedFailure

    def drain_and_restart(job, stream):
        with suppress(StreamingQueryException):
            return original_drain(job, stream)
        return original_drain(job, stream)

    random_batch_sql = "pmod(xxhash64(monotonically_increasing_id()), {})"
    monkeypatch.setattr(
        replay,
        "_delivery_by_arrival",
        lambda tables, num_batches: expr(random_batch_sql.format(num_batches)),
    )
    monkeypatch.setattr(LiveJob, "_process_and_tidy", process_and_fail_once)
    monkeypatch.setattr(LiveJob, "drain", drain_and_restart)
    return batch_ids


def test_files_are_ingested_exactly_once_regardless_of_age(spark, tmp_path):
    job = LiveIngestion(spark, str(tmp_path / "log"))
    feeds = {"csv": str(tmp_path / "csv")}
    write_feed_file(tmp_path, "csv/today/a.txt", ["new"])
    job.drain(read_feed_stream(spark, feeds))
    write_feed_file(tmp_path, "csv/backfill/a.txt", ["old"])
    os.utime(tmp_path / "csv/backfill/a.txt", (time.time() - 30 * 86_400,) * 2)
    for _ in range(2):
        job.drain(read_feed_stream(spark, feeds))
        assert values(job.log.quarantine.read(), "raw_line") == ["new", "old"]


@pytest.mark.parametrize(
    ("kind", "table", "rewritten_files"),
    [
        (LatestTicks, "latest", 0),
        (LiveBars, "bars", 1),
        (LiveQuoteAnalytics, "analytics", 1),
        (LiveQuoteMatches, "matches", 0),
    ],
)
def test_single_tick_batch_modifies_only_its_partition(
    spark, tmp_path, kind, table, rewritten_files
):
    job = kind(spark, str(tmp_path))
    hours = range(10, 16)
    job.process(
        frame(
            [
                *(make_trade(f"{hour}:10", 5) for hour in hours),
                *(make_quote(f"{hour}:20", 4, 6) for hour in hours),
            ]
        ),
        0,
    )
    files_before = list_parquet_files(tmp_path / table)
    job.process(frame([make_trade("12:10:30", 7)]), 1)
    files_after = list_parquet_files(tmp_path / table)
    assert (len(files_before), len(files_before - files_after)) == (
        len(hours),
        rewritten_files,
    )
    assert len({file.parent.parent for file in files_before ^ files_after}) == 1
    job.process(frame([make_trade("12:10:30", 7)]), 1)
    assert list_parquet_files(tmp_path / table) == files_after


def test_late_tick_is_enriched_from_nearby_trades_only(spark, tmp_path):
    job = LiveQuoteAnalytics(spark, str(tmp_path))
    job.process(frame([make_trade("09:00", 1), make_trade("09:10", 1)]), 0)
    job.process(
        frame(
            [
                make_trade("10:00", 10),
                make_trade("10:20", 20),
                make_quote("10:45", 1, 2),
            ]
        ),
        1,
    )
    job.process(frame([make_trade("14:00", 99), make_quote("14:10", 1, 2)]), 2)
    for unneeded_file in list_parquet_files(
        f"{job.log.events.path}/trade_dt={MONDAY}/rec_type=T/batch_id=0"
    ):
        unneeded_file.unlink()
    job.process(frame([make_quote("12:00", 1, 2), make_trade("10:40", 60)]), 3)
    assert values(job.result(), "last_trade_pr", "last_mov_avg_pr") == [
        (60, 40),
        (60, 40),
        (99, 99),
    ]


def test_correction_updates_or_deletes_its_bar(spark, tmp_path):
    job = LiveBars(spark, str(tmp_path))
    job.process(
        frame(
            [
                make_trade("10:00:10", 5),
                make_trade("10:00:20", 99),
                make_trade("10:00", 7, TUESDAY),
            ]
        ),
        0,
    )
    assert values(job.result(), "high_pr") == [7, 99]
    job.process(
        frame(
            [
                make_trade("10:00:20", 6, arrives="11:00"),
                make_trade("10:00", 0, TUESDAY, arrives="11:00"),
            ]
        ),
        1,
    )
    assert values(job.result(), "open_pr", "high_pr", "trade_count") == [(5, 6, 2)]


def test_late_trade_merges_two_bursts(spark, tmp_path):
    job = LiveBursts(spark, str(tmp_path))
    job.process(frame([make_trade("10:00", 1), make_trade("10:10", 3)]), 0)
    assert job.result().count() == 2
    job.process(frame([make_trade("10:05", 2)]), 1)
    assert values(job.result(), "first_tm", "last_tm", "trade_count") == [
        (at("10:00"), at("10:10"), 3)
    ]


def test_late_closing_price_updates_only_dependent_sessions(spark, tmp_path):
    job = LiveQuoteAnalytics(spark, str(tmp_path))
    job.process(
        frame(
            [
                make_quote("10:00", 30, 31, TUESDAY, symbol="BBB"),
                make_quote("10:00", 100, 101, THURSDAY),
            ]
        ),
        0,
    )
    tuesday_files = list_parquet_files(f"{job.analytics.path}/trade_dt={TUESDAY}")
    job.process(frame([make_trade("16:00", 10, MONDAY)]), 1)
    assert values(job.result(), "trade_dt", "bid_pr_mv") == [
        (TUESDAY, None),
        (THURSDAY, 90),
    ]
    assert tuesday_files < list_parquet_files(job.analytics.path)


def test_trades_are_counted_exactly_once_after_publish_failure(spark, tmp_path):
    job = LiveAverages(spark, str(tmp_path))
    second_batch_df = frame([make_trade("10:20", 4)] * 2)
    job.process(frame([make_trade("09:00", 50), make_trade("10:00", 1)]), 0)
    with stopping_at(ParquetTable, "_publish"), pytest.raises(InjectedFailure):
        job.process(second_batch_df, 1)
    for data_file in list_parquet_files(job.averages.path):
        data_file.unlink()
    job.process(second_batch_df, 1)
    assert values(job.result(), "trade_count", "window_trades", "mov_avg_pr") == [
        (4, 3, 3)
    ]


def test_published_best_quotes_record_batch_id_of_last_change(spark, tmp_path):
    job = LiveBestQuotes(spark, str(tmp_path))
    duplicate_quote = make_quote("10:00", 1, 2)
    job.process(frame([duplicate_quote, make_quote("10:00", 5, 8, symbol="BBB")]), 0)
    job.process(
        frame([duplicate_quote, make_quote("09:00", 6, 9, symbol="BBB", exchange="Y")]),
        1,
    )
    assert values(job.best.read(), "best_bid_pr", "best_ask_pr", "batch_id") == [
        (1, 2, 0),
        (6, 8, 1),
    ]


def test_router_deduplicates_and_routes_late_ticks_and_corrections(spark, tmp_path):
    job = TickRouter(spark, str(tmp_path))
    job.process(
        frame([make_trade("10:00", 1)] * 2 + [make_trade("10:01", 2, symbol=None)]), 0
    )
    duplicate_trade = make_trade("10:00", 1, arrives="10:05")
    corrected_trade = make_trade("10:01", 3, arrives="10:05", symbol=None)
    on_time_trade = make_trade("10:02", 4, arrives="10:17")
    late_trade = make_trade("10:03", 5, arrives="10:18:00.000001")
    second_batch_df = frame(
        [
            duplicate_trade,
            corrected_trade,
            on_time_trade,
            late_trade,
            make_trade("10:04", 6, event_tm=None),
        ]
    )
    for _ in range(2):
        job.process(second_batch_df, 1)
        expected_routes = dict(
            enumerate(["live", "live", "correction", "live", "late", "late"], start=1)
        )
        assert values(job.result(), "trade_pr", "route") == list(
            expected_routes.items()
        )
