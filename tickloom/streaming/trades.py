"""Streaming jobs that aggregate trades."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, struct

from tickloom.functions.clock import (
    MICROSECOND,
    MINUTE,
    time_bucket_index,
    floor_time,
    interval,
)
from tickloom.functions.prices import is_priced_trade
from tickloom.operators.closes import MOVING_AVERAGE_SPAN, compute_session_closes
from tickloom.operators.joins import join_null_safe
from tickloom.operators.versions import get_latest_versions
from tickloom.prices.bars import BAR_VALUES, bar_aggregates
from tickloom.schema import (
    AVERAGE,
    DATE,
    LONG,
    PRICE,
    SYMBOL_SESSION_KEY,
    TEXT,
    TIME,
    TRADE,
    TRADE_ORDER,
    TRADE_SCHEMA,
    build_schema,
)
from tickloom.sources.table import (
    ParquetTable,
    create_batch_table,
    get_distinct_sessions,
)
from tickloom.streaming.event_log import EventLog, Stretches, open_time_bound
from tickloom.streaming.job import LiveJob
from tickloom.streaming.live_table import LiveTable

_SESSION_KEY_SCHEMA = build_schema(trade_dt=DATE, symbol=TEXT)
BAR_SCHEMA = build_schema(
    _SESSION_KEY_SCHEMA,
    bar_start=TIME,
    open_pr=PRICE,
    high_pr=PRICE,
    low_pr=PRICE,
    last_pr=PRICE,
    trade_count=LONG,
)
MOVING_AVERAGE_SCHEMA = build_schema(
    _SESSION_KEY_SCHEMA,
    last_trade_tm=TIME,
    last_trade_pr=PRICE,
    window_trades=LONG,
    mov_avg_pr=AVERAGE,
    trade_count=LONG,
)
BURST_SCHEMA = build_schema(
    _SESSION_KEY_SCHEMA,
    first_tm=TIME,
    last_tm=TIME,
    trade_count=LONG,
    low_pr=PRICE,
    high_pr=PRICE,
)


class LiveBars(LiveJob):
    """Aggregate streaming ticks into one-minute bars. A correction recomputes its bar without the superseded price."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.log = EventLog(spark, f"{root}/versions")
        self.bars = LiveTable(spark, f"{root}/bars", BAR_SCHEMA, "bar_start")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        trades = batch_df.filter(col("rec_type") == TRADE).dropna(
            subset=[*SYMBOL_SESSION_KEY, "event_tm", "trade_pr"]
        )
        minute_aligned_bounds = {
            "from_tm": floor_time("from_tm", MINUTE),
            "to_tm": floor_time("to_tm", MINUTE) + interval(MINUTE - MICROSECOND),
        }
        affected_ranges = Stretches.of(
            self.log.append(trades, batch_id).withColumns(minute_aligned_bounds)
        )
        bars = (
            get_latest_versions(
                self.log.within(affected_ranges).select(*TRADE_SCHEMA.names)
            )
            .filter(is_priced_trade())
            .groupBy(
                floor_time("event_tm", MINUTE).alias("bar_start"), *SYMBOL_SESSION_KEY
            )
            .agg(*bar_aggregates())
            .selectExpr("bar_start", *SYMBOL_SESSION_KEY, *BAR_VALUES)
        )
        self.bars.revise(self.bars.within(affected_ranges), bars, batch_id)

    def result(self) -> DataFrame:
        return self.bars.read()


class LiveAverages(LiveJob):
    """Track each symbol's latest price and moving average from streaming trades. A session's final average is its close.

    Each row stores the ``batch_id`` that last updated it, so readers can detect changes and retries do not double-count.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.log = EventLog(spark, f"{root}/trades")
        self.averages = ParquetTable(
            spark,
            f"{root}/averages",
            build_schema(MOVING_AVERAGE_SCHEMA, batch_id=LONG),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.averages.recover()
        batch_summary = self.log.append(batch_df, batch_id)
        affected_ranges = Stretches.of(
            batch_summary.withColumn("to_tm", open_time_bound())
        )
        recent_trades = self.log.within(
            affected_ranges.reaching_back(MOVING_AVERAGE_SPAN)
        )
        latest_averages = compute_session_closes(
            recent_trades,
            F.max(struct(*TRADE_ORDER))["trade_pr"].alias("last_trade_pr"),
        )
        trade_counts = join_null_safe(
            batch_summary,
            self.averages.read(affected_ranges.sessions),
            SYMBOL_SESSION_KEY,
            "left",
        ).selectExpr(
            *SYMBOL_SESSION_KEY,
            f"coalesce(trade_count, 0) + IF(batch_id = {batch_id}, 0, row_count) AS trade_count",
            f"{batch_id}L AS batch_id",
        )
        updates = join_null_safe(latest_averages, trade_counts, SYMBOL_SESSION_KEY)
        updates = updates.withColumnsRenamed(
            {"close_tm": "last_trade_tm", "close_pr": "mov_avg_pr"}
        )
        affected_ranges.whole_sessions().revise(
            self.averages, updates, time="last_trade_tm"
        )

    def result(self) -> DataFrame:
        return self.averages.read().drop("batch_id")


class LiveBursts(LiveJob):
    """Sessionize streaming trades into bursts, starting a new burst after any gap longer than ``max_pause``.

    Trades in the same time bucket of that length always belong to one burst, so only per-bucket aggregates are stored.
    """

    def __init__(
        self, spark: SparkSession, root: str, max_pause: timedelta = 5 * MINUTE
    ):
        super().__init__(spark, root)
        self.max_pause = max_pause
        self.blocks = create_batch_table(
            spark, f"{root}/blocks", build_schema(BURST_SCHEMA, block=LONG), "trade_dt"
        )
        self.bursts = ParquetTable(spark, f"{root}/bursts", BURST_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        trades = batch_df.filter(is_priced_trade())
        trade_intervals = trades.selectExpr(
            *SYMBOL_SESSION_KEY,
            "event_tm AS first_tm",
            "event_tm AS last_tm",
            "1L AS trade_count",
            "trade_pr AS low_pr",
            "trade_pr AS high_pr",
        )
        new_blocks = _merge_intervals(
            trade_intervals,
            time_bucket_index("first_tm", self.max_pause).alias("block"),
        )
        self.blocks.replace_partitions(new_blocks.withColumn("batch_id", lit(batch_id)))

        block_window = Window.partitionBy(*SYMBOL_SESSION_KEY).orderBy("block")
        exceeds_max_pause = col("first_tm") > lag("last_tm").over(
            block_window
        ) + interval(self.max_pause)
        blocks = _merge_intervals(
            self.blocks.read(get_distinct_sessions(trades)), col("block")
        ).withColumn("after_pause", exceeds_max_pause)
        blocks_with_burst_id = blocks.withColumn(
            "burst", count_if("after_pause").over(block_window)
        )
        self.bursts.replace_partitions(
            _merge_intervals(blocks_with_burst_id, col("burst"))
        )

    def result(self) -> DataFrame:
        return self.bursts.read()


def _merge_intervals(intervals: DataFrame, group_key: Column) -> DataFrame:
    """Merge intervals into one row per symbol, session and ``group_key``."""
    return intervals.groupBy(*SYMBOL_SESSION_KEY, group_key).agg(
        F.min("first_tm").alias("first_tm"),
        F.max("last_tm").alias("last_tm"),
        F.sum("trade_count").alias("trade_count"),
        F.min("low_pr").alias("low_pr"),
        F.max("high_pr").alias("high_pr"),
    )
