"""Entry points that run the batch jobs and their steps on a data directory. All writes go to scratch space."""

from calendar import SATURDAY
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    datediff,
    lit,
    xxhash64,
)

from tickloom.concurrency import run_concurrently
from tickloom.functions.clock import DAY, HOUR, time_bucket_index
from tickloom.operators.closes import (
    get_prior_closes,
    compute_session_closes,
    with_moving_average,
)
from tickloom.operators.joins import join_null_safe
from tickloom.operators.versions import get_tick_key_columns
from tickloom.plans import compaction, repairs, tape
from tickloom.plans.incremental import LEDGER_SCHEMA, IncrementalLoader
from tickloom.plans.warehouse import ANALYTICS_SCHEMA, QUARANTINE_SCHEMA, Warehouse
from tickloom.schema import (
    EVENT_KEY,
    QUOTE,
    SYMBOL_SESSION_KEY,
    TICK_COLUMNS,
    TICK_KEY,
    TICK_SCHEMA,
    TRADE,
)
from tickloom.sources.dataset import Dataset
from tickloom.sources.feeds import (
    CSV,
    JSON,
    SOURCES,
    FeedFolders,
    extract_delivery_folder,
    read_lines,
    restore_files,
)
from tickloom.sources.job_status import MissingInputError
from tickloom.sources.scratch import new_scratch_path, scratch_scope


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.at(spark, new_scratch_path(spark, "warehouse"))


def _create_staged_warehouse(data: Dataset) -> Warehouse:
    """Create a scratch warehouse containing the dataset's ticks, which have no lineage columns."""
    warehouse = _create_scratch_warehouse(data.spark)
    replace(warehouse.ticks, schema=TICK_SCHEMA).overwrite(data.ticks)
    return warehouse


def _create_loaded_warehouse(data: Dataset) -> Warehouse:
    """Create a scratch warehouse containing the dataset's trades, quotes and job status."""
    warehouse = _create_scratch_warehouse(data.spark)
    run_concurrently(
        data.spark,
        lambda: warehouse.trades.overwrite(data.trades),
        lambda: warehouse.quotes.overwrite(data.quotes),
        lambda: warehouse.job_status.take_over(data.job_status),
    )
    return warehouse


def _restore_feeds(data: Dataset, sources: tuple[str, ...] = SOURCES) -> FeedFolders:
    return restore_files(
        {source: data.lines(source) for source in sources},
        new_scratch_path(data.spark, "feeds"),
    )


def incremental_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the feed files in two batches, run an incremental load after each, and return the ledger.

    The ledger accounts for every line of every file and lets later runs skip files that are already loaded.
    """
    data = Dataset(spark, data_dir)
    landing_dir = new_scratch_path(spark, "feeds")
    loader = IncrementalLoader(spark, new_scratch_path(spark, "incremental"))
    in_first_batch = xxhash64("file_path") < 0
    for batch_filter in (in_first_batch, ~in_first_batch):
        lines = {source: data.lines(source).filter(batch_filter) for source in SOURCES}
        loader.load_new_files(restore_files(lines, landing_dir))
    return loader.ledger.read().select(*LEDGER_SCHEMA.names)


def read_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ticks partitioned by record type and read back only the trades, using partition pruning."""
    ticks = _create_staged_warehouse(Dataset(spark, data_dir)).ticks.read()
    return ticks.filter(col("rec_type") == TRADE).select(*TICK_COLUMNS)


def compact_tick_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate hourly appends, compact the tick table, and return each tick with its file number.

    Fewer files reduce the file-open overhead of later scans, and sorted files improve data skipping.
    """
    ticks = Dataset(spark, data_dir).ticks
    table = replace(_create_scratch_warehouse(spark).ticks, schema=TICK_SCHEMA)
    arrival_hour = time_bucket_index("arrival_tm", HOUR)
    hours = ticks.agg(collect_set(arrival_hour)).first()[0]
    partition_id = coalesce(
        array_position(lit(hours).cast("array<long>"), arrival_hour), lit(0)
    ).cast("int")
    table.overwrite(ticks.repartitionById(len(hours) + 1, partition_id))
    compaction.compact_ticks(spark, table.path)
    return compaction.with_file_numbers(table.read())


def read_trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trades partitioned by session and read back only the latest partition."""
    table = _create_scratch_warehouse(spark).trades
    table.overwrite(Dataset(spark, data_dir).trades)
    return table.read(table.sessions()[-1:])


def moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with the trailing 30-minute average price for its symbol and session.

    The average smooths out individual prints and is the basis for closing prices and the quote analytics.
    """
    return with_moving_average(
        Dataset(spark, data_dir).trades.select(*EVENT_KEY, "trade_pr")
    )


def trade_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trades by descending event time within each symbol and session.

    Trades with the same timestamp share a rank, so rank 1 selects all the closing trades.
    """
    return tape.rank_from_close(
        Dataset(spark, data_dir).trades.select(*EVENT_KEY, "trade_pr")
    )


def prior_session_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous session with trades, the gap in days and its close for each quoted symbol and session.

    The gap shows when a price movement is measured against a stale close, such as after a trading suspension.
    """
    data = Dataset(spark, data_dir)
    gap_days = datediff("trade_dt", "prior_trade_dt").alias("gap_days")
    prior_closes = get_prior_closes(data.quotes, compute_session_closes(data.trades))
    return prior_closes.select(
        "trade_dt", "symbol", "prior_trade_dt", gap_days, "close_pr"
    )


def quote_trade_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of trades and quotes."""
    data = Dataset(spark, data_dir)
    return tape.merge_tape(data.trades, data.quotes)


def quote_trade_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine trades and quotes into one tape with a running trade count and a forward-filled last price.

    This reconstructs each symbol's point-in-time state during the session, as seen by a consumer of both feeds.
    """
    return tape.with_trade_state(quote_trade_union(spark, data_dir))


def running_trade_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade and quote with the running trade count for its symbol and session."""
    return quote_trade_tape(spark, data_dir).select(*TICK_KEY, "trades_so_far")


def quote_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the tape's quotes, enriched with the running trade count and last trade price."""
    return (
        quote_trade_tape(spark, data_dir)
        .filter(col("rec_type") == QUOTE)
        .drop("rec_type", "trade_pr")
    )


def island_first_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interval of the tape between consecutive trade timestamps, with its opening price."""
    return tape.compute_price_intervals(quote_trade_union(spark, data_dir))


def asof_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each quote to the latest trade at or before it.

    The trade's exchange and age indicate how relevant its price is to the quote.
    """
    data = Dataset(spark, data_dir)
    return tape.match_last_trade(data.quotes, data.trades)
