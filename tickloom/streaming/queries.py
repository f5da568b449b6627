"""Entry points that run the streaming jobs on a data folder. Each replays its full input and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.closes import compute_session_closes
from tickloom.sources.dataset import Dataset
from tickloom.sources.feeds import SOURCES
from tickloom.sources.scratch import materialize, new_scratch_path
from tickloom.streaming.joined import LiveQuoteAnalytics, LiveQuoteMatches
from tickloom.streaming.loading import LatestTicks, LiveIngestion, TickRouter
from tickloom.streaming.quotes import LiveBestQuotes, MovementAlerts
from tickloom.streaming.replay import replay_files, replay_tables
from tickloom.streaming.trades import LiveAverages, LiveBars, LiveBursts


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files from both feeds as they land, producing one row per line.

    Ticks are available within one micro-batch of arrival, and restarts do not create duplicates.
    """
    archives = {source: Dataset(spark, data_dir).lines(source) for source in SOURCES}
    return replay_files(
        LiveIngestion(spark, new_scratch_path(spark, "live-ingestion")), archives
    )


def stream_latest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest version of each tick as corrections and duplicates arrive.

    Readers see corrected values intraday instead of waiting for the end-of-day load.
    """
    return replay_tables(
        LatestTicks(spark, new_scratch_path(spark, "latest-ticks")),
        Dataset(spark, data_dir).ticks,
    )


def stream_late_tick_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each incoming tick with its ``route``: live, or the reason it was diverted to the end-of-day load.

    Live consumers receive each tick once, and only if it is on time. Only duplicates within the allowed lateness are
    dropped. Later ones all go to the end-of-day load, which does its own deduplication, so no value is lost.
    """
    return replay_tables(
        TickRouter(spark, new_scratch_path(spark, "tick-router")),
        Dataset(spark, data_dir).ticks,
    )


def stream_ohlc_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute OHLC bars and update them when a trade is corrected.

    Otherwise a live chart would permanently show an erroneous price as its high or low.
    """
    return replay_tables(
        LiveBars(spark, new_scratch_path(spark, "live-bars")),
        Dataset(spark, data_dir).ticks,
    )


def stream_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the last price and 30-minute moving average per symbol and session.

    After the last trade this row equals the session close, so streaming and batch results agree.
    """
    return replay_tables(
        LiveAverages(spark, new_scratch_path(spark, "live-averages")),
        Dataset(spark, data_dir).trades,
    )


def stream_trading_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each symbol's trades into bursts separated by gaps of more than five minutes.

    For a thinly traded symbol, the bursts show when the market was active.
    """
    return replay_tables(
        LiveBursts(spark, new_scratch_path(spark, "live-bursts")),
        Dataset(spark, data_dir).trades,
    )


def stream_best_bid_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final best bid and offer per symbol and session.

    While the stream runs, the same table holds the current best prices.
    """
    return replay_tables(
        LiveBestQuotes(spark, new_scratch_path(spark, "live-best")),
        Dataset(spark, data_dir).quotes,
    )


def stream_movement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alerts for symbols whose quotes moved more than five percent from the previous close.

    Each symbol gets one alert per session and direction, so a sustained move does not flood consumers.
    """
    dataset = Dataset(spark, data_dir)
    closes = materialize(compute_session_closes(dataset.trades), "closes")
    return replay_tables(
        MovementAlerts(spark, new_scratch_path(spark, "live-alerts"), closes),
        dataset.quotes,
    )


def stream_quote_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quote analytics from trade and quote streams, updating them when trades arrive late.

    Results are available during the session and converge to the batch job's output.
    """
    dataset = Dataset(spark, data_dir)
    return replay_tables(
        LiveQuoteAnalytics(spark, new_scratch_path(spark, "live-analytics")),
        dataset.trades,
        dataset.quotes,
    )


def stream_trade_quote_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed trade with counts of the same exchange's quotes in the preceding second.

    A trade that no recent quote covers was reported late or executed away from the market.
    """
    dataset = Dataset(spark, data_dir)
    return replay_tables(
        LiveQuoteMatches(spark, new_scratch_path(spark, "live-matches")),
        dataset.trades,
        dataset.quotes,
    )
