"""Entry points that run the quote and execution analytics on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.microstructure import consolidated, execution, quoting
from tickloom.sources.dataset import Dataset


def best_bid_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best bid and offer across exchanges after every quote update.

    These are the best executable prices, which cannot be read from any single exchange's quotes.
    """
    return consolidated.compute_best_quotes(Dataset(spark, data_dir).quotes)


def crossed_market_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a symbol's best bid was at or above its best ask.

    Arbitrage quickly resolves a genuinely crossed market, so a long period suggests a stale quote.
    """
    return consolidated.find_locked_or_crossed_periods(Dataset(spark, data_dir).quotes)


def exchange_time_at_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how long each exchange quoted each symbol's best prices.

    Useful for routing orders to the exchange that most often has the best price.
    """
    return consolidated.compute_time_at_best(Dataset(spark, data_dir).quotes)


def trade_throughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades executed at a worse price than another exchange was quoting.

    Each is a potential best execution violation.
    """
    dataset = Dataset(spark, data_dir)
    return consolidated.find_trade_throughs(dataset.trades, dataset.quotes)


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exchange's time-weighted spread, midpoint and depth.

    An unweighted mean would be dominated by bursts of short-lived quotes.
    """
    return quoting.compute_time_weighted_averages(Dataset(spark, data_dir).quotes)


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order flow imbalance (net buying pressure) per symbol and five-minute bar.

    Trade records have no size, so changes in quoted depth are the best available proxy for demand.
    """
    return quoting.compute_order_flow_imbalance(Dataset(spark, data_dir).quotes)


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's quote activity and spread by time of day.

    Shows when a symbol is cheap to trade and provides a baseline for each time of day.
    """
    return quoting.compute_intraday_profile(Dataset(spark, data_dir).quotes)


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate spread percentiles per symbol and for the whole market.

    Mergeable quantile sketches estimate typical and tail trading costs without sorting all quotes.
    """
    return quoting.estimate_spread_quantiles(Dataset(spark, data_dir).quotes)


def trade_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each trade as buyer- or seller-initiated.

    The feeds omit the aggressor side, which buying pressure and price impact metrics require.
    """
    dataset = Dataset(spark, data_dir)
    return execution.classify_trade_sides(dataset.trades, dataset.quotes)


def effective_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return effective spreads, measured against the prevailing quote on each trade's exchange.

    Price improvement makes an exchange cheaper than its quoted spread suggests.
    """
    dataset = Dataset(spark, data_dir)
    return execution.compute_effective_spreads(dataset.trades, dataset.quotes)


def realized_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each exchange's effective spread into five-minute realized spread and price impact.

    Shows where providing liquidity is profitable and where adverse selection dominates.
    """
    dataset = Dataset(spark, data_dir)
    return execution.compute_realized_spreads(dataset.trades, dataset.quotes)


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return midpoint markouts at one second and at one, five and thirty minutes after each trade.

    The subsequent price move shows which side of the trade profited.
    """
    dataset = Dataset(spark, data_dir)
    return execution.compute_markouts(dataset.trades, dataset.quotes)


def next_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each quote to the next trade on its exchange within 30 minutes.

    The wait time and trade price show whether quotes lead to executions.
    """
    dataset = Dataset(spark, data_dir)
    return execution.match_next_trade(dataset.quotes, dataset.trades)


def quotes_around_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quote activity in the five seconds before and after each trade.

    Shows whether quote activity leads or lags trades.
    """
    dataset = Dataset(spark, data_dir)
    return execution.summarize_nearby_quotes(dataset.trades, dataset.quotes)
