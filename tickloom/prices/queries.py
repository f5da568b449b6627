"""Price analytics queries over a data directory. Most use only trades with a non-null symbol and a positive price."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.prices import is_priced_trade
from tickloom.prices import (
    backtest,
    bars,
    clipping,
    correlation,
    factor,
    market,
    move_events,
    returns,
    risk,
    trends,
)
from tickloom.sources.dataset import Dataset


def _load_priced_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).trades.filter(is_priced_trade())


def ohlc_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLC bars per symbol at 1-, 5- and 30-minute intervals.

    Charts and most analyses read bars instead of individual trades.
    """
    return bars.build_ohlc_bars(_load_priced_trades(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each symbol's daily history with its overnight gap, change and five-session average close.

    With one row per session, years of history can be screened without scanning the trades.
    """
    return bars.build_daily_history(_load_priced_trades(spark, data_dir))


def filled_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each symbol's last price to every minute of its sessions.

    Symbols trade at different times; a common time grid lets them be compared and aggregated.
    """
    return bars.build_price_grid(_load_priced_trades(spark, data_dir))


def moving_avg_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the timestamps where a symbol's 5-minute moving average crosses its 30-minute moving average.

    A crossover is a common trend reversal signal.
    """
    return trends.find_crossovers(_load_priced_trades(spark, data_dir))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profit per symbol and session from buying or selling one share at every moving average crossover.

    Signals are filled at the next quote's bid or ask, which shows whether they are profitable net of the spread.
    """
    return backtest.run_backtest(
        moving_avg_crossovers(spark, data_dir), Dataset(spark, data_dir).quotes
    )


def rolling_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with the trailing 30-minute low, high and standard deviation.

    The bands show whether a price breaks out of its recent range.
    """
    return trends.compute_price_bands(_load_priced_trades(spark, data_dir))


def exponential_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's exponential moving average price over its full history, with a 30-minute half-life.

    Unlike the 30-minute moving average, it neither jumps when a trade leaves the window nor resets each session.
    """
    return trends.compute_exponential_average(_load_priced_trades(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility per symbol and session from five-minute returns.

    Five minutes is long enough to keep bid-ask bounce from inflating the estimate.
    """
    return risk.compute_session_volatility(_load_priced_trades(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's largest peak-to-trough decline.

    This is the worst loss a holder could have incurred through bad timing.
    """
    return risk.compute_max_drawdown(_load_priced_trades(spark, data_dir))


def prior_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's close and previous close, using all trades regardless of price."""
    return market.get_consecutive_closes(Dataset(spark, data_dir).trades)


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's top ten gainers and losers.

    These lead the daily market report, and are the first to check for news or a bad closing price.
    """
    return market.find_top_movers(_load_priced_trades(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advance/decline counts and an equal-weighted market level every five minutes.

    Breadth shows whether a move is market-wide or driven by a few symbols.
    """
    return market.compute_market_breadth(_load_priced_trades(spark, data_dir))


def price_move_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a symbol's price has moved at least 0.5% since the previous event.

    Sampling by price movement preserves detail in fast markets and emits no rows while prices are flat.
    """
    return move_events.detect_move_events(_load_priced_trades(spark, data_dir))


def clipped_session_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's sigma-clipped session price. Non-positive prices are left for the clipping to remove."""
    return clipping.sigma_clip_prices(
        Dataset(spark, data_dir).trades.dropna(subset="symbol")
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the rest of the market.

    The symbol is excluded from its own benchmark to avoid inflating the fit.
    """
    return returns.compute_betas(
        returns.compute_period_returns(_load_priced_trades(spark, data_dir))
    )


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol, find the five others whose half-hour returns are most correlated with its own.

    These are candidates for hedging the symbol, or for pricing it while it is not trading.
    """
    return correlation.find_most_correlated_symbols(
        _load_priced_trades(spark, data_dir)
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components linked by strong correlations.

    Holdings within one group offer little diversification, regardless of sector.
    """
    return correlation.linked_groups(_load_priced_trades(spark, data_dir))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the dominant common factor of all returns.

    The explained share is the fraction of total variance attributable to the overall market.
    """
    return factor.compute_factor_loadings(_load_priced_trades(spark, data_dir))
