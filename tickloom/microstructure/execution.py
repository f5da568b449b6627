"""Execution quality analytics that compare trades with the surrounding quotes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from tickloom.functions.clock import HALF_HOUR, MINUTE, SECOND, interval, micros_between
from tickloom.functions.prices import (
    is_priced_trade,
    is_two_sided,
    midpoint,
    price_units,
    relative_spread,
)
from tickloom.microstructure.quoting import BASIS_POINTS
from tickloom.operators.asof import asof_join
from tickloom.operators.book import has_symbol_and_exchange
from tickloom.operators.measures import Frame, greatest, least, lag, total
from tickloom.operators.sliced_window import SlicedWindow
from tickloom.operators.slices import Slices
from tickloom.operators.trailing import trailing_aggregates, trailing_totals
from tickloom.operators.trailing_histogram import with_trailing_quote_coverage
from tickloom.schema import (
    EVENT_KEY,
    MIDPOINT,
    SYMBOL_SESSION_KEY,
    TRADE_ORDER,
    VENUE_SESSION_KEY,
)
from tickloom.sources.scratch import materialize

# Sort order for quotes, including timestamp tie-breakers, when only their prices are needed.
_QUOTE_PRICE_COLUMNS = ("event_tm", "event_seq_nb", "bid_pr", "ask_pr")


def _select_priced_trades(trades: DataFrame) -> DataFrame:
    return trades.filter(is_priced_trade()).select(*EVENT_KEY, "trade_pr")


def _quote_midpoint() -> Column:
    return midpoint(col("quote.bid_pr"), col("quote.ask_pr"))


def classify_trade_sides(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Classify each trade as a buy (1) or sell (-1) by the prevailing midpoint, falling back to the tick test.

    Implements the Lee and Ready (1991) algorithm. Trades that neither rule classifies get side 0.
    """
    priced_trades = _select_priced_trades(trades)
    valid_quotes = quotes.filter(is_two_sided()).select(
        *SYMBOL_SESSION_KEY, *_QUOTE_PRICE_COLUMNS
    )
    window = SlicedWindow.fit(priced_trades, valid_quotes, keys=SYMBOL_SESSION_KEY)
    joined = asof_join(
        priced_trades,
        window,
        Frame.BEFORE,
        quote=valid_quotes,
        change=_find_price_changes(priced_trades),
    )
    reference_price = (
        "IF(change.trade_pr = trade_pr, change.price_before, change.trade_pr)"
    )
    signs = {
        "by_quote": expr(
            "CASE WHEN trade_pr > mid_pr THEN 1 WHEN trade_pr < mid_pr THEN -1 END"
        ),
        "by_tick": expr(
            f"CASE WHEN trade_pr > {reference_price} THEN 1 WHEN trade_pr < {reference_price} THEN -1 END"
        ),
    }
    return (
        joined.withColumn("mid_pr", _quote_midpoint())
        .withColumns(signs)
        .selectExpr(
            *priced_trades.columns,
            "mid_pr",
            "coalesce(by_quote, by_tick, 0) AS side",
            "CASE WHEN by_quote IS NOT NULL THEN 'quote' WHEN by_tick IS NOT NULL THEN 'tick' ELSE 'none' END"
            " AS decided_by",
        )
    )


def _find_price_changes(trades: DataFrame) -> DataFrame:
    """Return the first trade of each run of equal prices, with the previous price as ``price_before``."""
    trade_prices = trades.select(*SYMBOL_SESSION_KEY, *TRADE_ORDER)
    window = SlicedWindow.fit(trade_prices, keys=SYMBOL_SESSION_KEY, order=TRADE_ORDER)
    with_prev_price = window.evaluate(
        window.count_copies(trade_prices), price_before=lag(col("trade_pr"))
    )
    return with_prev_price.filter("trade_pr IS DISTINCT FROM price_before").drop(
        "copies"
    )


def compute_effective_spreads(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the mean quoted and effective spreads at trade time per symbol, session and exchange."""
    priced_trades = _select_priced_trades(trades).drop("event_seq_nb")
    valid_quotes = quotes.filter(is_two_sided() & has_symbol_and_exchange()).select(
        *VENUE_SESSION_KEY, *_QUOTE_PRICE_COLUMNS
    )
    joined = asof_join(
        priced_trades,
        SlicedWindow.fit(priced_trades, valid_quotes, keys=VENUE_SESSION_KEY),
        Frame.BEFORE,
        quote=valid_quotes,
    )
    bid = col("quote.bid_pr")
    ask = col("quote.ask_pr")
    doubled_mid = price_units(bid + ask)
    effective_spread = (
        F.abs(price_units(col("trade_pr")) * 2 - doubled_mid) / doubled_mid * 2
    )
    return joined.groupBy("trade_dt", "symbol", "exchange").agg(
        count("*").alias("trade_count"),
        count("quote").alias("matched_count"),
        expr("count_if(trade_pr > quote.bid_pr AND trade_pr < quote.ask_pr)").alias(
            "improved_count"
        ),
        (avg(relative_spread(bid, ask)) * BASIS_POINTS).alias("quoted_bps"),
        (avg(effective_spread) * BASIS_POINTS).alias("effective_bps"),
    )


def compute_markouts(
    trades: DataFrame,
    quotes: DataFrame,
    horizon_seconds: Sequence[int] = (1, 60, 300, 1800),
) -> DataFrame:
    """Compute the future midpoint and the markout (midpoint minus trade price) for each trade and horizon."""
    trade_horizons = _select_priced_trades(trades).withColumn(
        "horizon_seconds", explode(lit(list(horizon_seconds)))
    )
    with_future_mid = _with_future_midpoint(
        trade_horizons, quotes, interval(SECOND) * col("horizon_seconds"), "mid_pr"
    )
    return with_future_mid.withColumn(
        "markout_pr", expr("mid_pr - trade_pr").cast(MIDPOINT)
    )


def compute_realized_spreads(
    trades: DataFrame, quotes: DataFrame, horizon: timedelta = 5 * MINUTE
) -> DataFrame:
    """Split the effective spread into realized spread and price impact at ``horizon``, per session and exchange.

    Price impact is the part lost to informed traders through adverse selection (Huang and Stoll, 1996).
    Means are in basis points of the prevailing midpoint and exclude trades without a midpoint or a side.
    """
    signed_trades = materialize(
        classify_trade_sides(trades, quotes).filter("side != 0 AND mid_pr IS NOT NULL"),
        "sided-trades",
    )
    price_diffs = {
        "effective_bps": "trade_pr - mid_pr",
        "realized_bps": "trade_pr - later_mid_pr",
        "impact_bps": "later_mid_pr - mid_pr",
    }
    mean_exprs = [
        expr(
            f"avg(2 * side * double({price_diff}) / double(mid_pr)) * {BASIS_POINTS} AS {name}"
        )
        for name, price_diff in price_diffs.items()
    ]
    with_future_mid = _with_future_midpoint(
        signed_trades, quotes, interval(horizon), "later_mid_pr"
    )
    return with_future_mid.groupBy("trade_dt", "exchange").agg(
        count("*").alias("trade_count"), *mean_exprs
    )


def _with_future_midpoint(
    trades: DataFrame, quotes: DataFrame, horizon: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the prevailing midpoint at ``horizon`` after each trade."""
    shifted_trades = trades.withColumns(
        {"_trade_tm": col("event_tm"), "event_tm": col("event_tm") + horizon}
    )
    valid_quotes = quotes.filter(is_two_sided()).select(
        *SYMBOL_SESSION_KEY, *_QUOTE_PRICE_COLUMNS
    )
    return (
        asof_join(
            shifted_trades,
            SlicedWindow.fit(shifted_trades, valid_quotes, keys=SYMBOL_SESSION_KEY),
            quote=valid_quotes,
        )
        .withColumn("event_tm", col("_trade_tm"))
        .select(*trades.columns, _quote_midpoint().alias(output_col))
    )


def match_next_trade(
    quotes: DataFrame, trades: DataFrame, max_wait: timedelta = HALF_HOUR
) -> DataFrame:
    """Join each quote to the next trade on the same exchange, if it occurs within ``max_wait``."""
    quote_prices = quotes.select(*EVENT_KEY, "bid_pr", "ask_pr")
    valid_trades = trades.filter(has_symbol_and_exchange()).select(
        *VENUE_SESSION_KEY, *TRADE_ORDER
    )
    joined = asof_join(
        quote_prices,
        SlicedWindow.fit(quote_prices, valid_trades, keys=VENUE_SESSION_KEY),
        Frame.AFTER,
        trade=valid_trades,
    )
    is_within_max_wait = col("trade.event_tm") <= col("event_tm") + interval(max_wait)
    return joined.select(
        *quote_prices.columns,
        when(is_within_max_wait, col("trade.trade_pr")).alias("next_trade_pr"),
        when(is_within_max_wait, micros_between("event_tm", "trade.event_tm")).alias(
            "wait_us"
        ),
    )


def summarize_nearby_quotes(
    trades: DataFrame, quotes: DataFrame, half_width: timedelta = 5 * SECOND
) -> DataFrame:
    """Return each trade with the counts and price range of its symbol's quotes within ``half_width`` on either side."""
    trade_prices = trades.select(*EVENT_KEY, "trade_pr")
    valid_quotes = quotes.filter(is_two_sided()).select(
        *SYMBOL_SESSION_KEY, "event_tm", "bid_pr", "ask_pr"
    )
    events = trade_prices.unionByName(valid_quotes, allowMissingColumns=True)
    window = SlicedWindow.fit(events, keys=SYMBOL_SESSION_KEY).with_echoes(half_width)
    is_trade = isnull("bid_pr")
    quote_indicator = when(isnotnull("bid_pr"), 1)

    with_prior_counts = trailing_totals(
        events, window, quotes_before=(quote_indicator, half_width)
    )
    # Shift trades forward by half_width to turn the centered window into a trailing window of 2 * half_width.
    window_end = when(is_trade, col("event_tm") + interval(half_width)).otherwise(
        col("event_tm")
    )
    with_quote_stats = trailing_aggregates(
        with_prior_counts.withColumn("event_tm", window_end),
        window,
        2 * half_width,
        nearby=total(quote_indicator),
        low_bid_pr=least(col("bid_pr")),
        high_ask_pr=greatest(col("ask_pr")),
    )
    quotes_after = "coalesce(nearby, 0) - quotes_before AS quotes_after"
    return (
        with_quote_stats.filter(is_trade)
        .withColumn("event_tm", col("event_tm") - interval(half_width))
        .selectExpr(
            *trade_prices.columns,
            "quotes_before",
            quotes_after,
            "low_bid_pr",
            "high_ask_pr",
        )
    )


def count_recent_quotes(
    trades: DataFrame, quotes: DataFrame, lookback: timedelta = SECOND
) -> DataFrame:
    """For each distinct trade, count its exchange's quotes within ``lookback`` and how many bracket its price."""
    trade_prices = trades.select(*EVENT_KEY, "trade_pr")
    valid_quotes = quotes.filter(has_symbol_and_exchange())
    return with_trailing_quote_coverage(
        trade_prices.distinct(),
        valid_quotes,
        Slices.fit(trade_prices, valid_quotes, keys=VENUE_SESSION_KEY),
        lookback,
    )
