"""Market-wide metrics that compare priced trades with each symbol's previous close."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, isnotnull, lag, row_number, when

from tickloom.functions.clock import MINUTE
from tickloom.operators.closes import compute_session_closes
from tickloom.prices.bars import build_price_grid
from tickloom.schema import SYMBOL_SESSION_KEY


def get_consecutive_closes(trades: DataFrame) -> DataFrame:
    """Return ``close_pr`` and ``prior_close_pr`` per symbol and session. The prior close is null for a null symbol."""
    prev_close = lag("close_pr").over(Window.partitionBy("symbol").orderBy("trade_dt"))
    prior_close_col = when(isnotnull("symbol"), prev_close).alias("prior_close_pr")
    return compute_session_closes(trades).select(
        "trade_dt", "symbol", "close_pr", prior_close_col
    )


def find_top_movers(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each session's ``top_n`` gainers and losers by relative close-to-close change."""
    moves = get_consecutive_closes(trades).filter("close_pr != prior_close_pr")
    with_side = moves.withColumn(
        "side", expr("IF(close_pr > prior_close_pr, 'gainer', 'loser')")
    )
    # Rank using decimal division so that equal ratios tie exactly, with the symbol as tiebreaker.
    abs_change = expr("abs(close_pr / prior_close_pr - 1)")
    rank = row_number().over(
        Window.partitionBy("trade_dt", "side").orderBy(abs_change.desc(), "symbol")
    )
    ranked = with_side.withColumn("place", rank).filter(col("place") <= top_n)
    change_ratio = (
        "double(close_pr - prior_close_pr) / double(prior_close_pr) AS change_ratio"
    )
    return ranked.selectExpr(
        "trade_dt",
        "side",
        "place",
        "symbol",
        "close_pr",
        "prior_close_pr",
        change_ratio,
    )


def compute_market_breadth(
    trades: DataFrame, interval: timedelta = 5 * MINUTE
) -> DataFrame:
    """Count advancing, declining and unchanged symbols at every ``interval`` of each session.

    ``market_level`` is the mean ratio of last price to previous close.
    """
    return (
        build_price_grid(trades, interval)
        .join(get_consecutive_closes(trades), list(SYMBOL_SESSION_KEY))
        .groupBy("trade_dt", "mark_tm")
        .agg(
            expr("count_if(last_trade_pr > prior_close_pr) AS advancing"),
            expr("count_if(last_trade_pr < prior_close_pr) AS declining"),
            expr("count_if(last_trade_pr = prior_close_pr) AS unchanged"),
            expr("avg(double(last_trade_pr) / double(prior_close_pr)) AS market_level"),
        )
    )
