"""Period returns of priced trades, the shared input for cross-symbol analytics."""

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lag,
    ln,
    size,
    sort_array,
    struct,
    try_divide,
)

from tickloom.functions.clock import HALF_HOUR, time_bucket_index
from tickloom.functions.prices import price_ratio
from tickloom.functions.regression import fit_linear_regression
from tickloom.operators.quantiles import middle_values, build_ranked_histogram
from tickloom.schema import SYMBOL_SESSION_KEY
from tickloom.sources.scratch import materialize

MIN_PERIODS = 10


def compute_period_returns(
    trades: DataFrame, interval: timedelta = HALF_HOUR
) -> DataFrame:
    """Compute the ``log_return`` of the median price since the session's previous traded period, per symbol and period.

    ``period`` encodes the session and a time bucket of length ``interval`` as one chronologically ordered integer.
    """
    keys = (*SYMBOL_SESSION_KEY, "block")
    prices = trades.select(
        *SYMBOL_SESSION_KEY,
        time_bucket_index("event_tm", interval).alias("block"),
        "trade_pr"
    )
    lower, upper = middle_values("trade_pr")
    medians = (
        build_ranked_histogram(prices, keys, "trade_pr")
        .groupBy(*keys)
        .agg((lower + upper).alias("twice_median"))
    )
    prev_twice_median = lag("twice_median").over(
        Window.partitionBy(*SYMBOL_SESSION_KEY).orderBy("block")
    )
    return medians.select(
        "symbol",
        expr("shiftleft(bigint(unix_date(trade_dt)), 34) + block").alias("period"),
        ln(price_ratio(col("twice_median"), prev_twice_median)).alias("log_return"),
        "trade_dt",
    ).where(isnotnull("log_return"))


def build_return_series(
    returns: DataFrame, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """Collect each symbol's ``periods`` and ``returns`` into time-ordered arrays, bounded in size by the calendar."""
    history = sort_array(
        collect_list(struct("period", "log_return", "trade_dt"))
    ).alias("history")
    return (
        returns.groupBy("symbol")
        .agg(history)
        .where(size("history") >= min_periods)
        .selectExpr(
            "symbol",
            "history.period AS periods",
            "history.log_return AS returns",
            "size(array_distinct(history.trade_dt)) AS session_count",
        )
    )


def build_return_matrix(
    series: pd.DataFrame, periods: np.ndarray, missing: float
) -> np.ndarray:
    """Convert a batch of :func:`build_return_series` rows to a matrix whose columns are the sorted ``periods``."""
    matrix = np.full((len(series), len(periods)), missing)
    for row, symbol_periods, symbol_returns in zip(
        matrix, series["periods"], series["returns"]
    ):
        row[np.searchsorted(periods, symbol_periods)] = symbol_returns
    return matrix


def compute_betas(returns: DataFrame) -> DataFrame:
    """Regress each symbol's returns on the mean return of all other symbols."""
    returns = materialize(returns, "period-returns")
    # Sum as decimals so that subtracting a symbol's own return gives the exact leave-one-out total.
    decimal_return = col("log_return").cast("decimal(25,22)")
    market_totals = returns.groupBy("period").agg(
        F.sum(decimal_return).alias("all_returns"), count("*").alias("symbols")
    )
    leave_one_out_sum = (col("all_returns") - decimal_return).cast("double")
    return (
        returns.join(market_totals, "period")
        .withColumn("market_return", try_divide(leave_one_out_sum, col("symbols") - 1))
        .where(isnotnull("market_return"))
        .groupBy("symbol")
        .agg(
            count("*").alias("period_count"),
            *fit_linear_regression("log_return", "market_return")
        )
        .where(col("period_count") >= MIN_PERIODS)
        .selectExpr("symbol", "period_count", "slope AS beta", "r_squared")
    )
