"""Moving averages and rolling price bands for priced trades."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, pmod, sqrt

from tickloom.functions.clock import (
    HALF_HOUR,
    MICROSECOND,
    MINUTE,
    time_bucket_index,
    time_bucket_start,
    micros,
)
from tickloom.functions.prices import UNITS_PER_PRICE, price_from_units, price_units
from tickloom.operators.measures import greatest, least, lag, total
from tickloom.operators.sliced_window import SlicedWindow
from tickloom.operators.trailing import trailing_aggregates, trailing_totals
from tickloom.schema import EVENT_KEY, SYMBOL_SESSION_KEY

_WIDE_INTEGER = "decimal(20,0)"

# Any sum of prices still fits in a double when scaled by 2**480, and is negligible when scaled by 2**-480.
_HALF_LIVES_PER_EPOCH = 480


def find_crossovers(
    trades: DataFrame, fast: timedelta = 5 * MINUTE, slow: timedelta = HALF_HOUR
) -> DataFrame:
    """Find the timestamps where a symbol's ``fast`` moving average crosses its ``slow`` moving average."""
    window = SlicedWindow.fit(trades, keys=SYMBOL_SESSION_KEY)
    units = col("units").cast(_WIDE_INTEGER)
    one = lit(1)
    totals = trailing_totals(
        trades.select(
            *SYMBOL_SESSION_KEY, "event_tm", price_units(col("trade_pr")).alias("units")
        ),
        window,
        fast_units=(units, fast),
        fast_count=(one, fast),
        slow_units=(units, slow),
        slow_count=(one, slow),
    )
    with_side = totals.selectExpr(
        *SYMBOL_SESSION_KEY,
        "event_tm",
        "sign(fast_units * slow_count - slow_units * fast_count) AS side",
        *(
            f"double({span}_units) / {span}_count / {UNITS_PER_PRICE} AS {span}_avg"
            for span in ("fast", "slow")
        ),
    ).filter("side != 0")
    # Trades with the same timestamp have the same side, so only the first can differ from the previous row.
    crossovers = window.evaluate(
        window.count_copies(with_side), before=lag(col("side"))
    ).filter("side != before")
    direction = "IF(side > 0, 'up', 'down') AS direction"
    return crossovers.selectExpr(
        "trade_dt", "symbol", "event_tm", direction, "fast_avg", "slow_avg"
    )


def compute_price_bands(
    trades: DataFrame, lookback: timedelta = HALF_HOUR
) -> DataFrame:
    """Return each trade with its symbol's rolling count, low, high and sample standard deviation over ``lookback``."""
    prices = trades.select(*EVENT_KEY, "trade_pr")
    units = col("units")
    decimal_units = units.cast(_WIDE_INTEGER)
    bands = trailing_aggregates(
        prices.withColumn("units", price_units(col("trade_pr"))),
        SlicedWindow.fit(prices, keys=SYMBOL_SESSION_KEY),
        lookback,
        window_trades=total(lit(1)),
        low=least(units),
        high=greatest(units),
        sum=total(decimal_units),
        squares=total(decimal_units * decimal_units),
    )
    # Shift the exact sums by the window's low before casting to double, so constant prices have exactly zero variance.
    shifted = bands.withColumns(
        {
            "sum": expr("double(sum - low * CAST(window_trades AS DECIMAL(20)))"),
            "squares": expr(
                "double((squares - low * sum) - low * (sum - low * CAST(window_trades AS DECIMAL(20))))"
            ),
        }
    )
    variance = expr(
        "try_divide(squares - sum * sum / window_trades, window_trades - 1)"
    )
    return shifted.select(
        *prices.columns,
        "window_trades",
        price_from_units(col("low")).alias("low_pr"),
        price_from_units(col("high")).alias("high_pr"),
        (sqrt(variance) / UNITS_PER_PRICE).alias("stddev_pr"),
    )


def compute_exponential_average(
    trades: DataFrame, half_life: timedelta = HALF_HOUR
) -> DataFrame:
    """Compute the exponential moving average price per symbol and timestamp, with weights halving every ``half_life``.

    Uses forward decay: instead of decaying all earlier weights at every trade, later trades get exponentially larger
    ones, which turns the recurrence into running sums. To avoid overflow, the weights reset in each epoch of 480
    half-lives (the ``era`` column), and each epoch is seeded with the previous epoch's rescaled totals.
    """
    epoch_length = _HALF_LIVES_PER_EPOCH * half_life
    window = SlicedWindow.fit(trades, keys=["symbol"]).per_block("era", epoch_length)
    elapsed_half_lives = pmod(micros("event_tm"), lit(epoch_length // MICROSECOND)) / (
        half_life // MICROSECOND
    )
    weighted = trades.select(
        "symbol",
        time_bucket_index("event_tm", epoch_length).alias("era"),
        "event_tm",
        F.pow(2.0, elapsed_half_lives).alias("scale"),
        col("trade_pr").cast("double").alias("price"),
    )
    timestamp_totals = weighted.groupBy("symbol", "era", "event_tm", "scale").agg(
        expr("scale * count(*) AS weight"),
        expr("scale * sum(price) AS amount"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    running_totals = window.evaluate(
        timestamp_totals.unionByName(
            _compute_epoch_carryover(weighted, epoch_length), allowMissingColumns=True
        ),
        weight=total(col("weight")),
        amount=total(col("amount")),
        low=least(col("low")),
        high=greatest(col("high")),
    )
    # Clamp the average so that rounding errors cannot push it outside the range of its input prices.
    ema = "least(greatest(amount / weight, low), high) AS ema_pr"
    return running_totals.filter(isnotnull("scale")).selectExpr(
        "symbol", "event_tm", ema, "weight / scale AS total_weight"
    )


def _compute_epoch_carryover(weighted: DataFrame, epoch_length: timedelta) -> DataFrame:
    """Return the totals per symbol and epoch, rescaled and timestamped at the start of the next epoch."""
    decay_factor = 2.0**-_HALF_LIVES_PER_EPOCH
    carryover = weighted.groupBy("symbol", expr("era + 1").alias("era")).agg(
        (F.sum("scale") * decay_factor).alias("weight"),
        (expr("sum(scale * price)") * decay_factor).alias("amount"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    return carryover.withColumn("event_tm", time_bucket_start("era", epoch_length))
