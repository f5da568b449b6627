"""Exact price arithmetic and validity predicates for trade and quote prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, expr, when

from tickloom.schema import AVERAGE, MIDPOINT, PRICE

UNITS_PER_PRICE = 10**PRICE.scale

# Spark divides a sum of prices to 16 decimal places. Rounding that to ten places is exact below this row count.
_SAFE_DIVISOR = 1_000_000


def is_priced_trade() -> Column:
    """Check that a trade has a non-null symbol and a positive price."""
    return expr("symbol IS NOT NULL AND trade_pr > 0")


def is_two_sided() -> Column:
    """Check that a quote has a non-null symbol and a positive bid no greater than its ask."""
    return expr("symbol IS NOT NULL AND bid_pr > 0 AND bid_pr <= ask_pr")


def has_depth() -> Column:
    """Check that a quote is two-sided and has positive bid and ask sizes."""
    return is_two_sided() & expr("bid_size > 0 AND ask_size > 0")


def midpoint(low: Column, high: Column) -> Column:
    """Return the exact midpoint of two prices."""
    return ((low + high) * expr("0.5")).cast(MIDPOINT)


def price_units(price: Column) -> Column:
    """Convert a price to an integer number of millionths."""
    return (price * UNITS_PER_PRICE).cast("long")


def price_from_units(units: Column) -> Column:
    """Convert integer millionths to a price. Inverse of :func:`price_units`."""
    return (units * expr("0.000001")).cast(PRICE)


def price_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two prices as a double. Dividing integer units ensures equal ratios give equal doubles."""
    return price_units(numerator) / price_units(denominator)


def relative_spread(bid: Column, ask: Column) -> Column:
    """Return the bid-ask spread as a fraction of the midpoint."""
    return price_ratio(ask - bid, ask + bid) * 2


def depth() -> Column:
    """Return the sum of a quote's bid and ask sizes."""
    return expr("CAST(bid_size AS BIGINT) + ask_size")


def size_imbalance() -> Column:
    """Return a quote's size imbalance, from -1 (all size on the ask) to 1 (all size on the bid)."""
    return expr("CAST(bid_size AS BIGINT) - ask_size") / depth()


def mean_price(total: Column, count: Column) -> Column:
    """Return ``total / count``, rounded half away from zero to ten decimal places, for any ``count``."""
    total = total.cast("decimal(28,6)")
    integer_part = call_function("div", total, count)
    fraction = F.round(
        (total - integer_part * count).cast(PRICE) / count, AVERAGE.scale
    )
    return when(count < _SAFE_DIVISOR, (total / count).cast(AVERAGE)).otherwise(
        (integer_part + fraction).cast(AVERAGE)
    )
