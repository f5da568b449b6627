"""Data quality checks for ticks that parse successfully but contain implausible market data."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    lower,
    trim,
    when,
)

from tickloom.concurrency import run_concurrently
from tickloom.functions.clock import HALF_HOUR
from tickloom.functions.prices import is_priced_trade
from tickloom.operators.slices import Slices
from tickloom.operators.trailing_histogram import with_trailing_median
from tickloom.schema import (
    EVENT_KEY,
    QUOTE_SCHEMA,
    SYMBOL_SESSION_KEY,
    TEXT,
    build_schema,
)
from tickloom.sources.table import ParquetTable

SUSPECT_SCHEMA = build_schema(QUOTE_SCHEMA, faults=TEXT)

# Maps each fault name to the SQL predicate that detects it, in reporting order.
QUOTE_FAULT_RULES = {
    "no_identity": "coalesce(trim(symbol), '') = '' OR coalesce(trim(exchange), '') = ''",
    "bad_price": "bid_pr <= 0 OR ask_pr <= 0",
    "bad_size": "bid_size <= 0 OR ask_size <= 0",
    "crossed": "ask_pr > 0 AND bid_pr > ask_pr",
    "locked": "ask_pr > 0 AND bid_pr = ask_pr",
}


def with_faults(quotes: DataFrame) -> DataFrame:
    """Add a ``faults`` column with the comma-separated names of the violated rules, empty for a clean quote."""
    return quotes.withColumn(
        "faults",
        concat_ws(
            ",", *(when(expr(QUOTE_FAULT_RULES[f]), f) for f in QUOTE_FAULT_RULES)
        ),
    )


def write_clean_and_suspect_quotes(
    quotes: DataFrame, clean_table: ParquetTable, suspect_table: ParquetTable
) -> None:
    """Overwrite ``clean_table`` with the quotes that pass validation and ``suspect_table`` with those that fail."""
    validated = with_faults(quotes)
    run_concurrently(
        quotes.sparkSession,
        lambda: clean_table.overwrite(validated.filter("faults = ''")),
        lambda: suspect_table.overwrite(validated.filter("faults != ''")),
    )


def find_spikes(
    trades: DataFrame, tolerance: Decimal = Decimal("0.1"), min_trades: int = 5
) -> DataFrame:
    """Return the trades whose relative deviation from the trailing 30-minute median price exceeds ``tolerance``.

    Windows with fewer than ``min_trades`` trades are ignored.
    """
    priced_trades = trades.filter(is_priced_trade()).select(*EVENT_KEY, "trade_pr")
    with_median = with_trailing_median(
        priced_trades, Slices.fit(priced_trades, keys=SYMBOL_SESSION_KEY), HALF_HOUR
    )
    is_outlier = expr("abs(trade_pr - median_pr)") > col("median_pr") * tolerance
    return with_median.filter((col("window_trades") >= min_trades) & is_outlier)


def find_name_variants(tape: DataFrame) -> DataFrame:
    """Find symbols and exchanges that differ from their most common spelling only in case or padding.

    All jobs match names exactly, so ticks with a variant spelling are missing from the canonical name's results.
    """
    names = tape.unpivot([], ["symbol", "exchange"], "field", "spelling").filter(
        isnotnull("spelling")
    )
    spelling_counts = names.groupBy("field", "spelling").agg(
        count("*").alias("row_count")
    )
    normalized = spelling_counts.withColumn("name", lower(trim("spelling")))
    canonical = normalized.groupBy("field", "name").agg(
        expr("min_by(spelling, (-row_count, spelling)) AS usual_spelling"),
        F.max("row_count").alias("usual_count"),
    )
    return (
        normalized.join(canonical, ["field", "name"])
        .filter("spelling != usual_spelling")
        .drop("name")
    )
