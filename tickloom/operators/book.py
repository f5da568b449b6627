"""Quote books: arrays holding a symbol's prevailing quote on each exchange at a given timestamp.

Each of the most active exchanges gets its own column, and a single window pass forward-fills them all. Any remaining
exchanges, such as misspelt ones, share an overflow column holding a smaller book that is computed only when one of
them quotes. Books may contain nulls.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from tickloom.operators.asof import asof_join
from tickloom.operators.measures import Frame, Measure, lead, greatest
from tickloom.operators.sliced_window import SlicedWindow
from tickloom.schema import QUOTE_ORDER, SYMBOL_SESSION_KEY, VENUE_SESSION_KEY

MAX_EXCHANGE_COLUMNS = 32

_SNAPSHOT_KEY = [*SYMBOL_SESSION_KEY, "event_tm"]


def has_symbol_and_exchange() -> Column:
    """Return whether a tick's symbol and exchange are both non-null."""
    return expr("symbol IS NOT NULL AND exchange IS NOT NULL")


def book_entry() -> Column:
    """Build a book entry struct from a quote. Later quotes sort higher, and a withdrawn side has a null live price."""
    live_prices = [
        f"IF({side}_pr > 0 AND {side}_size > 0, {side}_pr, NULL) AS live_{side}"
        for side in ("bid", "ask")
    ]
    return struct(*QUOTE_ORDER, *map(expr, live_prices), "exchange")


def best_prices() -> dict[str, Column]:
    """Return expressions for the highest live bid and lowest live ask in the ``book`` column."""
    return {
        "best_bid_pr": array_max("book.live_bid"),
        "best_ask_pr": array_min("book.live_ask"),
    }


def with_best_quotes(books: DataFrame) -> DataFrame:
    """Add each side's best price and the total size at that price. Both are null if the side has no live quote."""
    sizes = {
        f"best_{side}_size": expr(
            f"aggregate(book, IF(best_{side}_pr IS NULL, NULL, 0L),"
            f" (shares, entry) -> IF(entry.live_{side} = best_{side}_pr, shares + entry.{side}_size, shares))"
        )
        for side in ("bid", "ask")
    }
    return books.withColumns(best_prices()).withColumns(sizes)


def build_book_snapshots(quotes: DataFrame) -> DataFrame:
    """Return the updated ``book`` per symbol, session and quote timestamp, with the next timestamp as ``until_tm``."""
    quotes = quotes.filter(has_symbol_and_exchange()).select(
        *VENUE_SESSION_KEY, *QUOTE_ORDER
    )
    window = SlicedWindow.fit(quotes, keys=SYMBOL_SESSION_KEY, order=QUOTE_ORDER)
    books = _with_book(
        window.count_copies(quotes),
        window,
        Frame.THROUGH,
        until_tm=lead(col("event_tm")),
    )
    return books.filter("until_tm IS DISTINCT FROM event_tm").select(
        *_SNAPSHOT_KEY, "until_tm", "book"
    )


def with_prior_book(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add the ``book`` for each trade's symbol and session, using quotes strictly before its ``event_tm``."""
    quotes = quotes.filter(has_symbol_and_exchange()).select(
        *VENUE_SESSION_KEY, *QUOTE_ORDER
    )
    window = SlicedWindow.fit(trades, quotes, keys=SYMBOL_SESSION_KEY)
    ticks = trades.withColumn("_asks", lit(True)).unionByName(
        quotes, allowMissingColumns=True
    )
    return (
        _with_book(ticks, window, Frame.BEFORE)
        .filter("_asks")
        .select(*trades.columns, "book")
    )


def _with_book(
    ticks: DataFrame, window: SlicedWindow, frame: Frame, **extra_measures: Measure
) -> DataFrame:
    """Add ``book`` and ``extra_measures`` to ``ticks``, which holds quotes plus any null-bid rows that need a book."""
    is_quote = isnotnull("bid_pr")
    exchange = col("exchange")
    entry = book_entry()
    quote_counts = (
        ticks.filter(is_quote)
        .groupBy(exchange)
        .count()
        .orderBy(desc("count"), exchange)
    )
    ranked_exchanges = [
        row.exchange for row in quote_counts.take(MAX_EXCHANGE_COLUMNS + 1)
    ]
    top_exchanges = ranked_exchanges[:MAX_EXCHANGE_COLUMNS] or [None]
    latest_quotes = {
        f"_standing_{index}": greatest(
            when(is_quote & (exchange == name), entry), frame
        )
        for index, name in enumerate(top_exchanges)
    }
    book = array(*latest_quotes)
    if len(ranked_exchanges) > MAX_EXCHANGE_COLUMNS:
        overflow_books = _build_books_by_lookup(
            ticks.filter(is_quote & ~exchange.isin(top_exchanges))
        )
        ticks = ticks.unionByName(
            window.settled(overflow_books), allowMissingColumns=True
        )
        latest_quotes["_others"] = greatest(col("_others"), frame)
        book = concat(book, coalesce("_others.book", array()))
    return window.evaluate(ticks, **latest_quotes, **extra_measures).withColumn(
        "book", book
    )


def _build_books_by_lookup(quotes: DataFrame) -> DataFrame:
    """Build the ``_others`` book with an as-of lookup of each of the symbol's exchanges at every quote timestamp."""
    venues = quotes.select(*VENUE_SESSION_KEY).distinct()
    lookup_keys = (
        quotes.select(*_SNAPSHOT_KEY).distinct().join(venues, list(SYMBOL_SESSION_KEY))
    )
    entries = quotes.select(*VENUE_SESSION_KEY, "event_tm", book_entry().alias("entry"))
    matches = asof_join(
        lookup_keys,
        SlicedWindow.fit(lookup_keys, quotes, keys=VENUE_SESSION_KEY),
        standing=entries,
    )
    book = collect_list("standing.entry").alias("book")
    return matches.groupBy(*_SNAPSHOT_KEY).agg(
        struct("event_tm", book).alias("_others")
    )
