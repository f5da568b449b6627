"""Streaming jobs on quotes: best bid and offer, and price movement alerts."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tickloom.functions.prices import is_two_sided
from tickloom.operators.book import (
    book_entry,
    has_symbol_and_exchange,
    with_best_quotes,
)
from tickloom.plans.enrichment import close_lookup
from tickloom.schema import (
    AVERAGE,
    DATE,
    LONG,
    PRICE,
    QUOTE_ORDER,
    SYMBOL_SESSION_KEY,
    TEXT,
    TICK_SCHEMA,
    TIME,
    VENUE_SESSION_KEY,
    build_schema,
)
from tickloom.sources.table import (
    ParquetTable,
    create_batch_table,
    get_distinct_sessions,
)
from tickloom.streaming.job import LiveJob

BEST_QUOTE_SCHEMA = build_schema(
    trade_dt=DATE,
    symbol=TEXT,
    as_of_tm=TIME,
    exchange_count=LONG,
    best_bid_pr=PRICE,
    best_bid_size=LONG,
    best_ask_pr=PRICE,
    best_ask_size=LONG,
)
ALERT_SCHEMA = build_schema(
    trade_dt=DATE,
    symbol=TEXT,
    direction=TEXT,
    first_tm=TIME,
    quote_count=LONG,
    close_pr=AVERAGE,
)
_LATEST_QUOTE_SCHEMA = build_schema(
    TICK_SCHEMA[name] for name in (*VENUE_SESSION_KEY, *QUOTE_ORDER)
)


class LiveBestQuotes(LiveJob):
    """Maintains each symbol's best bid and offer from a quote stream. The state is its latest quote per exchange.

    Each output row includes the ``batch_id`` that last changed its book, so readers can identify changed symbols.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.standing = ParquetTable(
            spark, f"{root}/standing", build_schema(_LATEST_QUOTE_SCHEMA, batch_id=LONG)
        )
        self.best = ParquetTable(
            spark, f"{root}/best", build_schema(BEST_QUOTE_SCHEMA, batch_id=LONG)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        quotes = batch.filter(has_symbol_and_exchange()).selectExpr(
            *_LATEST_QUOTE_SCHEMA.names, f"{batch_id}L AS batch_id"
        )
        sessions = get_distinct_sessions(quotes)

        def upsert_quotes(existing: DataFrame) -> DataFrame:
            # Break ties in favor of the existing quote so that a duplicate does not count as a change.
            latest_quote = max_by(
                struct(*QUOTE_ORDER, "batch_id"), struct(*QUOTE_ORDER, -col("batch_id"))
            )
            latest_by_venue = (
                existing.union(quotes)
                .groupBy(*VENUE_SESSION_KEY)
                .agg(latest_quote.alias("quote"))
            )
            return latest_by_venue.select(*VENUE_SESSION_KEY, "quote.*")

        self.standing.update(upsert_quotes, sessions)
        books = (
            self.standing.read(sessions)
            .groupBy(*SYMBOL_SESSION_KEY)
            .agg(
                F.max("event_tm").alias("as_of_tm"),
                count("*").alias("exchange_count"),
                collect_list(book_entry()).alias("book"),
                F.max("batch_id").alias("batch_id"),
            )
        )
        self.best.replace_partitions(with_best_quotes(books))

    def result(self) -> DataFrame:
        return self.best.read().drop("batch_id")


class MovementAlerts(LiveJob):
    """Raises one alert per symbol, session and direction when quotes move more than ``threshold`` from the prior close."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        closes: DataFrame,
        threshold: Decimal = Decimal("0.05"),
    ):
        super().__init__(spark, root)
        self.closes = closes
        self.limit = threshold
        self.raised = create_batch_table(
            spark, f"{root}/raised", ALERT_SCHEMA, "trade_dt"
        )
        self.alerts = ParquetTable(spark, f"{root}/alerts", ALERT_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        quotes = batch.filter(is_two_sided())
        prior_closes = close_lookup(quotes, self.closes).filter("close_pr > 0")
        is_up_move = col("bid_pr") > col("close_pr") * (1 + self.limit)
        is_down_move = col("ask_pr") < col("close_pr") * (1 - self.limit)
        alert_columns = {
            "direction": when(is_up_move, "up").otherwise("down"),
            "first_tm": col("event_tm"),
            "quote_count": lit(1),
        }
        quote_alerts = (
            quotes.join(prior_closes, list(SYMBOL_SESSION_KEY))
            .filter(is_up_move | is_down_move)
            .withColumns(alert_columns)
        )
        self.raised.replace_partitions(
            _aggregate_alerts(quote_alerts).withColumn("batch_id", lit(batch_id))
        )
        self.alerts.replace_partitions(
            _aggregate_alerts(self.raised.read(get_distinct_sessions(prior_closes)))
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def _aggregate_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(*SYMBOL_SESSION_KEY, "direction").agg(
        F.min("first_tm").alias("first_tm"),
        F.sum("quote_count").alias("quote_count"),
        min_by("close_pr", "first_tm").alias("close_pr"),
    )
