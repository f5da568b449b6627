"""Tick schemas, keys and sort orders shared by all jobs."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRADE, QUOTE, BAD = "T", "Q", "B"

DATE = DateType()
TIME = TimestampNTZType()
TEXT = StringType()
INT = IntegerType()
LONG = LongType()
PRICE = DecimalType(18, 6)
MIDPOINT = DecimalType(19, 7)
AVERAGE = DecimalType(22, 10)
MOVEMENT = DecimalType(23, 10)


def build_schema(
    base_fields: Iterable[StructField] = (), **columns: DataType
) -> StructType:
    """Build a schema from ``base_fields`` followed by nullable ``columns``."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


TICK_SCHEMA = build_schema(
    trade_dt=DATE,
    rec_type=TEXT,
    symbol=TEXT,
    exchange=TEXT,
    event_tm=TIME,
    event_seq_nb=LONG,
    arrival_tm=TIME,
    trade_pr=PRICE,
    bid_pr=PRICE,
    bid_size=INT,
    ask_pr=PRICE,
    ask_size=INT,
)
TICK_COLUMNS = tuple(TICK_SCHEMA.names)

# A tick's natural key, and the value columns that a later delivery may update.
TICK_KEY = ("trade_dt", "rec_type", "symbol", "exchange", "event_tm", "event_seq_nb")
QUOTE_VALUES = ("bid_pr", "bid_size", "ask_pr", "ask_size")
TICK_VALUES = ("trade_pr", *QUOTE_VALUES)

# A tick's natural key in a table with a single record type.
EVENT_KEY = ("trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb")

TRADE_SCHEMA = build_schema(
    field for field in TICK_SCHEMA if field.name not in QUOTE_VALUES
)
QUOTE_SCHEMA = build_schema(field for field in TICK_SCHEMA if field.name != "trade_pr")
LINE_SCHEMA = build_schema(file_path=TEXT, raw_line=TEXT)
JOB_STATUS_SCHEMA = build_schema(job_id=TEXT, status=TEXT, updated_time=TIME)

# Grouping keys. Symbol comes first because Spark sorts fastest when the leading column has the highest cardinality.
SYMBOL_SESSION_KEY = ("symbol", "trade_dt")
VENUE_SESSION_KEY = ("symbol", "trade_dt", "exchange")

# Total orderings within a group: among ticks with the same timestamp, the one that sorts last counts as the latest.
TRADE_ORDER = ("event_tm", "event_seq_nb", "trade_pr")
QUOTE_ORDER = ("event_tm", "event_seq_nb", *QUOTE_VALUES)
