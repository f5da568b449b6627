"""Helpers for building synthetic tick data in tests."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, time
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schema import (
    QUOTE,
    QUOTE_SCHEMA,
    TICK_COLUMNS,
    TICK_SCHEMA,
    TRADE,
    TRADE_SCHEMA,
)

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2024, 3, day) for day in (4, 5, 6, 7))


def at(time_of_day: str, trade_date: date = MONDAY) -> datetime:
    """Combine an ISO time such as ``10:00:30.5`` with ``trade_date`` into a timestamp."""
    return datetime.combine(trade_date, time.fromisoformat(time_of_day))


def _build_tick(
    record_type: str,
    event_time: str,
    trade_date: date,
    arrives: str | None,
    columns: Mapping,
) -> dict:
    defaults = {
        "trade_dt": trade_date,
        "rec_type": record_type,
        "symbol": "AAA",
        "exchange": "X",
        "event_seq_nb": 1,
    }
    timestamps = {
        "event_tm": at(event_time, trade_date),
        "arrival_tm": at(arrives or event_time, trade_date),
    }
    return dict.fromkeys(TICK_COLUMNS) | defaults | timestamps | dict(columns)


def make_trade(
    event_time: str,
    price: float | str,
    trade_date: date = MONDAY,
    arrives: str | None = None,
    **columns,
) -> dict:
    """Build a trade record. Defaults to AAA on exchange X with no arrival delay; ``columns`` overrides any field."""
    return _build_tick(
        TRADE,
        event_time,
        trade_date,
        arrives,
        {"trade_pr": Decimal(str(price)), **columns},
    )


def make_quote(
    event_time: str,
    bid: float,
    ask: float,
    trade_date: date = MONDAY,
    arrives: str | None = None,
    **columns,
) -> dict:
    """Build a quote record with bid and ask sizes of 100 and the same defaults as :func:`make_trade`."""
    quote_fields = {
        "bid_pr": Decimal(str(bid)),
        "bid_size": 100,
        "ask_pr": Decimal(str(ask)),
        "ask_size": 100,
    }
    return _build_tick(QUOTE, event_time, trade_date, arrives, quote_fields | columns)


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from ``rows``, keeping only the columns in ``schema``."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(rows: Iterable[Mapping], schema: StructType | str = TICK_SCHEMA) -> DataFrame:
    """Create a DataFrame from ``rows`` using the active Spark session."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return SparkSession.active().createDataFrame(make_arrow_table(rows, schema), schema)


def make_trades_df(*rows: Mapping) -> DataFrame:
    """Create a DataFrame with the trade schema."""
    return frame(rows, TRADE_SCHEMA)


def make_quotes_df(*rows: Mapping) -> DataFrame:
    """Create a DataFrame with the quote schema."""
    return frame(rows, QUOTE_SCHEMA)


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` into a sorted list, nulls first: scalars for one column, tuples for several."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def write_feed_file(directory: Path, filename: str, lines: Iterable[str]) -> None:
    """Write ``lines`` to the text file ``filename`` under ``directory``."""
    path = directory / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def list_parquet_files(directory: Path | str) -> set[Path]:
    """Return all Parquet part files under ``directory``. Spark generates new file names on every write."""
    return set(Path(directory).rglob("part-*.parquet"))
