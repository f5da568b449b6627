"""Synthetic market data. Low-cardinality timestamps, sequence numbers and prices make ties and boundary cases common."""

import json
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pyarrow.parquet as pq

from tests.builders import at
from tickloom.schema import (
    TICK_COLUMNS,
    TICK_VALUES,
    TRADE,
)

STORED_SESSIONS = [date(2024, 3, day) for day in (7, 8, 11, 14)]
STAGED_SESSIONS = [date(2024, 3, day) for day in (8, 12, 14, 20)]

_SYMBOLS = ["AAA"] * 8 + ["BBB"] * 4 + ["CCC"] * 3 + ["aaa", " AAA", "ÄÖÜ", "", None]
_EXCHANGES = ["X"] * 5 + ["Y"] * 3 + ["Z", "", None]
_TIME_OFFSETS = [
    timedelta(seconds=seconds) for seconds in (0, 0, 0, 1, 5, 10, 60, 300, 600)
]
_SIZES = [100] * 6 + [200, 300, 700, 2**31 - 1, 0, -5]

# Boundary values for each column, and strings that are easily misparsed.
_EXTREME_PRICES = [
    Decimal(price)
    for price in ("999999999999.999999", "-999999999999.999999", "0.000001")
]
_EXTREME_TIMES = [
    datetime.min,
    datetime(1582, 10, 10, 12),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime.max,
]
_EXTREME_TEXTS = [
    "null",
    "NaN",
    "\t",
    "it's",
    "a\\b",
    "\uffee",
    "\U0001f4c8",
    "W" * 300,
]
_EXTREME_VALUES = {
    "trade_dt": [timestamp.date() for timestamp in _EXTREME_TIMES],
    "symbol": _EXTREME_TEXTS,
    "exchange": _EXTREME_TEXTS,
    "event_tm": _EXTREME_TIMES,
    "event_seq_nb": [-(2**63), -1, 2**63 - 1],
    "arrival_tm": [*_EXTREME_TIMES[:-1], datetime(9999, 12, 31)],
    **dict.fromkeys(("trade_pr", "bid_pr", "ask_pr"), _EXTREME_PRICES),
    **dict.fromkeys(("bid_size", "ask_size"), [-(2**31), 2**31 - 1]),
}


def to_csv_line(tick: Mapping) -> str:
    """Serialise ``tick`` as a line in the CSV feed format."""
    common_columns = (
        "trade_dt",
        "arrival_tm",
        "rec_type",
        "symbol",
        "event_tm",
        "event_seq_nb",
        "exchange",
    )
    value_columns = [name for name in TICK_VALUES if tick[name] is not None]
    return ",".join(
        _format_value(tick[name]) or "" for name in (*common_columns, *value_columns)
    )


def _format_value(value: object) -> str | None:
    if isinstance(value, datetime):
        return value.isoformat(" ", "microseconds")
    return None if value is None else str(value)


def _random_price(rng: Random) -> Decimal:
    return rng.choice(
        [
            Decimal(0),
            Decimal(-1),
            Decimal(100),
            *[10 + Decimal(rng.randrange(23)) / 50] * 40,
        ]
    )


def _random_tick(
    rng: Random, rec_type: str, sessions: list[date], extreme_probability: float
) -> dict:
    trade_date = rng.choice(sessions)
    event_tm = at("09:00", trade_date) + timedelta(minutes=30) * rng.choice(
        [-25, 1, 1, 1, 2, 2, *range(16)]
    )
    event_tm += rng.choice(_TIME_OFFSETS) + timedelta(
        microseconds=rng.choice([0, 0, 0, 1])
    )
    bid = _random_price(rng)
    quote_prices = {
        "bid_pr": bid,
        "ask_pr": bid + Decimal(rng.choice([-1, 0, 2, 2, 4, 4, 9])) / 100,
    }
    quote_sizes = {"bid_size": rng.choice(_SIZES), "ask_size": rng.choice(_SIZES)}
    tick = {
        "trade_dt": trade_date,
        "rec_type": rec_type,
        "symbol": rng.choice(_SYMBOLS),
        "exchange": rng.choice(_EXCHANGES),
        "event_tm": event_tm,
        "event_seq_nb": rng.choice([1, 2, 3, 5, 9, 2**40]),
        "arrival_tm": event_tm
        + timedelta(minutes=rng.choice([-1, 0, 1, 1, 2, 20, 3000])),
        **({"trade_pr": bid} if rec_type == TRADE else quote_prices | quote_sizes),
    }
    for name in _EXTREME_VALUES if extreme_probability else ():
        if name in tick and rng.random() < extreme_probability:
            tick[name] = rng.choice(_EXTREME_VALUES[name])
    return dict.fromkeys(TICK_COLUMNS) | tick


def generate_ticks(
    rng: Random,
    rec_type: str,
    count: int,
    sessions: list[date] = STORED_SESSIONS,
    extreme_probability: float = 0.0,
) -> list[dict]:
    """Generate ``count`` random ticks, plus duplicates, corrections and one heavily duplicated tick."""
    ticks = [
        _random_tick(rng, rec_type, sessions, extreme_probability) for _ in range(count)
    ]
    for tick in ticks[: count // 4]:
        source_tick = rng.choice([tick, *rng.choices(ticks, k=2)])
        arrival_tm = tick["arrival_tm"] + timedelta(minutes=rng.choice([0, 1, 5]))
        ticks.append(
            tick
            | {name: source_tick[name] for name in TICK_VALUES}
            | {"arrival_tm": arrival_tm}
        )
    ticks += [tick | {"symbol": "AAA", "exchange": "X"} for tick in ticks[:1]] * (
        count // 10
    )
    # CCC is suspended from trading in the second session, so its previous close must be carried forward.
    ticks = [
        tick
        for tick in ticks
        if (rec_type, tick["symbol"], tick["trade_dt"]) != (TRADE, "CCC", sessions[1])
    ]
    rng.shuffle(ticks)
    return ticks
