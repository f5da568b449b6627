"""Arithmetic on wall-clock timestamps that does not depend on the session's time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, lit, pmod

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(moment: datetime) -> Column:
    """A timestamp literal without a zone."""
    return expr(f"TIMESTAMP_NTZ'{moment.isoformat(sep=' ')}'")


def calendar_day(day: date) -> Column:
    """A date literal. ``lit`` cannot pass years before 1000, which a feed may well deliver."""
    return expr(f"DATE'{day}'")


def interval(span: timedelta) -> Column:
    """An interval literal."""
    return expr(f"INTERVAL {span // MICROSECOND} MICROSECONDS")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end``.

    ``timestampdiff`` and ``unix_micros`` pass through the session's zone and are an hour off when clocks change.
    """
    return call_function(
        "div", _to_column(end) - _to_column(start), interval(MICROSECOND)
    )


def micros(time: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 on the wall clock."""
    return micros_between(timestamp_ntz_literal(EPOCH), time)


def time_bucket_index(time: Column | str, width: timedelta) -> Column:
    """The number of the clock-aligned block of ``width`` that holds ``time``, its start included."""
    # Counting from year 1 keeps the dividend positive, so that the division rounds down.
    blocks_before_epoch = (EPOCH - datetime.min) // width
    elapsed = _to_column(time) - timestamp_ntz_literal(
        EPOCH - blocks_before_epoch * width
    )
    return call_function("div", elapsed, interval(width)) - blocks_before_epoch


def time_bucket_start(number: Column | str, width: timedelta) -> Column:
    """The instant at which a block numbered by :func:`block_number` begins."""
    return timestamp_ntz_literal(EPOCH) + interval(width) * _to_column(number)


def floor_time(time: Column | str, width: timedelta) -> Column:
    """The start of the clock-aligned block of ``width`` that holds ``time``."""
    return time_bucket_start(time_bucket_index(time, width), width)


def bucket_minute_of_day(time: Column | str, width: timedelta) -> Column:
    """The start of the block of ``width`` that holds ``time``, in minutes after midnight."""
    return (
        pmod(time_bucket_index(time, width), lit(DAY // width)) * (width // MINUTE)
    ).cast("int")
