"""Tests for feed parsing: accepted lines, parsed values and reject reasons. All input lines are synthetic."""

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.builders import frame, make_quote, make_trade
from tickloom.quality.feeds import profile_json_keys
from tickloom.schema import LINE_SCHEMA, QUOTE_VALUES, TICK_COLUMNS

A_TRADE = make_trade("10:00:00.5", "78.59")
A_QUOTE = make_quote("10:00:01", 20.15, 20.25)


def test_key_profile_classifies_quoted_json_values_as_strings(spark):
    line = r'{"a": "1", "b": 1e3, "c": "{\"", "d": {"e": 1}, "f": [], "g": null, "h": false, "a": "null", "b": "x"}'
    profile = profile_json_keys(
        frame([{"file_path": "json/day/f", "raw_line": line}], LINE_SCHEMA)
    ).collect()
    expected_types = {
        "a": "string",
        "b": "string",
        "c": "string",
        "d": "object",
        "f": "array",
        "g": "null",
        "h": "boolean",
    }
    assert sorted(
        (row.json_key, row.value_type, row.line_count) for row in profile
    ) == [(*item, 1) for item in expected_types.items()]


def reference_parse_field(column: str, raw_value: str | None) -> object:
    """Parse a raw field value. Raise ValueError if it is invalid for the column."""
    if column in ("rec_type", "symbol", "exchange"):
        return raw_value
    if column.endswith(("_dt", "_tm")):
        time_pattern = (
            r" (\d\d?):(\d\d?):(\d\d?)\.(\d{1,6})" if column.endswith("_tm") else ""
        )
        if not (
            match := re.fullmatch(
                r"(\d{4})-(\d\d?)-(\d\d?)" + time_pattern, raw_value, re.ASCII
            )
        ):
            raise ValueError(raw_value)
        timestamp = datetime(*map(int, match.groups()[:6]))
        return (
            timestamp.replace(microsecond=int(match[7].ljust(6, "0")))
            if time_pattern
            else timestamp.date()
        )
    number_pattern = (
        r"(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?" if column.endswith("_pr") else r"\d+"
    )
    limit = (
        10**12
        if column.endswith("_pr")
        else 2**31 if column.endswith("_size") else 2**63
    )
    if (
        not re.fullmatch(rf" *[+-]?{number_pattern} *", raw_value, re.ASCII)
        or not -limit <= Decimal(raw_value) < limit
    ):
        raise ValueError(raw_value)
    return Decimal(raw_value).quantize(Decimal("0.000001"), ROUND_HALF_UP)


def reference_parse_record(raw_fields: dict[str, str | None]) -> dict | str:
    """Parse the fields present in a line into a tick, or return the reject reason."""
    rec_type = raw_fields.get("rec_type")
    if rec_type not in ("T", "Q"):
        return "missing_field" if rec_type is None else "unknown_type"
    numeric_columns = [
        "event_seq_nb",
        *(["trade_pr"] if rec_type == "T" else QUOTE_VALUES),
    ]
    reject_reasons = {
        "trade_dt": "bad_date",
        "event_tm": "bad_timestamp",
        "arrival_tm": "bad_timestamp",
    }
    reject_reasons |= dict.fromkeys(numeric_columns, "bad_number")
    if not {"symbol", "exchange"} <= raw_fields.keys() or any(
        raw_fields.get(column) is None for column in reject_reasons
    ):
        return "missing_field"
    tick = dict.fromkeys(TICK_COLUMNS)
    for column in (*reject_reasons, "rec_type", "symbol", "exchange"):
        try:
            tick[column] = reference_parse_field(column, raw_fields[column])
        except ValueError:
            return reject_reasons[column]
    return tick
