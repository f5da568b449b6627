"""Test that repairing a malformed line recovers only the exact original tick. All lines are deliberately corrupted."""

import re

from tests.builders import frame, make_quote, make_trade, values
from tests.made_up_market import to_csv_line
from tickloom.plans.repairs import repair_lines
from tickloom.plans.warehouse import QUARANTINE_SCHEMA

# These symbols resemble malformed record types and must not be modified by a repair.
TICKS = [
    make_trade("10:00:05", "9.5", symbol="q"),
    make_quote("10:00:05", 1, 2, symbol=" t"),
]

REPAIRABLE_CORRUPTIONS = [
    lambda line: line.replace("2024-03-", "2024/03/"),
    lambda line: line.replace(" 10:", "T10:"),
    lambda line: line.replace(".000000", ""),
    lambda line: line.replace(".000000", ".000000000"),
    lambda line: re.sub("[TQ]", lambda match: f" {match[0].lower()} ", line),
]
UNREPAIRABLE_CORRUPTIONS = [
    lambda line: line[:70],
    lambda line: line.replace("03-04", "02-30"),
    lambda line: line.replace(".000000", ".0000001"),
    lambda line: line.replace(".000000", ".000000Z"),
    lambda line: re.sub("[TQ]", "H", line),
]


def run_repair(lines: list[tuple[str, str]]):
    return repair_lines(
        frame(
            [{"source": source, "raw_line": line} for source, line in lines],
            QUARANTINE_SCHEMA,
        )
    )


def test_embedded_delimiter_does_not_split_field(spark):
    def replace_field(tick: dict, index: int, value: str) -> list[str]:
        fields = to_csv_line(tick).split(",")
        return [*fields[:index], value, *fields[index + 1 :]]

    comma_cases = [
        (TICKS[0], 7, "1,234.50"),
        (TICKS[1], 10, "1,300"),
        (TICKS[0], 6, "X,5"),
    ]
    quoted_lines = [
        ",".join(f'"{field}"' for field in replace_field(*case)) for case in comma_cases
    ]
    assert run_repair(
        [
            ("csv", line)
            for line in [*quoted_lines, ";".join(replace_field(TICKS[0], 7, "1|5"))]
        ]
    ).isEmpty()
