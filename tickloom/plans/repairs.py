"""Repair quarantined lines that have only formatting errors.

Repairs never infer values: lines that are truncated, contain an invalid date or specify a time zone stay rejected.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, regexp_replace, struct, when

from tickloom.operators.parsing import parse_feeds
from tickloom.schema import QUOTE, TICK_COLUMNS, TRADE
from tickloom.sources.feeds import CSV, JSON


class RepairRule(NamedTuple):
    """A regex rule that replaces every match of ``pattern`` in lines matching ``only_in``."""

    pattern: str
    replacement: str
    only_in: str = ""


# Normalize date slashes, the T separator, missing fractional seconds and trailing zeros beyond microsecond precision.
_TIME_REPAIR_RULES = (
    RepairRule(r"(\d{4})/(\d\d?)/(\d\d?)", "$1-$2-$3"),
    RepairRule(r"(-\d\d?)T(\d\d?:)", "$1 $2"),
    RepairRule(r'( \d\d?:\d\d?:\d\d?)(?=[,"])', "$1.0"),
    RepairRule(r'(:\d\d?\.\d{6})0+(?=[,"])', "$1"),
)

# An optionally quoted field with no embedded commas or quotes. Unquoting any other field would change its value.
_SIMPLE_FIELD_PATTERN = r'(?>"[^",]*"|[^",]*)'

# Each source's rules run in order: fix punctuation, normalize padded or lowercase record types, then fix timestamps.
# Only the character that ends a line's first field is treated as its delimiter.
REPAIR_RULES = {
    CSV: (
        *(
            RepairRule(
                f"[{delimiter}]", ",", only_in=rf"\A[^,;|\t]*[{delimiter}][^,]*\z"
            )
            for delimiter in ";|\t"
        ),
        RepairRule(
            '"',
            "",
            only_in=rf'\A(?="){_SIMPLE_FIELD_PATTERN}(?:,{_SIMPLE_FIELD_PATTERN})*+\z',
        ),
        *(
            RepairRule(rf"\A([^,]*,[^,]*), *(?i:{rec_type}) *,", f"$1,{rec_type},")
            for rec_type in (TRADE, QUOTE)
        ),
        *_TIME_REPAIR_RULES,
    ),
    JSON: (
        RepairRule("'", '"', only_in=r'\A[^"]*\z'),
        RepairRule(r"\A\[(.*)]\z", "$1"),
        *(
            RepairRule(
                rf'("event_type"\s*:\s*)" *(?i:{rec_type}) *"', f'$1"{rec_type}"'
            )
            for rec_type in (TRADE, QUOTE)
        ),
        *_TIME_REPAIR_RULES,
    ),
}


def repair_lines(quarantine: DataFrame) -> DataFrame:
    """Return the quarantined rows that pass validation after repair, with ``repaired_line`` and the parsed tick."""
    parsed = parse_feeds(
        {source: _apply_repair_rules(quarantine, source) for source in REPAIR_RULES}
    )
    return parsed.filter(isnull("reject_reason")).select(
        "rejected.*", col("raw_line").alias("repaired_line"), *TICK_COLUMNS
    )


def _apply_repair_rules(quarantine: DataFrame, source: str) -> DataFrame:
    line = col("raw_line")
    lines = quarantine.filter(col("source") == source).select(
        struct(*quarantine.columns).alias("rejected"), line
    )
    for rule in REPAIR_RULES[source]:
        repaired_line = regexp_replace(line, rule.pattern, rule.replacement)
        lines = lines.withColumn(
            "raw_line", when(line.rlike(rule.only_in), repaired_line).otherwise(line)
        )
    return lines
