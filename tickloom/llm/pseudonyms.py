"""Format-preserving pseudonymisation of personal data (PII) in text."""

import io
import re
from collections.abc import Collection
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tickloom.llm.columns import with_arrow_columns
from tickloom.llm.feistel import Cipher
from tickloom.llm.identifiers import IDENTIFIER_TYPES

MIN_KEY_BYTES = 16

_RESULT_SCHEMA = (
    "text string, replaced array<struct<kind: string, start: int, end: int>>"
)
_REPLACED_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def pseudonymise(
    docs: DataFrame, key: bytes, kinds: Collection[str] = tuple(IDENTIFIER_TYPES)
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms, recording the kind and code point range of each in ``replaced``.

    Card numbers, IBANs, social security numbers, phone numbers, IPv4 addresses, dates and email addresses are
    validated (by check digits, ranges or the calendar) and then permuted among the valid values of their format.
    The same applies to credentials of 16 to 256 characters assigned to a name like ``token`` or ``api_key``.
    Invalid values are left unchanged. Punctuation is always preserved, and so is length except for written-out dates.

    A pseudonym depends only on the secret ``key`` and the value, so equal values stay linked across documents and runs
    and distinct values stay distinct, without a shuffle or a lookup table. Anyone with the key can reverse it with
    :func:`depseudonymise`. A null text stays null, with no replacements. Document ids are not used.
    """
    return _replace(docs, key, kinds, reverse=False)


def depseudonymise(
    docs: DataFrame, key: bytes, kinds: Collection[str] = tuple(IDENTIFIER_TYPES)
) -> DataFrame:
    """Reverse :func:`pseudonymise`, given the same ``key`` and ``kinds``.

    Written-out dates are restored without a leading zero. A pseudonym and adjacent digit groups may happen to form a
    valid number together, in which case they are restored incorrectly.
    """
    return _replace(docs, key, kinds, reverse=True)


def _replace(
    docs: DataFrame, key: bytes, kinds: Collection[str], reverse: bool
) -> DataFrame:
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"The key needs at least {MIN_KEY_BYTES} bytes.")
    if not kinds or not set(kinds) <= set(IDENTIFIER_TYPES):
        raise ValueError(f"Choose kinds from {', '.join(IDENTIFIER_TYPES)}.")
    patterns = (
        f"{kind.lead}(?P<{name}>{kind.pattern})"
        for name, kind in IDENTIFIER_TYPES.items()
        if name in kinds
    )
    finder = re.compile("|".join(patterns))
    return with_arrow_columns(
        docs,
        partial(_replace_identifiers, finder, Cipher(key, reverse)),
        _RESULT_SCHEMA,
        make_valid_utf8("text"),
    )


def _replace_identifiers(
    finder: re.Pattern, cipher: Cipher, texts: pa.Array
) -> list[pa.Array]:
    # Prefilter in Arrow, which is much faster than the full regex. Every identifier contains one of these characters.
    is_candidate = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    results = [
        _rewrite(finder, cipher, text) if should_search else (text, [])
        for text, should_search in zip(texts.to_pylist(), is_candidate)
    ]
    rewritten, replaced_spans = zip(*results)
    return [
        pa.array(rewritten, texts.type),
        pa.array(replaced_spans, _REPLACED_ARROW_TYPE),
    ]


def _rewrite(
    finder: re.Pattern, cipher: Cipher, text: str
) -> tuple[str, list[tuple[str, int, int]]]:
    output = io.StringIO(newline="")
    replaced_spans = []
    last_end = 0
    match = finder.search(text)
    while match:
        kind = match.lastgroup
        pseudonym = IDENTIFIER_TYPES[kind].replace(cipher, match[kind])
        if pseudonym is not None:
            output.write(text[last_end : match.start(kind)] + pseudonym)
            replaced_spans.append((kind, output.tell() - len(pseudonym), output.tell()))
            last_end = match.end()
        # An invalid match may overlap a valid one.
        match = finder.search(text, max(last_end, match.start() + 1))
    return output.getvalue() + text[last_end:], replaced_spans
