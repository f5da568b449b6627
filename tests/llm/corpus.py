"""Helpers for building small document DataFrames. All texts are synthetic test data."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "a",
    "\x00",
    "Straße  ÉCOLE x y 日本語のテキスト 😀😀 \U0001d518",
    "same same same same same same same",
    "x" * 3000,
    "one line\r\none line\r\n\r\none line",
]


def generate_text(seed: int, num_words: int, words_per_line: int = 10**9) -> str:
    """Generate text from random words, so that different seeds share no phrases."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 9)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def with_words_changed(text: str, count: int, seed: int) -> str:
    """Return ``text`` with ``count`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), count):
        words[index] = generate_text(seed * 10_000 + index, 1)
    return " ".join(words)


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with at most three partitions."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_passthrough_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add literal columns whose values equal their names, including one whose name requires quoting."""
    return df.withColumns({name: lit(name) for name in (*column_names, "odd.name")})


def has_passthrough_columns(rows: Iterable, *column_names: str) -> bool:
    """Return whether the columns added by :func:`with_passthrough_columns` are unchanged."""
    return all(
        row[name] == name for row in rows for name in (*column_names, "odd.name")
    )


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
