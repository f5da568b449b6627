"""Interleave sources to match target weights using proportionate-fair (Pfair) scheduling (Baruah et al., 1996).

Each source's documents are shuffled and split into blocks, and the mix has one slot per block. Block ``j`` (zero-based)
of a source with weight ``w`` is released at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``.
Each slot is assigned to the released block with the earliest deadline. No block misses its window, so after any ``t``
slots each source's block count differs from ``w * t`` by less than one.

Weights are exact fractions, so the schedule repeats with a period equal to their common denominator. Scheduling is
sequential, so the driver computes the first period from the source sizes alone, covering only blocks that exist.
Slots for later blocks are derived arithmetically. All per-document work runs in Spark SQL.
"""

import heapq
import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    call_function,
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.columns import unique_column_name
from tickloom.llm.ranking import with_offsets
from tickloom.llm.spans import to_list_array
from tickloom.operators.joins import join_null_safe
from tickloom.sources.scratch import materialize, new_scratch_path

# A lane is the index of a weighted source, ordered by source name.
_NO_LANE = -1

# A turn is a block in the first period. The sizes below set the turns buffered on the driver and packed per Spark row.
_TURN_COLUMNS = ["lane", "turn", "release", "deadline", "slot"]
_HELD_TURNS, _PACKED_TURNS = 2**18, 2**12

_MAX_SLOT = 2**63 - 1


def compute_capped_weights(docs: DataFrame, max_share: float = 0.25) -> DataFrame:
    """Compute a ``weight`` per ``source``: its document count, capped at ``max_share`` of all ``docs``.

    This limits a dominant source regardless of how many small sources there are. If there are so few sources that the
    average size exceeds that share, the cap is the average size. Null sources are treated as a single source.
    """
    if not 0 < max_share <= 1:
        raise ValueError("The share lies above 0 and at most at 1.")
    doc_counts = materialize(docs.groupBy("source").count(), "source-sizes")
    max_weight = doc_counts.agg(
        ceil(greatest(F.sum("count") * max_share, avg("count")))
    ).first()[0]
    return doc_counts.select("source", least("count", lit(max_weight)).alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    block_docs: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Assign each row of ``docs`` a position in a mix that interleaves sources by their relative ``weights``.

    ``weights`` is a mapping or a DataFrame of ``source`` and ``weight``. Every positive weight, however small, is
    applied at its exact decimal value. Raises ``ValueError`` if a source's slots overflow 64 bits. Added columns:

    * ``weight``: the fraction of all slots assigned to the source;
    * ``block`` and ``place``: the source's block of ``block_docs`` documents, and the document's position in it;
    * ``release``, ``deadline`` and ``slot``, with ``release <= slot < deadline``. Source name breaks deadline ties;
    * ``in_mix``: whether the slot comes before any exhausted source is due to release another block. These slots are
      contiguous, and their documents, ordered by ``slot`` and ``place``, form the mix. The rest are left over.

    No rows are dropped or duplicated. A null source is valid and is keyed by ``None``. Documents from a source without
    a positive weight are excluded from the mix and have nulls in the other added columns. Weights for sources without
    documents are ignored. Duplicate rows each get their own position. Ids and texts may be null and only seed the
    shuffle.
    """
    if block_docs < 1:
        raise ValueError("A block holds at least one document.")
    if isinstance(weights, Mapping):
        weights = _to_weights_df(docs.sparkSession, weights)
    lane_col, rank_col, plan_col, turn_col = (
        unique_column_name(docs, name) for name in ("lane", "rank", "plan", "turn")
    )

    plans, turns, cutoff_slot = _build_schedule(
        _join_weights_and_counts(weights, docs.groupBy("source").count()), block_docs
    )
    plan_condition = col("source").eqNullSafe(col(plan_col)["source"])
    with_plans = docs.join(
        plans.select(struct("*").alias(plan_col)), plan_condition, "left"
    )
    with_plans = with_plans.withColumn(
        lane_col, coalesce(col(plan_col)["lane"], lit(_NO_LANE))
    )

    ranked = with_offsets(
        with_plans, rank_col, lane_col, xxhash64(lit(seed), "doc_id", "text"), lit(1)
    )
    block = expr(f"{rank_col} DIV {block_docs}")
    turns_per_period = col(plan_col)["turns"]
    turn_condition = (col(lane_col) == col(turn_col)["lane"]) & (
        coalesce(block % turns_per_period, block) == col(turn_col)["turn"]
    )
    scheduled = ranked.join(
        turns.select(struct("*").alias(turn_col)), turn_condition, "left"
    )
    period_start = (
        call_function("div", block, turns_per_period) * col(plan_col)["period"]
    )
    output_columns = {
        "weight": col(plan_col)["weight"],
        "block": when(turns_per_period.isNotNull(), block),
        "place": when(turns_per_period.isNotNull(), col(rank_col) % block_docs),
        **{
            name: period_start + col(turn_col)[name]
            for name in ("release", "deadline", "slot")
        },
        "in_mix": coalesce(
            period_start + col(turn_col)["slot"] < cutoff_slot, lit(False)
        ),
    }
    return scheduled.withColumns(output_columns).drop(
        lane_col, rank_col, plan_col, turn_col
    )


def _to_weights_df(
    spark: SparkSession, weights: Mapping[str | None, float]
) -> DataFrame:
    source_array = lit(list(weights)).cast("array<string>").alias("source")
    weight_array = (
        lit([float(weight) for weight in weights.values()])
        .cast("array<double>")
        .alias("weight")
    )
    return spark.range(1).select(inline(arrays_zip(source_array, weight_array)))


def _join_weights_and_counts(weights: DataFrame, doc_counts: DataFrame) -> DataFrame:
    """Return each ``source`` that has both a positive, finite ``weight`` and a document ``count``."""
    valid_weights = weights.select("source", col("weight").cast("double")).filter(
        "weight > 0 AND weight < double('inf')"
    )
    return join_null_safe(
        valid_weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        doc_counts,
        ["source"],
    )


def _build_schedule(
    sources: DataFrame, block_docs: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return per-source plans, all turns, and the first slot where an exhausted source is due to release a block."""
    spark = sources.sparkSession
    table = sources.toArrow().sort_by("source", null_placement="at_start")
    shares = _to_integer_shares(table["weight"].to_pylist())
    period = sum(shares)
    block_counts = [-(-count // block_docs) for count in table["count"].to_pylist()]
    end_slots = [count * period // share for count, share in zip(block_counts, shares)]
    if max(end_slots, default=0) >= _MAX_SLOT:
        raise ValueError(
            "A weight is too small for the slots of its source to fit in 64 bits."
        )
    turn_counts = list(map(min, block_counts, shares))
    plans = {
        "source": table["source"],
        "lane": np.arange(len(shares)),
        "weight": pa.array([share / period for share in shares], pa.float64()),
        "turns": pa.array(turn_counts, pa.int64()),
        # Clamping is safe: if the period overflows 64 bits, every block falls within the first period.
        "period": np.full(len(shares), min(period, _MAX_SLOT)),
    }
    turns = _materialise_turns(spark, _earliest_deadline_first(shares, turn_counts))
    return (
        materialize(spark.createDataFrame(pa.table(plans)), "lanes"),
        turns,
        min(end_slots, default=0),
    )


def _to_integer_shares(weights: list[float]) -> list[int]:
    """Scale ``weights`` to the smallest integers with the same ratios."""
    ratios = [Fraction(repr(weight)) for weight in weights]
    divisor = Fraction(
        math.gcd(*(ratio.numerator for ratio in ratios)),
        math.lcm(*(ratio.denominator for ratio in ratios)),
    )
    return [ratio // divisor for ratio in ratios]


def _earliest_deadline_first(
    shares: list[int], turn_counts: list[int]
) -> Iterator[tuple[int, ...]]:
    """Yield the first ``turn_counts[lane]`` turns of each lane, in slot order."""
    period, slot = sum(shares), 0
    pending = [(0, lane, 0) for lane in range(len(shares))]
    ready = []
    while pending or ready:
        if not ready:
            slot = max(slot, pending[0][0])
        while pending and pending[0][0] <= slot:
            release, lane, turn = heapq.heappop(pending)
            heapq.heappush(
                ready, (-(-(turn + 1) * period // shares[lane]), lane, turn, release)
            )
        deadline, lane, turn, release = heapq.heappop(ready)
        yield lane, turn, release, deadline, slot
        slot += 1
        if turn + 1 < turn_counts[lane]:
            heapq.heappush(
                pending, ((turn + 1) * period // shares[lane], lane, turn + 1)
            )


def _materialise_turns(
    spark: SparkSession, turns: Iterator[tuple[int, ...]]
) -> DataFrame:
    """Write ``turns`` to scratch Parquet files in batches and read them back as a DataFrame."""
    path = new_scratch_path(spark, "turns")
    while True:
        batch = np.fromiter(islice(turns, _HELD_TURNS), (np.int64, len(_TURN_COLUMNS)))
        offsets = np.append(np.arange(0, len(batch) + 1, _PACKED_TURNS), len(batch))
        packed = pa.table(
            {
                name: to_list_array(values.copy(), offsets)
                for name, values in zip(_TURN_COLUMNS, batch.T)
            }
        )
        df = spark.createDataFrame(packed).select(inline(arrays_zip(*_TURN_COLUMNS)))
        df.write.mode("append").parquet(path)
        if len(batch) < _HELD_TURNS:
            return spark.read.schema(df.schema).parquet(path)
