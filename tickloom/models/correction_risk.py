"""Predict at first arrival whether a tick will be redelivered."""

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, floor, greatest, lit, log

from tickloom.functions.clock import micros, micros_between
from tickloom.models.logistic import fit_and_score
from tickloom.operators.versions import summarize_arrivals
from tickloom.schema import TICK_KEY
from tickloom.sources.scratch import materialize
from tickloom.sources.table import build_session_filter, get_distinct_sessions

_NUM_HASHED_FEATURES = 4096


def score_correction_risk(ticks: DataFrame) -> DataFrame:
    """Return the predicted ``risk`` and actual ``superseded`` label for each accepted tick in the latest session.

    Features describe the first delivery: exchange, record type, log-scale delay bucket, and whether it was batched
    (inferred from a whole-second arrival time). All are categorical, so training uses counts per combination.
    """
    valid_ticks = ticks.dropna(subset=["trade_dt", "arrival_tm"])
    is_latest_session = build_session_filter(
        sorted(get_distinct_sessions(valid_ticks))[-1:]
    )
    delay_ms = micros_between("event_tm", "first_arrival_tm") / 1000
    features = {
        "venue": col("exchange"),
        "kind": col("rec_type"),
        "delay_class": floor(log(4.0, greatest(delay_ms, lit(1.0)))).cast("string"),
        "is_batched": micros("first_arrival_tm") % 1_000_000 == 0,
    }
    is_superseded = expr("last_arrival_tm > first_arrival_tm")
    labelled_ticks = summarize_arrivals(valid_ticks).withColumns(
        {"superseded": is_superseded, **features}
    )
    train_counts = (
        labelled_ticks.filter(~is_latest_session)
        .groupBy("superseded", *features)
        .agg(count("*").alias("weight"))
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    scored = fit_and_score(
        hasher,
        materialize(train_counts, "risk-counts"),
        labelled_ticks.filter(is_latest_session),
        "superseded",
        "risk",
    )
    return scored.select(*TICK_KEY, "superseded", "risk")
