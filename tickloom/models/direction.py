"""Models that predict the next midpoint move from quoted size imbalance."""

from datetime import timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnotnull, lit, struct

from tickloom.functions.clock import MINUTE, time_bucket_index, time_bucket_start
from tickloom.functions.prices import has_depth, price_units, size_imbalance
from tickloom.functions.regression import fit_linear_regression
from tickloom.microstructure.quoting import BASIS_POINTS, build_quote_window
from tickloom.models.logistic import fit_and_score
from tickloom.operators.measures import lead
from tickloom.operators.quantiles import middle_values, with_ranks
from tickloom.operators.sliced_window import SlicedWindow
from tickloom.schema import SYMBOL_SESSION_KEY
from tickloom.sources.scratch import materialize
from tickloom.sources.table import build_session_filter, get_distinct_sessions

MIN_OBSERVATIONS = 10

_FEATURES = ["mean_imbalance", "late_imbalance", "late_drift", "log_quotes"]


def _doubled_midpoint_units() -> Column:
    return price_units(expr("bid_pr + ask_pr"))


def fit_imbalance_regressions(quotes: DataFrame) -> DataFrame:
    """For each symbol, regress the next same-exchange midpoint change (in basis points) on size imbalance."""
    deduplicated, window = build_quote_window(quotes.filter(has_depth()))
    last_per_timestamp = window.evaluate(
        deduplicated, next_tm=lead(col("event_tm"))
    ).filter("next_tm IS DISTINCT FROM event_tm")
    return (
        window.evaluate(
            last_per_timestamp.withColumn("mid", _doubled_midpoint_units()),
            next_mid=lead(col("mid")),
        )
        .filter(isnotnull("next_mid"))
        .withColumns(
            {
                "imbalance": size_imbalance(),
                "change": expr("(next_mid - mid) / mid") * BASIS_POINTS,
            }
        )
        .groupBy("symbol")
        .agg(
            count("*").alias("observations"),
            *fit_linear_regression("change", "imbalance"),
        )
        .filter((col("observations") >= MIN_OBSERVATIONS) & isnotnull("slope"))
    )


def score_direction(
    quotes: DataFrame, held_out_sessions: int = 2, bar_size: timedelta = 5 * MINUTE
) -> DataFrame:
    """Return each held-out bar's label and predicted probability that the next bar's median midpoint is higher."""
    is_held_out = build_session_filter(
        sorted(get_distinct_sessions(quotes))[-held_out_sessions:]
    )
    bars = materialize(build_labelled_bars(quotes, bar_size), "labelled-bars")
    train_df = bars.filter(~is_held_out).withColumn("weight", lit(1))
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    return fit_and_score(
        assembler, train_df, bars.filter(is_held_out), "went_up", "up_probability"
    ).drop(*_FEATURES)


def build_labelled_bars(quotes: DataFrame, bar_size: timedelta) -> DataFrame:
    """Label bars whose median midpoint changes in the next adjacent bar. Features use only the bar's own quotes."""
    keys = ("block", *SYMBOL_SESSION_KEY)
    bucketed_quotes = quotes.filter(has_depth()).withColumn(
        "tenth", time_bucket_index("event_tm", bar_size / 10)
    )
    quote_features = bucketed_quotes.select(
        *SYMBOL_SESSION_KEY,
        expr("floor(tenth / 10) AS block"),
        expr("shiftleft(1, pmod(tenth, 10)) AS recency"),
        _doubled_midpoint_units().alias("mid"),
        size_imbalance().alias("imbalance"),
    )
    ranked = with_ranks(
        quote_features,
        SlicedWindow.fit(quote_features, keys=keys, order=["mid"]),
        lit(1),
    )
    lower_median, upper_median = middle_values("mid")
    bars = ranked.groupBy(*keys).agg(
        (lower_median + upper_median).alias("level"),
        avg("imbalance").alias("mean_imbalance"),
        expr("sum(recency * imbalance) / sum(recency) AS late_imbalance"),
        # Recency-weighted drift in midpoint rank within the bar. Ranks are robust to bad prints.
        expr(
            "(sum(recency * _rank) / sum(recency) - avg(_rank)) / count(*) AS late_drift"
        ),
        expr("ln(count(*)) AS log_quotes"),
    )
    bar_window = Window.partitionBy(*SYMBOL_SESSION_KEY).orderBy("block")
    return (
        bars.withColumn("next", F.lead(struct("block", "level")).over(bar_window))
        .filter("next.block = block + 1 AND next.level != level")
        .withColumn("bar_start", time_bucket_start("block", bar_size))
        .selectExpr(
            "trade_dt",
            "symbol",
            "bar_start",
            "next.level > level AS went_up",
            *_FEATURES,
        )
    )
