"""Tests for model labels and metrics, accuracy on held-out sessions, and recovery of injected patterns."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.builders import (
    at,
    make_quote,
    make_quotes_df,
    make_trade,
    make_trades_df,
    values,
)
from tests.comparison import assert_same_rows, run_sql
from tickloom.functions.clock import MINUTE, SECOND
from tickloom.functions.prices import is_priced_trade
from tickloom.models import anomalies, direction, liquidity, queries, volatility
from tickloom.prices.returns import compute_period_returns
from tickloom.sources.dataset import Dataset
from tickloom.sources.table import get_distinct_sessions

QUOTES_WITH_DEPTH_SQL = "FROM quotes WHERE symbol IS NOT NULL AND bid_pr > 0 AND bid_size > 0 AND ask_size > 0"

# Reference SQL for each model's output, excluding the fitted columns, which SQL cannot reproduce.
OBSERVED_COLUMNS_SQL = {
    "mid_direction_model": f"""
        WITH bars AS (
            SELECT trade_dt, symbol, time_bucket(INTERVAL 5 MINUTES, event_tm) AS bar_start,
                   median(CAST(bid_pr + ask_pr AS DECIMAL(24, 8))) AS level
            {QUOTES_WITH_DEPTH_SQL} AND bid_pr <= ask_pr GROUP BY ALL
        )
        SELECT a.trade_dt, a.symbol, a.bar_start, b.level > a.level AS went_up
        FROM bars a JOIN bars b USING (trade_dt, symbol)
        WHERE b.bar_start = a.bar_start + INTERVAL 5 MINUTES AND b.level <> a.level
          AND trade_dt IN (SELECT DISTINCT trade_dt FROM quotes ORDER BY 1 DESC LIMIT 2)
    """,
    "correction_risk_model": """
        WITH used AS (FROM ticks WHERE rec_type IN ('T', 'Q') AND arrival_tm IS NOT NULL)
        SELECT trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb,
               count(DISTINCT arrival_tm) > 1 AS superseded
        FROM used WHERE trade_dt = (SELECT max(trade_dt) FROM used) GROUP BY ALL
    """,
    "quote_load_forecast": """
        WITH used AS (
            SELECT symbol, trade_dt = max(trade_dt) OVER () AS is_target,
                   hour(event_tm) * 60 + minute(event_tm) // 30 * 30 AS slot
            FROM quotes WHERE symbol IS NOT NULL
        )
        SELECT symbol, CAST(slot AS INTEGER) AS slot_minute, count(*) FILTER (is_target) AS actual_count
        FROM (SELECT DISTINCT symbol, unnest(range(0, 1440, 30)) AS slot FROM used WHERE NOT is_target)
        LEFT JOIN used USING (symbol, slot) GROUP BY ALL
    """,
    "liquidity_clusters": f"""
        SELECT symbol, count(*) / count(DISTINCT trade_dt) AS quotes_per_session,
               median(2 * CAST(ask_pr - bid_pr AS DOUBLE) / (ask_pr + bid_pr)) AS median_spread,
               median(CAST(bid_size AS DOUBLE) + ask_size) AS median_depth
        {QUOTES_WITH_DEPTH_SQL} AND bid_pr < ask_pr GROUP BY ALL
    """,
}


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_root) -> str:
    return str(data_root / request.param)


def fit_and_validate(spark, model_name: str, data_dir: str) -> pd.DataFrame:
    """Return a model's output after checking that its observed columns match SQL and its last column is finite."""
    result = getattr(queries, model_name)(spark, data_dir).toArrow()
    expected = run_sql(OBSERVED_COLUMNS_SQL[model_name], data_dir)
    assert_same_rows(result.select(expected.column_names), expected)
    assert np.isfinite(result.columns[-1].to_numpy()).all()
    return result.to_pandas()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_direction_is_predicted_on_held_out_sessions(spark, folder):
    predictions = fit_and_validate(spark, "mid_direction_model", folder)
    assert predictions.up_probability.between(0, 1).all()
    assert compute_roc_auc(predictions.went_up, predictions.up_probability) >= 0.6


def test_direction_features_have_no_lookahead_bias(spark):
    bar_quotes = [
        make_quote("10:00", 10, 11, bid_size=300),
        make_quote("10:04:59.999999", 10, 12),
    ]
    next_bar_quotes = [
        make_quote("10:05", 1, 2, ask_size=900),
        make_quote("10:05", 50, 51),
    ]
    down_bar, up_bar = (
        direction.build_labelled_bars(
            make_quotes_df(*bar_quotes, next_quote), 5 * MINUTE
        )
        .first()
        .asDict()
        for next_quote in next_bar_quotes
    )
    assert (down_bar.pop("went_up"), up_bar.pop("went_up")) == (False, True)
    assert down_bar == up_bar


def test_correction_risk_is_ranked_and_calibrated_on_held_out_session(spark, folder):
    predictions = fit_and_validate(spark, "correction_risk_model", folder)
    assert compute_roc_auc(predictions.superseded, predictions.risk) >= 0.6
    assert predictions.risk.mean() == pytest.approx(
        predictions.superseded.mean(), abs=0.05
    )


def test_load_forecast_beats_uniform_baseline(spark, folder):
    baseline_sql = """
        WITH earlier AS (FROM quotes WHERE symbol IS NOT NULL QUALIFY trade_dt < max(trade_dt) OVER ())
        SELECT symbol, count(*) / (SELECT count(DISTINCT trade_dt) FROM earlier) / 48 AS even_count
        FROM earlier GROUP BY symbol
    """
    forecasts = fit_and_validate(spark, "quote_load_forecast", folder).merge(
        run_sql(baseline_sql, folder).to_pandas()
    )
    forecast_error, baseline_error = (
        (forecasts[column] - forecasts.actual_count).abs().sum()
        for column in ("forecast_count", "even_count")
    )
    assert forecasts.forecast_count.min() >= 0
    assert forecast_error <= 0.6 * baseline_error


def test_liquidity_clusters_converge_with_low_inertia(spark, folder):
    clusters = fit_and_validate(spark, "liquidity_clusters", folder)
    log_metrics = np.log(clusters[list(liquidity.LIQUIDITY_METRICS)])
    features = (log_metrics - log_metrics.mean()) / log_metrics.std(ddof=0)
    centroids = features.groupby(clusters.cluster_nb).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == clusters.cluster_nb).all()
    assert squared_distances.min(axis=1).sum() <= (features**2).sum().sum() / 2


def test_symbols_with_identical_metrics_share_cluster_even_if_fewer_clusters_result(
    spark,
):
    quotes = [
        make_quote("10:00", 1, ask, symbol=symbol)
        for symbol, ask in zip("ABCDE", (2, 2, 2, 3, 3))
    ]
    clusters = dict(
        values(
            liquidity.cluster_by_liquidity(make_quotes_df(*quotes)),
            "symbol",
            "cluster_nb",
        )
    )
    assert (
        clusters["A"]
        == clusters["B"]
        == clusters["C"]
        == 1 - clusters["D"]
        == 1 - clusters["E"]
    )


def test_garch_recovers_simulation_parameters():
    variance, returns = 1.0, []
    for shock in np.random.default_rng(0).standard_normal(20_000):
        returns.append(shock * variance**0.5)
        variance = 0.05 + 0.1 * returns[-1] ** 2 + 0.85 * variance
    model = volatility.fit_garch(np.array(returns) / 100)
    assert (model.alpha, model.beta) == pytest.approx((0.1, 0.85), abs=0.025)
    assert model.long_run_variance == pytest.approx(1e-4, rel=0.1)


def test_flat_or_short_history_gives_constant_volatility(spark):
    flat_history = [
        make_trade(f"{hour}:{minute:02}", 7)
        for hour in range(10, 15)
        for minute in range(0, 60, 5)
    ]
    short_history = [
        make_trade("10:00", 100, symbol="BBB"),
        make_trade("10:05", 110, symbol="BBB"),
        make_trade("10:00", 1, symbol="CCC"),
    ]
    forecasts_df = volatility.forecast_volatility(
        make_trades_df(*flat_history, *short_history)
    )
    actual = values(forecasts_df, "symbol", "persistence", "forecast_volatility")
    assert actual == [("AAA", 0, 0), ("BBB", 0, pytest.approx(np.log(1.1)))]


def test_volatility_forecast_beats_market_median_baseline(spark, data_root):
    trades_df = Dataset(spark, str(data_root / "sf0.1")).trades.where(is_priced_trade())
    is_held_out = col("trade_dt") == max(get_distinct_sessions(trades_df))
    realized_df = (
        compute_period_returns(trades_df.where(is_held_out), 5 * MINUTE)
        .groupBy("symbol")
        .agg(
            expr("sqrt(sum(log_return * log_return)) AS realized"),
            F.count("*").alias("returns"),
        )
        .where("returns >= 10 AND realized > 0")
    )
    comparison = (
        volatility.forecast_volatility(trades_df.where(~is_held_out))
        .join(realized_df, "symbol")
        .toPandas()
    )
    forecast = np.log(comparison.forecast_volatility)
    actual = np.log(comparison.realized)
    assert len(comparison) > 50
    assert (forecast - actual).abs().mean() < 0.8 * (
        forecast.median() - actual
    ).abs().mean()


def test_injected_anomalies_are_detected_and_classified(spark):
    rng = Random(2)

    def make_minute_quotes(
        minute: int,
        count: int = 4,
        spread: float = 0.02,
        size: int = 100,
        frozen: bool = False,
    ) -> list[dict]:
        timestamps = [
            at("10:00") + minute * MINUTE + index * SECOND / 10
            for index in range(count)
        ]
        bids = [
            50 if frozen else 50 + rng.randrange(1, 10_000) / 10_000 for _ in timestamps
        ]
        sizes = {"bid_size": size, "ask_size": size}
        return [
            make_quote(
                "10:00", round(bid, 4), round(bid + spread, 4), event_tm=ts, **sizes
            )
            for ts, bid in zip(timestamps, bids)
        ]

    injected_anomalies = {
        10: {"count": 300},
        20: {"spread": 3.0},
        30: {"size": 90_000},
        40: {"count": 12, "frozen": True},
    }
    injected_anomalies |= dict.fromkeys(range(50, 58), {"count": 0})
    quotes = [
        row
        for minute in range(360)
        for row in make_minute_quotes(minute, **injected_anomalies.get(minute, {}))
    ]
    scored_df = anomalies.score_minute_anomalies(make_quotes_df(*quotes))
    actual = {
        (start - at("10:00")) // MINUTE: anomaly_type
        for start, anomaly_type in values(scored_df, "minute_start", "anomaly")
    }
    expected_anomalies = {
        10: "storm",
        20: "spread",
        30: "size",
        40: "frozen",
        56: "silence",
        57: "silence",
    }
    assert actual == dict.fromkeys(range(360)) | expected_anomalies
