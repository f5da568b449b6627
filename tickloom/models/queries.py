"""Entry points that fit and score the models on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.prices import is_priced_trade
from tickloom.models import (
    anomalies,
    correction_risk,
    direction,
    liquidity,
    quote_load,
    volatility,
)
from tickloom.operators.versions import filter_accepted_ticks
from tickloom.sources.dataset import Dataset


def mid_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the midpoint rises in the next five minutes, for the last two sessions.

    Those sessions are held out of training, so the scores reflect out-of-sample performance.
    """
    return direction.score_direction(Dataset(spark, data_dir).quotes)


def imbalance_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each symbol's next midpoint change on its quoted size imbalance.

    The fit identifies the symbols whose displayed sizes are predictive.
    """
    return direction.fit_imbalance_regressions(Dataset(spark, data_dir).quotes)


def correction_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the redelivery risk of each staged tick in the latest session.

    The score is available on first delivery, when a consumer must decide whether to act on the value or wait.
    """
    return correction_risk.score_correction_risk(
        filter_accepted_ticks(Dataset(spark, data_dir).ticks)
    )


def quote_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's forecast and actual quote counts per half-hour of the latest session.

    Capacity is provisioned the evening before, so the forecast uses earlier sessions only.
    """
    return quote_load.forecast_quote_load(Dataset(spark, data_dir).quotes)


def liquidity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by quote rate, spread and depth.

    Limits and alert thresholds can then be set per cluster rather than per symbol.
    """
    return liquidity.cluster_by_liquidity(Dataset(spark, data_dir).quotes)


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a volatility model for each symbol and forecast the next session.

    Volatility is persistent but mean-reverting, so the forecast lies between the current and long-run levels.
    """
    return volatility.forecast_volatility(
        Dataset(spark, data_dir).trades.filter(is_priced_trade())
    )


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each symbol and minute for quote bursts, frozen quotes, feed gaps and unusual spreads or sizes.

    Each symbol has its own baseline, since a burst for one symbol is normal activity for another.
    """
    return anomalies.score_minute_anomalies(Dataset(spark, data_dir).quotes)
