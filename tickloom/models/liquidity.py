"""K-means clustering of symbols by liquidity."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    ln,
    stddev_pop,
    struct,
    when,
)

from tickloom.functions.prices import depth, has_depth, relative_spread
from tickloom.functions.regression import is_non_constant
from tickloom.operators.quantiles import median, build_ranked_histogram
from tickloom.sources.scratch import materialize

LIQUIDITY_METRICS = ("quotes_per_session", "median_spread", "median_depth")

_KMEANS_RESTARTS = 3


def compute_liquidity_metrics(quotes: DataFrame) -> DataFrame:
    """Compute each symbol's quote rate, median relative spread and median depth from quotes with a positive spread."""
    valid_quotes = quotes.filter(has_depth() & expr("bid_pr < ask_pr"))
    metrics = valid_quotes.groupBy("symbol").agg(
        expr("count(*) / count(DISTINCT trade_dt) AS quotes_per_session")
    )
    median_inputs = {
        "median_spread": relative_spread(col("bid_pr"), col("ask_pr")),
        "median_depth": depth(),
    }
    for name, value in median_inputs.items():
        histogram = build_ranked_histogram(
            valid_quotes.select("symbol", value.alias(name)), ["symbol"], name
        )
        metrics = metrics.join(
            histogram.groupBy("symbol").agg(median(name).alias(name)), "symbol"
        )
    return metrics


def cluster_by_liquidity(quotes: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return the liquidity metrics with ``cluster_nb``, assigned by k-means on their standardised logarithms."""
    metrics = materialize(compute_liquidity_metrics(quotes), "liquidity")
    points = _standardise_features(metrics)
    distinct_points = materialize(
        points.groupBy("features").agg(count("*").alias("weight")), "liquidity-points"
    )
    num_clusters = min(num_clusters, distinct_points.count())
    if num_clusters < 2:
        return metrics.withColumn("cluster_nb", lit(0))
    return (
        _fit_best_kmeans(distinct_points, num_clusters)
        .transform(points)
        .select(*metrics.columns, "cluster_nb")
    )


def _standardise_features(metrics: DataFrame) -> DataFrame:
    log_cols = {f"log_{name}": ln(name) for name in LIQUIDITY_METRICS}
    log_metrics = metrics.withColumns(log_cols)
    moments = log_metrics.agg(
        *(
            struct(avg(name), when(is_non_constant(name), stddev_pop(name)))
            for name in log_cols
        )
    ).first()
    z_scores = {
        name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(log_cols, moments)
    }
    return VectorAssembler(inputCols=list(log_cols), outputCol="features").transform(
        log_metrics.withColumns(z_scores)
    )


def _fit_best_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Return the lowest-cost model with no empty clusters from several restarts, retrying until one is found."""
    valid_models, seed = [], 0
    while seed < _KMEANS_RESTARTS or not valid_models:
        params = {"initMode": "random", "seed": seed, "tol": 0.0, "maxIter": 300}
        model = KMeans(
            k=num_clusters, weightCol="weight", predictionCol="cluster_nb", **params
        ).fit(points)
        if all(model.summary.clusterSizes):
            valid_models.append(model)
        seed += 1
    return min(valid_models, key=lambda model: model.summary.trainingCost)
