"""Score windows by Mahalanobis distance from the per-symbol mean of log trade count, volume and price range."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.operators.trades import WINDOW_KEY, price_range_bps, summarize_windows
from tapewatch.settings import WINDOW_SECONDS
from tapewatch.sources.scratch import materialize

_FEATURES = ("log_trades", "log_volume", "log_range")


def score_windows(
    archive: DataFrame,
    threshold: float = 3.0,
    min_windows: int = 10,
    ridge: float = 0.001,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Score the windows of symbols with at least `min_windows` windows, and flag distances above `threshold`.

    `ridge` is added to each variance so that a constant feature, such as a pegged symbol's price range, does not
    make the covariance matrix singular.
    """
    features = (F.log("trade_count"), F.log("volume"), F.log1p(price_range_bps()))
    windows = materialize(
        summarize_windows(archive, window_seconds).select(
            *WINDOW_KEY,
            "trade_count",
            *(value.alias(name) for name, value in zip(_FEATURES, features)),
        )
    )
    covariances = (
        (F.covar_samp(first, second) + (ridge if first == second else 0)).alias(
            f"{first}_with_{second}"
        )
        for first, second in combinations_with_replacement(_FEATURES, 2)
    )
    symbol_stats = (
        windows.groupBy("symbol")
        .agg(
            F.count("*").alias("windows"),
            *(F.avg(name).alias(f"mean_{name}") for name in _FEATURES),
            *covariances,
        )
        .filter(F.col("windows") >= min_windows)
    )
    return (
        windows.join(symbol_stats, "symbol")
        .select(
            *WINDOW_KEY, "trade_count", _mahalanobis_distance().alias("anomaly_score")
        )
        .withColumn("is_anomalous", F.col("anomaly_score") > threshold)
    )


def _mahalanobis_distance() -> Column:
    """Compute the distance by adding each feature's squared z-score, then regressing it out of the remaining ones."""
    residual = {name: F.col(name) - F.col(f"mean_{name}") for name in _FEATURES}
    covariance = {
        pair: F.col("_with_".join(pair))
        for pair in combinations_with_replacement(_FEATURES, 2)
    }
    squared_distance = F.lit(0.0)
    for index, name in enumerate(_FEATURES):
        squared_distance += residual[name] ** 2 / covariance[name, name]
        remaining_features = _FEATURES[index + 1 :]
        slope = {
            other: covariance[name, other] / covariance[name, name]
            for other in remaining_features
        }
        for other in remaining_features:
            residual[other] -= slope[other] * residual[name]
        for first, second in combinations_with_replacement(remaining_features, 2):
            covariance[first, second] -= slope[first] * covariance[name, second]
    return F.sqrt(squared_distance)
