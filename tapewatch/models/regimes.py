"""Cluster trading windows into market regimes, so that quiet and volatile periods can be analysed separately."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.statistics import has_multiple_values
from tapewatch.operators.trades import (
    WINDOW_KEY,
    order_imbalance,
    price_range_bps,
    summarize_windows,
)
from tapewatch.settings import WINDOW_SECONDS
from tapewatch.sources.scratch import materialize


def cluster_windows(
    trades: DataFrame,
    n_regimes: int = 4,
    seed: int = 1,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Return each window's activity, price range and absolute order imbalance features, and its k-means regime.

    One model is fitted across all symbols, with features scaled to unit variance. Regimes are numbered from least
    to most active.
    """
    features = {
        "log_trades": F.log("trade_count"),
        "log_range": F.log1p(price_range_bps()),
        "one_sidedness": F.abs(order_imbalance()),
    }
    windows = materialize(
        summarize_windows(trades, window_seconds)
        .withColumns(features)
        .select(*WINDOW_KEY, *features)
    )
    stddevs = windows.agg(
        *(F.when(has_multiple_values(name), F.stddev_pop(name)) for name in features)
    ).first()
    scaled_features = [
        F.col(name) / stddev for name, stddev in zip(features, stddevs) if stddev
    ]
    if not scaled_features:
        return windows.withColumn("regime", F.lit(0))

    # Single-trade windows have identical features, so fit on distinct points weighted by their counts.
    feature_vector = array_to_vector(F.array(*scaled_features))
    points = windows.groupBy(*features).count().withColumn("features", feature_vector)
    model = KMeans(
        k=n_regimes,
        seed=seed,
        weightCol="count",
        initSteps=n_regimes,
        maxIter=100,
        tol=0.01,
    ).fit(points)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    regime_by_cluster = F.lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    clustered = model.transform(windows.withColumn("features", feature_vector))
    return clustered.select(
        *windows.columns, regime_by_cluster[F.col("prediction")].alias("regime")
    )
