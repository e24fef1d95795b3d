"""Live value cache: each symbol's latest VWAP and z-score, and a cumulative anomaly count.

The cache has one entry per uppercased symbol. Signals with a null symbol share a separate entry, because
they still advance the latest update time and count as alerts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.columns import ColumnOrName
from tapewatch.functions.times import add_seconds
from tapewatch.settings import CACHE_TTL_SECONDS


def to_cache_entries(signals: DataFrame) -> DataFrame:
    """Convert each signal to an unmerged cache entry."""
    return signals.select(
        F.upper("symbol").alias("symbol"),
        F.col("computed_at").alias("updated_at"),
        "record_id",
        "vwap",
        F.col("price_zscore").alias("zscore"),
        F.when(F.col("is_anomalous"), 1).otherwise(0).cast("bigint").alias("anomalies"),
    )


def build_entry_struct() -> Column:
    """Build a struct of an entry's values, ordered so that `max` selects the latest entry."""
    return F.struct("updated_at", "record_id", "vwap", "zscore")


def merge_cache_entries(entries: DataFrame) -> DataFrame:
    """Merge entries into one per symbol. The merge is commutative and associative, so it can run incrementally."""
    return (
        entries.groupBy("symbol")
        .agg(
            F.max(build_entry_struct()).alias("latest"),
            F.sum("anomalies").alias("anomalies"),
        )
        .select("symbol", "latest.*", "anomalies")
    )


def build_cache(signals: DataFrame) -> DataFrame:
    return merge_cache_entries(to_cache_entries(signals))


def active_alerts() -> Column:
    """Return an aggregate expression for the cumulative number of anomalous signals across cache entries."""
    return F.coalesce(F.sum("anomalies"), F.lit(0)).alias("active_alerts")


def is_live(updated_at: ColumnOrName, now: Column, ttl_seconds: int) -> Column:
    """Return whether an entry exists and its TTL has not expired."""
    return F.coalesce(add_seconds(updated_at, ttl_seconds) > now, F.lit(False))


def get_cache_snapshot(
    cache: DataFrame, ttl_seconds: int = CACHE_TTL_SECONDS
) -> DataFrame:
    """Return every symbol's entry, including expired ones, with its expiry time and the total alert count."""
    return cache.filter(F.col("symbol").isNotNull()).select(
        "symbol",
        "vwap",
        "zscore",
        "updated_at",
        add_seconds("updated_at", ttl_seconds).alias("expires_at"),
        "anomalies",
        cache.agg(active_alerts()).scalar().alias("active_alerts"),
    )


def build_dashboard(
    cache: DataFrame,
    watchlist: DataFrame,
    ttl_seconds: int = CACHE_TTL_SECONDS,
    now: Column | None = None,
) -> DataFrame:
    """Return each watchlist symbol's live values, null once expired. `now` defaults to the latest update time."""
    now = cache.agg(F.max("updated_at")).scalar() if now is None else now
    return (
        watchlist.join(cache, "symbol", "left")
        .withColumn("is_live", is_live("updated_at", now, ttl_seconds))
        .select(
            "symbol",
            "list_position",
            "is_live",
            *(
                F.when(F.col("is_live"), F.col(name)).alias(name)
                for name in ("vwap", "zscore")
            ),
            cache.agg(active_alerts()).scalar().alias("active_alerts"),
        )
    )
