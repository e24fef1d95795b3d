"""Price outlier detection methods that each address a limitation of the standard z-score."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.numbers import as_double, change_bps, safe_divide
from tapewatch.functions.statistics import (
    exceeds_threshold,
    sample_stddev,
    vwap,
    zscore,
)
from tapewatch.functions.times import window_start_from_ms
from tapewatch.operators.trades import TRADE_KEY, WINDOW_KEY, filter_priced_trades
from tapewatch.primitives.groups import (
    broadcast_if_small,
    transform_by_group_size,
    join_group_summary,
)
from tapewatch.primitives.ordered import compute_distributed_quantiles
from tapewatch.settings import WINDOW_SECONDS
from tapewatch.sources.scratch import materialize

# The 75th percentile of the standard normal distribution, which makes MAD-based scores comparable to z-scores.
_MAD_SCALE_FACTOR = 0.6745


def detect_vwap_deviations(
    archive: DataFrame, limit_bps: float = 50.0, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return trades priced more than `limit_bps` basis points from their window's VWAP."""
    trades = _get_windowed_trades(archive, window_seconds)
    window_stats = trades.groupBy(*WINDOW_KEY).agg(
        vwap().alias("vwap"),
        F.count("*").alias("window_trades"),
        *_price_min_max_aggs(),
    )
    has_outliers = exceeds_threshold(
        change_bps("vwap", "low"), limit_bps
    ) | exceeds_threshold(change_bps("vwap", "high"), limit_bps)
    return (
        join_group_summary(
            trades,
            broadcast_if_small(materialize(window_stats.filter(has_outliers))),
            WINDOW_KEY,
        )
        .withColumn("deviation_bps", change_bps("vwap", "price"))
        .filter(exceeds_threshold("deviation_bps", limit_bps))
        .select(
            *TRADE_KEY,
            "window_start",
            "price",
            "vwap",
            "deviation_bps",
            "window_trades",
        )
    )


def compute_leave_one_out_scores(
    archive: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute each trade's z-score against the other trades in its window, so it cannot skew its own baseline.

    For most trades, the peer moments are derived by subtracting the trade from the window's moments. This causes
    catastrophic cancellation when one trade accounts for nearly all of the variance, which is only possible for
    a unique maximum or minimum price. For those two trades, the peer moments are computed directly.
    """
    trades = _get_windowed_trades(archive, window_seconds)
    price = F.col("price")
    low = F.col("low")
    high = F.col("high")
    price_bounds = trades.groupBy(*WINDOW_KEY).agg(
        F.min(price).alias("low"), F.max(price).alias("high")
    )

    def aggregate_moments(condition: Column, origin: Column) -> Column:
        offset = F.when(condition, as_double(price - origin))
        return F.struct(
            F.count(offset).alias("count"),
            F.avg(offset).alias("mean"),
            (F.var_pop(offset) * F.count(offset)).alias("squares"),
            F.max(origin).alias("origin"),
        )

    window_moments = materialize(
        join_group_summary(trades, broadcast_if_small(price_bounds), WINDOW_KEY)
        .groupBy(*WINDOW_KEY)
        .agg(
            aggregate_moments(F.lit(True), low).alias("all"),
            aggregate_moments(price < high, low).alias("below_high"),
            aggregate_moments(price > low, high).alias("above_low"),
        )
    )

    overall = F.col("all")
    below_high = F.col("below_high")
    above_low = F.col("above_low")
    peer_count = overall["count"] - 1
    deviation = as_double(price - overall["origin"]) - overall["mean"]
    adjusted_moments = F.struct(
        peer_count.alias("count"),
        (overall["mean"] - F.try_divide(deviation, peer_count)).alias("mean"),
        (
            overall["squares"]
            - deviation**2 * F.try_divide(overall["count"], peer_count)
        ).alias("squares"),
        overall["origin"].alias("origin"),
    )
    peer_moments = (
        F.when(
            (price == above_low["origin"]) & (below_high["count"] == peer_count),
            below_high,
        )
        .when(
            (price == below_high["origin"]) & (above_low["count"] == peer_count),
            above_low,
        )
        .otherwise(adjusted_moments)
    )
    peers = F.col("peers")
    peer_stddev = F.sqrt(F.try_divide(peers["squares"], peers["count"] - 1))
    return (
        join_group_summary(trades, broadcast_if_small(window_moments), WINDOW_KEY)
        .withColumn("peers", peer_moments)
        .select(
            *TRADE_KEY,
            "window_start",
            peers["count"].alias("peer_count"),
            (peers["origin"] + peers["mean"]).alias("peer_mean"),
            F.try_divide(
                as_double(price - peers["origin"]) - peers["mean"], peer_stddev
            ).alias("peer_zscore"),
        )
    )


def detect_mad_outliers(
    archive: DataFrame,
    threshold: float = 3.5,
    min_trades: int = 5,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Return trades whose modified z-score exceeds `threshold` in absolute value.

    The score uses the window's median and median absolute deviation (MAD), which are robust to outliers.
    """
    trades = _get_windowed_trades(archive, window_seconds).select(
        *TRADE_KEY, "window_start", "price"
    )
    robust_zscore = _MAD_SCALE_FACTOR * safe_divide(
        F.col("offset") - F.col("median_offset"), "median_deviation"
    )
    return (
        transform_by_group_size(
            trades,
            WINDOW_KEY,
            small=_with_medians_in_memory,
            large=_with_medians_distributed,
        )
        .filter(
            (F.col("trades") >= min_trades)
            & exceeds_threshold(robust_zscore, threshold)
        )
        .select(
            *trades.columns,
            (F.col("low") + F.col("median_offset")).alias("median_price"),
            "median_deviation",
            robust_zscore.alias("robust_zscore"),
        )
    )


def _with_medians_in_memory(trades: DataFrame) -> DataFrame:
    window = Window.partitionBy("window_start", "symbol")
    return (
        trades.withColumns(
            {"trades": F.count("*").over(window), "low": F.min("price").over(window)}
        )
        .withColumn("offset", _offset())
        .withColumn("median_offset", F.median("offset").over(window))
        .withColumn(
            "median_deviation", F.median(_abs_deviation_from_median()).over(window)
        )
    )


def _with_medians_distributed(trades: DataFrame) -> DataFrame:
    window_stats = trades.groupBy(*WINDOW_KEY).agg(
        F.count("*").alias("trades"), F.min("price").alias("low")
    )

    def with_offsets(summary: DataFrame) -> DataFrame:
        return join_group_summary(trades, summary, WINDOW_KEY).withColumn(
            "offset", _offset()
        )

    for name, value in (
        ("median_offset", F.col("offset")),
        ("median_deviation", _abs_deviation_from_median()),
    ):
        window_stats = materialize(window_stats)
        medians = compute_distributed_quantiles(
            with_offsets(window_stats).withColumn("value", value),
            WINDOW_KEY,
            "value",
            {name: 0.5},
        )
        window_stats = window_stats.join(medians, list(WINDOW_KEY))
    return with_offsets(materialize(window_stats))


def _offset() -> Column:
    """Return the price minus the window minimum. Subtracting before the cast to double preserves tick precision."""
    return as_double(F.col("price") - F.col("low"))


def _abs_deviation_from_median() -> Column:
    return F.abs(F.col("offset") - F.col("median_offset"))


def compute_sigma_clipped_baselines(
    archive: DataFrame,
    threshold: float = 3.0,
    max_rounds: int = 5,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Compute each window's mean, standard deviation and VWAP after iterative sigma clipping.

    Each iteration removes prices more than `threshold` standard deviations from the mean. A window's minimum and
    maximum show whether any outliers remain, so only the few windows that have not converged are reprocessed.
    """
    price = F.col("price")
    mean = F.col("clean_mean")
    stddev = F.col("clean_stddev")

    def is_outlier(value: Column) -> Column:
        return exceeds_threshold(zscore(value, mean, stddev), threshold)

    def compute_baselines(
        trades: DataFrame, rounds: Column, trade_count: Column
    ) -> DataFrame:
        return trades.groupBy(*WINDOW_KEY, rounds.alias("rounds")).agg(
            trade_count.alias("trade_count"),
            (trade_count - F.count("*")).alias("removed_trades"),
            F.avg(price).alias("clean_mean"),
            sample_stddev(price).alias("clean_stddev"),
            vwap().alias("clean_vwap"),
            *_price_min_max_aggs(),
        )

    needs_clipping = (F.col("rounds") < max_rounds) & (
        is_outlier(F.col("low")) | is_outlier(F.col("high"))
    )
    trade_columns = [*WINDOW_KEY, as_double(price), as_double("quantity")]
    trades = _get_windowed_trades(archive, window_seconds).select(*trade_columns)
    baselines_by_round = [
        materialize(compute_baselines(trades, F.lit(0), F.count("*")))
    ]
    pending_windows = broadcast_if_small(baselines_by_round[0].filter(needs_clipping))
    for _ in range(max_rounds):
        trades = materialize(
            join_group_summary(
                trades.select(*trade_columns), pending_windows, WINDOW_KEY
            )
            .filter(~is_outlier(price))
            .select(
                *trade_columns, (F.col("rounds") + 1).alias("rounds"), "trade_count"
            )
        )
        if trades.isEmpty():
            break
        baselines_by_round.append(
            compute_baselines(trades, F.col("rounds"), F.max("trade_count"))
        )
        pending_windows = baselines_by_round[-1].filter(needs_clipping)

    final_baselines = reduce(DataFrame.unionByName, baselines_by_round).filter(
        ~needs_clipping
    )
    return final_baselines.select(
        *WINDOW_KEY,
        "trade_count",
        "removed_trades",
        "rounds",
        mean,
        stddev,
        "clean_vwap",
    )


def _get_windowed_trades(archive: DataFrame, window_seconds: int) -> DataFrame:
    return filter_priced_trades(archive).withColumn(
        "window_start", window_start_from_ms("trade_time_ms", window_seconds)
    )


def _price_min_max_aggs() -> list[Column]:
    return [
        F.min(as_double("price")).alias("low"),
        F.max(as_double("price")).alias("high"),
    ]
