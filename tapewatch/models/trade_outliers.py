"""Unsupervised outlier detection on trade price, size and timing.

For each symbol and feature, a histogram estimates the upper-tail probability of a value. The three tail
probabilities are combined with Fisher's method into a score between 0 and 1. If the features were independent,
1% of trades would score above 0.99. Fitting is a single aggregation, and the fitted model has one small row per
symbol.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.numbers import as_double, saturating_subtract
from tapewatch.functions.times import (
    SECONDS_PER_MINUTE,
    MS_PER_SECOND,
    add_seconds,
    window_start_from_timestamp,
)
from tapewatch.operators.scoring import price_zscore, with_window_statistics
from tapewatch.operators.trades import TRADE_KEY, WINDOW_KEY, filter_priced_trades
from tapewatch.primitives.groups import join_group_summary
from tapewatch.primitives.timeline import with_previous_row
from tapewatch.schemas import MODEL_SCORE_TYPE
from tapewatch.settings import WINDOW_SECONDS

FACTORS = ("price", "size", "timing")

# Features are log-scaled, so each bin is about 10% wide and a few hundred bins cover any range.
_BIN_WIDTH = 0.1


def extract_trade_features(
    archive: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return log-scaled features for each priced trade: absolute price z-score, quantity and inter-arrival time.

    When a symbol has several trades in the same millisecond, all but the first get an inter-arrival time of zero.
    """
    trades = filter_priced_trades(archive)
    ticks = trades.groupBy("trade_time_ms", "symbol").agg(
        F.min_by("id", F.struct("trade_id", "id")).alias("id")
    )
    interarrival_times = with_previous_row(
        ticks, ["symbol"], ["trade_time_ms"], 10 * SECONDS_PER_MINUTE * MS_PER_SECOND
    ).select(
        "id",
        saturating_subtract("trade_time_ms", "previous.trade_time_ms").alias(
            "pause_ms"
        ),
    )
    enriched_trades = with_window_statistics(trades, window_seconds).join(
        interarrival_times, "id", "left"
    )
    return enriched_trades.select(
        "id",
        *TRADE_KEY,
        "window_start",
        F.log1p(F.abs(price_zscore())).alias("price_feature"),
        F.log(as_double("quantity")).alias("size_feature"),
        F.log1p(F.zeroifnull("pause_ms")).alias("timing_feature"),
    )


def fit_outlier_model(features: DataFrame) -> DataFrame:
    """Compute the lowest observed bin and each bin's negative log tail probability, per symbol and factor."""
    bins = F.create_map(
        *(part for factor in FACTORS for part in (F.lit(factor), _bin_index(factor)))
    )
    histograms = (
        features.select("symbol", F.explode(bins).alias("factor", "bin"))
        .groupBy("symbol", "factor", "bin")
        .count()
        .groupBy("symbol", "factor")
        .agg(
            F.collect_list(F.struct("bin", "count")).alias("bars"),
            F.sum("count").alias("trades"),
            F.min("bin").alias("lowest"),
            F.max("bin").alias("highest"),
        )
    )

    def tail_surprisal(min_bin: Column) -> Column:
        counts = F.filter("bars", lambda bar: bar["bin"] >= min_bin)["count"]
        return F.log(
            (F.col("trades") + 1)
            / F.aggregate(counts, F.lit(1.0), lambda acc, x: acc + x)
        )

    # Add an overflow bin for values above the highest observed bin.
    tail = F.struct(
        "lowest",
        F.transform(F.sequence("lowest", F.col("highest") + 1), tail_surprisal).alias(
            "surprises"
        ),
    )
    return (
        histograms.withColumn("tail", tail)
        .groupBy("symbol")
        .agg(
            *(
                F.max(F.when(F.col("factor") == name, F.col("tail"))).alias(
                    f"{name}_tail"
                )
                for name in FACTORS
            )
        )
    )


def score_outliers(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add `anomaly_score` and its top contributor, `main_factor`. Both are null for symbols not in the model."""

    def lookup_surprisal(factor: str) -> Column:
        tail = F.col(f"{factor}_tail")
        index = F.least(
            F.greatest(_bin_index(factor) - tail["lowest"], F.lit(0)),
            F.size(tail["surprises"]) - 1,
        )
        return F.get(tail["surprises"], index.cast("int"))

    surprisals = {f"{factor}_surprise": lookup_surprisal(factor) for factor in FACTORS}
    total_surprisal = sum(map(F.col, surprisals))
    top_factor = F.greatest(
        *(
            F.struct(
                F.col(f"{factor}_surprise").alias("surprise"),
                F.lit(factor).alias("factor"),
            )
            for factor in FACTORS
        )
    )
    return (
        join_group_summary(features, model, ["symbol"], "left")
        .withColumns(surprisals)
        .select(
            *features.columns,
            (
                1
                - F.exp(-total_surprisal)
                * (1 + total_surprisal + total_surprisal**2 / 2)
            ).alias("anomaly_score"),
            F.when(total_surprisal.isNotNull(), top_factor["factor"]).alias(
                "main_factor"
            ),
        )
    )


def aggregate_window_scores(scored_trades: DataFrame) -> DataFrame:
    """Return the maximum trade anomaly score for each window."""
    return scored_trades.groupBy(*WINDOW_KEY).agg(
        F.max("anomaly_score").cast(MODEL_SCORE_TYPE).alias("window_score")
    )


def fill_signal_scores(signals: DataFrame, windows: DataFrame) -> DataFrame:
    """Fill null `anomaly_score` values in stored signals with the score of the signal's window."""
    return _fill_missing_scores(signals, windows).select(*signals.columns)


def fill_alert_scores(
    alerts: DataFrame, windows: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Fill null `anomaly_score` values in alerts with the score of the last window completed by `created_at`."""
    previous_window_start = add_seconds(
        window_start_from_timestamp("created_at", window_seconds), -window_seconds
    )
    return _fill_missing_scores(
        alerts.withColumn("window_start", previous_window_start), windows
    ).select(*alerts.columns)


def _fill_missing_scores(df: DataFrame, windows: DataFrame) -> DataFrame:
    scored = join_group_summary(df, windows, WINDOW_KEY, "left")
    return scored.withColumn(
        "anomaly_score", F.coalesce("anomaly_score", "window_score")
    )


def _bin_index(factor: str) -> Column:
    return F.floor(F.col(f"{factor}_feature") / _BIN_WIDTH)
