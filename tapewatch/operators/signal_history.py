"""Analyses of stored anomaly signals: episodes, market-wide events, missed alerts and replayed rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.times import (
    US_PER_SECOND,
    micros_between,
    add_seconds,
    window_start_from_timestamp,
)
from tapewatch.operators.trades import WINDOW_KEY
from tapewatch.primitives.groups import join_group_summary
from tapewatch.schemas import RISK_SIGNALS
from tapewatch.settings import DEFAULT_RULE, ScoringRule


def peak_zscore() -> Column:
    """Return an aggregate expression for the maximum absolute price z-score."""
    return F.max(F.abs("price_zscore")).alias("peak_zscore")


def sessionize_anomalies(
    signals: DataFrame, gap_seconds: int = 300, rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Group each symbol's anomalous windows into episodes, with at most `gap_seconds` between window starts.

    Windows in the same `gap_seconds` time bucket always share an episode, so only the buckets need sorting.
    """
    buckets = (
        signals.filter("is_anomalous")
        .groupBy("symbol", window_start_from_timestamp("window_start", gap_seconds))
        .agg(
            F.min("window_start").alias("first_start"),
            F.max("window_start").alias("last_start"),
            F.max("window_end").alias("end"),
            F.count_distinct("window_start").alias("windows"),
            F.count("*").alias("signals"),
            peak_zscore(),
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("first_start")
    gap_us = micros_between(F.lag("last_start").over(symbol_window), "first_start")
    is_new_episode = gap_us.isNull() | (gap_us > gap_seconds * US_PER_SECOND)
    return (
        buckets.withColumn("begun_at", F.when(is_new_episode, F.col("first_start")))
        .withColumn("episode_start", F.max("begun_at").over(symbol_window))
        .groupBy("symbol", "episode_start")
        .agg(
            F.max("end").alias("episode_end"),
            F.sum("windows").alias("windows"),
            F.sum("signals").alias("signals"),
            F.max("peak_zscore").alias("peak_zscore"),
        )
        .withColumn(
            "severity", F.when(_is_critical(rule), "CRITICAL").otherwise("HIGH")
        )
    )


def detect_market_wide_anomalies(signals: DataFrame, min_symbols: int = 3) -> DataFrame:
    """Return the windows with at least `min_symbols` anomalous symbols, with symbol counts by price direction."""
    zscore = F.col("price_zscore")
    return (
        signals.filter("is_anomalous")
        .groupBy(*WINDOW_KEY)
        .agg(
            F.max(zscore > 0).alias("went_up"),
            F.max(zscore < 0).alias("went_down"),
            peak_zscore(),
        )
        .groupBy("window_start")
        .agg(
            F.count("*").alias("symbol_count"),
            F.sort_array(F.collect_list("symbol")).alias("symbols"),
            F.count_if("went_up").alias("symbols_up"),
            F.count_if("went_down").alias("symbols_down"),
            F.max("peak_zscore").alias("peak_zscore"),
        )
        .filter(F.col("symbol_count") >= min_symbols)
    )


def find_signals_without_alert(
    signals: DataFrame,
    alerts: DataFrame,
    within_seconds: int = 600,
    rule: ScoringRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the anomalous windows with no alert for their symbol within `within_seconds` of the window start.

    That interval spans two time buckets (`slot`) of the same length, so it is enough to check the last alert
    in the first bucket and the first alert in the second.
    """
    windows = (
        signals.filter("is_anomalous")
        .groupBy(*WINDOW_KEY)
        .agg(
            F.count("*").alias("signals"),
            F.min("computed_at").alias("first_computed_at"),
            peak_zscore(),
        )
    )
    created_at = F.col("created_at")
    alert_bucket = window_start_from_timestamp("created_at", within_seconds)
    is_same_bucket = F.col("slot") == alert_bucket
    nearest_alerts = (
        alerts.withColumn(
            "slot",
            F.explode(
                F.array(alert_bucket, add_seconds(alert_bucket, -within_seconds))
            ),
        )
        .groupBy("symbol", "slot")
        .agg(
            F.max(F.when(is_same_bucket, created_at)).alias("last_in_slot"),
            F.min(F.when(~is_same_bucket, created_at)).alias("first_in_next"),
        )
    )
    start = F.col("window_start")
    has_alert = (F.col("last_in_slot") >= start) | (
        F.col("first_in_next") <= add_seconds(start, within_seconds)
    )
    bucketed_windows = windows.withColumn(
        "slot", window_start_from_timestamp(start, within_seconds)
    )
    return (
        join_group_summary(bucketed_windows, nearest_alerts, ["symbol", "slot"], "left")
        .filter(~F.coalesce(has_alert, F.lit(False)))
        .select(*windows.columns, _is_critical(rule).alias("is_critical"))
    )


def flag_replayed_signals(signals: DataFrame) -> DataFrame:
    """Flag duplicates of an earlier batch's row with `is_replay`, and count them in `replays` on the original.

    Identical rows that share the earliest `computed_at` are all originals, since two trades in one batch can
    have the same score. The count is assigned to the original with the lowest id.
    """
    content_columns = RISK_SIGNALS.without("id", "computed_at").columns
    replay_summary = (
        signals.groupBy(*content_columns, "computed_at")
        .agg(F.count("*").alias("copies"), F.min("id").alias("id"))
        .groupBy(*content_columns)
        .agg(
            F.min("computed_at").alias("original_at"),
            F.min_by("id", "computed_at").alias("original_id"),
            (F.sum("copies") - F.min_by("copies", "computed_at")).alias("replays"),
        )
    )
    return join_group_summary(signals, replay_summary, content_columns).select(
        *RISK_SIGNALS.columns,
        (F.col("computed_at") > F.col("original_at")).alias("is_replay"),
        F.when(F.col("id") == F.col("original_id"), F.col("replays"))
        .otherwise(0)
        .alias("replays"),
    )


def _is_critical(rule: ScoringRule) -> Column:
    return F.coalesce(F.col("peak_zscore") > rule.critical_threshold, F.lit(False))
