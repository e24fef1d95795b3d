"""Calibration of the scoring rule: threshold backtests, score drift, and errors caused by per-batch scoring."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.numbers import as_double, is_finite
from tapewatch.functions.statistics import exceeds_threshold, sample_stddev, zscore
from tapewatch.functions.times import (
    SECONDS_PER_HOUR,
    MS_PER_SECOND,
    floor_to_multiple,
    window_start_from_timestamp,
    utc_date_from_ms,
)
from tapewatch.operators.scoring import (
    compute_group_statistics,
    price_zscore,
    score_trades,
    with_window,
)
from tapewatch.operators.trades import (
    TRADE_KEY,
    WINDOW_KEY,
    deduplicate_records,
    has_finite_values,
)
from tapewatch.primitives.groups import broadcast_if_small, join_group_summary
from tapewatch.primitives.ordered import with_row_number
from tapewatch.settings import DEFAULT_RULE, ScoringRule
from tapewatch.sources.scratch import materialize

# Additive smoothing: added to every bin count so that an empty bin has a nonzero share and a defined logarithm.
_BIN_PSEUDOCOUNT = 0.5


def backtest_thresholds(
    archive: DataFrame,
    window_lengths: Sequence[int] = (30, 60, 300),
    thresholds: Sequence[float] = (3, 4, 5),
) -> DataFrame:
    """Count the trades and windows that would be flagged per symbol, window length in seconds and threshold.

    A window's min and max price determine whether it has any outliers, so only those few windows are joined to trades.
    """
    price = as_double("price")
    length_ms = F.col("window_seconds").cast("bigint") * MS_PER_SECOND
    mean, stddev = F.avg(price), sample_stddev(price)
    max_abs_zscore = F.greatest(
        zscore(F.max(price), mean, stddev), -zscore(F.min(price), mean, stddev)
    )
    window_stats = materialize(
        archive.withColumn("window_seconds", F.explode(F.lit(list(window_lengths))))
        .groupBy(
            "symbol",
            "window_seconds",
            floor_to_multiple("trade_time_ms", length_ms).alias("start_ms"),
        )
        .agg(
            F.count("*").alias("trades"),
            mean.alias("price_mean"),
            stddev.alias("price_stddev"),
            max_abs_zscore.alias("peak"),
        )
    )
    group_keys = ["symbol", "window_seconds", "threshold"]
    exploded_thresholds = F.explode(F.lit(list(thresholds)))
    totals = (
        window_stats.withColumn("threshold", exploded_thresholds)
        .groupBy(*group_keys)
        .agg(
            F.sum("trades").alias("trades"),
            F.count("*").alias("windows"),
            F.count_if(exceeds_threshold("peak", F.col("threshold"))).alias(
                "flagged_windows"
            ),
        )
    )

    # Split windows of every length into common time slots (the GCD of the lengths) so trades are joined only once.
    slot_ms = math.gcd(*window_lengths) * MS_PER_SECOND
    slots = F.sequence(
        "start_ms", F.col("start_ms") + length_ms - slot_ms, F.lit(slot_ms)
    )
    candidate_slots = window_stats.filter(
        exceeds_threshold("peak", min(thresholds))
    ).withColumn("slot", F.explode(slots))
    trades = archive.select(
        "symbol", "price", floor_to_multiple("trade_time_ms", slot_ms).alias("slot")
    )
    flagged_counts = (
        trades.join(broadcast_if_small(candidate_slots), ["symbol", "slot"])
        .withColumn("threshold", exploded_thresholds)
        .filter(exceeds_threshold(price_zscore(), F.col("threshold")))
        .groupBy(*group_keys)
        .count()
    )
    return totals.join(flagged_counts, group_keys, "left").select(
        *group_keys,
        "trades",
        "windows",
        F.coalesce("count", F.lit(0)).alias("flagged_trades"),
        "flagged_windows",
    )


def sample_below_threshold(
    archive: DataFrame,
    rule: ScoringRule = DEFAULT_RULE,
    min_zscore: float = 2.25,
    sampling_interval: int = 10,
) -> DataFrame:
    """Sample the trades that scored just below the alert threshold, stratified by symbol and UTC day.

    Trades are selected in order of the SHA-256 of `symbol:trade_id`, so an auditor can reproduce the sample.
    The sample weights in each stratum sum to the stratum size.
    """
    near_misses = materialize(
        score_trades(archive, rule)
        .filter(exceeds_threshold("price_zscore", min_zscore) & ~F.col("is_anomalous"))
        .select(
            *TRADE_KEY,
            utc_date_from_ms("trade_time_ms").alias("trade_date"),
            "price_zscore",
        )
        .withColumn("lot", F.sha2(F.concat_ws(":", *TRADE_KEY), 256))
    )
    sample_size = F.ceil(F.col("stratum_size") / sampling_interval)
    return (
        with_row_number(
            near_misses, ["symbol", "trade_date"], ["lot"], "draw", size="stratum_size"
        )
        .filter(F.col("draw") <= sample_size)
        .withColumn("sample_weight", F.col("stratum_size") / sample_size)
        .drop("lot", "draw")
    )


def score_late_trades(events: DataFrame, rule: ScoringRule = DEFAULT_RULE) -> DataFrame:
    """Score each late-arriving record against its own batch and against its full window, and compare the results.

    The verdict is `missed` if only the full window flags the record, and `false_alarm` if only the batch does.
    """
    records = deduplicate_records(
        events.filter(has_finite_values()),
        *TRADE_KEY,
        "price",
        "quantity",
        "trade_time_ms",
        "ingested_at",
    )
    records = with_window(records, rule.window_seconds).withColumn(
        "batch_start", window_start_from_timestamp("ingested_at", rule.window_seconds)
    )
    late_records = records.filter(F.col("batch_start") > F.col("window_start"))

    def with_group_zscore(
        df: DataFrame, baseline: DataFrame, keys: Sequence[str], prefix: str
    ) -> DataFrame:
        return join_group_summary(
            df, compute_group_statistics(baseline, keys), keys
        ).select(
            *df.columns,
            F.col("trade_count").alias(f"{prefix}_trades"),
            price_zscore().alias(f"{prefix}_zscore"),
        )

    scored = with_group_zscore(
        with_group_zscore(late_records, records, WINDOW_KEY, "window"),
        late_records,
        [*WINDOW_KEY, "batch_start"],
        "batch",
    )
    window_flagged, batch_flagged = (
        exceeds_threshold(score, rule.alert_threshold)
        for score in ("window_zscore", "batch_zscore")
    )
    verdict = (
        F.when(window_flagged == batch_flagged, "agreed")
        .when(window_flagged, "missed")
        .otherwise("false_alarm")
    )
    return scored.select(
        "record_id",
        *TRADE_KEY,
        "window_start",
        "batch_start",
        "window_trades",
        "batch_trades",
        "window_zscore",
        "batch_zscore",
        verdict.alias("verdict"),
    )


def restate_signals(
    signals: DataFrame, archive: DataFrame, rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Compare each stored signal, computed from a single batch, with its full window recomputed from the archive."""
    trades = with_window(archive, rule.window_seconds)
    signal_windows = signals.select(*WINDOW_KEY).distinct()
    window_stats = materialize(
        compute_group_statistics(trades, WINDOW_KEY).join(
            signal_windows, list(WINDOW_KEY), "left_semi"
        )
    )
    restated = (
        join_group_summary(trades, broadcast_if_small(window_stats), WINDOW_KEY)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.count("*").alias("archive_trades"),
            F.max("vwap").alias("archive_vwap"),
            F.count_if(exceeds_threshold(price_zscore(), rule.alert_threshold)).alias(
                "archive_anomalies"
            ),
        )
    )
    stored = signals.select(
        "id",
        *WINDOW_KEY,
        F.col("trade_count").alias("stored_trades"),
        F.col("vwap").alias("stored_vwap"),
    )
    return join_group_summary(stored, restated, WINDOW_KEY).withColumn(
        "is_confirmed", F.col("archive_anomalies") > 0
    )


def compute_score_drift(
    signals: DataFrame, bin_edges: Sequence[float] = (-3, -1, 1, 3)
) -> DataFrame:
    """Compute the population stability index (PSI) of z-scores per symbol and hour, against all its earlier hours."""
    scored = signals.filter(F.col("symbol").isNotNull() & is_finite("price_zscore"))
    bin_index = sum((F.col("price_zscore") >= edge).cast("int") for edge in bin_edges)
    bin_columns = [f"bin_{index}" for index in range(len(bin_edges) + 1)]
    hourly_counts = (
        deduplicate_records(
            scored, "symbol", "price_zscore", "is_anomalous", "computed_at"
        )
        .groupBy(
            F.upper("symbol").alias("symbol"),
            window_start_from_timestamp("computed_at", SECONDS_PER_HOUR).alias(
                "hour_start"
            ),
        )
        .agg(
            F.count("*").alias("signals"),
            F.count_if("is_anomalous").alias("anomalies"),
            *(
                F.count_if(bin_index == index).alias(name)
                for index, name in enumerate(bin_columns)
            ),
        )
    )
    baseline_window = (
        Window.partitionBy("symbol")
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    baseline_signals = F.sum("signals").over(baseline_window)

    def compute_psi_term(name: str) -> Column:
        share = (F.col(name) + _BIN_PSEUDOCOUNT) / (
            F.col("signals") + _BIN_PSEUDOCOUNT * len(bin_columns)
        )
        baseline_share = (F.sum(name).over(baseline_window) + _BIN_PSEUDOCOUNT) / (
            baseline_signals + _BIN_PSEUDOCOUNT * len(bin_columns)
        )
        return (share - baseline_share) * F.log(share / baseline_share)

    return hourly_counts.select(
        "symbol",
        "hour_start",
        "signals",
        F.coalesce(baseline_signals, F.lit(0)).alias("baseline_signals"),
        sum(compute_psi_term(name) for name in bin_columns).alias("stability_index"),
        (F.col("anomalies") / F.col("signals")).alias("anomaly_rate"),
    )
