"""Anomaly scoring: compute each trade's z-scores within its symbol and window, and classify its severity.

A trade is included in its own baseline, so with n trades no z-score exceeds (n - 1) / sqrt(n). A window needs at
least 11 trades for a score above 3, and 27 for a score above 5. Z-scores use the arithmetic mean, not the VWAP.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.columns import all_present
from tapewatch.functions.numbers import as_double, is_finite
from tapewatch.functions.statistics import (
    exceeds_threshold,
    sample_stddev,
    severity,
    vwap,
    zscore,
)
from tapewatch.functions.text import deterministic_id
from tapewatch.functions.times import (
    MS_PER_SECOND,
    floor_to_multiple,
    format_iso_timestamp,
    add_seconds,
    floor_div,
    window_start_from_ms,
    format_utc_timestamp,
)
from tapewatch.operators.trades import WINDOW_KEY, deduplicate_records
from tapewatch.primitives.groups import join_group_summary, build_pushdown_filter
from tapewatch.settings import DEFAULT_RULE, WINDOW_SECONDS, ScoringRule

STATISTIC_COLUMNS = (
    "vwap",
    "price_mean",
    "price_stddev",
    "volume_mean",
    "volume_stddev",
    "total_volume",
    "trade_count",
)


def select_scorable_records(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated records that have a trade time, keeping the scoring inputs and `extra_columns`.

    Aggregates ignore a null price or quantity, but a NaN or infinite value would corrupt the statistics of the
    entire window, so records with non-finite values are dropped.
    """
    validity_checks = [
        F.col(name).isNull() | is_finite(name) for name in ("price", "quantity")
    ]
    valid_events = events.filter(
        F.col("trade_time_ms").isNotNull() & validity_checks[0] & validity_checks[1]
    )
    return deduplicate_records(
        valid_events, "symbol", "price", "quantity", "trade_time_ms", *extra_columns
    )


def with_window(trades: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Add the epoch-aligned tumbling window of `trade_time_ms`. `window_start` is inclusive, `window_end` exclusive."""
    windowed_trades = trades.withColumn(
        "window_start", window_start_from_ms("trade_time_ms", window_seconds)
    )
    return windowed_trades.withColumn(
        "window_end", add_seconds("window_start", window_seconds)
    )


def compute_group_statistics(trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute VWAP, mean and sample standard deviation of price and quantity, total volume and count per group."""
    return trades.groupBy(*keys).agg(
        vwap().alias("vwap"),
        F.avg(as_double("price")).alias("price_mean"),
        sample_stddev("price").alias("price_stddev"),
        F.avg(as_double("quantity")).alias("volume_mean"),
        sample_stddev("quantity").alias("volume_stddev"),
        F.sum("quantity").alias("total_volume"),
        F.count("*").alias("trade_count"),
    )


def window_statistics(
    trades: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute statistics per symbol and window. Trades with a time outside the timestamp range are excluded."""
    statistics = compute_group_statistics(
        with_window(trades, window_seconds).filter(all_present(*WINDOW_KEY)), WINDOW_KEY
    )
    return statistics.select(
        *WINDOW_KEY,
        add_seconds("window_start", window_seconds).alias("window_end"),
        *STATISTIC_COLUMNS,
    )


def with_window_statistics(
    trades: DataFrame, window_seconds: int = WINDOW_SECONDS, within: Sequence[str] = ()
) -> DataFrame:
    """Add each trade's window bounds and the statistics of its group, keyed by window, symbol and `within`.

    Trades with a null symbol get null statistics. The join key uses the window index, which is defined even for
    times outside the timestamp range. Both sides of the join reuse any upstream shuffle of `trades`.
    """
    keys = ["_window", "symbol", *within]
    indexed_trades = trades.withColumn(
        "_window", floor_div("trade_time_ms", window_seconds * MS_PER_SECOND)
    )
    has_symbol = F.col("symbol").isNotNull()
    statistics = compute_group_statistics(indexed_trades, keys).select(
        *keys,
        *(F.when(has_symbol, F.col(name)).alias(name) for name in STATISTIC_COLUMNS),
    )
    return join_group_summary(
        with_window(indexed_trades, window_seconds), statistics, keys
    ).drop("_window")


def filter_to_affected_windows(
    stored_trades: DataFrame, trades: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return the stored trades in the same windows as `trades`. The time range filter is pushed down to the scan."""
    window_ms = window_seconds * MS_PER_SECOND
    start_ms = floor_to_multiple("trade_time_ms", window_ms)
    window_bounds = trades.select(
        "symbol",
        F.explode(F.array(start_ms, start_ms + window_ms - 1)).alias("trade_time_ms"),
    )
    candidates = stored_trades.filter(
        build_pushdown_filter(window_bounds, ["symbol", "trade_time_ms"])
    ).withColumn("_start", start_ms)
    affected_windows = trades.select("symbol", start_ms.alias("_start")).distinct()
    return join_group_summary(
        candidates, affected_windows, ["symbol", "_start"], "left_semi"
    ).drop("_start")


def price_zscore() -> Column:
    """Return the price z-score expression. Requires the `price_mean` and `price_stddev` columns."""
    return zscore("price", "price_mean", "price_stddev")


def classify_anomalies(
    scored_trades: DataFrame, rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Add `is_anomalous`, `severity` and `alert_type` from the price z-score. The volume z-score is informational."""
    is_anomalous = exceeds_threshold("price_zscore", rule.alert_threshold)
    return scored_trades.withColumns(
        {
            "is_anomalous": is_anomalous,
            "severity": severity("price_zscore", rule),
            "alert_type": F.when(is_anomalous, "PRICE_ANOMALY").otherwise("NORMAL"),
        }
    )


def score_trades(
    trades: DataFrame, rule: ScoringRule = DEFAULT_RULE, within: Sequence[str] = ()
) -> DataFrame:
    """Add window bounds, window statistics, price and volume z-scores and the anomaly classification to each trade.

    `within` lists additional grouping columns for the baseline, such as a batch ID.
    """
    trades_with_stats = with_window_statistics(trades, rule.window_seconds, within)
    zscore_columns = {
        "price_zscore": price_zscore(),
        "volume_zscore": zscore("quantity", "volume_mean", "volume_stddev"),
    }
    return classify_anomalies(trades_with_stats.withColumns(zscore_columns), rule)


def to_signal_records(scored_trades: DataFrame, computed_at: Column) -> DataFrame:
    """Convert scored trades to the signal topic's format, with timestamps as strings."""
    return scored_trades.withColumns(
        {
            "window_start": format_utc_timestamp("window_start"),
            "window_end": format_utc_timestamp("window_end"),
            "computed_at": format_iso_timestamp(computed_at),
        }
    )


def to_risk_signal_rows(
    scored_trades: DataFrame, id_column: str, computed_at: Column
) -> DataFrame:
    """Convert anomalous trades to rows for the risk signal table, without validating or rounding them."""
    return scored_trades.filter("is_anomalous").select(
        deterministic_id(id_column).alias("id"),
        *WINDOW_KEY,
        "window_end",
        "vwap",
        "price_zscore",
        "volume_zscore",
        "trade_count",
        "total_volume",
        "is_anomalous",
        computed_at.alias("computed_at"),
        F.col(id_column).alias("source_id"),
    )
