"""Market activity around each alert, used for alert review and suspicious transaction reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.numbers import change_bps
from tapewatch.functions.times import MS_PER_SECOND, US_PER_SECOND, floor_div
from tapewatch.operators.trades import filter_priced_trades
from tapewatch.primitives.groups import group_window, join_group_summary
from tapewatch.primitives.measures import max_measure, min_measure, sum_measure
from tapewatch.primitives.timeline import (
    as_of_join,
    compute_trailing_top_n,
    with_trailing_aggregates,
    prune_events_by_probe_range,
)
from tapewatch.schemas import SUBTOTAL_MONEY_TYPE, TOTAL_MONEY_TYPE
from tapewatch.sources.scratch import materialize

_MARKOUT_SECONDS = {"price_then": 0, "price_after_60s": 60, "price_after_300s": 300}
_SYMBOL_TIME_KEY = ("symbol", "at")


def compute_price_markouts(
    alerts: DataFrame, archive: DataFrame, max_age_seconds: int = 600
) -> DataFrame:
    """Return the last traded price as of each alert and one and five minutes later, or null if that price is stale.

    The as-of join only needs the trades within a second of each lookup time and the last trade of each earlier second.
    """
    max_age_us = max_age_seconds * US_PER_SECOND
    delay = F.explode(F.lit(list(_MARKOUT_SECONDS.values())))
    probes = alerts.withColumn("delay", delay).select(
        "id",
        "symbol",
        "delay",
        (F.unix_micros("created_at") + F.col("delay") * US_PER_SECOND).alias("at"),
    )
    trades = _with_time_micros(filter_priced_trades(archive)).select(
        *_SYMBOL_TIME_KEY, F.struct("at", "trade_id", "price").alias("last_trade")
    )
    closing_trades = (
        trades.groupBy(floor_div("at", US_PER_SECOND), "symbol")
        .agg(F.max("last_trade").alias("last_trade"))
        .select("symbol", "last_trade.at", "last_trade")
    )
    nearby_trades = prune_events_by_probe_range(
        trades, probes, ["symbol"], "at", US_PER_SECOND
    )
    candidates = materialize(
        nearby_trades.unionByName(
            prune_events_by_probe_range(
                closing_trades, probes, ["symbol"], "at", max_age_us
            )
        )
    )
    is_recent = F.col("last_trade.at") >= F.col("at") - max_age_us
    markout_prices = (
        F.max(
            F.when(is_recent & (F.col("delay") == seconds), F.col("last_trade.price"))
        ).alias(name)
        for name, seconds in _MARKOUT_SECONDS.items()
    )
    return (
        as_of_join(probes, candidates, ["symbol"], "at", "last_trade")
        .groupBy("id", "symbol")
        .agg(*markout_prices)
        .withColumn("move_bps", change_bps("price_then", "price_after_300s"))
    )


def build_report_evidence(
    alerts: DataFrame,
    archive: DataFrame,
    signals: DataFrame,
    audit_log: DataFrame,
    lookback_seconds: int = 300,
    num_largest_trades: int = 5,
) -> DataFrame:
    """Summarize the trades and stored signals in each reportable alert's lookback period, and list its audit events.

    Alerts arrive in bursts with heavily overlapping periods, so they are never joined directly to their trades.
    """
    lookback_us = lookback_seconds * US_PER_SECOND
    reportable = alerts.filter("fintrac_reportable").withColumn(
        "at", F.unix_micros("created_at")
    )
    alert_times = materialize(reportable.select(*_SYMBOL_TIME_KEY).distinct())
    candidate_trades = prune_events_by_probe_range(
        _with_time_micros(archive), alert_times, ["symbol"], "at", lookback_us
    )
    ticks = materialize(
        _get_largest_trades_per_tick(candidate_trades, num_largest_trades)
    )

    largest_trades = compute_trailing_top_n(
        alert_times, ticks, ["symbol"], "at", lookback_us, "size", num_largest_trades
    )
    tick_totals = ticks.filter(F.col("place") == 1).drop("size", "place")
    audit_events = (
        audit_log.join(reportable, "alert_id", "left_semi")
        .groupBy("alert_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("created_at", "id")))["id"].alias(
                "audit_ids"
            )
        )
    )

    evidence = join_group_summary(
        reportable,
        _compute_period_totals(alert_times, tick_totals, signals, lookback_us),
        _SYMBOL_TIME_KEY,
    )
    evidence = join_group_summary(
        join_group_summary(evidence, largest_trades, _SYMBOL_TIME_KEY),
        audit_events,
        ["alert_id"],
        "left",
    )
    return evidence.select(
        "id",
        "alert_id",
        "symbol",
        "created_at",
        F.coalesce("trade_count", F.lit(0)).alias("trade_count"),
        F.coalesce("notional", F.lit(0)).cast(TOTAL_MONEY_TYPE).alias("notional"),
        "low_price",
        "high_price",
        F.col("top.trade_id").alias("largest_trade_ids"),
        F.coalesce("signal_count", F.lit(0)).alias("signal_count"),
        F.coalesce("audit_ids", F.array().cast("array<bigint>")).alias("audit_ids"),
    )


def _with_time_micros(trades: DataFrame) -> DataFrame:
    """Add `at`, the trade time in microseconds. Trades whose time overflows cannot match an alert and are dropped."""
    time_us = F.try_multiply("trade_time_ms", F.lit(US_PER_SECOND // MS_PER_SECOND))
    return trades.withColumn("at", time_us).dropna(subset="at")


def _get_largest_trades_per_tick(trades: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` largest trades per symbol and millisecond, each with the totals for that millisecond."""
    rank_window = group_window(_SYMBOL_TIME_KEY).orderBy(F.desc("size"))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        trades.withColumn(
            "size",
            F.struct(
                "notional_value",
                F.bitwise_not("trade_id").alias("tie_break"),
                "trade_id",
            ),
        )
        .select(
            *_SYMBOL_TIME_KEY,
            "size",
            F.row_number().over(rank_window).alias("place"),
            F.count("*").over(full_window).alias("trade_count"),
            F.sum("notional_value").over(full_window).alias("notional"),
            F.min("price").over(full_window).alias("low_price"),
            F.max("price").over(full_window).alias("high_price"),
        )
        .filter(F.col("place") <= limit)
    )


def _compute_period_totals(
    alert_times: DataFrame, tick_totals: DataFrame, signals: DataFrame, lookback_us: int
) -> DataFrame:
    """Compute counts, notional and min/max price over the trailing window ending at each alert time."""
    measures = {
        "trade_count": sum_measure("trade_count"),
        "notional": sum_measure("notional", SUBTOTAL_MONEY_TYPE),
        "low_price": min_measure("low_price"),
        "high_price": max_measure("high_price"),
        "signal_count": sum_measure("signal_count"),
    }
    signal_ticks = signals.select(
        "symbol",
        F.unix_micros("window_end").alias("at"),
        F.lit(1).alias("signal_count"),
    )
    ticks = (
        tick_totals.unionByName(signal_ticks, allowMissingColumns=True)
        .unionByName(
            alert_times.withColumn("is_moment", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*_SYMBOL_TIME_KEY)
        .agg(
            F.max("is_moment").alias("is_moment"),
            *(m.aggregate(name).alias(name) for name, m in measures.items()),
        )
    )
    return with_trailing_aggregates(
        ticks, ["symbol"], "at", lookback_us, measures
    ).filter("is_moment")
