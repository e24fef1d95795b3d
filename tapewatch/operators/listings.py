"""Listings of the most recent signals, alerts and audit events, for review by compliance officers.

Many rows share a timestamp, so `id` breaks ties to keep the order deterministic. `list_rank` is 1-based.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.primitives.groups import top_n_per_key
from tapewatch.settings import (
    ALERT_LIST_LIMIT,
    AUDIT_LIST_LIMIT,
    REVIEW_QUEUES,
    SIGNAL_LIST_LIMIT,
)

RANK_COLUMN = "list_rank"


def order_newest_first(time_column: str) -> list[Column]:
    return [F.desc(time_column), F.desc("id")]


def get_latest_rows(df: DataFrame, time_column: str, limit: int) -> DataFrame:
    """Return the latest `limit` rows, ranked. Each task keeps only its own top rows, which avoids a global sort."""
    entry = F.struct(time_column, "id", F.struct(*df.columns).alias("row"))
    return (
        df.orderBy(*order_newest_first(time_column))
        .limit(limit)
        .agg(F.sort_array(F.collect_list(entry), asc=False).alias("entries"))
        .select(F.posexplode("entries").alias("position", "entry"))
        .select("entry.row.*", (F.col("position") + 1).alias(RANK_COLUMN))
    )


def get_recent_signals(
    signals: DataFrame,
    symbol: str | None = None,
    limit: int = SIGNAL_LIST_LIMIT.default,
) -> DataFrame:
    """Return the most recent stored signals, optionally filtered by `symbol`, which is uppercased before matching."""
    return get_latest_rows(
        _apply_optional_filter(signals, "symbol", symbol),
        "computed_at",
        SIGNAL_LIST_LIMIT.check(limit),
    )


def get_recent_signals_by_symbol(
    signals: DataFrame, watchlist: DataFrame, limit: int = SIGNAL_LIST_LIMIT.default
) -> DataFrame:
    """Return the most recent stored signals for each watchlist symbol."""
    ranked = top_n_per_key(
        signals,
        ["symbol"],
        order_newest_first("computed_at"),
        SIGNAL_LIST_LIMIT.check(limit),
        RANK_COLUMN,
    )
    watchlist_symbols = watchlist.select(F.upper("symbol").alias("symbol"))
    return ranked.join(watchlist_symbols, "symbol", "left_semi").select(*ranked.columns)


def get_recent_alerts(
    alerts: DataFrame, status: str | None = None, limit: int = ALERT_LIST_LIMIT.default
) -> DataFrame:
    """Return the most recent alerts, optionally filtered by `status`, which is uppercased before matching."""
    return get_latest_rows(
        _apply_optional_filter(alerts, "status", status),
        "created_at",
        ALERT_LIST_LIMIT.check(limit),
    )


def get_recent_alerts_by_status(
    alerts: DataFrame,
    statuses: Sequence[str] = REVIEW_QUEUES,
    limit: int = ALERT_LIST_LIMIT.default,
) -> DataFrame:
    """Return the most recent alerts in each review queue."""
    queued_alerts = alerts.filter(
        F.col("status").isin(*(status.upper() for status in statuses))
    )
    return top_n_per_key(
        queued_alerts,
        ["status"],
        order_newest_first("created_at"),
        ALERT_LIST_LIMIT.check(limit),
        RANK_COLUMN,
    )


def reportable_alerts(
    alerts: DataFrame, limit: int = ALERT_LIST_LIMIT.default
) -> DataFrame:
    """Return the most recent alerts that must be reported to the regulator."""
    return get_recent_alerts(
        alerts.filter(F.col("fintrac_reportable") == F.lit(True)), limit=limit
    )


def get_recent_audit_events(
    audit_log: DataFrame, limit: int = AUDIT_LIST_LIMIT.default
) -> DataFrame:
    """Return the most recent audit events."""
    return get_latest_rows(audit_log, "created_at", AUDIT_LIST_LIMIT.check(limit))


def _apply_optional_filter(df: DataFrame, column: str, value: str | None) -> DataFrame:
    return df.filter(F.col(column) == value.upper()) if value else df
