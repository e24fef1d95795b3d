"""Batch serving of read requests, with point-in-time results as of each request's timestamp."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.times import US_PER_SECOND, micros_between, floor_div
from tapewatch.operators.audit import format_alert_query_action
from tapewatch.operators.live_values import to_cache_entries, build_entry_struct
from tapewatch.operators.reports import get_summary_conditions
from tapewatch.primitives.groups import join_group_summary
from tapewatch.primitives.measures import sum_measure
from tapewatch.primitives.ordered import with_running_aggregates
from tapewatch.primitives.timeline import as_of_join
from tapewatch.settings import (
    ALERT_LIST_LIMIT,
    AUDIT_LIST_LIMIT,
    CACHE_TTL_SECONDS,
    HEADLINE_SYMBOLS,
    SIGNAL_LIST_LIMIT,
    SUMMARY_ALERT_LIMIT,
    ListLimit,
)

LATEST_VWAP_ENDPOINT = "/risk/vwap"
SIGNAL_HISTORY_ENDPOINT = "/risk/signals"
DASHBOARD_ENDPOINT = "/risk/dashboard"
ALERT_HISTORY_ENDPOINT = "/compliance/alerts"
AUDIT_HISTORY_ENDPOINT = "/compliance/audit"
SUMMARY_ENDPOINT = "/compliance/summary"

# Sentinel scope for requests with no symbol or status filter.
UNFILTERED_SCOPE = ""


def filter_by_endpoint(requests: DataFrame, endpoint: str) -> DataFrame:
    return requests.filter(F.col("endpoint") == endpoint)


def normalize_scope(filter_column: str) -> Column:
    """Uppercase a user-supplied filter value, mapping null or empty values to `UNFILTERED_SCOPE`."""
    return F.coalesce(F.upper(filter_column), F.lit(UNFILTERED_SCOPE))


def serve_vwap_requests(
    requests: DataFrame, signals: DataFrame, ttl_seconds: int = CACHE_TTL_SECONDS
) -> DataFrame:
    """Return the cached values for each request's symbol at request time. Missing or expired entries yield nulls."""
    lookups = requests.select(
        "request_id",
        F.upper("symbol").alias("symbol"),
        F.col("requested_at").alias("at"),
    )
    cache_updates = to_cache_entries(
        signals.filter(F.col("symbol").isNotNull())
    ).select(
        "symbol", F.col("updated_at").alias("at"), build_entry_struct().alias("cached")
    )
    is_fresh = micros_between("cached.updated_at", "at") < ttl_seconds * US_PER_SECOND
    return as_of_join(lookups, cache_updates, ["symbol"], "at", "cached").select(
        "request_id",
        "symbol",
        *(
            F.when(is_fresh, F.col("cached")[name]).alias(name)
            for name in ("vwap", "zscore", "updated_at")
        ),
        F.lit("signal-cache").alias("source"),
    )


def serve_dashboard_requests(
    requests: DataFrame, signals: DataFrame, symbols: Sequence[str] = HEADLINE_SYMBOLS
) -> DataFrame:
    """Return the cached values for each request and each of `symbols`, with the overall running anomaly count."""
    requests = requests.select("request_id", "requested_at")
    anomalies = (
        signals.filter("is_anomalous").groupBy(F.col("computed_at").alias("at")).count()
    )
    counts = _compute_running_counts(
        requests, anomalies, [], {"active_alerts": F.col("count")}
    ).dropna(subset="request_id")
    cached_values = serve_vwap_requests(
        requests.withColumn("symbol", F.explode(F.lit(list(symbols)))), signals
    )
    return cached_values.join(counts, "request_id").select(
        "request_id", "symbol", "vwap", "zscore", "active_alerts"
    )


def serve_summary_requests(
    requests: DataFrame, alerts: DataFrame, alert_limit: int = SUMMARY_ALERT_LIMIT
) -> DataFrame:
    """Summarize the latest `alert_limit` alerts that existed at each request's time, using their current status.

    Each metric is the running count at request time minus the running count `alert_limit` alerts earlier.
    """
    indicators = {
        name: condition.cast("int")
        for name, condition in get_summary_conditions().items()
    }
    events = alerts.withColumns(indicators).select(
        F.col("created_at").alias("at"), "id", *indicators
    )
    timeline = _compute_running_counts(
        requests, events, ["id"], {name: F.col(name) for name in indicators}
    )
    cutoff_counts = timeline.dropna(subset="id").select(
        F.col("total_alerts").alias("cut"), F.struct(*indicators).alias("old")
    )
    request_counts = timeline.dropna(subset="request_id").withColumn(
        "cut", F.col("total_alerts") - alert_limit
    )
    return request_counts.join(cutoff_counts, "cut", "left").select(
        "request_id",
        *(
            (F.col(name) - F.coalesce(f"old.{name}", F.lit(0))).alias(name)
            for name in indicators
        ),
    )


def serve_audit_requests(requests: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Return the IDs of the latest audit events for each request."""
    responses = _serve_list_requests(
        requests, audit_log, None, "created_at", AUDIT_LIST_LIMIT
    )
    return responses.select(
        "request_id", "outcome", "row_count", F.col("ids").alias("event_ids")
    )


def serve_signal_requests(requests: DataFrame, signals: DataFrame) -> DataFrame:
    """Return the IDs of the latest stored signals matching each request's symbol filter."""
    responses = _serve_list_requests(
        requests, signals, "symbol", "computed_at", SIGNAL_LIST_LIMIT
    )
    return responses.select(
        "request_id", "outcome", "row_count", F.col("ids").alias("signal_ids")
    )


def serve_alert_requests(requests: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the IDs of the latest alerts matching each request's status filter, and the request's audit action."""
    responses = _serve_list_requests(
        requests, alerts, "status", "created_at", ALERT_LIST_LIMIT
    )
    return responses.select(
        "request_id",
        "outcome",
        "row_count",
        "ids",
        format_alert_query_action().alias("audit_action"),
    )


def _compute_running_counts(
    requests: DataFrame,
    events: DataFrame,
    tie_breakers: Sequence[str],
    counts: Mapping[str, Column],
) -> DataFrame:
    """Union requests and events into one timeline and add running totals of `counts` over the preceding events.

    If the events have a `scope` column, the totals are partitioned by it.
    """
    request_rows = requests.withColumnRenamed("requested_at", "at").drop("endpoint")
    partition_keys = ["scope"] if "scope" in events.columns else []
    # Events have a null request_id, so they sort before requests with the same timestamp.
    sort_columns = ["at", "request_id", *tie_breakers]
    measures = {name: sum_measure(count) for name, count in counts.items()}
    return with_running_aggregates(
        events.unionByName(request_rows, allowMissingColumns=True),
        partition_keys,
        sort_columns,
        measures,
    ).fillna(0, list(counts))


def _serve_list_requests(
    requests: DataFrame,
    records: DataFrame,
    filter_column: str | None,
    time_column: str,
    limits: ListLimit,
) -> DataFrame:
    """Add `outcome`, `ids` and `row_count` to requests, without joining each request to every matching record.

    A running count gives the number of records in each request's scope at request time. IDs are collected into
    overlapping pages, so every response is a slice of a single page.
    """
    events = records.select(F.col(time_column).alias("at"), "id")
    if filter_column:
        scopes = F.array_distinct(
            F.array_compact(F.array(F.lit(UNFILTERED_SCOPE), filter_column))
        )
        events = records.select(
            F.col(time_column).alias("at"), "id", F.explode(scopes).alias("scope")
        )
        requests = requests.withColumn("scope", normalize_scope(filter_column))
    timeline = _compute_running_counts(
        requests, events, ["id"], {"older": F.col("id").isNotNull().cast("int")}
    )

    page_key = ["scope", "page"] if filter_column else ["page"]
    page_size = limits.maximum
    page_index = floor_div("older", page_size)
    pages = (
        timeline.filter(F.col("id").isNotNull())
        .withColumn("page", F.explode(F.array(page_index, page_index + 1)))
        .groupBy(*page_key)
        .agg(
            F.sort_array(F.collect_list(F.struct("older", "id")), asc=False)[
                "id"
            ].alias("page_ids"),
            (F.max("older") + 1).alias("page_end"),
        )
    )
    paged_requests = timeline.filter(F.col("id").isNull()).withColumn(
        "page", page_index
    )

    limit = F.coalesce("row_limit", F.lit(limits.default))
    is_valid = limit.between(0, limits.maximum)
    page_offset = (F.col("page_end") - F.col("older")).cast("int")
    ids = F.coalesce(
        F.slice("page_ids", page_offset + 1, limit), F.array().cast("array<bigint>")
    )
    return (
        join_group_summary(paged_requests, pages, page_key, "left")
        .withColumns(
            {
                "outcome": F.when(is_valid, "ok").otherwise("refused"),
                "ids": F.when(is_valid, ids),
            }
        )
        .withColumn("row_count", F.array_size("ids"))
    )
