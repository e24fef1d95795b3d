"""Jobs that serve queries from dashboards and compliance officers."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.text import deterministic_id
from tapewatch.operators import listings, live_values, reports, requests
from tapewatch.operators.audit import build_alert_query_events
from tapewatch.schemas import (
    AML_ALERTS,
    API_REQUESTS,
    AUDIT_LOG,
    RISK_SIGNALS,
    SIGNAL_EVENTS,
    WATCHLIST,
)
from tapewatch.settings import (
    ALERT_LIST_LIMIT,
    AUDIT_LIST_LIMIT,
    CACHE_TTL_SECONDS,
    REVIEW_QUEUES,
    SIGNAL_LIST_LIMIT,
)
from tapewatch.sources.compliance_store import ComplianceStore
from tapewatch.sources.files import Folder
from tapewatch.sources.scratch import materialize, resolve_output_folder
from tapewatch.sources.tables import read_table
from tapewatch.streaming.runner import MAX_ROWS_PER_TRIGGER, Recording, replay
from tapewatch.streaming.signal_cache import SignalCacheJob


def risk_dashboard(
    spark: SparkSession,
    data_dir: str,
    ttl_seconds: int = CACHE_TTL_SECONDS,
    cache_dir: str | None = None,
) -> DataFrame:
    """Return each monitored symbol's live VWAP and z-score, with the total count of active alerts.

    If `cache_dir` is set, reads the cache that `signal_cache_upsert` maintains there instead of the signal events.
    """
    if cache_dir:
        cache = SignalCacheJob(Folder(spark, cache_dir)).cache()
    else:
        cache = materialize(
            live_values.build_cache(read_table(spark, data_dir, SIGNAL_EVENTS))
        )
    return live_values.build_dashboard(
        cache, read_table(spark, data_dir, WATCHLIST), ttl_seconds
    )


def signal_cache_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_per_trigger: int = MAX_ROWS_PER_TRIGGER,
) -> DataFrame:
    """Upsert each symbol's latest values and the anomaly counter into the cache from the signal stream."""
    job = SignalCacheJob(resolve_output_folder(spark, output_dir))
    replay(
        job.start,
        job.folder,
        Recording.read(spark, data_dir, job.INPUT),
        max_per_trigger=max_per_trigger,
    )
    return live_values.get_cache_snapshot(job.cache())


def current_risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitored symbol's risk level over the last 30 minutes."""
    signals = read_table(spark, data_dir, SIGNAL_EVENTS)
    watchlist = read_table(spark, data_dir, WATCHLIST)
    return reports.compute_current_risk_levels(signals, watchlist)


def compliance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest 1,000 alerts by status and reportability."""
    return reports.build_compliance_summary(read_table(spark, data_dir, AML_ALERTS))


def symbol_lookup(
    spark: SparkSession, data_dir: str, ttl_seconds: int = CACHE_TTL_SECONDS
) -> DataFrame:
    """Serve each latest-VWAP request with its symbol's cached values as of the request time."""
    api_requests = requests.filter_by_endpoint(
        read_table(spark, data_dir, API_REQUESTS), requests.LATEST_VWAP_ENDPOINT
    )
    return requests.serve_vwap_requests(
        api_requests, read_table(spark, data_dir, SIGNAL_EVENTS), ttl_seconds
    )


def serve_signal_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each signal-history request with the latest stored signals as of the request time."""
    api_requests = requests.filter_by_endpoint(
        read_table(spark, data_dir, API_REQUESTS), requests.SIGNAL_HISTORY_ENDPOINT
    )
    return requests.serve_signal_requests(
        api_requests, read_table(spark, data_dir, RISK_SIGNALS)
    )


def serve_alert_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve each alert-list request with the latest alerts as of the request time, and record it in the audit log."""
    api_requests = requests.filter_by_endpoint(
        read_table(spark, data_dir, API_REQUESTS), requests.ALERT_HISTORY_ENDPOINT
    )
    ComplianceStore(resolve_output_folder(spark, output_dir)).log(
        build_alert_query_events(api_requests)
    )
    return requests.serve_alert_requests(
        api_requests, read_table(spark, data_dir, AML_ALERTS)
    )


def serve_audit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each audit-trail request with the latest events as of the request time."""
    api_requests = requests.filter_by_endpoint(
        read_table(spark, data_dir, API_REQUESTS), requests.AUDIT_HISTORY_ENDPOINT
    )
    return requests.serve_audit_requests(
        api_requests, read_table(spark, data_dir, AUDIT_LOG)
    )


def serve_dashboard_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each dashboard request with the featured symbols' live values and alert count as of the request time."""
    api_requests = requests.filter_by_endpoint(
        read_table(spark, data_dir, API_REQUESTS), requests.DASHBOARD_ENDPOINT
    )
    return requests.serve_dashboard_requests(
        api_requests, read_table(spark, data_dir, SIGNAL_EVENTS)
    )


def serve_summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each summary request with counts over the latest 1,000 alerts as of the request time."""
    api_requests = requests.filter_by_endpoint(
        read_table(spark, data_dir, API_REQUESTS), requests.SUMMARY_ENDPOINT
    )
    return requests.serve_summary_requests(
        api_requests, read_table(spark, data_dir, AML_ALERTS)
    )


def recent_signals(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    limit: int = SIGNAL_LIST_LIMIT.default,
) -> DataFrame:
    """List the latest stored risk signals, optionally filtered by symbol."""
    return listings.get_recent_signals(
        read_table(spark, data_dir, RISK_SIGNALS), symbol, limit
    )


def recent_signals_by_symbol(
    spark: SparkSession, data_dir: str, limit: int = SIGNAL_LIST_LIMIT.default
) -> DataFrame:
    """List the latest stored risk signals for each monitored symbol."""
    signals = read_table(spark, data_dir, RISK_SIGNALS)
    watchlist = read_table(spark, data_dir, WATCHLIST)
    return listings.get_recent_signals_by_symbol(signals, watchlist, limit)


def recent_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    status: str | None = None,
    limit: int = ALERT_LIST_LIMIT.default,
) -> DataFrame:
    """List the latest alerts, optionally filtered by status, and record the query in the audit log."""
    alerts = listings.get_recent_alerts(
        read_table(spark, data_dir, AML_ALERTS), status, limit
    )
    _log_alert_queries(spark, output_dir, [status], limit)
    return alerts


def alerts_by_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = ALERT_LIST_LIMIT.default,
) -> DataFrame:
    """List the latest alerts in each of the four review queues, and record the queries in the audit log."""
    alerts = listings.get_recent_alerts_by_status(
        read_table(spark, data_dir, AML_ALERTS), REVIEW_QUEUES, limit
    )
    _log_alert_queries(spark, output_dir, REVIEW_QUEUES, limit)
    return alerts


def reportable_alerts(
    spark: SparkSession, data_dir: str, limit: int = ALERT_LIST_LIMIT.default
) -> DataFrame:
    """List the latest alerts that must be reported to the regulator."""
    return listings.reportable_alerts(read_table(spark, data_dir, AML_ALERTS), limit)


def audit_trail(
    spark: SparkSession, data_dir: str, limit: int = AUDIT_LIST_LIMIT.default
) -> DataFrame:
    """List the latest audit events."""
    return listings.get_recent_audit_events(
        read_table(spark, data_dir, AUDIT_LOG), limit
    )


def _log_alert_queries(
    spark: SparkSession,
    output_dir: str | None,
    statuses: Sequence[str | None],
    limit: int,
) -> None:
    """Write one audit event per queried status. Each call is a new request, so it generates new request IDs."""
    api_requests = (
        spark.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(statuses)).cast("array<string>")).alias("status"))
        .withColumns(
            {
                "request_id": deterministic_id(F.lit(uuid4().hex), "status"),
                "row_limit": F.lit(limit),
                "requested_at": F.current_timestamp(),
            }
        )
    )
    ComplianceStore(resolve_output_folder(spark, output_dir)).log_fresh(
        build_alert_query_events(api_requests)
    )
