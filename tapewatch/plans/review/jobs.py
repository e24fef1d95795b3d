"""Jobs that create alerts, run the review workflow, and build review reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.times import format_iso_timestamp
from tapewatch.operators import evidence, reports, signal_history, workflow
from tapewatch.operators.alerts import alerts_from_signals
from tapewatch.operators.backlog import compute_backlog_aging
from tapewatch.schemas import (
    ALERT_ACTIONS,
    AML_ALERTS,
    AUDIT_LOG,
    RAW_TRADES,
    RISK_SIGNALS,
    SIGNAL_EVENTS,
    WATCHLIST,
)
from tapewatch.sources.compliance_store import (
    ALERT_KEY,
    SOURCE_ID_COLUMN,
    ComplianceStore,
)
from tapewatch.sources.scratch import resolve_output_folder
from tapewatch.sources.stores import replace
from tapewatch.sources.tables import read_table
from tapewatch.streaming.alert_workflow import AlertWorkflowJob
from tapewatch.streaming.runner import MAX_ROWS_PER_TRIGGER, Recording, replay


def alert_derive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create one alert per anomalous trade on the signal topic. Replays do not create duplicates."""
    store = ComplianceStore(resolve_output_folder(spark, output_dir))
    signals = read_table(spark, data_dir, SIGNAL_EVENTS)
    watchlist = read_table(spark, data_dir, WATCHLIST)
    store.append(AML_ALERTS, alerts_from_signals(signals, watchlist), ALERT_KEY)
    derived_alerts = store.read(AML_ALERTS).filter(F.col(SOURCE_ID_COLUMN).isNotNull())
    return derived_alerts.select(
        "symbol",
        F.col(SOURCE_ID_COLUMN).alias("trade_id"),
        "alert_id",
        "alert_type",
        "severity",
        "price_at_alert",
        "volume_at_alert",
        "notional_at_alert",
        "zscore_at_alert",
        "regulatory_threshold_breached",
        "fintrac_reportable",
        "status",
        "created_at",
    )


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repeat alerts under the one that started their five-minute cooldown, so each event is reported once."""
    return workflow.group_alerts_by_cooldown(read_table(spark, data_dir, AML_ALERTS))


def alert_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute open alerts evenly among active compliance officers, in priority order."""
    return workflow.assign_alerts(read_table(spark, data_dir, AML_ALERTS))


def alert_workflow_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_per_trigger: int = MAX_ROWS_PER_TRIGGER,
) -> DataFrame:
    """Apply the stream of review actions to a copy of the alert table."""
    job = AlertWorkflowJob(resolve_output_folder(spark, output_dir))
    job.load(read_table(spark, data_dir, AML_ALERTS))
    replay(
        job.start,
        job.folder,
        Recording.read(spark, data_dir, ALERT_ACTIONS),
        max_per_trigger=max_per_trigger,
    )
    return job.alerts().select(
        "id",
        "alert_id",
        "status",
        "reviewed_by",
        "reviewed_at",
        "report_reference_id",
        "notes",
        "actions_applied",
    )


def alert_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each alert's status history from review actions, with a validity interval per status (SCD Type 2)."""
    return workflow.build_status_history(read_table(spark, data_dir, ALERT_ACTIONS))


def alert_backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of undecided alerts: count, age and number of reportable alerts."""
    return compute_backlog_aging(read_table(spark, data_dir, AML_ALERTS))


def alert_price_markout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market price at the time of each alert, and its one- and five-minute markouts."""
    return evidence.compute_price_markouts(
        read_table(spark, data_dir, AML_ALERTS), read_table(spark, data_dir, RAW_TRADES)
    )


def str_evidence_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one JSON evidence record per reportable alert. A rerun overwrites the export."""
    tables = (
        read_table(spark, data_dir, schema)
        for schema in (AML_ALERTS, RAW_TRADES, RISK_SIGNALS, AUDIT_LOG)
    )
    # Format explicitly because the JSON writer truncates timestamps to milliseconds by default.
    records = evidence.build_report_evidence(*tables).withColumn(
        "created_at", format_iso_timestamp("created_at")
    )
    exported = replace(
        resolve_output_folder(spark, output_dir) / "evidence", records, "json"
    )
    return exported.withColumn("created_at", F.col("created_at").cast("timestamp"))


def signals_without_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomalous windows with no matching alert. Every anomaly requires a review."""
    signals = read_table(spark, data_dir, RISK_SIGNALS)
    alerts = read_table(spark, data_dir, AML_ALERTS)
    return signal_history.find_signals_without_alert(signals, alerts)


def reviewer_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each compliance officer's weekly workload, outcomes and time to review."""
    return reports.compute_reviewer_turnaround(read_table(spark, data_dir, AML_ALERTS))


def compliance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all alerts by month, symbol and severity, with subtotals."""
    return reports.build_compliance_rollup(read_table(spark, data_dir, AML_ALERTS))


def daily_surveillance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trades, stored anomalies and alerts per symbol and day."""
    tables = (
        read_table(spark, data_dir, schema)
        for schema in (RAW_TRADES, RISK_SIGNALS, AML_ALERTS, WATCHLIST)
    )
    return reports.build_daily_report(*tables)
