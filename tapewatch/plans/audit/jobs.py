"""Jobs that write, validate and summarise the audit trail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.operators import audit
from tapewatch.operators.audit_seal import build_hash_chain
from tapewatch.operators.requests import ALERT_HISTORY_ENDPOINT, filter_by_endpoint
from tapewatch.schemas import (
    ALERT_ACTIONS,
    AML_ALERTS,
    ANALYST_QUESTIONS,
    API_REQUESTS,
    AUDIT_LOG,
)
from tapewatch.sources.compliance_store import SOURCE_ID_COLUMN, ComplianceStore
from tapewatch.sources.scratch import resolve_output_folder
from tapewatch.sources.tables import read_table
from tapewatch.streaming.action_audit import ActionAuditJob
from tapewatch.streaming.runner import MAX_ROWS_PER_TRIGGER, Recording, replay


def audit_event_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently append alert query, question and response events to a copy of the audit log."""
    store = ComplianceStore(resolve_output_folder(spark, output_dir))
    store.append(AUDIT_LOG, read_table(spark, data_dir, AUDIT_LOG))
    alert_requests = filter_by_endpoint(
        read_table(spark, data_dir, API_REQUESTS), ALERT_HISTORY_ENDPOINT
    )
    questions = read_table(spark, data_dir, ANALYST_QUESTIONS)
    store.log(
        audit.build_alert_query_events(alert_requests)
        .unionByName(audit.build_question_events(questions))
        .unionByName(audit.build_response_events(questions))
    )
    appended_events = store.read(AUDIT_LOG).filter(F.col(SOURCE_ID_COLUMN).isNotNull())
    return appended_events.select(
        *audit.EVENT_KEY, "actor", "action", "metadata", "created_at"
    )


def review_action_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_per_trigger: int = MAX_ROWS_PER_TRIGGER,
) -> DataFrame:
    """Append each review action to a copy of the audit log, with the previous status or the rejection reason."""
    store = ComplianceStore(resolve_output_folder(spark, output_dir))
    store.append(AUDIT_LOG, read_table(spark, data_dir, AUDIT_LOG))
    job = ActionAuditJob(store)
    job.load(read_table(spark, data_dir, AML_ALERTS))
    replay(
        job.start,
        job.folder,
        Recording.read(spark, data_dir, ALERT_ACTIONS),
        max_per_trigger=max_per_trigger,
    )
    is_action = F.col(SOURCE_ID_COLUMN).isNotNull() & F.col("event_type").isin(
        audit.STATUS_CHANGE_EVENT_TYPE, audit.ACTION_REFUSED_EVENT_TYPE
    )
    action_events = (
        store.read(AUDIT_LOG)
        .filter(is_action)
        .withColumn("about", F.from_json("metadata", audit.ACTION_METADATA_SCHEMA))
    )
    metadata_columns = ("about.status", "about.previous_status", "about.refusal")
    return action_events.select(
        "about.action_id",
        "event_type",
        "alert_id",
        "actor",
        *metadata_columns,
        "created_at"
    )


def audit_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviewed alerts whose status is not supported by the audit trail or the filing record."""
    return audit.find_coverage_gaps(
        read_table(spark, data_dir, AML_ALERTS), read_table(spark, data_dir, AUDIT_LOG)
    )


def analyst_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily usage of the alert list and the assistant from the audit trail."""
    return audit.build_usage_report(read_table(spark, data_dir, AUDIT_LOG))


def audit_hash_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly hash chain over the audit trail, so that any later change to an event can be detected."""
    return build_hash_chain(read_table(spark, data_dir, AUDIT_LOG))
