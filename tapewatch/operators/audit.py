"""Build audit events, and validate and summarise the audit log."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch import __version__
from tapewatch.functions.columns import (
    all_present,
    all_matching_labels,
    with_column_evaluated_once,
)
from tapewatch.functions.strict_json import (
    to_json_object,
    parse_json_object,
    get_string_field,
)
from tapewatch.functions.text import render_template, deterministic_id
from tapewatch.functions.times import utc_date
from tapewatch.primitives.groups import first_per_key, join_group_summary
from tapewatch.settings import ALERT_LIST_LIMIT, ALERT_STATUSES

SYSTEM_INIT = "SYSTEM_INIT"
ALERT_QUERY = "ALERT_QUERY"
QUESTION_EVENT_TYPE = "AI_COMPLIANCE_QUERY"
RESPONSE_EVENT_TYPE = "AI_COMPLIANCE_RESPONSE"
STATUS_CHANGE_EVENT_TYPE = "ALERT_STATUS_CHANGE"
ACTION_REFUSED_EVENT_TYPE = "ALERT_ACTION_REFUSED"

# Templates for the `action` column of each event type.
ALERT_QUERY_ACTION_TEMPLATE = "Queried alerts status={status} limit={limit}"
QUESTION_ACTION_TEMPLATE = "Query: {opening}"
RESPONSE_ACTION_TEMPLATE = "Response generated ({tokens} tokens)"
STATUS_CHANGE_ACTION_TEMPLATE = "Changed status from {previous_status} to {status}"
REFUSAL_ACTION_TEMPLATE = "Refused to change status to {status}: {refusal}"
_RESPONSE_TOKENS_PATTERN = r"\AResponse generated \(([0-9]{1,9}) tokens\)\z"

# Questions are truncated to this length in `action`. The event metadata holds the full text.
_MAX_EXCERPT_CHARS = 200

ACTION_METADATA_SCHEMA = (
    "action_id bigint, status string, previous_status string, refusal string"
)

# Each request, question or review action produces at most one event of each type.
EVENT_KEY = ("event_type", "source_id")


def build_system_init_event(spark: SparkSession, environment: str) -> DataFrame:
    """Build the first event of a new audit log."""
    return _build_events(
        spark.range(1, numPartitions=1),
        SYSTEM_INIT,
        source_id="id",
        actor=F.lit("system"),
        action=F.lit("Compliance stores created"),
        metadata=F.lit(
            json.dumps({"version": __version__, "environment": environment})
        ),
        created_at=F.current_timestamp(),
    )


def format_alert_query_action() -> Column:
    """Format the `action` for an alert list request. Null for over-limit requests, which are rejected and not logged."""
    limit = F.coalesce("row_limit", F.lit(ALERT_LIST_LIMIT.default))
    return F.when(
        limit <= ALERT_LIST_LIMIT.maximum,
        render_template(ALERT_QUERY_ACTION_TEMPLATE, limit=limit),
    )


def build_alert_query_events(requests: DataFrame) -> DataFrame:
    """Build one event per alert list request, skipping requests that exceed the maximum limit."""
    return _build_events(
        requests.filter(format_alert_query_action().isNotNull()),
        ALERT_QUERY,
        source_id="request_id",
        actor=F.lit("api"),
        action=format_alert_query_action(),
        metadata=F.lit(None).cast("string"),
        created_at=F.col("requested_at"),
    )


def build_question_events(questions: DataFrame) -> DataFrame:
    """Build one event per question sent to the assistant."""
    return _build_events(
        questions,
        QUESTION_EVENT_TYPE,
        source_id="question_id",
        actor=F.lit("compliance-analyst"),
        action=render_template(
            QUESTION_ACTION_TEMPLATE,
            opening=F.substring("question", 1, _MAX_EXCERPT_CHARS),
        ),
        metadata=to_json_object(F.struct("symbol", "question"), keep_nulls=True),
        created_at=F.col("asked_at"),
    )


def build_response_events(responses: DataFrame) -> DataFrame:
    """Build one event per answered question."""
    return _build_events(
        responses.filter(F.col("answered_at").isNotNull()),
        RESPONSE_EVENT_TYPE,
        source_id="question_id",
        actor=F.coalesce("responder", F.lit("unknown")),
        action=render_template(
            RESPONSE_ACTION_TEMPLATE, tokens=F.coalesce("output_tokens", F.lit(0))
        ),
        metadata=to_json_object(F.struct("context_used"), keep_nulls=True),
        created_at=F.col("answered_at"),
    )


def build_action_events(actions: DataFrame) -> DataFrame:
    """Build one status change or refusal event per validated review action."""
    is_refused = F.col("refusal").isNotNull()
    return _build_events(
        actions,
        F.when(is_refused, ACTION_REFUSED_EVENT_TYPE).otherwise(
            STATUS_CHANGE_EVENT_TYPE
        ),
        source_id="action_id",
        actor=F.coalesce("actor", F.lit("unknown")),
        action=F.when(is_refused, render_template(REFUSAL_ACTION_TEMPLATE)).otherwise(
            render_template(STATUS_CHANGE_ACTION_TEMPLATE)
        ),
        metadata=to_json_object(
            F.struct("action_id", "status", "previous_status", "refusal"),
            keep_nulls=True,
        ),
        created_at=F.col("acted_at"),
        alert_id=F.col("alert_id"),
    )


def _build_events(
    source_df: DataFrame,
    event_type: str | Column,
    *,
    source_id: str,
    actor: Column,
    action: Column,
    metadata: Column,
    created_at: Column,
    alert_id: Column | None = None,
) -> DataFrame:
    return source_df.select(
        deterministic_id(F.lit(event_type), source_id).alias("id"),
        F.lit(event_type).alias("event_type"),
        F.lit(alert_id).cast("string").alias("alert_id"),
        actor.alias("actor"),
        action.alias("action"),
        metadata.alias("metadata"),
        created_at.alias("created_at"),
        F.col(source_id).alias("source_id"),
    )


def find_coverage_gaps(alerts: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Reconcile reviewed alerts with the audit log and return one row per alert and failed check.

    The findings are `not_logged`, `status_differs` (from the latest logged status change), `no_reviewer`, and
    `no_reference` (a filed report without a reference ID).
    """
    status_changes = audit_log.filter(
        (F.col("event_type") == STATUS_CHANGE_EVENT_TYPE)
        & F.col("alert_id").isNotNull()
    )
    latest_changes = first_per_key(
        status_changes, ["alert_id"], [F.desc("created_at"), F.desc("id")]
    ).select(
        "alert_id",
        F.lit(True).alias("is_logged"),
        get_string_field("metadata", "status").alias("logged_status"),
    )
    status = F.col("status")
    findings = {
        "not_logged": F.col("is_logged").isNull(),
        "status_differs": F.col("is_logged")
        & ~status.eqNullSafe(F.col("logged_status")),
        "no_reviewer": ~all_present("reviewed_by", "reviewed_at"),
        "no_reference": (status == "STR_FILED")
        & (F.coalesce("report_reference_id", F.lit("")) == ""),
    }
    reviewed_alerts = alerts.filter(status.isin(*ALERT_STATUSES) & (status != "OPEN"))
    return join_group_summary(
        reviewed_alerts, latest_changes, ["alert_id"], "left"
    ).select(
        "id",
        F.explode(all_matching_labels(findings)).alias("finding"),
        "alert_id",
        "status",
        "logged_status",
    )


def build_usage_report(audit_log: DataFrame) -> DataFrame:
    """Aggregate alert list and assistant usage per UTC day, including the most frequently queried symbol."""
    events = audit_log.withColumn("event_date", utc_date("created_at"))
    is_question = F.col("event_type") == QUESTION_EVENT_TYPE
    is_response = F.col("event_type") == RESPONSE_EVENT_TYPE
    is_grounded = F.when(
        is_response,
        parse_json_object("metadata", "context_used boolean")["context_used"],
    )
    tokens = F.when(
        is_response,
        F.regexp_extract("action", _RESPONSE_TOKENS_PATTERN, 1).try_cast("bigint"),
    )
    daily_counts = (
        with_column_evaluated_once(events, "is_grounded", is_grounded)
        .groupBy("event_date")
        .agg(
            F.count_if(F.col("event_type") == ALERT_QUERY).alias("alert_queries"),
            F.count_if(is_question).alias("questions"),
            F.count_if(is_response).alias("responses"),
            F.count_if("is_grounded").alias("grounded_responses"),
            F.coalesce(F.sum(tokens), F.lit(0)).alias("output_tokens"),
        )
    )
    symbol_counts = (
        with_column_evaluated_once(
            events.filter(is_question),
            "top_symbol",
            F.upper(get_string_field("metadata", "symbol")),
        )
        .filter(F.col("top_symbol") != "")
        .groupBy("event_date", "top_symbol")
        .count()
    )
    top_symbols = first_per_key(
        symbol_counts, ["event_date"], [F.desc("count"), "top_symbol"]
    ).drop("count")
    return daily_counts.join(top_symbols, "event_date", "left")
