import json
import re

from tapewatch.operators.audit_seal import build_hash_chain
from tapewatch.operators.workflow import assign_alerts, group_alerts_by_cooldown
from tapewatch.plans.audit.jobs import audit_event_append
from tapewatch.plans.review import jobs
from tapewatch.primitives.groups import MAX_GROUP_ROWS_CONF
from tapewatch.schemas import AML_ALERTS, AUDIT_LOG
from tapewatch.session import session_options
from tapewatch.sources.tables import read_table
from tests.tables import at, ms, table, values, write_tables


def test_replayed_signal_does_not_create_duplicate_alert(spark, tmp_path):
    signal = {"trade_id": 7, "is_anomalous": True, "price": 0.1, "quantity": 3}
    watchlist = [{"review_threshold": "0.30"}]
    output_dir = str(tmp_path / "out")
    jobs.alert_derive(
        spark,
        write_tables(tmp_path / "first", signal_events=[signal], watchlist=watchlist),
        output_dir,
    )
    later_signals = [
        {**signal, "severity": "CRITICAL"},
        {**signal, "trade_id": 8, "price": None},
    ]
    data_dir = write_tables(
        tmp_path / "second", signal_events=later_signals, watchlist=watchlist
    )
    alerts = jobs.alert_derive(spark, data_dir, output_dir)
    assert values(alerts, "trade_id", "severity", "fintrac_reportable") == [
        (7, "HIGH", True),
        (8, "HIGH", False),
    ]
    alert_ids = set(values(alerts, "alert_id"))
    assert len(alert_ids) == 2
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", alert_id)
        for alert_id in alert_ids
    )


def test_cooldown_is_reset_by_critical_alert_but_not_extended_by_suppressed_alerts(
    spark,
):
    rows = [
        (0, "HIGH"),
        (200, "HIGH"),
        (300, "HIGH"),
        (400, "CRITICAL"),
        (600, "CRITICAL"),
        (700, "HIGH"),
    ]
    alerts = table(
        spark,
        AML_ALERTS,
        [
            {"created_at": at(seconds), "severity": severity}
            for seconds, severity in rows
        ],
    )
    assert [
        lead_id
        for _, lead_id in values(group_alerts_by_cooldown(alerts), "id", "lead_id")
    ] == [1, 1, 3, 4, 4, 6]


def test_alerts_are_queued_when_no_assignee_is_available(spark):
    alerts = table(
        spark,
        AML_ALERTS,
        [{"status": "OPEN"}, {"status": "OPEN", "severity": "CRITICAL"}],
    )
    assert values(assign_alerts(alerts), "queue_position", "id", "assigned_to") == [
        (1, 2, None),
        (2, 1, None),
    ]


def test_evidence_export_writes_json_and_overwrites_on_rerun(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        aml_alerts=[{"fintrac_reportable": True, "created_at": at(300, 1)}],
        raw_trades=[
            {"trade_time_ms": ms(seconds)} for seconds in (0, 0.001, 300, 300.001)
        ],
        risk_signals=[],
        compliance_audit_log=[],
    )
    jobs.str_evidence_export(spark, data_dir, str(tmp_path / "out"))
    assert jobs.str_evidence_export(spark, data_dir, str(tmp_path / "out")).count() == 1
    [record] = map(
        json.loads, values(spark.read.text(f"{tmp_path}/out/evidence"), "value")
    )
    assert (record["created_at"], record["largest_trade_ids"]) == (
        "2025-03-09T00:05:00.000001+00:00",
        [2, 3],
    )


def test_audit_log_append_is_idempotent_and_preserves_existing_events(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        compliance_audit_log=[{"event_type": "SYSTEM_INIT"}],
        api_requests=[
            {"endpoint": "/compliance/alerts"},
            {"endpoint": "/compliance/summary"},
        ],
        analyst_questions=[{"answered_at": at(1)}, {}],
    )
    output_dir = str(tmp_path / "out")
    audit_event_append(spark, data_dir, output_dir)
    assert audit_event_append(spark, data_dir, output_dir).count() == 4
    assert values(read_table(spark, output_dir, AUDIT_LOG), "event_type") == [
        "AI_COMPLIANCE_QUERY",
        "AI_COMPLIANCE_QUERY",
        "AI_COMPLIANCE_RESPONSE",
        "ALERT_QUERY",
        "SYSTEM_INIT",
    ]


def test_tampering_changes_hash_chain_from_affected_hour_onward(spark):
    def compute_digests(events):
        hash_chain = build_hash_chain(table(spark, AUDIT_LOG, events))
        return [
            digest for _, digest in values(hash_chain, "hour_start", "chain_digest")
        ]

    events = [
        {
            "id": event_id,
            "event_type": "X",
            "actor": "ab",
            "action": "c",
            "created_at": at(1_000 * event_id),
        }
        for event_id in range(10)
    ]
    original_digests = compute_digests(events)
    with session_options(
        spark,
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "2", MAX_GROUP_ROWS_CONF: "3"},
    ):
        assert compute_digests(events[::-1]) == original_digests
    events[5].update(actor="a", action="bc")
    assert [
        before == after
        for before, after in zip(original_digests, compute_digests(events))
    ] == [True, False, False]
