"""Tests for replaying tables through streaming jobs in bounded micro-batches, and for the end-to-end pipeline."""

import json
import logging

import pytest
from pyspark.sql import functions as F

from tapewatch.plans.audit.jobs import review_action_audit
from tapewatch.plans.catalog import discover_jobs, load_sql_definition
from tapewatch.plans.ingest.jobs import frames_to_dashboard, land_trade_topic
from tapewatch.plans.scoring.jobs import micro_batch_scoring, score_stream_restart
from tapewatch.plans.serving.jobs import risk_dashboard
from tapewatch.schemas import (
    AML_ALERTS,
    AUDIT_LOG,
    RAW_TRADES,
    SIGNAL_EVENTS,
    TRADE_EVENTS,
    TRADE_MESSAGES,
)
from tapewatch.sources.files import Folder
from tapewatch.sources.tables import read_table
from tapewatch.sources.topics import FileTopic, StreamReadOptions
from tapewatch.streaming.landing import LandingJob
from tapewatch.streaming.runner import Recording, replay, start_query
from tapewatch.streaming.sliding_vwap import SlidingVwapJob
from tests.tables import at, ms, table, values, write_tables

PRICES_WITH_OUTLIER = [100.0] * 10 + [200.0]


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "out"))


def message(arrival_seconds, price=100.0):
    trade = {
        "symbol": "BTCUSDT",
        "price": price,
        "quantity": 1.0,
        "trade_time_ms": ms(0),
    }
    return {"appended_at": at(arrival_seconds), "message_value": json.dumps(trade)}


@pytest.mark.parametrize("max_per_trigger", [7, 1_000])
def test_replay_streams_rows_once_in_order_with_constant_scan_count(
    spark, folder, max_per_trigger
):
    rows_read = spark.sparkContext.accumulator(0)
    batches = []

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(len(record_batch))
            yield record_batch

    trades = table(
        spark, TRADE_EVENTS, [{"ingested_at": at(i * 7 % 5)} for i in range(40)]
    )
    signals = table(
        spark,
        SIGNAL_EVENTS,
        [{"record_id": -i, "computed_at": at(i)} for i in range(1, 9)],
    )

    def start_stream(trade_stream, signal_stream):
        combined = trade_stream.select("ingested_at", "record_id").union(
            signal_stream.select("computed_at", "record_id")
        )
        writer = combined.writeStream.foreachBatch(
            lambda batch, _: batches.append(values(batch, *batch.columns))
        )
        return start_query(writer, folder, None)

    recordings = Recording(
        trades.mapInArrow(count_rows, trades.schema), "ingested_at"
    ), Recording(signals, "computed_at")
    for _ in range(2):
        replay(start_stream, folder, *recordings, max_per_trigger=max_per_trigger)
    expected_rows = values(trades, "ingested_at", "record_id") + values(
        signals, "computed_at", "record_id"
    )
    assert sum(batches, []) == sorted(expected_rows)
    assert max(map(len, batches)) <= max_per_trigger and rows_read.value == 3 * 40


def test_state_size_stays_bounded_as_history_grows(spark, folder):
    history = [
        {"trade_time_ms": ms(60 * minute), "ingested_at": at(60 * minute)}
        for minute in range(600)
    ]
    job = SlidingVwapJob(folder)
    replay(
        job.start,
        folder,
        Recording(table(spark, job.INPUT, history), "ingested_at"),
        max_per_trigger=100,
    )
    checkpoint = folder / "checkpoint"
    batch_ids = (checkpoint / "commits").data_files()
    state_sizes = [
        spark.read.load(checkpoint.path, "statestore", batchId=batch_id).count()
        for batch_id in batch_ids[1::3]
    ]
    assert (
        job.vwaps().count() == 604
        and len(batch_ids) >= 8
        and max(state_sizes) <= 2 * 100 + 15
    )


def test_micro_batch_scoring_respects_start_position_and_max_per_trigger(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        trade_messages=[message(second, 10.0 * second) for second in range(1, 5)],
    )
    assert values(micro_batch_scoring(spark, data_dir), "vwap") == [15, 15, 35, 35]
    rate_limited = micro_batch_scoring(
        spark, data_dir, start="2025-03-09T00:00:02", max_per_trigger=1
    )
    assert values(rate_limited, "message_id", "vwap") == [(2, 20), (3, 30), (4, 40)]


def test_stream_restart_reports_and_logs_every_batch(spark, tmp_path, caplog):
    messages = [message(0, price) for price in PRICES_WITH_OUTLIER] + [
        message(29.999, "n/a"),
        message(30),
        message(900, None),
    ]
    with caplog.at_level(logging.INFO, "tapewatch"):
        batches = score_stream_restart(
            spark, write_tables(tmp_path, trade_messages=messages)
        )
    assert values(batches, *batches.columns) == [
        (at(0), 12, 1, 11, 1),
        (at(30), 1, 0, 1, 0),
        (at(900), 1, 1, 0, 0),
    ]
    assert [
        (record.levelname, record.message)
        for record in caplog.records
        if record.message.startswith("batch")
    ] == [
        ("WARNING", "batch 2025-03-09 00:00:00: 12 trades, 11 signals, 1 anomalies"),
        ("INFO", "batch 2025-03-09 00:00:30: 1 trades, 1 signals, 0 anomalies"),
        ("INFO", "batch 2025-03-09 00:15:00: 1 trades, 0 signals, 0 anomalies"),
    ]
    assert "stopped as planned" in caplog.text


def test_trade_landing_falls_back_to_broker_timestamp(spark, tmp_path, folder):
    timestamps = [
        "2025-03-09T01:00:01.5+01:00",
        "2025-03-09T00:00:02Z",
        "2025-03-09T00:00:03",
        "2025-13-09T00:00:04Z",
    ]
    payloads = [
        json.dumps({"ingested_at": ts, "buyer_order_id": 7}) for ts in timestamps
    ] + ["{}", "[]", None]
    data_dir = write_tables(
        tmp_path, trade_messages=[{"message_value": payload} for payload in payloads]
    )
    landed = land_trade_topic(spark, data_dir, folder.path)
    expected = [
        (1, at(1.5), 7),
        (2, at(2), 7),
        (3, at(0), 7),
        (4, at(0), 7),
        (5, at(0), None),
    ]
    for df in (landed, read_table(spark, folder.path, TRADE_EVENTS)):
        assert values(df, "record_id", "ingested_at", "buyer_order_id") == expected
    rejected = LandingJob(folder, TRADE_EVENTS).quarantine.read()
    assert values(rejected, "message_value", "reject_reason") == [
        ("[]", "bad_json"),
        (None, "bad_json"),
    ]


def test_signal_landing_quarantines_records_missing_required_fields(spark, folder):
    signal = dict.fromkeys(
        ["severity", "alert_type", "window_start", "window_end"], "x"
    )
    signal |= {"computed_at": "2025-03-09T00:00:30+00:00", "vwap": "Infinity"}
    payloads = [
        json.dumps(signal | overrides)
        for overrides in ({}, {"computed_at": "soon"}, {"severity": None})
    ] + ["{"]
    topic = FileTopic(folder / "topic")
    job = LandingJob(folder, SIGNAL_EVENTS)
    topic.batches.write(
        table(
            spark, TRADE_MESSAGES, [{"message_value": payload} for payload in payloads]
        ),
        0,
    )
    job.start(topic.read_stream(StreamReadOptions())).awaitTermination()
    assert values(job.table.read(), "record_id", "symbol", "vwap", "computed_at") == [
        (1, None, float("inf"), at(30))
    ]
    assert values(job.quarantine.read(), "reject_reason") == [
        "bad_json",
        "missing_field",
        "missing_field",
    ]


def test_frames_reach_dashboard_alerts_and_archive_exactly_once(
    spark, tmp_path, folder
):
    # Synthetic frames: an outlier, a duplicate trade, a price that overflows the archive schema, and a non-JSON payload.
    def make_frame(arrival_seconds, **overrides):
        trade = {"s": "BTCUSDT", "p": 100, "q": 1, "T": ms(0), "m": True, **overrides}
        return {"received_at": at(arrival_seconds), "payload": json.dumps(trade)}

    frames = [
        make_frame(i, t=i, p=price) for i, price in enumerate(PRICES_WITH_OUTLIER)
    ]
    frames += [
        make_frame(30, t=0),
        make_frame(330, t=1, s="ethusdt", p=1e15),
        {"payload": "pong"},
    ]
    watchlist = [{"symbol": symbol} for symbol in ("BTCUSDT", "ETHUSDT", "SOLUSDT")]
    data_dir = write_tables(tmp_path, exchange_frames=frames, watchlist=watchlist)
    for _ in range(2):
        status = frames_to_dashboard(spark, data_dir, folder.path, max_per_trigger=6)
    assert values(status, *status.columns) == [
        ("BTCUSDT", False, 100, 0, 12, 11, 1, 1),
        ("ETHUSDT", True, 1e15, 0, 1, 1, 0, 1),
        ("SOLUSDT", False, None, None, 0, 0, 0, 1),
    ]
    assert values(
        read_table(spark, folder.path, AML_ALERTS), "price_at_alert", "created_at"
    ) == [(200, at(30))]
    assert values(read_table(spark, folder.path, RAW_TRADES), "trade_id") == list(
        range(11)
    )
    live = risk_dashboard(
        spark, data_dir, cache_dir=f"{folder.path}/live_values"
    ).filter(F.col("is_live"))
    assert values(live, "symbol", "active_alerts") == [("ETHUSDT", 1)]


def test_review_actions_are_logged_once_with_previous_status(spark, tmp_path, folder):
    transitions = [
        ("a", "closed", 5),
        ("a", "escalated", 6),
        ("a", "LOST", 7),
        ("a", "ESCALATED", 8),
        ("b", "OPEN", 9),
    ]
    actions = [
        {
            "action_id": seconds,
            "alert_id": alert_id,
            "new_status": status,
            "acted_at": at(seconds),
        }
        for alert_id, status, seconds in transitions
    ]
    alerts = [
        {"alert_id": "a", "status": "open ", "reviewed_at": at(5)},
        {"alert_id": "a", "status": "CLOSED"},
    ]
    existing_events = [{"action": "old"}]
    data_dir = write_tables(
        tmp_path,
        alert_actions=actions * 2,
        aml_alerts=alerts,
        compliance_audit_log=existing_events,
    )
    for _ in range(2):
        audit_events = review_action_audit(spark, data_dir, folder.path)
    assert values(
        audit_events, "action_id", "event_type", "actor", "previous_status", "refusal"
    ) == [
        (5, "ALERT_ACTION_REFUSED", "unknown", None, "stale"),
        (6, "ALERT_STATUS_CHANGE", "unknown", "open ", None),
        (7, "ALERT_ACTION_REFUSED", "unknown", None, "unknown_status"),
        (8, "ALERT_STATUS_CHANGE", "unknown", "ESCALATED", None),
        (9, "ALERT_ACTION_REFUSED", "unknown", None, "unknown_alert"),
    ]
    logged_actions = values(read_table(spark, folder.path, AUDIT_LOG), "action")
    assert len(logged_actions) == 6 and {
        "old",
        "Refused to change status to CLOSED: stale",
    } <= set(logged_actions)
