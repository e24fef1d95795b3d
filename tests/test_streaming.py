"""Tests for streaming job behavior across micro-batches. Each run restarts the job from its checkpoint."""

import json
import logging
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tapewatch.schemas import (
    ALERT_ACTIONS,
    AML_ALERTS,
    SIGNAL_EVENTS,
    TRADE_EVENTS,
    TRADE_MESSAGES,
)
from tapewatch.sources.files import Folder
from tapewatch.sources.stores import BatchTable
from tapewatch.sources.topics import FileTopic, StreamReadOptions
from tapewatch.streaming.alert_workflow import AlertWorkflowJob
from tapewatch.streaming.dedup import DedupJob
from tapewatch.streaming.hold_back import PartitionConfig
from tapewatch.streaming.running_baseline import RunningBaselineJob
from tapewatch.streaming.scoring import ScoringJob, risk_signal_table
from tapewatch.streaming.sessions import CacheExpiryJob, TradeBurstJob
from tapewatch.streaming.signal_cache import SignalCacheJob
from tapewatch.streaming.signal_latency import SignalLatencyJob
from tapewatch.streaming.sliding_vwap import SlidingVwapJob
from tapewatch.streaming.whole_windows import FinalizedWindowJob
from tests.tables import at, ms, table, values

PRICES_WITH_OUTLIER = [100.0] * 10 + [200.0]
SINGLE_PARTITION = PartitionConfig(count=1)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


def create_input_stream(folder, schema, rows):
    input_table = BatchTable(folder / "inbox" / schema.name, schema.ddl)
    input_table.write(
        table(folder.spark, schema, rows).coalesce(1), input_table.next_number()
    )
    return input_table.read_stream()


def run(job, schema, rows):
    query = job.start(create_input_stream(job.folder, schema, rows))
    query.awaitTermination()
    return query


def crash_before_commit(job, schema, rows, monkeypatch):
    """Run a batch that writes all of its outputs but fails before it is committed."""
    original_write = BatchTable.write

    def write_then_fail(*args):
        original_write(*args)
        raise OSError("made-up crash")

    stream = create_input_stream(job.folder, schema, rows)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(BatchTable, "write", write_then_fail)
        job.start(stream).awaitTermination()


def message(message_id, arrival, price=100.0, **overrides):
    payload = {
        "symbol": "BTCUSDT",
        "price": price,
        "quantity": 1.0,
        "trade_time_ms": ms(0),
        **overrides,
    }
    return {
        "message_id": message_id,
        "appended_at": at(arrival),
        "message_value": json.dumps(payload),
    }


def trade(record_id, event_seconds, arrival=None, **overrides):
    ingested_at = at(event_seconds if arrival is None else arrival)
    return {
        "record_id": record_id,
        "trade_id": record_id,
        "trade_time_ms": ms(event_seconds),
        "ingested_at": ingested_at,
        **overrides,
    }


class TestScoring:
    @pytest.fixture
    def signals(self, folder):
        return FileTopic(folder / "signals")

    def test_buffers_batch_until_complete(self, folder, signals, caplog):
        job = ScoringJob(
            folder, signals, risk_signal_table(folder), partitions=SINGLE_PARTITION
        )
        messages = [message(i, i, price) for i, price in enumerate(PRICES_WITH_OUTLIER)]
        run(job, TRADE_MESSAGES, messages[:6])
        assert signals.read().count() == 0
        assert risk_signal_table(folder).numbers() == []

        with caplog.at_level(logging.INFO, "tapewatch"):
            run(
                job,
                TRADE_MESSAGES,
                [*messages[6:], message(11, 29, price="n/a"), message(12, 30)],
            )
        assert "12 trades, 11 signals, 1 anomalies" in caplog.text
        assert values(job.unusable_messages.read(), "message_id", "reject_reason") == [
            (11, "bad_figures")
        ]
        stored = values(
            risk_signal_table(folder).read(),
            "source_id",
            "vwap",
            "price_zscore",
            "trade_count",
        )
        assert stored == [(10, Decimal("109.09090909"), Decimal("3.0151"), 11)]

        job.finish()
        job.finish()
        published = values(signals.read(), "message_id", "message_key", "message_value")
        assert [message_id for message_id, _, _ in published] == [*range(11), 12]
        assert all(
            key is None and "trade_id" not in json.loads(value)
            for _, key, value in published
        )

    def test_scores_micro_batches_independently_without_batch_interval(
        self, folder, signals
    ):
        job = ScoringJob(folder, signals, risk_signal_table(folder), batch_seconds=None)
        run(
            job,
            TRADE_MESSAGES,
            [message(i, 60 * i, price) for i, price in enumerate(PRICES_WITH_OUTLIER)],
        )
        run(job, TRADE_MESSAGES, [message(11, 700, price=900.0)])
        assert signals.read().count() == 12
        assert values(risk_signal_table(folder).read(), "source_id") == [10]

    def test_sink_failure_stops_job_but_other_sink_is_written(self, folder, signals):
        class FailingTable:
            def write(self, df, batch_id):
                raise OSError("made-up outage")

        messages = [message(i, 0, price) for i, price in enumerate(PRICES_WITH_OUTLIER)]
        failing_job, recovered_job = (
            ScoringJob(folder, signals, anomaly_table, partitions=SINGLE_PARTITION)
            for anomaly_table in (FailingTable(), risk_signal_table(folder))
        )
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            run(failing_job, TRADE_MESSAGES, [*messages, message(11, 30)])
        assert signals.read().count() == 11

        run(recovered_job, TRADE_MESSAGES, [message(12, 60)])
        assert values(signals.read(), "message_id") == list(range(12))
        assert values(risk_signal_table(folder).read(), "source_id") == [10]

    def test_quarantines_rows_with_null_values_or_invalid_timestamps(
        self, folder, signals
    ):
        job = ScoringJob(folder, signals, risk_signal_table(folder), batch_seconds=None)
        messages = [
            message(i, 0, price, quantity=0)
            for i, price in enumerate(PRICES_WITH_OUTLIER)
        ]
        run(job, TRADE_MESSAGES, [*messages, message(11, 0, trade_time_ms=2**63 - 1)])
        assert risk_signal_table(folder).read().count() == 0
        assert values(
            job.unstorable_anomalies.read(), "source_id", "reject_reason"
        ) == [(10, "null_value")]
        assert values(job.unusable_messages.read(), "reject_reason") == ["bad_time"]

    @pytest.mark.parametrize(
        ("files_per_trigger", "partitions"), [(None, None), (1, None), (1, 2)]
    )
    def test_partition_lag_does_not_change_detected_anomalies(
        self, folder, signals, files_per_trigger, partitions
    ):
        messages = [message(i, i, price) for i, price in enumerate(PRICES_WITH_OUTLIER)]
        create_input_stream(folder, TRADE_MESSAGES, [*messages[:6], message(11, 65)])
        create_input_stream(
            folder,
            TRADE_MESSAGES,
            [{**late_message, "topic_partition": 1} for late_message in messages[6:]],
        )
        job = ScoringJob(
            folder,
            signals,
            risk_signal_table(folder),
            partitions=PartitionConfig(partitions),
        )
        topic = FileTopic(folder / "inbox" / TRADE_MESSAGES.name)
        job.start(
            topic.read_stream(StreamReadOptions(max_per_trigger=files_per_trigger))
        ).awaitTermination()
        job.finish()
        assert values(risk_signal_table(folder).read(), "source_id") == [10]

    def test_idle_partition_does_not_block_and_its_late_rows_are_reported(
        self, folder, signals, caplog
    ):
        job = ScoringJob(
            folder,
            signals,
            risk_signal_table(folder),
            partitions=PartitionConfig(2, idle_seconds=60),
        )
        run(
            job,
            TRADE_MESSAGES,
            [{**message(1, 0), "topic_partition": 1}, message(2, 61)],
        )
        assert values(signals.read(), "message_id") == [1]
        run(job, TRADE_MESSAGES, [{**message(3, 1), "topic_partition": 1}])
        assert values(signals.read(), "message_id") == [1, 3] and values(
            job.stragglers.read(), "message_id"
        ) == [3]
        assert "1 rows came after their group was closed" in caplog.text

    def test_respects_start_position_and_max_per_trigger(self, folder, signals):
        for i in range(3):
            create_input_stream(folder, TRADE_MESSAGES, [message(i, 60 * i)])
        stream = FileTopic(folder / "inbox" / TRADE_MESSAGES.name).read_stream(
            StreamReadOptions("2025-03-09T00:01:00", 1)
        )
        query = ScoringJob(
            folder, signals, risk_signal_table(folder), batch_seconds=None
        ).start(stream)
        query.awaitTermination()
        assert query.lastProgress["batchId"] == 2
        assert values(signals.read(), "message_id") == [1, 2]


def test_windows_accept_late_trades_until_finalized_and_evicted(folder):
    job = FinalizedWindowJob(folder)
    run(job, TRADE_EVENTS, [trade(i, 0) for i in range(10)] + [trade(10, 620)])
    run(
        job,
        TRADE_EVENTS,
        [trade(11, 29, arrival=629, price=200)] * 2
        + [trade(12, 630), trade(13, 1, arrival=630)],
    )
    assert values(job.anomalies.read(), "record_id", "trade_count") == [(11, 11)]
    assert values(job.too_late.read(), "record_id") == [13]
    assert values(job.open_windows.waiting(), "record_id") == [10, 12]


def test_dedup_keeps_first_occurrence_after_crash_recovery(folder, monkeypatch):
    job = DedupJob(folder)
    first_batch = [
        trade(2, 1, trade_id=7),
        trade(3, 0, trade_id=7),
        trade(4, 0, symbol=None),
    ]
    crash_before_commit(job, TRADE_EVENTS, first_batch, monkeypatch)
    run(
        job,
        TRADE_EVENTS,
        [trade(1, 10**7, trade_id=7), trade(5, 10**7, trade_id=7, symbol="btcusdt")],
    )
    assert values(job.trades.read(), "record_id") == [3, 5]
    assert values(job.keyless.read(), "record_id") == [4]


def test_future_dated_trade_does_not_close_sliding_windows(folder, monkeypatch):
    job = SlidingVwapJob(folder)
    crash_before_commit(
        job, TRADE_EVENTS, [trade(1, 0), trade(2, 86_400, arrival=1)], monkeypatch
    )
    run(job, TRADE_EVENTS, [trade(3, 2)])
    run(job, TRADE_EVENTS, [trade(4, 3, arrival=603, price=400), trade(5, 7_200)])
    first_windows = values(job.vwaps(), "window_start", "trade_count", "vwap")[:5]
    assert first_windows == [(at(60 * minute), 3, 200) for minute in range(-4, 1)]
    assert (
        folder.spark.read.load((folder / "checkpoint").path, "statestore").count() == 10
    )


def test_late_trade_merges_two_sessions_into_one_burst(folder):
    job = TradeBurstJob(folder, min_trades=3)
    run(job, TRADE_EVENTS, [trade(1, 0), trade(2, 4), trade(3, 6.001)])
    assert job.pending().count() == 0
    run(job, TRADE_EVENTS, [trade(4, 2, arrival=602, is_buyer_maker=True)])
    expected_bursts = [(ms(0), ms(4), 3, 1, 300)]
    assert (
        values(
            job.pending(),
            "first_ms",
            "last_ms",
            "trade_count",
            "sell_trades",
            "notional",
        )
        == expected_bursts
    )
    assert job.output.read().count() == 0
    run(job, TRADE_EVENTS, [trade(5, 7_200)])
    assert (job.output.read().count(), job.pending().count()) == (1, 0)


def test_refresh_extends_ttl_only_strictly_before_expiry(folder):
    job = CacheExpiryJob(folder)
    run(
        job,
        SIGNAL_EVENTS,
        [{"computed_at": at(0, 1)}, {"computed_at": at(300), "symbol": "btcusdt"}],
    )
    run(
        job,
        SIGNAL_EVENTS,
        [{"computed_at": at(600)}, {"computed_at": at(900), "symbol": None}],
    )
    job.finish()
    assert values(
        folder.spark.read.parquet(job.output.folder.path),
        "expired_at",
        "live_since",
        "refreshes",
    ) == [
        (at(600), at(0, 1), 2),
        (at(900), at(600), 1),
    ]


def test_cache_counts_replayed_batch_once_and_ignores_stale_values(folder, monkeypatch):
    job = SignalCacheJob(folder)
    crash_before_commit(
        job,
        SIGNAL_EVENTS,
        [{"computed_at": at(9), "vwap": 2.0, "is_anomalous": True}],
        monkeypatch,
    )
    run(
        job,
        SIGNAL_EVENTS,
        [
            {
                "computed_at": at(8),
                "vwap": 1.0,
                "is_anomalous": True,
                "symbol": "btcusdt",
            }
        ],
    )
    assert values(job.cache(), "symbol", "vwap", "anomalies") == [("BTCUSDT", 2.0, 2)]


def test_long_running_job_prunes_old_state_versions(folder):
    job = SignalCacheJob(folder)
    query = job.start(create_input_stream(folder, SIGNAL_EVENTS, []), trigger_seconds=1)
    try:
        for i in range(11):
            create_input_stream(
                folder,
                SIGNAL_EVENTS,
                [{"computed_at": at(i), "vwap": i, "is_anomalous": True}],
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.cache(), "vwap", "anomalies") == [(10, 11)]
    assert len((folder / "cache").names()) == 10


def test_running_baseline_spans_batches_and_blocks(folder):
    job = RunningBaselineJob(folder, baseline_size=3, min_baseline=3, block_records=2)
    records = [
        trade(i, i, price=price)
        for i, price in enumerate([500, 1, 2, 3, 8, 8, 8, 99, 900])
    ]
    run(job, TRADE_EVENTS, records[:5])
    run(job, TRADE_EVENTS, records[4:])
    assert values(job.anomalies.read(), "record_id", "baseline_mean", "severity") == [
        (4, 2, "CRITICAL"),
        (8, pytest.approx(115 / 3), "CRITICAL"),
    ]


def test_buffers_signal_until_no_matching_trade_can_arrive(folder):
    job = SignalLatencyJob(folder)

    def run_latency_job(signals, trades):
        job.start(
            create_input_stream(folder, SIGNAL_EVENTS, signals),
            create_input_stream(folder, TRADE_EVENTS, trades),
        ).awaitTermination()
        return values(
            job.latencies.read(), "signal_record_id", "trade_record_id", "latency_us"
        )

    signals = [
        {"record_id": i, "trade_id": 6 + i, "computed_at": at(120)} for i in (1, 2)
    ]
    assert run_latency_job(signals, [trade(5, -1, trade_id=7)]) == []
    later_signal = {"record_id": 3, "trade_id": 99, "computed_at": at(900)}
    emitted = run_latency_job(
        [*signals, later_signal], [trade(6, 0, trade_id=7)] * 2 + [trade(9, 900)]
    )
    assert emitted == [(1, 6, 120_000_000), (2, None, None)]

    trades_df = table(folder.spark, TRADE_EVENTS, [trade(9, 900)])
    unprocessed_signal = {"record_id": 4}
    with pytest.raises(RuntimeError, match="1 signals"):
        job.finish(
            table(
                folder.spark,
                SIGNAL_EVENTS,
                [*signals, later_signal, unprocessed_signal],
            ),
            trades_df,
        )
    job.finish(table(folder.spark, SIGNAL_EVENTS, [*signals, later_signal]), trades_df)
    assert values(job.latencies.read(), "signal_record_id", "trade_record_id") == [
        (1, 6),
        (2, None),
        (3, None),
    ]


def test_applies_review_actions_once_in_event_time_order(folder):
    job = AlertWorkflowJob(folder)
    job.load(
        table(
            folder.spark,
            AML_ALERTS,
            [{"alert_id": "a", "status": "OPEN", "price_at_alert": 5}],
        )
    )
    filing = {
        "action_id": 1,
        "alert_id": "a",
        "new_status": "str_filed",
        "acted_at": at(9),
    }
    escalation = {
        "action_id": 2,
        "alert_id": "a",
        "new_status": "ESCALATED",
        "note": "look",
        "acted_at": at(8),
    }
    run(job, ALERT_ACTIONS, [filing, {**filing, "action_id": 3, "alert_id": "b"}])
    run(
        job,
        ALERT_ACTIONS,
        [filing, escalation, {**filing, "action_id": 4, "new_status": "LOST"}],
    )
    assert values(
        job.alerts(), "status", "notes", "actions_applied", "price_at_alert"
    ) == [("STR_FILED", "look", 2, 5)]
    assert values(job.quarantine.read(), "action_id", "reason") == [
        (3, "unknown_alert"),
        (4, "unknown_status"),
    ]
