"""Tests for ingesting exchange frames as trades. All frames are synthetic, and many are deliberately malformed."""

import json

import pytest

from tapewatch.operators.frames import parse_frames
from tapewatch.operators.messages import decode_trades
from tapewatch.plans.ingest import jobs
from tapewatch.schemas import EXCHANGE_FRAMES, TRADE_MESSAGES, WATCHLIST
from tapewatch.settings import TRADE_TOPIC
from tapewatch.sources.files import Folder
from tapewatch.sources.stores import BatchTable
from tapewatch.sources.tables import read_table
from tapewatch.sources.topics import FileTopic
from tests.tables import at, get_physical_plan, table, values, write_tables

TRADE = {
    "E": 1710000000000,
    "s": "BTCUSDT",
    "t": 12345,
    "p": "67500.50",
    "q": "0.250",
    "T": 1710000000123,
    "m": True,
}
BTC_WATCHLIST = [{"symbol": "BTCUSDT", "review_threshold": 200}]


def make_frame(without=None, **overrides):
    return json.dumps(
        {key: value for key, value in {**TRADE, **overrides}.items() if key != without}
    )


def test_wrapped_frame_is_published_as_keyed_message_with_all_fields(spark, tmp_path):
    wrapped = json.dumps({"stream": "btcusdt@trade", "data": {**TRADE, "b": 11}})
    data_dir = write_tables(
        tmp_path,
        exchange_frames=[{"payload": wrapped, "received_at": at(1)}],
        watchlist=BTC_WATCHLIST,
    )
    jobs.ingest_frames_to_topic(spark, data_dir, str(tmp_path / "out"))
    [(key, value)] = values(
        spark.read.parquet(str(tmp_path / "out" / TRADE_TOPIC)),
        "message_key",
        "message_value",
    )
    assert key == "BTCUSDT"
    assert json.loads(value) == {
        "event_type": "trade",
        "symbol": "BTCUSDT",
        "trade_id": 12345,
        "price": 67500.5,
        "quantity": 0.25,
        "notional_value": 16875.125,
        "buyer_order_id": 11,
        "seller_order_id": None,
        "trade_time_ms": 1710000000123,
        "trade_time_iso": "2024-03-09T16:00:00.123000+00:00",
        "is_buyer_maker": True,
        "ingested_at": "2025-03-09T00:00:01+00:00",
    }


def test_parse_frames_assigns_first_matching_reject_reason(spark):
    cases = [
        (make_frame(), None),
        (make_frame(s="btcusdt", t="7", p=1e-3, m="false", b="x"), None),
        ('{"d\\u0061ta": ' + make_frame() + "}", None),
        (make_frame(note='"data" é'), None),
        (None, "blank"),
        ("　😀 \n", "blank"),
        ("pong", "bad_json"),
        (make_frame() + '{"s', "bad_json"),
        (make_frame(data=None), "bad_json"),
        (json.dumps({"data": make_frame()}), "bad_json"),
        ("{}", "missing_field"),
        (make_frame(without="t", p=None), "missing_field"),
        (make_frame(t=None), "bad_value"),
        (make_frame(t=2**63), "bad_value"),
        (make_frame(t=7.0), "bad_value"),
        (make_frame(q="1e999"), "bad_value"),
        (make_frame(T=1741478400123000), "bad_value"),
        (make_frame(m=1, s="UNLISTED"), "bad_value"),
        (make_frame(s=" BTCUSDT"), "off_watchlist"),
    ]
    frames = [{"payload": payload} for payload, _ in cases] + [
        {"payload": make_frame(), "is_binary": True}
    ]
    parsed_df = parse_frames(
        table(spark, EXCHANGE_FRAMES, frames), table(spark, WATCHLIST, BTC_WATCHLIST)
    )
    reasons = [reason for _, reason in values(parsed_df, "frame_id", "reject_reason")]
    assert reasons == [reason for _, reason in cases] + ["binary"]


def test_type_mismatch_does_not_affect_other_fields(spark):
    payload = '{"symbol": 17, "trade_id": 1.5, "price": "2", "quantity": 3, "is_buyer_maker": "true", "Trade_time_ms": 4}'
    decoded_df = decode_trades(
        table(spark, TRADE_MESSAGES, [{"message_value": payload}])
    )
    fields = (
        "is_decoded",
        "symbol",
        "trade_id",
        "price",
        "quantity",
        "is_buyer_maker",
        "trade_time_ms",
    )
    assert values(decoded_df, *fields) == [(True, "17", None, None, 3.0, None, None)]


def test_decode_preserves_numeric_literals_in_string_fields_and_handles_long_numbers(
    spark,
):
    long_number = "9" * 1_200
    payloads = [
        '{"symbol":12345678.90, "event_type" : 1.50, "trade_time_iso": -1E+2, "price": 1.50}',
        f'{{"note": "x: {long_number}, \\" y", "other": [1, {long_number}], "symbol": {long_number}, "price": 2}}',
        '{"symbol": "a\\"symbol\\":1.0", "event_type": true}',
        '{"symbol": 01}',
        f"{{{long_number}: 1}}",
    ]
    decoded_df = decode_trades(
        table(
            spark, TRADE_MESSAGES, [{"message_value": payload} for payload in payloads]
        )
    )
    assert values(
        decoded_df,
        "message_id",
        "is_decoded",
        "symbol",
        "event_type",
        "trade_time_iso",
        "price",
    ) == [
        (1, True, "12345678.90", "1.50", "-1E+2", 1.5),
        (2, True, long_number, None, None, 2),
        (3, True, 'a"symbol":1.0', "true", None, None),
        (4, False, None, None, None, None),
        (5, False, None, None, None, None),
    ]


def test_json_is_parsed_once_when_filtering_on_multiple_fields(spark, tmp_path):
    messages_df = read_table(
        spark, write_tables(tmp_path, trade_messages=[{}]), TRADE_MESSAGES
    )
    plan = get_physical_plan(
        decode_trades(messages_df).filter(
            "is_decoded AND price > 0 AND symbol = 'BTCUSDT'"
        )
    )
    assert plan.count("from_json") == 1


def test_ingest_preserves_arrival_order_and_quarantines_only_malformed_frames(
    spark, tmp_path
):
    frames = [
        {"payload": make_frame(t=trade_id), "received_at": at(-trade_id)}
        for trade_id in range(1, 21)
    ]
    frames += [
        {"payload": payload} for payload in ("pong", " ", make_frame(s="UNLISTED"))
    ]
    data_dir = write_tables(tmp_path, exchange_frames=frames, watchlist=BTC_WATCHLIST)
    output_dir = Folder(spark, str(tmp_path / "out"))
    jobs.ingest_frames_to_topic(spark, data_dir, output_dir.path)
    topic = FileTopic(output_dir / TRADE_TOPIC)
    batches = [
        values(topic.read_in_order(batch_id), "key_position", "message_id")
        for batch_id in topic.batches.numbers()
    ]
    assert [message_id for batch in batches for _, message_id in batch] == list(
        range(20, 0, -1)
    )
    assert all(
        [position for position, _ in batch] == list(range(1, len(batch) + 1))
        for batch in batches
    )
    assert values(
        BatchTable(output_dir / "dead_letters").read(), "payload", "reject_reason"
    ) == [("pong", "bad_json")]


def test_dead_letter_replay_is_idempotent(spark, tmp_path):
    payloads = [
        make_frame(),
        make_frame(without="T"),
        make_frame(p="67,500.5"),
        make_frame(p="n/a"),
    ]
    data_dir = write_tables(
        tmp_path, exchange_frames=[{"payload": payload} for payload in payloads]
    )
    output_dir = Folder(spark, str(tmp_path / "out"))
    jobs.dead_letter_replay(spark, data_dir, output_dir.path)
    recovered_df = jobs.dead_letter_replay(spark, data_dir, output_dir.path)
    assert values(
        recovered_df,
        "frame_id",
        "price",
        "trade_time_ms",
        "time_repaired",
        "number_repaired",
    ) == [
        (2, 67500.5, TRADE["E"], True, False),
        (3, 67500.5, TRADE["T"], False, True),
    ]
    unrecoverable_df = spark.read.parquet(f"{output_dir.path}/unrecoverable")
    assert values(unrecoverable_df, "frame_id", "reject_reason") == [(4, "bad_value")]


def test_frames_to_alerts_is_idempotent(spark, tmp_path):
    payloads = [make_frame(t=trade_id, p="100", q="1") for trade_id in range(10)]
    payloads += [
        make_frame(t=10, p="200", q="1", s="btcusdt"),
        make_frame(t=10, p="100"),
        "pong",
    ]
    data_dir = write_tables(
        tmp_path,
        exchange_frames=[{"payload": payload} for payload in payloads],
        watchlist=BTC_WATCHLIST,
    )
    output_dir = tmp_path / "out"
    jobs.frames_to_alerts(spark, data_dir, str(output_dir))
    alerts_df = jobs.frames_to_alerts(spark, data_dir, str(output_dir))
    assert values(alerts_df, "trade_id", "price_zscore", "fintrac_reportable") == [
        (10, pytest.approx(3.0151134), True)
    ]
    counts = [
        spark.read.parquet(str(output_dir / name)).count()
        for name in ("trades", "scored_trades", "dead_letters")
    ]
    assert counts == [11, 11, 1]


def test_incremental_run_scores_only_windows_with_new_trades(
    spark, tmp_path, monkeypatch
):
    def run_pipeline(run_name, payloads):
        frames = [{"payload": payload} for payload in payloads]
        data_dir = write_tables(
            tmp_path / run_name, exchange_frames=frames, watchlist=BTC_WATCHLIST
        )
        return jobs.frames_to_alerts(spark, data_dir, str(tmp_path / "out"))

    run_pipeline(
        "first",
        [
            make_frame(t=trade_id, p="100", T=30_000 * (trade_id // 10))
            for trade_id in range(30)
        ],
    )
    captured_dfs, score_trades = [], jobs.score_trades
    monkeypatch.setattr(
        jobs,
        "score_trades",
        lambda df, rule: captured_dfs.append(df) or score_trades(df, rule),
    )
    alerts_df = run_pipeline(
        "second",
        [make_frame(t=30, p="200", T=59_999), make_frame(t=0, p="900", T=60_000)],
    )
    assert values(alerts_df, "trade_id", "price_zscore") == [
        (30, pytest.approx(3.0151134))
    ]
    assert values(captured_dfs[-1], "trade_id") == [*range(10, 20), 30]
