import json
import math
import statistics
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapewatch.operators.scoring import select_scorable_records, score_trades
from tapewatch.operators.window_table import WindowStatisticsTable
from tapewatch.plans.scoring import jobs
from tapewatch.schemas import RAW_TRADES, TRADE_EVENTS
from tapewatch.settings import DEFAULT_RULE, ScoringRule
from tapewatch.sources.files import Folder
from tapewatch.sources.tables import read_table
from tests.tables import at, ms, get_physical_plan, table, values, write_tables


def score(spark, rows, rule=DEFAULT_RULE):
    return score_trades(select_scorable_records(table(spark, TRADE_EVENTS, rows)), rule)


def test_zscores_use_unweighted_mean_and_threshold_is_exclusive(spark):
    rows = [{"price": 10.0 * step, "quantity": step} for step in (1, 2, 3)]
    scored = score(spark, rows, ScoringRule(alert_threshold=1.0))
    assert values(scored, "price_zscore", "volume_zscore", "is_anomalous") == [
        (z, z, False) for z in (-1, 0, 1)
    ]
    assert values(scored, "vwap") == pytest.approx([140 / 6] * 3)


def test_single_outlier_needs_11_trades_for_high_and_27_for_critical(spark):
    rows = [
        {"symbol": f"{size}", "price": price}
        for size in (10, 11, 26, 27)
        for price in [200] + [100] * (size - 1)
    ]
    outliers = score(spark, rows).filter("price = 200")
    assert values(outliers, "symbol", "severity", "alert_type") == [
        ("10", "NORMAL", "NORMAL"),
        ("11", "HIGH", "PRICE_ANOMALY"),
        ("26", "HIGH", "PRICE_ANOMALY"),
        ("27", "CRITICAL", "PRICE_ANOMALY"),
    ]


def test_equal_prices_have_zero_zscore_regardless_of_partitioning(spark):
    assert set(
        values(
            score(spark, [{"price": 1.0001, "quantity": 0.1}] * 47),
            "price_zscore",
            "volume_zscore",
        )
    ) == {(0, 0)}


def test_zscore_equal_to_threshold_is_not_flagged(spark):
    rows = [
        {"symbol": str(base_price), "price": round(base_price + ticks / 100, 2)}
        for base_price in (0.1, 1.01, 33.33, 145.37, 3087.57)
        for ticks in [-1, 1] + [0] * 17
    ]
    scored = score(spark, rows)
    assert max(values(scored, "price_zscore")) == pytest.approx(3)
    assert set(values(scored, "is_anomalous")) == {False}


def test_null_price_counts_toward_volume_and_has_null_anomaly_flag(spark):
    rows = [
        {"price": 10},
        {"price": 20},
        {"price": None, "quantity": 2},
        {"price": math.nan},
    ]
    assert values(
        score(spark, rows), "record_id", "vwap", "is_anomalous", "severity"
    ) == [
        (1, 7.5, False, "NORMAL"),
        (2, 7.5, False, "NORMAL"),
        (3, 7.5, None, "NORMAL"),
    ]


def test_vwap_is_null_for_zero_volume_or_null_symbol(spark):
    rows = [{"quantity": 0}, {"symbol": None, "price": 1}, {"symbol": None, "price": 2}]
    assert values(score(spark, rows), "vwap", "price_zscore") == [(None, 0)] * 3


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    rows = [
        {"trade_time_ms": ms(29.999)},
        {"trade_time_ms": ms(30)},
        {"trade_time_ms": None},
    ]
    assert values(score(spark, rows), "window_start", "window_end") == [
        (at(0), at(30)),
        (at(30), at(60)),
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(1, 10**6), st.integers(1, 10**6)), min_size=2, max_size=40
    )
)
def test_vwap_is_within_price_range_and_zscores_are_centered_and_bounded(spark, trades):
    scored = values(
        score(spark, [{"price": p / 100, "quantity": q / 100} for p, q in trades]),
        "price_zscore",
        "vwap",
    )
    zscores = [z for z, _ in scored]
    count = len(trades)
    assert min(trades)[0] - 1e-6 <= scored[0][1] * 100 <= max(trades)[0] + 1e-6
    assert sum(zscores) == pytest.approx(0, abs=1e-6)
    assert max(map(abs, zscores)) <= (count - 1) / math.sqrt(count) + 1e-6


@pytest.mark.parametrize(
    "setting", [{"window_seconds": 0}, {"alert_threshold": 6}, {"alert_threshold": -1}]
)
def test_invalid_scoring_rule_is_rejected(setting):
    with pytest.raises(ValueError):
        ScoringRule(**setting)


def test_backfill_rerun_overwrites_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, trade_events=[{"price": 1}, {"price": 2, "trade_time_ms": ms(45)}]
    )
    jobs.score_trades_backfill(spark, data_dir, str(tmp_path / "out"))
    rescored = jobs.score_trades_backfill(
        spark, data_dir, str(tmp_path / "out"), ScoringRule(60, 0.5, 1)
    )
    assert values(rescored, "record_id", "severity") == [(1, "HIGH"), (2, "HIGH")]
    assert values(spark.read.parquet(f"{tmp_path}/out/scored_trades"), "severity") == [
        "HIGH",
        "HIGH",
    ]


def test_statistics_and_scores_share_one_scan_and_one_shuffle(spark, tmp_path):
    events = read_table(
        spark, write_tables(tmp_path, trade_events=[{}, {}]), TRADE_EVENTS
    )
    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup(), default=0)
    scored = score_trades(select_scorable_records(events))
    assert max(tracker.getJobIdsForGroup(), default=0) == last_job_id
    assert len(scored.collect()) == 2
    final_plan = get_physical_plan(scored).partition("Initial Plan")[0]
    assert (
        final_plan.count("FileScan")
        == final_plan.count("Exchange hashpartitioning(record_id") - 1
        == 1
    )


def test_extreme_price_is_flagged_without_overflowing_window_statistics(spark):
    scored = score(
        spark, [{"price": 1e200}] + [{"price": 100 + step} for step in range(10)]
    )
    assert values(scored.filter("is_anomalous"), "record_id", "price_zscore") == [
        (1, pytest.approx(10 / math.sqrt(11)))
    ]


def test_out_of_range_timestamps_are_scored_in_separate_windows(spark, tmp_path):
    times_ms = [2**63 - 1, 2**63 - 2, 2**62, -(2**63)]
    rows = [
        {"trade_time_ms": time_ms, "price": price}
        for price, time_ms in enumerate(times_ms, start=1)
    ]
    assert values(score(spark, rows), "vwap", "window_start") == [
        (1.5, None),
        (1.5, None),
        (3, None),
        (4, None),
    ]
    assert (
        jobs.window_statistics(spark, write_tables(tmp_path, trade_events=rows)).count()
        == 0
    )


def test_backfilled_signals_are_published_and_stored_once(spark, tmp_path):
    rows = (
        [{"price": 200}]
        + [{"price": 100}] * 10
        + [{"symbol": None}, {"price": math.inf}]
    )
    data_dir = write_tables(tmp_path, trade_events=rows)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        published = jobs.signal_publish_json(spark, data_dir, output_dir)
        stored = jobs.risk_signal_append(spark, data_dir, output_dir)
    assert values(stored, "record_id") == [1]

    messages = values(published, "message_id", "message_key", "message_value")
    assert [message[:2] for message in messages] == [
        (message_id, None) for message_id in range(1, 13)
    ]
    outlier_signal = json.loads(messages[0][2])
    null_symbol_signal = json.loads(messages[-1][2])
    assert datetime.fromisoformat(outlier_signal.pop("computed_at")) <= datetime.now(
        UTC
    )
    assert outlier_signal == {
        "symbol": "BTCUSDT",
        "trade_id": 1,
        "price": 200,
        "quantity": 1,
        "notional_value": 100,
        "vwap": pytest.approx(1200 / 11),
        "price_zscore": pytest.approx(10 / math.sqrt(11)),
        "volume_zscore": 0,
        "is_anomalous": True,
        "severity": "HIGH",
        "alert_type": "PRICE_ANOMALY",
        "window_start": "2025-03-09 00:00:00",
        "window_end": "2025-03-09 00:00:30",
    }
    assert "symbol" not in null_symbol_signal and "vwap" not in null_symbol_signal


def test_incremental_window_statistics_match_full_recompute_and_are_idempotent(
    spark, tmp_path
):
    def make_trades(*seconds_and_prices):
        return table(
            spark,
            RAW_TRADES,
            [{"trade_time_ms": ms(t), "price": p} for t, p in seconds_and_prices],
        )

    window_table = WindowStatisticsTable(Folder(spark, str(tmp_path)))
    window_table.apply(make_trades((0, 58000.01), (30, 5)), load=0)
    window_table.apply(make_trades((1, 58000.02), (31, 5)), load=1)
    for _ in range(2):
        window_table.apply(make_trades((2, 58000.06), (60, 7)), load=2)
    assert values(
        window_table.read(),
        "window_start",
        "trade_count",
        "price_stddev",
        "last_change",
    ) == [
        (at(0), 3, pytest.approx(statistics.stdev([0.01, 0.02, 0.06])), "revised"),
        (at(30), 2, 0, "untouched"),
        (at(60), 1, None, "inserted"),
    ]
