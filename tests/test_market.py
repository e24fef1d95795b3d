"""Compare numerically sensitive market analyses with exact or iterative reference calculations."""

import statistics
from decimal import Decimal
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tapewatch.operators import outliers, patterns, prices
from tapewatch.operators.correlation import compute_return_correlations
from tapewatch.schemas import RAW_TRADES
from tests.tables import at, ms, table, values


def archive(spark, rows):
    return table(spark, RAW_TRADES, rows)


def test_leave_one_out_scores_retain_precision_with_extreme_outlier(spark):
    trade_prices = [
        Decimal(text)
        for text in ("58000.00000001", "58000.00000002", "58000.00000004", "0.00000001")
    ]
    scores_df = outliers.compute_leave_one_out_scores(
        archive(spark, [{"price": price} for price in trade_prices])
    )
    for (_, score), price in zip(
        values(scores_df, "trade_id", "peer_zscore"), trade_prices, strict=True
    ):
        peers = [other for other in trade_prices if other != price]
        assert score == pytest.approx(
            float((price - statistics.mean(peers)) / statistics.stdev(peers)), rel=1e-9
        )


def test_leave_one_out_score_is_null_when_peers_have_zero_variance(spark):
    scores_df = outliers.compute_leave_one_out_scores(
        archive(spark, [{"price": price} for price in [0.1] * 7 + [0.3]])
    )
    assert values(scores_df.filter("trade_id = 8"), "peer_mean", "peer_zscore") == [
        (0.1, None)
    ]


def test_sigma_clipping_removes_masked_outliers_up_to_iteration_limit(spark):
    trades_df = archive(
        spark,
        [{"price": price} for price in [1] * 30 + [10**power for power in range(1, 8)]],
    )
    assert values(
        outliers.compute_sigma_clipped_baselines(trades_df),
        "trade_count",
        "removed_trades",
        "clean_mean",
    ) == [(37, 5, pytest.approx(140 / 32))]


@pytest.mark.parametrize("weight", [0.1, 0.9])
def test_blockwise_ewma_matches_sequential_recurrence(spark, weight):
    rng = Random(5)
    times = sorted([*range(-600, 30_000, 30), 200_000, 900_000, 900_030])
    closes = [round(rng.uniform(99, 101), 2) for _ in times]
    ewma, variance, expected = closes[0], 0.0, []
    for close in closes:
        deviation = close - ewma
        ewma = ewma + weight * deviation
        variance = (1 - weight) * (variance + weight * deviation**2)
        expected.append(ewma + 3 * variance**0.5)

    trades_df = archive(
        spark,
        [
            {"trade_time_ms": ms(time), "price": close}
            for time, close in zip(times, closes)
        ],
    )
    bands = values(
        prices.compute_ewma_bands(trades_df, weight), "window_start", "upper_band"
    )
    assert [band for _, band in bands] == pytest.approx(expected, rel=1e-10)


def test_correlations_match_numpy_across_symbol_and_day_blocks(spark):
    closes = np.random.default_rng(2).uniform(90, 110, size=(6, 20)).round(2)
    rows = [
        {
            "symbol": f"S{symbol}",
            "trade_time_ms": ms(60 * (minute - 10)),
            "price": price,
        }
        for (symbol, minute), price in np.ndenumerate(closes)
    ]
    expected = np.corrcoef(np.diff(np.log(closes)))
    result_df = compute_return_correlations(archive(spark, rows), block_symbols=2)
    assert values(
        result_df, "symbol_a", "symbol_b", "shared_minutes", "correlation"
    ) == [
        (f"S{a}", f"S{b}", 19, pytest.approx(expected[a, b]))
        for a, b in combinations(range(6), 2)
    ]


def test_volume_spike_threshold_is_exclusive(spark):
    rows = [
        {"symbol": symbol, "trade_time_ms": ms(30 * window), "quantity": quantity}
        for symbol, last_quantity in (
            ("ON_THE_LINE", "0.00000005"),
            ("ABOVE", "0.00000006"),
        )
        for window, quantity in enumerate(["0.00000001"] * 3 + [last_quantity])
    ]
    assert values(
        patterns.detect_volume_spikes(archive(spark, rows)), "symbol", "window_start"
    ) == [("ABOVE", at(90))]


def test_wash_trading_imbalance_threshold_is_inclusive(spark):
    rows = [
        {"symbol": symbol, "quantity": quantity, "is_buyer_maker": is_sell}
        for symbol, buy_quantity in (("ON_THE_LINE", "0.21"), ("BEYOND", "0.21000001"))
        for quantity, is_sell in [(buy_quantity, False), ("0.19", True)] * 5
    ]
    assert values(patterns.detect_wash_trading(archive(spark, rows)), "symbol") == [
        "ON_THE_LINE"
    ]
