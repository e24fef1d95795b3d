"""Compare sketch-based estimates with exact counts, on inputs large enough to force approximation."""

import bisect
from collections import Counter
from random import Random

import pytest
from tapewatch.operators.orders import estimate_distinct_orders
from tapewatch.operators.patterns import detect_repeated_sizes
from tapewatch.schemas import RAW_TRADES, TRADE_EVENTS
from tests.tables import at, ms, table, values

INVALID_ROWS = [{"symbol": None}, {"trade_time_ms": None}]


def test_overall_distinct_count_deduplicates_orders_across_days(spark):
    rows = [
        {"buyer_order_id": 10_000 * day + order, "trade_time_ms": ms(86_400 * day)}
        for day in (0, 1)
        for order in range(20_000)
    ]
    result_df = estimate_distinct_orders(
        table(spark, TRADE_EVENTS, rows + rows[:5] + INVALID_ROWS)
    )
    assert values(result_df, "trade_day", "row_count", "buy_orders", "sell_orders") == [
        ("2025-03-09", 20_005, pytest.approx(20_000, rel=0.05), 0),
        ("2025-03-10", 20_000, pytest.approx(20_000, rel=0.05), 0),
        ("ALL", 40_005, pytest.approx(30_000, rel=0.05), 0),
    ]


def test_detects_frequent_sizes_in_high_cardinality_data(spark):
    sizes = [0.5] * 3_000 + [0.25] * 400 + [0.125] * 199 + list(range(1, 16_402))
    Random(2).shuffle(sizes)
    rows = (
        [{"quantity": size} for size in sizes]
        + [{"quantity": 0}] * 999
        + [{"symbol": "THIN"}] * 49
    )
    result_df = detect_repeated_sizes(table(spark, RAW_TRADES, rows).repartition(3))
    assert values(
        result_df, "symbol", "quantity", "estimated_trades", "symbol_trades"
    ) == [
        ("BTCUSDT", size, pytest.approx(Counter(sizes)[size], abs=200), 20_000)
        for size in (0.25, 0.5)
    ]
