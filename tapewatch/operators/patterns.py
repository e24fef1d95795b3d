"""Market manipulation detection on the trade archive: volume spikes, wash trading and pump-and-dump patterns.

Thresholds are decimals and comparisons use cross-multiplication, so boundary cases are evaluated exactly.
"""

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.numbers import safe_divide
from tapewatch.functions.times import SECONDS_PER_MINUTE, window_start_from_ms
from tapewatch.operators.trades import (
    TRADE_SORT_COLUMNS,
    TRADE_KEY,
    WINDOW_KEY,
    sum_buy_volume,
    price_range_bps,
    filter_priced_trades,
    summarize_windows,
)
from tapewatch.primitives.measures import max_measure
from tapewatch.primitives.ordered import with_running_aggregates
from tapewatch.schemas import SUBTOTAL_AMOUNT_TYPE, TOTAL_AMOUNT_TYPE
from tapewatch.settings import WINDOW_SECONDS

_WINDOW_COUNT_TYPE = "decimal(7,0)"


def detect_volume_spikes(
    archive: DataFrame,
    factor: Decimal = Decimal(5),
    lookback_seconds: int = 1_800,
    min_baseline_windows: int = 3,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Return windows whose volume exceeds `factor` times the mean of the symbol's recent non-empty windows."""
    lookback_window = (
        Window.partitionBy("symbol")
        .orderBy(F.unix_seconds("window_start"))
        .rangeBetween(-lookback_seconds, -1)
    )
    baseline_columns = {
        "baseline_windows": F.count("*").over(lookback_window),
        "baseline_total": F.sum("volume")
        .over(lookback_window)
        .cast(SUBTOTAL_AMOUNT_TYPE),
    }
    scaled_volume = F.col("volume") * F.col("baseline_windows").cast(_WINDOW_COUNT_TYPE)
    return (
        summarize_windows(archive, window_seconds)
        .withColumns(baseline_columns)
        .filter(F.col("baseline_windows") >= min_baseline_windows)
        .filter(scaled_volume > F.col("baseline_total") * factor)
        .select(
            *WINDOW_KEY,
            "trade_count",
            F.col("volume").cast(TOTAL_AMOUNT_TYPE),
            "baseline_windows",
            safe_divide("baseline_total", "baseline_windows").alias("baseline_volume"),
            safe_divide(scaled_volume, "baseline_total").alias("volume_ratio"),
        )
    )


def detect_wash_trading(
    archive: DataFrame,
    tolerance: Decimal = Decimal("0.05"),
    min_trades: int = 10,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Return windows whose taker buy and sell volumes differ by at most `tolerance` of the total volume.

    Windows with fewer than `min_trades` trades are excluded. `mirrored_pairs` is the number of buys that can be
    matched with a sell of exactly the same quantity.
    """
    quantity_stats = (
        filter_priced_trades(archive)
        .groupBy(
            "symbol",
            window_start_from_ms("trade_time_ms", window_seconds).alias("window_start"),
            "quantity",
        )
        .agg(
            F.count("*").alias("trades"),
            F.count_if("is_buyer_maker").alias("sells"),
            sum_buy_volume().alias("buy_volume"),
            (F.sum("quantity") - sum_buy_volume()).alias("sell_volume"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
    )
    window_stats = quantity_stats.groupBy(*WINDOW_KEY).agg(
        F.sum("trades").alias("trade_count"),
        F.sum("buy_volume").cast(SUBTOTAL_AMOUNT_TYPE).alias("buy_volume"),
        F.sum("sell_volume").cast(SUBTOTAL_AMOUNT_TYPE).alias("sell_volume"),
        F.sum(F.least("sells", F.col("trades") - F.col("sells"))).alias(
            "mirrored_pairs"
        ),
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
    )
    buy_volume = F.col("buy_volume")
    sell_volume = F.col("sell_volume")
    is_balanced = (
        F.abs(buy_volume - sell_volume) <= (buy_volume + sell_volume) * tolerance
    )
    return window_stats.filter(
        (F.col("trade_count") >= min_trades) & is_balanced
    ).select(
        *WINDOW_KEY,
        "trade_count",
        buy_volume.cast(TOTAL_AMOUNT_TYPE),
        sell_volume.cast(TOTAL_AMOUNT_TYPE),
        "mirrored_pairs",
        price_range_bps().alias("price_range_bps"),
    )


def detect_round_trips(archive: DataFrame, max_gap_ms: int = 5_000) -> DataFrame:
    """Return trades that reverse the latest opposite-side trade of the same quantity within `max_gap_ms`."""
    trade_struct = F.struct(*TRADE_SORT_COLUMNS, "price")
    is_sell = F.col("is_buyer_maker")
    trades_with_history = with_running_aggregates(
        filter_priced_trades(archive).select(
            "symbol", "quantity", *TRADE_SORT_COLUMNS, "price", "is_buyer_maker"
        ),
        ["symbol", "quantity"],
        TRADE_SORT_COLUMNS,
        {
            "last_buy": max_measure(F.when(~is_sell, trade_struct)),
            "last_sell": max_measure(F.when(is_sell, trade_struct)),
        },
    )
    opposite_trade = F.when(is_sell, F.col("last_buy")).otherwise(F.col("last_sell"))
    return trades_with_history.select(
        *TRADE_KEY,
        opposite_trade["trade_id"].alias("partner_trade_id"),
        "quantity",
        (F.col("trade_time_ms") - opposite_trade["trade_time_ms"]).alias("gap_ms"),
        (F.col("price") - opposite_trade["price"]).alias("price_change"),
    ).filter(F.col("gap_ms") <= max_gap_ms)


def detect_repeated_sizes(
    archive: DataFrame, share: float = 0.02, min_trades: int = 50
) -> DataFrame:
    """Return unusually frequent trade sizes (heavy hitters), using one approximate top-k sketch per symbol.

    Every size that accounts for at least `share` of a symbol's trades is reported, and none below half of `share`.
    The sketch's maximum error is a tenth of `share`, so the cutoff is set midway between those two bounds.
    """
    share_cutoff = 0.75 * share
    top_sizes = F.call_function(
        "approx_top_k",
        F.col("quantity"),
        F.lit(math.ceil(2 / share)),
        F.lit(math.ceil(30 / share)),
    )
    return (
        archive.filter(F.col("quantity") > 0)
        .groupBy("symbol")
        .agg(F.count("*").alias("symbol_trades"), top_sizes.alias("sizes"))
        .filter(F.col("symbol_trades") >= min_trades)
        .select(
            "symbol",
            F.inline("sizes").alias("quantity", "estimated_trades"),
            "symbol_trades",
        )
        .filter(F.col("estimated_trades") >= share_cutoff * F.col("symbol_trades"))
    )


def detect_pump_and_dump_peaks(
    archive: DataFrame, min_rise: Decimal = Decimal("1.02"), minutes: int = 5
) -> DataFrame:
    """Return one-minute closes that are local maxima over the preceding and following `minutes`.

    A peak must be at least `min_rise` times the lowest close on each side.
    """
    symbol_window = Window.partitionBy("symbol").orderBy(F.unix_seconds("window_start"))
    range_seconds = minutes * SECONDS_PER_MINUTE
    preceding = symbol_window.rangeBetween(-range_seconds, -1)
    following = symbol_window.rangeBetween(1, range_seconds)
    close = F.col("close_price")
    is_peak = (close > F.max(close).over(preceding)) & (
        close >= F.max(close).over(following)
    )
    return (
        summarize_windows(archive, SECONDS_PER_MINUTE)
        .select(
            "symbol",
            F.col("window_start").alias("peak_minute"),
            close.alias("peak_price"),
            F.min(close).over(preceding).alias("low_before"),
            F.min(close).over(following).alias("low_after"),
            F.sum("volume")
            .over(symbol_window.rangeBetween(-range_seconds, range_seconds))
            .alias("volume"),
            is_peak.alias("is_peak"),
        )
        .filter(
            F.col("is_peak")
            & (F.col("peak_price") >= F.greatest("low_before", "low_after") * min_rise)
        )
        .drop("is_peak")
    )
