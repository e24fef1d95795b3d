"""Price benchmarks from the trade archive: OHLC bars, rolling VWAP, daily averages and EWMA bands."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.numbers import as_double, safe_divide
from tapewatch.functions.statistics import turnover
from tapewatch.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    MS_PER_SECOND,
    floor_div,
    window_start_from_timestamp,
    window_start_from_ms,
    utc_date,
)
from tapewatch.operators.trades import (
    TRADE_KEY,
    WINDOW_KEY,
    filter_priced_trades,
    summarize_windows,
)
from tapewatch.primitives.groups import join_group_summary
from tapewatch.primitives.measures import sum_measure
from tapewatch.primitives.timeline import with_trailing_aggregates
from tapewatch.schemas import SUBTOTAL_AMOUNT_TYPE, TOTAL_AMOUNT_TYPE
from tapewatch.settings import WINDOW_SECONDS

_TICK_KEY = ("symbol", "trade_time_ms")


def build_ohlc_bars(
    archive: DataFrame,
    intervals: Sequence[int] = (SECONDS_PER_MINUTE, SECONDS_PER_HOUR, SECONDS_PER_DAY),
) -> DataFrame:
    """Build OHLC bars per symbol for each interval in seconds. Longer bars are rolled up from shorter ones."""
    base_bars = summarize_windows(archive, math.gcd(*intervals)).withColumn(
        "bar_seconds", F.explode(F.lit(list(intervals)))
    )
    bar_start = window_start_from_timestamp("window_start", F.col("bar_seconds"))
    return base_bars.groupBy("symbol", "bar_seconds", bar_start.alias("bar_start")).agg(
        F.min_by("open_price", "window_start").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "window_start").alias("close_price"),
        F.sum("volume").cast(TOTAL_AMOUNT_TYPE).alias("volume"),
        F.sum("buy_volume").cast(TOTAL_AMOUNT_TYPE).alias("buy_volume"),
        safe_divide(F.sum("turnover"), F.sum("volume")).alias("vwap"),
        F.sum("trade_count").alias("trade_count"),
    )


def compute_rolling_vwap(archive: DataFrame, lookback_seconds: int = 300) -> DataFrame:
    """Compute each trade's trailing VWAP for its symbol, up to and including the trade's millisecond."""
    measures = {
        "lookback_trades": sum_measure("trades"),
        "lookback_volume": sum_measure("volume", SUBTOTAL_AMOUNT_TYPE),
        "lookback_turnover": sum_measure("turnover"),
    }
    lookback_ms = lookback_seconds * MS_PER_SECOND
    rolling_stats = with_trailing_aggregates(
        _aggregate_ticks(archive), ["symbol"], "trade_time_ms", lookback_ms, measures
    ).select(
        *_TICK_KEY,
        "lookback_trades",
        F.col("lookback_volume").cast(TOTAL_AMOUNT_TYPE),
        safe_divide("lookback_turnover", "lookback_volume").alias("vwap"),
    )
    return join_group_summary(
        filter_priced_trades(archive).select(*TRADE_KEY, "trade_time_ms", "price"),
        rolling_stats,
        _TICK_KEY,
    )


def compute_daily_benchmarks(archive: DataFrame) -> DataFrame:
    """Compute VWAP, mean price, TWAP, realized volatility and maximum drawdown per symbol and UTC day.

    TWAP weights each price by the time until the next trade that day. Durations are computed within each minute,
    then across minutes, so no window partition exceeds one minute of millisecond ticks or one day of minutes.
    """
    trade_time = F.col("trade_time_ms")
    duration_ms = (
        F.lead(trade_time).over(
            Window.partitionBy("symbol", "minute").orderBy(trade_time)
        )
        - trade_time
    )
    minute_stats = (
        _aggregate_ticks(archive)
        .withColumn("minute", window_start_from_ms(trade_time, SECONDS_PER_MINUTE))
        .withColumn("price_ms", F.coalesce(F.col("last_price") * duration_ms, F.lit(0)))
        .groupBy("symbol", "minute")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("trades", "volume", "turnover", "price_total", "price_ms")
            ),
            F.min(trade_time).alias("first_ms"),
            F.max(trade_time).alias("last_ms"),
            F.max_by("last_price", trade_time).alias("close"),
        )
        .withColumn("trade_date", utc_date("minute"))
    )
    day_window = Window.partitionBy("symbol", "trade_date").orderBy("minute")
    close = F.col("close")
    intraday_columns = {
        "close_held_ms": F.coalesce(
            F.lead("first_ms").over(day_window) - F.col("last_ms"), F.lit(0)
        ),
        "log_return": F.coalesce(
            F.log(close / F.lag(close).over(day_window)), F.lit(0)
        ),
        "drawdown": 1 - close / F.max(close).over(day_window),
    }
    time_weighted_sum = F.sum(F.col("price_ms") + close * F.col("close_held_ms"))
    return (
        minute_stats.withColumns(intraday_columns)
        .groupBy("symbol", "trade_date")
        .agg(
            safe_divide(F.sum("turnover"), F.sum("volume")).alias("vwap"),
            safe_divide(F.sum("price_total"), F.sum("trades")).alias("mean_price"),
            safe_divide(time_weighted_sum, F.max("last_ms") - F.min("first_ms")).alias(
                "twap"
            ),
            F.sqrt(F.sum(F.col("log_return") ** 2)).alias("realized_volatility"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def _aggregate_ticks(archive: DataFrame) -> DataFrame:
    """Aggregate priced trades by symbol and millisecond, which bounds the row count of any time range."""
    return (
        filter_priced_trades(archive)
        .groupBy(*_TICK_KEY)
        .agg(
            F.count("*").alias("trades"),
            F.sum("quantity").alias("volume"),
            F.sum(turnover()).alias("turnover"),
            F.sum(as_double("price")).alias("price_total"),
            F.max_by(as_double("price"), "trade_id").alias("last_price"),
        )
    )


def compute_ewma_bands(
    archive: DataFrame,
    alpha: float = 0.1,
    num_stddevs: float = 3.0,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Compute the EWMA of each symbol's window closes, with bands at +/- `num_stddevs` standard deviations.

    With d = close - mean, the mean is incremented by alpha * d and the variance becomes
    (1 - alpha) * (variance + alpha * d * d). The recurrence never resets, so it is parallelized as a prefix scan:
    time is split into blocks, each block is reduced to a (weight, mean, variance) state, and folding those states
    gives each block's initial state. Within a block, the recurrence is a weighted cumulative sum.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"weight must be between 0 and 1, got {alpha}")
    decay = 1 - alpha
    # Cap the block size so that decay ** windows_per_block stays well above floating-point underflow.
    windows_per_block = max(
        1, min(SECONDS_PER_DAY // WINDOW_SECONDS, int(-200 / math.log10(decay)))
    )
    block_id = floor_div(
        F.unix_seconds("window_start"), windows_per_block * window_seconds
    )

    def update_state(state: Column, window: Column) -> Column:
        return _merge_weighted_states(
            state, _build_weighted_state(F.lit(alpha), as_double(window["close_price"]))
        )

    first_close = as_double(F.col("windows")[0]["close_price"])
    blocks = (
        summarize_windows(archive, window_seconds)
        .groupBy("symbol", block_id.alias("block"))
        .agg(
            F.sort_array(F.collect_list(F.struct("window_start", "close_price"))).alias(
                "windows"
            )
        )
        .withColumn(
            "effect",
            F.aggregate(
                "windows", _build_weighted_state(F.lit(0.0), first_close), update_state
            ),
        )
        .withColumn("first_close", first_close)
    )
    windows = (
        join_group_summary(blocks, _compute_initial_states(blocks), ["symbol", "block"])
        .select(
            "symbol", "block", "start", F.posexplode("windows").alias("index", "window")
        )
        .select("symbol", "block", "start", "index", "window.*")
    )

    def decayed_sum(initial_value: Column, increment: Column) -> Column:
        cumulative_decay = F.pow(decay, F.col("index") + 1)
        block_window = Window.partitionBy("symbol", "block").orderBy("index")
        return cumulative_decay * (
            initial_value + F.sum(increment / cumulative_decay).over(block_window)
        )

    close = as_double("close_price")
    ewma = F.col("smoothed_price")
    residual = (close - ewma) / decay
    half_width = num_stddevs * F.sqrt("variance")
    return (
        windows.withColumn(
            "smoothed_price", decayed_sum(F.col("start.mean"), alpha * close)
        )
        .withColumn(
            "variance",
            decayed_sum(F.col("start.variance"), decay * alpha * residual**2),
        )
        .select(
            *WINDOW_KEY,
            "close_price",
            ewma,
            (ewma - half_width).alias("lower_band"),
            (ewma + half_width).alias("upper_band"),
        )
    )


def _compute_initial_states(blocks: DataFrame) -> DataFrame:
    """Compute each block's `start` state with one fold per symbol, collecting only block summaries, not windows."""

    def append_state(acc: Column, block: Column) -> Column:
        return F.array_append(
            acc, _merge_weighted_states(F.element_at(acc, -1), block["effect"])
        )

    seed_state = _build_weighted_state(F.lit(1.0), F.col("history")[0]["first_close"])
    states = F.aggregate("history", F.array(seed_state), append_state)
    initial_states = F.arrays_zip(
        F.col("history.block").alias("block"),
        F.slice(states, 1, F.size("history")).alias("start"),
    )
    return (
        blocks.groupBy("symbol")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("block", "first_close", "effect"))
            ).alias("history")
        )
        .select("symbol", F.inline(initial_states))
    )


def _build_weighted_state(
    weight: Column, mean: Column, variance: Column | float = 0.0
) -> Column:
    return F.struct(
        weight.alias("weight"), mean.alias("mean"), F.lit(variance).alias("variance")
    )


def _merge_weighted_states(older: Column, newer: Column) -> Column:
    """Merge the weighted mean and variance of two consecutive states, decaying the older by 1 - the newer's weight."""
    weight = older["weight"] * (1 - newer["weight"]) + newer["weight"]
    newer_share = newer["weight"] / weight
    delta = newer["mean"] - older["mean"]
    variance = (1 - newer_share) * (
        older["variance"] + newer_share * delta * delta
    ) + newer_share * newer["variance"]
    return _build_weighted_state(weight, older["mean"] + newer_share * delta, variance)
