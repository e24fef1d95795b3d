"""Jobs that detect signs of market manipulation in trades, orders and stored anomalies."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.operators import orders, outliers, patterns, signal_history
from tapewatch.schemas import RAW_TRADES, RISK_SIGNALS, TRADE_EVENTS, WATCHLIST
from tapewatch.sources.tables import read_table


def vwap_deviation_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trades priced far from their window's VWAP, the main indicator of price manipulation."""
    return outliers.detect_vwap_deviations(read_table(spark, data_dir, RAW_TRADES))


def leave_one_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trade against the other trades in its window, so an outlier cannot skew a small window's baseline."""
    return outliers.compute_leave_one_out_scores(
        read_table(spark, data_dir, RAW_TRADES)
    )


def robust_price_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price outliers by median absolute deviation (MAD), which is robust to multiple outliers per window."""
    return outliers.detect_mad_outliers(read_table(spark, data_dir, RAW_TRADES))


def sigma_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively sigma-clip each window to get a clean baseline and expose anomalies masked by other outliers."""
    return outliers.compute_sigma_clipped_baselines(
        read_table(spark, data_dir, RAW_TRADES)
    )


def volume_spike_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag windows whose volume is far above the symbol's recent baseline."""
    return patterns.detect_volume_spikes(read_table(spark, data_dir, RAW_TRADES))


def wash_trading_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag high-activity windows in which aggressive buys and sells offset each other, a sign of wash trading."""
    return patterns.detect_wash_trading(read_table(spark, data_dir, RAW_TRADES))


def round_trip_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades that reverse an opposite-side trade of the same size within seconds."""
    return patterns.detect_round_trips(read_table(spark, data_dir, RAW_TRADES))


def approx_repeated_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trade sizes that make up a suspicious share of a symbol's trades, a sign of automated wash trading."""
    return patterns.detect_repeated_sizes(read_table(spark, data_dir, RAW_TRADES))


def pump_and_dump_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find peaks where the price rose within minutes and fell back just as quickly."""
    return patterns.detect_pump_and_dump_peaks(read_table(spark, data_dir, RAW_TRADES))


def large_trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trades at or above their symbol's review threshold, ranked within each day."""
    return orders.find_large_trades(
        read_table(spark, data_dir, RAW_TRADES), read_table(spark, data_dir, WATCHLIST)
    )


def split_order_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that reach the review threshold in total while each of their fills stays below it."""
    return orders.detect_split_orders(
        read_table(spark, data_dir, TRADE_EVENTS),
        read_table(spark, data_dir, WATCHLIST),
    )


def order_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aggressive orders that swept many price levels, and measure their price impact."""
    return orders.detect_order_sweeps(read_table(spark, data_dir, TRADE_EVENTS))


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders that traded with each other, so a suspicious order can be traced to all related orders."""
    return orders.find_linked_order_groups(read_table(spark, data_dir, TRADE_EVENTS))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's stored anomalies into episodes for investigation."""
    return signal_history.sessionize_anomalies(
        read_table(spark, data_dir, RISK_SIGNALS)
    )


def market_wide_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows with several anomalous symbols, which suggests a market-wide move or coordinated trading."""
    return signal_history.detect_market_wide_anomalies(
        read_table(spark, data_dir, RISK_SIGNALS)
    )
