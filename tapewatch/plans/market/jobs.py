"""Jobs that compute the price and activity metrics used as market context for evaluating trades."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.operators import orders, prices, reports
from tapewatch.operators.correlation import compute_return_correlations
from tapewatch.schemas import RAW_TRADES, TRADE_EVENTS
from tapewatch.sources.tables import read_table


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLC bars with volume and VWAP per symbol, by minute, hour and day."""
    return prices.build_ohlc_bars(read_table(spark, data_dir, RAW_TRADES))


def rolling_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the symbol's trailing five-minute VWAP for each trade."""
    return prices.compute_rolling_vwap(read_table(spark, data_dir, RAW_TRADES))


def daily_price_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's daily VWAP with its simple and time-weighted averages; add volatility and drawdown."""
    return prices.compute_daily_benchmarks(read_table(spark, data_dir, RAW_TRADES))


def ewma_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted moving average (EWMA) price bands per symbol to detect gradual moves."""
    return prices.compute_ewma_bands(read_table(spark, data_dir, RAW_TRADES))


def symbol_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return correlations to distinguish market-wide moves from symbol-specific ones."""
    return compute_return_correlations(read_table(spark, data_dir, RAW_TRADES))


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's hourly activity with its baseline for the same hour on previous days."""
    return reports.compute_hourly_activity(read_table(spark, data_dir, RAW_TRADES))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct orders in each symbol's trades, by day and overall."""
    return orders.estimate_distinct_orders(read_table(spark, data_dir, TRADE_EVENTS))
