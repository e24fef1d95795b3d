"""Jobs that evaluate the scoring rule against historical data."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.operators import calibration
from tapewatch.schemas import RAW_TRADES, RISK_SIGNALS, SIGNAL_EVENTS, TRADE_EVENTS
from tapewatch.settings import DEFAULT_RULE, ScoringRule
from tapewatch.sources.tables import read_table


def threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how many trades each window length and threshold would have flagged per symbol."""
    return calibration.backtest_thresholds(read_table(spark, data_dir, RAW_TRADES))


def below_threshold_sample(
    spark: SparkSession, data_dir: str, rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Draw a deterministic sample of the trades that scored just below the alert threshold."""
    return calibration.sample_below_threshold(
        read_table(spark, data_dir, RAW_TRADES), rule
    )


def late_trade_scoring(
    spark: SparkSession, data_dir: str, rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Score late trades within their own batch, and show where full-window scoring gives a different outcome."""
    return calibration.score_late_trades(
        read_table(spark, data_dir, TRADE_EVENTS), rule
    )


def signal_restatement(
    spark: SparkSession, data_dir: str, rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Compare stored signals, each computed from a single batch, with their full window in the archive."""
    signals = read_table(spark, data_dir, RISK_SIGNALS)
    archive = read_table(spark, data_dir, RAW_TRADES)
    return calibration.restate_signals(signals, archive, rule)


def score_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each symbol's hourly z-scores relative to its earlier scores."""
    return calibration.compute_score_drift(read_table(spark, data_dir, SIGNAL_EVENTS))
