"""Jobs that replay landed trades and signals through the stateful streaming queries."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.settings import DEFAULT_RULE, ScoringRule
from tapewatch.sources.scratch import resolve_output_folder
from tapewatch.streaming.dedup import DedupJob
from tapewatch.streaming.runner import MAX_ROWS_PER_TRIGGER, Recording, replay
from tapewatch.streaming.running_baseline import RunningBaselineJob
from tapewatch.streaming.sessions import CacheExpiryJob, TradeBurstJob
from tapewatch.streaming.signal_latency import SignalLatencyJob
from tapewatch.streaming.sliding_vwap import SlidingVwapJob
from tapewatch.streaming.whole_windows import FinalizedWindowJob


def stream_trade_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_per_trigger: int = MAX_ROWS_PER_TRIGGER,
) -> DataFrame:
    """Deduplicate an at-least-once feed so that each trade is emitted exactly once."""
    job = DedupJob(resolve_output_folder(spark, output_dir))
    replay(
        job.start,
        job.folder,
        Recording.read(spark, data_dir, job.INPUT),
        max_per_trigger=max_per_trigger,
    )
    return job.trades.read()


def stream_whole_window_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: ScoringRule = DEFAULT_RULE,
    max_per_trigger: int = MAX_ROWS_PER_TRIGGER,
) -> DataFrame:
    """Score streamed trades against their complete window once it is finalized, and return the anomalies."""
    job = FinalizedWindowJob(resolve_output_folder(spark, output_dir), rule)
    replay(
        job.start,
        job.folder,
        Recording.read(spark, data_dir, job.INPUT),
        max_per_trigger=max_per_trigger,
    )
    job.finish()
    return job.anomalies.read()


def stream_running_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: ScoringRule = DEFAULT_RULE,
    max_per_trigger: int = MAX_ROWS_PER_TRIGGER,
) -> DataFrame:
    """Score each trade on arrival against its symbol's last 100 prices, and return the anomalies."""
    job = RunningBaselineJob(resolve_output_folder(spark, output_dir), rule)
    replay(
        job.start,
        job.folder,
        Recording.read(spark, data_dir, job.INPUT),
        max_per_trigger=max_per_trigger,
    )
    return job.anomalies.read()


def stream_sliding_vwap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_per_trigger: int = MAX_ROWS_PER_TRIGGER,
) -> DataFrame:
    """Compute per-symbol VWAP on the trade stream over a five-minute window that slides every minute."""
    job = SlidingVwapJob(resolve_output_folder(spark, output_dir))
    replay(
        job.start,
        job.folder,
        Recording.read(spark, data_dir, job.INPUT),
        max_per_trigger=max_per_trigger,
    )
    return job.vwaps()


def stream_trade_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_per_trigger: int = MAX_ROWS_PER_TRIGGER,
) -> DataFrame:
    """Detect bursts of rapid trading per symbol on the stream, regardless of fixed window boundaries."""
    job = TradeBurstJob(resolve_output_folder(spark, output_dir))
    replay(
        job.start,
        job.folder,
        Recording.read(spark, data_dir, job.INPUT),
        max_per_trigger=max_per_trigger,
    )
    job.finish()
    return job.output.read()


def stream_cache_expiries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_per_trigger: int = MAX_ROWS_PER_TRIGGER,
) -> DataFrame:
    """Emit an event each time a symbol's cached values expire after 300 seconds without a signal."""
    job = CacheExpiryJob(resolve_output_folder(spark, output_dir))
    replay(
        job.start,
        job.folder,
        Recording.read(spark, data_dir, job.INPUT),
        max_per_trigger=max_per_trigger,
    )
    job.finish()
    return job.output.read()


def stream_signal_latency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_per_trigger: int = MAX_ROWS_PER_TRIGGER,
) -> DataFrame:
    """Join the signal and trade streams to measure scoring latency and find signals with no matching trade."""
    job = SignalLatencyJob(resolve_output_folder(spark, output_dir))
    signals, trades = (
        Recording.read(spark, data_dir, schema) for schema in (job.SIGNALS, job.TRADES)
    )
    replay(job.start, job.folder, signals, trades, max_per_trigger=max_per_trigger)
    job.finish(signals.rows, trades.rows)
    return job.latencies.read()
