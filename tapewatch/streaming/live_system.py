"""End-to-end streaming pipeline, from exchange frames to the dashboard, alerts and archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewatch.operators.alerts import alerts_from_signals
from tapewatch.operators.live_values import build_dashboard
from tapewatch.operators.trades import TRADE_KEY
from tapewatch.schemas import AML_ALERTS, RAW_TRADES, SIGNAL_EVENTS, TRADE_EVENTS
from tapewatch.settings import DEFAULT_RULE, SIGNAL_TOPIC, TRADE_TOPIC, ScoringRule
from tapewatch.sources.compliance_store import ALERT_KEY, ComplianceStore
from tapewatch.sources.files import Folder
from tapewatch.sources.stores import run_writes_concurrently
from tapewatch.sources.topics import FileTopic, StreamReadOptions
from tapewatch.streaming.hold_back import PartitionConfig
from tapewatch.streaming.ingest import IngestJob
from tapewatch.streaming.landing import LandingJob
from tapewatch.streaming.runner import start_query
from tapewatch.streaming.scoring import ScoringJob, risk_signal_table
from tapewatch.streaming.signal_cache import SignalCacheJob


class LiveSystem:
    """Runs seven streaming queries in one folder. Each reads its upstream's output and has its own checkpoint.

        frames -> trade topic -+-> trade_events -> archive
                               +-> signal topic -> signal_events -+-> cache
                                                                  +-> alerts

    Any job can use the folder as its data directory. A stage reads at most `files_per_trigger` files per micro-batch.
    """

    def __init__(
        self,
        folder: Folder,
        watchlist: DataFrame,
        rule: ScoringRule = DEFAULT_RULE,
        files_per_trigger: int = 20,
    ):
        self.folder = folder
        self.store = ComplianceStore(folder)
        self._watchlist = watchlist
        self._files = files_per_trigger
        self._trade_topic = FileTopic(folder / TRADE_TOPIC)
        self._signal_topic = FileTopic(folder / SIGNAL_TOPIC)
        self._ingest = IngestJob(folder / "ingest", self._trade_topic, watchlist)
        self._trades = LandingJob(folder, TRADE_EVENTS)
        self._signals = LandingJob(folder, SIGNAL_EVENTS)
        self._cache = SignalCacheJob(folder / "live_values")
        self._scoring = ScoringJob(
            folder / "scoring",
            self._signal_topic,
            risk_signal_table(folder),
            rule,
            partitions=PartitionConfig(count=1),
            dated_by_batch=True,
        )

    def start(self, frames: DataFrame, trigger_seconds: int) -> list[StreamingQuery]:
        """Start all stages and return their queries, which run concurrently until stopped."""
        stages = (
            self._land_trades,
            self._archive,
            self._score,
            self._land_signals,
            self._keep_cache,
            self._alert,
        )
        return [
            self._ingest.start(frames, trigger_seconds),
            *(stage(trigger_seconds) for stage in stages),
        ]

    def catch_up(self, frames: DataFrame, has_ended: bool = False) -> None:
        """Process all available frames through every stage, then stop. If `has_ended`, also flush open batches."""

        def run_trade_branch() -> None:
            self._land_trades().awaitTermination()
            self._archive().awaitTermination()

        def run_signal_branch() -> None:
            self._score().awaitTermination()
            if has_ended:
                self._scoring.finish()
            self._land_signals().awaitTermination()
            run_writes_concurrently(
                self.folder.spark,
                self._keep_cache().awaitTermination,
                self._alert().awaitTermination,
            )

        self._ingest.start(frames).awaitTermination()
        run_writes_concurrently(self.folder.spark, run_trade_branch, run_signal_branch)

    def status(self) -> DataFrame:
        """Return the latest values, liveness flag and stored record counts for each monitored symbol."""
        cache = self._cache.cache()
        trades = (
            self.store.read(RAW_TRADES)
            .select(*TRADE_KEY)
            .union(self.store.unarchived().select(*TRADE_KEY))
        )
        alerts = self.store.read(AML_ALERTS)
        tables = {
            "signals": self._signals.table.read(),
            "trades": trades.distinct(),
            "alerts": alerts,
        }
        status = (
            build_dashboard(cache, self._watchlist)
            .drop("vwap", "zscore")
            .join(cache, "symbol", "left")
        )
        for name, df in tables.items():
            counts = df.groupBy(F.upper("symbol").alias("symbol")).agg(
                F.count("*").alias(name)
            )
            status = status.join(counts, "symbol", "left")
        return status.fillna(0, list(tables)).select(
            "symbol", "is_live", "vwap", "zscore", *tables, "active_alerts"
        )

    def _land_trades(self, trigger_seconds: int | None = None) -> StreamingQuery:
        return self._trades.start(
            self._trade_topic.read_stream(
                StreamReadOptions(max_per_trigger=self._files)
            ),
            trigger_seconds,
        )

    def _archive(self, trigger_seconds: int | None = None) -> StreamingQuery:
        writer = self._trades.table.read_stream(self._files).writeStream
        archive_writer = writer.foreachBatch(
            lambda trades, _: self.store.archive(trades)
        )
        return start_query(archive_writer, self.folder / "archiving", trigger_seconds)

    def _score(self, trigger_seconds: int | None = None) -> StreamingQuery:
        return self._scoring.start(
            self._trade_topic.read_stream(
                StreamReadOptions(max_per_trigger=self._files)
            ),
            trigger_seconds,
        )

    def _land_signals(self, trigger_seconds: int | None = None) -> StreamingQuery:
        return self._signals.start(
            self._signal_topic.read_stream(
                StreamReadOptions(max_per_trigger=self._files)
            ),
            trigger_seconds,
        )

    def _keep_cache(self, trigger_seconds: int | None = None) -> StreamingQuery:
        return self._cache.start(
            self._signals.table.read_stream(self._files), trigger_seconds
        )

    def _alert(self, trigger_seconds: int | None = None) -> StreamingQuery:
        def write_alerts(signals: DataFrame, batch_id: int) -> None:
            self.store.append(
                AML_ALERTS, alerts_from_signals(signals, self._watchlist), ALERT_KEY
            )

        writer = self._signals.table.read_stream(self._files).writeStream.foreachBatch(
            write_alerts
        )
        return start_query(writer, self.folder / "alerting", trigger_seconds)
