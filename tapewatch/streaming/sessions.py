"""Session window jobs that detect trade bursts and cache expirations per symbol."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from tapewatch.functions.statistics import turnover
from tapewatch.functions.times import US_PER_SECOND, add_seconds
from tapewatch.schemas import SIGNAL_EVENTS, TRADE_EVENTS
from tapewatch.settings import ALLOWED_LATENESS_SECONDS, CACHE_TTL_SECONDS
from tapewatch.sources.files import Folder
from tapewatch.sources.stores import BatchTable
from tapewatch.streaming.runner import (
    CHECKPOINT_DIR,
    FINAL_BATCH_ID,
    start_query,
    store_stateful_batch,
)
from tapewatch.streaming.watermarks import filter_on_time_trades


class SessionJob(ABC):
    """Appends per-symbol session results to `output` once the watermark closes a session, then evicts its state."""

    def __init__(self, folder: Folder, output: str):
        self.folder = folder
        self.output = BatchTable(folder / output)

    @abstractmethod
    def _measures(self) -> dict[str, Column]:
        """Return aggregates by name. Each result must equal its aggregation buffer: a count, plain sum, min or max."""

    @abstractmethod
    def _sessions(self, stream: DataFrame) -> DataFrame:
        """Aggregate the stream into one row per session, with `symbol` and the aggregate columns."""

    @abstractmethod
    def _findings(self, sessions: DataFrame, are_open: bool) -> DataFrame:
        """Return the output rows for closed sessions or, if `are_open`, for all open ones as if the input ended now."""

    def start(
        self, stream: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        def write_batch(closed_sessions: DataFrame, batch_id: int) -> None:
            store_stateful_batch(
                self.output, self._findings(closed_sessions, are_open=False), batch_id
            )

        return start_query(
            self._sessions(stream).writeStream.foreachBatch(write_batch),
            self.folder,
            trigger_seconds,
        )

    def pending(self) -> DataFrame:
        """Return the rows that open sessions would emit if the input ended now, without modifying the state store."""
        state = self.folder.spark.read.load(
            (self.folder / CHECKPOINT_DIR).path, "statestore"
        )
        state_schema = state.schema["value"].dataType
        agg_names = list(self._measures())
        names = [*state_schema.names[: -len(agg_names)], *agg_names]
        renamed_schema = StructType(
            [
                StructField(name, field.dataType)
                for name, field in zip(names, state_schema, strict=True)
            ]
        )
        sessions = (
            state.select(F.col("value").cast(renamed_schema))
            .select("value.*")
            .select("symbol", *agg_names)
        )
        return self._findings(sessions, are_open=True)

    def finish(self) -> None:
        """Flush pending results at the end of the input. The job must not be resumed afterwards."""
        self.output.write(self.pending(), FINAL_BATCH_ID)

    def _aggregate(self, df: DataFrame, session_window: Column) -> DataFrame:
        agg_exprs = (expr.alias(name) for name, expr in self._measures().items())
        return (
            df.groupBy("symbol", session_window).agg(*agg_exprs).drop("session_window")
        )


class TradeBurstJob(SessionJob):
    """Detects per-symbol trade bursts with no gap longer than `max_gap_ms`. A late trade may merge two sessions."""

    INPUT = TRADE_EVENTS.only(
        "symbol", "price", "quantity", "trade_time_ms", "is_buyer_maker", "ingested_at"
    )

    def __init__(
        self,
        folder: Folder,
        max_gap_ms: int = 2_000,
        min_trades: int = 10,
        lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
    ):
        super().__init__(folder, "bursts")
        self._run = F.session_window("event_time", f"{max_gap_ms} milliseconds")
        self._is_burst = F.col("trade_count") >= min_trades
        self._lateness_seconds = lateness_seconds

    def _measures(self) -> dict[str, Column]:
        return {
            "first_ms": F.min("trade_time_ms"),
            "last_ms": F.max("trade_time_ms"),
            "trade_count": F.count("*"),
            "sell_trades": F.sum(F.when(F.col("is_buyer_maker"), 1).otherwise(0)),
            "notional": F.sum(turnover()),
        }

    def _sessions(self, stream: DataFrame) -> DataFrame:
        return self._aggregate(
            filter_on_time_trades(stream, self._lateness_seconds), self._run
        )

    def _findings(self, sessions: DataFrame, are_open: bool) -> DataFrame:
        return sessions.filter(self._is_burst)


class CacheExpiryJob(SessionJob):
    """Detects cache expirations. A session lasts while a symbol's live values are refreshed within their TTL."""

    INPUT = SIGNAL_EVENTS.only("symbol", "computed_at")

    def __init__(
        self,
        folder: Folder,
        ttl_seconds: int = CACHE_TTL_SECONDS,
        watermark_delay_seconds: int = 1,
    ):
        super().__init__(folder, "expiries")
        self._ttl_seconds = ttl_seconds
        self._disorder = f"{watermark_delay_seconds} seconds"

    def _measures(self) -> dict[str, Column]:
        return {
            "live_since": F.min("computed_at"),
            "last_refresh": F.max("computed_at"),
            "refreshes": F.count("*"),
        }

    def _sessions(self, stream: DataFrame) -> DataFrame:
        # Spark merges adjacent sessions, so subtract 1 microsecond: a refresh exactly at expiry is too late.
        session_window = F.session_window(
            "computed_at", f"{self._ttl_seconds * US_PER_SECOND - 1} microseconds"
        )
        # Keep signals with a null symbol as their own group, because they still advance the watermark.
        refreshes = stream.withColumn("symbol", F.upper("symbol")).withWatermark(
            "computed_at", self._disorder
        )
        return self._aggregate(refreshes, session_window)

    def _findings(self, sessions: DataFrame, are_open: bool) -> DataFrame:
        expired_at = add_seconds("last_refresh", self._ttl_seconds)
        if are_open:
            # The latest signal defines the current event time and always belongs to an open session.
            sessions = sessions.filter(
                expired_at <= sessions.agg(F.max("last_refresh")).scalar()
            )
        valid_sessions = sessions.filter(F.col("symbol").isNotNull())
        return valid_sessions.select(
            "symbol", expired_at.alias("expired_at"), "live_since", "refreshes"
        )
