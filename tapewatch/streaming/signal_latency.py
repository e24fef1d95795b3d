"""Join the signal and trade streams to measure the latency from ingestion to scoring."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewatch.functions.columns import all_present
from tapewatch.functions.times import micros_between, add_seconds
from tapewatch.operators.trades import TRADE_KEY
from tapewatch.schemas import SIGNAL_EVENTS, TRADE_EVENTS
from tapewatch.sources.files import Folder
from tapewatch.sources.scratch import cached
from tapewatch.sources.stores import BatchTable
from tapewatch.streaming.runner import FINAL_BATCH_ID, start_query, store_stateful_batch

_LATENCY_PAIR_SCHEMA = """
    signal_record_id bigint, trade_record_id bigint, symbol string, trade_id bigint, severity string, latency_us bigint
"""


class SignalLatencyJob:
    """Joins each signal to the records of its trade that were ingested up to `max_latency_seconds` before it.

    Uses a stream-stream left outer join: trades too old to match are evicted from state, and an unmatched signal is
    emitted with nulls once the watermark rules out a match. Each stream may be out of order by up to
    `watermark_delay_seconds`.
    """

    SIGNALS = SIGNAL_EVENTS.only("record_id", *TRADE_KEY, "severity", "computed_at")
    TRADES = TRADE_EVENTS.only("record_id", *TRADE_KEY, "ingested_at")

    def __init__(
        self,
        folder: Folder,
        max_latency_seconds: int = 120,
        watermark_delay_seconds: int = 1,
    ):
        self.folder = folder
        self.latencies = BatchTable(folder / "latencies", _LATENCY_PAIR_SCHEMA)
        self._max_latency_seconds = max_latency_seconds
        self._disorder_seconds = watermark_delay_seconds

    def start(
        self, signals: DataFrame, trades: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        has_key = all_present(*TRADE_KEY)
        # Signals with a null join key never match. Salt the key with the record ID to avoid skew.
        signals = self._once(signals, "computed_at").select(
            F.col("record_id").alias("signal_record_id"),
            *TRADE_KEY,
            "severity",
            "computed_at",
            F.when(has_key, F.col("symbol")).alias("wanted_symbol"),
            F.when(has_key, F.col("trade_id"))
            .otherwise(F.col("record_id"))
            .alias("wanted_id"),
        )
        trades = self._once(trades.filter(has_key), "ingested_at").select(
            F.col("record_id").alias("trade_record_id"),
            F.col("symbol").alias("traded_symbol"),
            F.col("trade_id").alias("traded_id"),
            "ingested_at",
        )
        deadline = F.col("ingested_at") + F.expr(
            f"INTERVAL {self._max_latency_seconds} SECONDS"
        )
        join_condition = (
            (F.col("wanted_symbol") == F.col("traded_symbol"))
            & (F.col("wanted_id") == F.col("traded_id"))
            & F.col("computed_at").between(F.col("ingested_at"), deadline)
        )
        latency = micros_between("ingested_at", "computed_at").alias("latency_us")
        joined = signals.join(trades, join_condition, "left").select(
            "signal_record_id", "trade_record_id", *TRADE_KEY, "severity", latency
        )
        writer = joined.writeStream.foreachBatch(
            partial(store_stateful_batch, self.latencies)
        )
        return start_query(writer, self.folder, trigger_seconds)

    def finish(self, signals: DataFrame, trades: DataFrame) -> None:
        """Flush the signals still awaiting a match at the end of the inputs. The job must not be resumed afterwards.

        Raises `RuntimeError` if a signal behind the watermark was never emitted, either matched or unmatched.
        """
        max_timestamps = signals.agg(F.max("computed_at")), trades.filter(
            all_present(*TRADE_KEY)
        ).agg(F.max("ingested_at"))
        input_signals = signals.withColumnRenamed("record_id", "signal_record_id")
        never_emitted = input_signals.join(
            self.latencies.read(), "signal_record_id", "left_anti"
        ).distinct()
        with cached(never_emitted, fill=False) as pending:
            # The extra second allows for the watermark's coarser precision.
            due_at = add_seconds("computed_at", self._disorder_seconds + 1)
            if lost_count := pending.filter(
                (due_at < max_timestamps[0].scalar())
                & (due_at < max_timestamps[1].scalar())
            ).count():
                raise RuntimeError(
                    f"{lost_count} signals are behind the watermark but were never emitted"
                )
            unmatched = pending.withColumns(
                dict.fromkeys(
                    ("trade_record_id", "latency_us"), F.lit(None).cast("bigint")
                )
            )
            self.latencies.write(
                unmatched.select(*self.latencies.schema.names), FINAL_BATCH_ID
            )

    def _once(self, records: DataFrame, timestamp_col: str) -> DataFrame:
        return records.withWatermark(
            timestamp_col, f"{self._disorder_seconds} seconds"
        ).dropDuplicates(["record_id", timestamp_col])
