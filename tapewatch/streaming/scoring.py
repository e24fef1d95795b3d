"""Streaming job that consumes trade messages, publishes a signal per trade and stores a row per anomaly."""

import logging
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewatch.functions.times import (
    add_seconds,
    window_start_from_timestamp,
    format_utc_timestamp,
)
from tapewatch.operators.conform import accepted, refused, with_reject_reason
from tapewatch.operators.messages import (
    decode_trades,
    to_signal_messages,
    get_unscorable_reason,
)
from tapewatch.operators.scoring import (
    to_risk_signal_rows,
    to_signal_records,
    score_trades,
)
from tapewatch.primitives.tasks import repartition_if_needed
from tapewatch.schemas import RISK_SIGNALS, TRADE_MESSAGES
from tapewatch.settings import DEFAULT_RULE, ScoringRule
from tapewatch.sources.files import Folder
from tapewatch.sources.scratch import cached
from tapewatch.sources.stores import BatchTable, run_writes_concurrently
from tapewatch.sources.topics import Topic
from tapewatch.streaming.hold_back import DelayBuffer, PartitionConfig
from tapewatch.streaming.runner import start_query

log = logging.getLogger(__name__)

BATCH_SECONDS = 30


class AnomalySink(Protocol):
    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch of rows with the `RISK_SIGNALS` schema under `batch_id`."""


def risk_signal_table(folder: Folder) -> BatchTable:
    """Return the file-backed anomaly table in `folder`. `source_id` is the ID of the scored message."""
    return BatchTable(
        folder / f"{RISK_SIGNALS.name}.parquet", f"{RISK_SIGNALS.ddl}, source_id bigint"
    )


class ScoringJob:
    """Scores each trade against the trades with the same symbol and window that arrived in the same batch.

    A batch is a tumbling interval of `batch_seconds` in broker time. It is scored once the slowest of the topic's
    `partitions` is `grace_seconds` past its end, so results do not depend on micro-batch boundaries. Messages that
    arrive after that are scored separately and recorded in `stragglers`. If `batch_seconds` is None, buffering is
    disabled and each micro-batch is scored immediately. A late trade keeps its event-time window and is compared only
    with trades that arrived with it; no trade is dropped or rescored.

    Signals are timestamped with their processing time. If `dated_by_batch` is set, the batch end time is used
    instead, which is deterministic across replays.

    If one write fails, the others are still attempted. The query then stops without committing the batch, and
    a restart writes only the missing outputs.
    """

    def __init__(
        self,
        folder: Folder,
        signals: Topic,
        anomalies: AnomalySink,
        rule: ScoringRule = DEFAULT_RULE,
        batch_seconds: int | None = BATCH_SECONDS,
        grace_seconds: int = 0,
        partitions: PartitionConfig = PartitionConfig(),
        dated_by_batch: bool = False,
    ):
        self.folder = folder
        self.unusable_messages = BatchTable(folder / "quarantine" / TRADE_MESSAGES.name)
        self.unstorable_anomalies = BatchTable(
            folder / "quarantine" / RISK_SIGNALS.name
        )
        self._signals = signals
        self._anomalies = anomalies
        self._rule = rule
        self._dated_by_batch = dated_by_batch and bool(batch_seconds)
        self._batch_start = (
            window_start_from_timestamp("appended_at", batch_seconds)
            if batch_seconds
            else F.lit(None).cast("timestamp")
        )
        self._batch_end = add_seconds(self._batch_start, batch_seconds or 0)
        due_at = add_seconds(self._batch_end, grace_seconds)
        self._open_batches = DelayBuffer(
            folder,
            TRADE_MESSAGES.ddl,
            "appended_at",
            due_at,
            self._score,
            "topic_partition",
            partitions,
        )
        self.stragglers = self._open_batches.stragglers

    def start(
        self, messages: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        return start_query(
            messages.writeStream.foreachBatch(self._open_batches.process),
            self.folder,
            trigger_seconds,
        )

    def finish(self) -> None:
        """Flush and score the remaining buffered messages at the end of the input."""
        self._open_batches.flush()

    def _score(self, messages: DataFrame, step_id: int) -> None:
        computed_at = (
            self._batch_end if self._dated_by_batch else F.lit(datetime.now(UTC))
        )
        validated = decode_trades(
            repartition_if_needed(messages, "message_id")
        ).withColumn("reject_reason", get_unscorable_reason())
        # After decoding, the raw payload is only needed for quarantined messages.
        rejected_payload = F.when(
            F.col("reject_reason").isNotNull(), F.col("message_value")
        )
        validated = validated.withColumns(
            {"message_value": rejected_payload, "batch_start": self._batch_start}
        )
        with cached(validated.drop("event_type", "ingested_at"), fill=False) as decoded:
            trades = decoded.filter(F.col("reject_reason").isNull())
            rejected = refused(decoded).select(*TRADE_MESSAGES.columns, "reject_reason")
            with cached(
                score_trades(trades, self._rule, within=["batch_start"]), fill=False
            ) as scored:
                batch_counts = _count_by_batch(scored, refused(decoded))
                writes = [
                    lambda: self._signals.publish(
                        to_signal_messages(to_signal_records(scored, computed_at)),
                        step_id,
                    ),
                    lambda: self.unusable_messages.write(rejected, step_id),
                ]
                if any(row.anomalies for row in batch_counts):
                    anomalies = with_reject_reason(
                        to_risk_signal_rows(scored, "message_id", computed_at),
                        RISK_SIGNALS,
                    )
                    writes.append(
                        lambda: self._anomalies.write(
                            accepted(anomalies, RISK_SIGNALS), step_id
                        )
                    )
                    writes.append(
                        lambda: self.unstorable_anomalies.write(
                            refused(anomalies), step_id
                        )
                    )
                run_writes_concurrently(messages.sparkSession, *writes)
        for batch_start, *counts, anomaly_count in batch_counts:
            level = logging.WARNING if anomaly_count else logging.INFO
            log.log(
                level,
                "batch %s: %d trades, %d signals, %d anomalies",
                batch_start or step_id // 2,
                *counts,
                anomaly_count,
            )


def _count_by_batch(scored: DataFrame, rejected: DataFrame) -> list[Row]:
    """Return the message, signal and anomaly counts for each batch in a step, sorted by batch start."""
    outcomes = scored.select("batch_start", "is_anomalous").union(
        rejected.select("batch_start", F.lit(None))
    )
    counts = (
        F.count("*"),
        F.count("is_anomalous"),
        F.count_if("is_anomalous").alias("anomalies"),
    )
    return sorted(
        outcomes.groupBy(format_utc_timestamp("batch_start")).agg(*counts).collect()
    )
