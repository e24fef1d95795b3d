"""Streaming job that lands a topic in a table, so batch jobs can run on the live feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewatch.operators.conform import refused
from tapewatch.operators.messages import as_signal_events, as_trade_events
from tapewatch.primitives.tasks import repartition_if_needed
from tapewatch.schemas import SIGNAL_EVENTS, TRADE_EVENTS, TRADE_MESSAGES, Layout
from tapewatch.sources.files import Folder
from tapewatch.sources.scratch import cached
from tapewatch.sources.stores import BatchTable, run_writes_concurrently
from tapewatch.streaming.runner import start_query

DECODERS = {TRADE_EVENTS: as_trade_events, SIGNAL_EVENTS: as_signal_events}


class LandingJob:
    """Appends each message once to the `trade_events` or `signal_events` table under `data` for downstream jobs.

    Invalid messages are written to `quarantine` with their raw payload and rejection reason.
    """

    def __init__(self, data: Folder, layout: Layout):
        self.folder = data / f"landing_{layout.name}"
        self.table = BatchTable(data / f"{layout.name}.parquet", layout.ddl)
        self.quarantine = BatchTable(
            self.folder / "quarantine", f"{TRADE_MESSAGES.ddl}, reject_reason string"
        )
        self._layout = layout

    def start(
        self, messages: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        return start_query(
            messages.writeStream.foreachBatch(self._land), self.folder, trigger_seconds
        )

    def _land(self, messages: DataFrame, batch_id: int) -> None:
        is_valid = F.col("reject_reason").isNull()
        decoded_df = DECODERS[self._layout](
            repartition_if_needed(messages, "message_id")
        )
        with cached(
            decoded_df.withColumn(
                "message_value", F.when(~is_valid, F.col("message_value"))
            )
        ) as validated_df:
            run_writes_concurrently(
                messages.sparkSession,
                lambda: self.table.write(
                    validated_df.filter(is_valid).select(*self._layout.columns),
                    batch_id,
                ),
                lambda: self.quarantine.write(
                    refused(validated_df).select(*self.quarantine.schema.names),
                    batch_id,
                ),
            )
