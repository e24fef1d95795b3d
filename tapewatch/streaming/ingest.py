"""Streaming job that parses raw exchange frames into normalised trade messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewatch.operators.frames import (
    select_valid_trades,
    dead_letters,
    parse_frames,
    filter_text_frames,
)
from tapewatch.operators.messages import trade_messages
from tapewatch.primitives.tasks import repartition_if_needed
from tapewatch.sources.files import Folder
from tapewatch.sources.scratch import cached
from tapewatch.sources.stores import BatchTable, run_writes_concurrently
from tapewatch.sources.topics import Topic
from tapewatch.streaming.runner import start_query


class IngestJob:
    """Publishes each monitored symbol's trades in arrival order and writes malformed frames to a dead-letter table.

    Binary, blank and off-watchlist frames are expected traffic and are dropped.
    """

    def __init__(self, folder: Folder, topic: Topic, watchlist: DataFrame):
        self.folder = folder
        self.dead_letters = BatchTable(folder / "dead_letters")
        self._topic = topic
        self._watchlist = watchlist

    def start(
        self, frames: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        return start_query(
            filter_text_frames(frames).writeStream.foreachBatch(self._process),
            self.folder,
            trigger_seconds,
        )

    def _process(self, frames: DataFrame, batch_id: int) -> None:
        with cached(
            parse_frames(repartition_if_needed(frames, "frame_id"), self._watchlist)
        ) as parsed_df:
            messages = trade_messages(select_valid_trades(parsed_df), "frame_id")
            malformed_df = dead_letters(parsed_df).filter(
                F.col("reject_reason") != "off_watchlist"
            )
            run_writes_concurrently(
                frames.sparkSession,
                lambda: self._topic.publish(
                    messages,
                    batch_id,
                    order=["appended_at", "message_id"],
                    keep_nulls=True,
                ),
                lambda: self.dead_letters.write(malformed_df, batch_id),
            )
