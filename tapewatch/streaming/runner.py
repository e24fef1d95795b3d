"""Helpers for starting streaming queries and replaying recorded tables as streams."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapewatch.schemas import Layout
from tapewatch.session import session_options
from tapewatch.sources.files import Folder
from tapewatch.sources.stores import BatchTable, replacing
from tapewatch.sources.tables import read_table
from tapewatch.sources.topics import FileTopic, StreamReadOptions

CHECKPOINT_DIR = "checkpoint"

# Default row limit per micro-batch during a replay.
MAX_ROWS_PER_TRIGGER = 5_000_000

# Batch ID under which a job flushes its pending results at the end of its input.
FINAL_BATCH_ID = 2**62

_MAX_ROWS_PER_FILE = 250_000
_DRAINED_MARKER = "_drained"

# A query captures the session configuration when it starts.
_STREAM_OPTIONS = {
    # Keep state on disk instead of the heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per partition instead of four for stream-stream joins.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Merge sessions before the shuffle to avoid skew: otherwise every row of a hot symbol goes to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    # Let AQE coalesce the shuffle partitions of cached plans. Otherwise each partition, however small, becomes a
    # file, and the downstream query needs a trigger for every few files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


class Recording(NamedTuple):
    """A table to replay and the name of its arrival timestamp column. The table's first column breaks ties."""

    rows: DataFrame
    clock: str

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, layout: Layout) -> "Recording":
        return cls(read_table(spark, data_dir, layout), layout.clock)


class ReplaySource:
    """Replays recordings as streams in arrival order, with at most `max_per_trigger` rows per trigger.

    Source files are unordered, so the rows are sorted once into files of bounded size, which are then moved into
    `folder`. Multiple recordings share the same files to keep their streams in sync, and must have different
    timestamp columns. A job folder is tied to the recordings it was first initialized with.
    """

    def __init__(
        self,
        job_folder: Folder,
        *recordings: Recording,
        max_per_trigger: int,
        runs: int = 2,
    ):
        self.folder = job_folder / "inbox"
        self.files_per_trigger = files_per_trigger(max_per_trigger)
        self._undelivered = job_folder / "undelivered"
        self._recordings = recordings
        self.runs = runs
        self.folder.create()
        if not self._undelivered.exists():
            self._sort_into_files(max_per_trigger // self.files_per_trigger)

    def deliveries(self) -> Iterator[int]:
        """Deliver the files in `runs` chunks. After each chunk, the caller runs its job from its checkpoint."""
        if _DRAINED_MARKER in self.folder.names():
            return
        for run in range(self.runs):
            pending_files = self._undelivered.data_files()
            num_delivered = len(self.folder.data_files())
            num_to_deliver = (
                math.ceil((len(pending_files) + num_delivered) * (run + 1) / self.runs)
                - num_delivered
            )
            self._undelivered.hand_over(
                pending_files[: max(num_to_deliver, 0)], self.folder
            )
            yield run
        self.folder.write_text(_DRAINED_MARKER, "")

    def streams(self) -> list[DataFrame]:
        """Return one streaming DataFrame per recording, with that recording's schema."""
        reader = self.folder.spark.readStream.option(
            "maxFilesPerTrigger", self.files_per_trigger
        )
        return [
            reader.schema(df.schema)
            .parquet(self.folder.path)
            .filter(F.col(timestamp_col).isNotNull())
            for df, timestamp_col in self._recordings
        ]

    def _sort_into_files(self, rows_per_file: int) -> None:
        df = self._recordings[0].rows
        for other in self._recordings[1:]:
            df = df.unionByName(other.rows, allowMissingColumns=True)
        sort_cols = [
            F.coalesce(*(recording.clock for recording in self._recordings)),
            df.columns[0],
        ]
        # Range boundaries are sampled, so over-partition slightly to keep most partitions within one file.
        num_partitions = max(math.ceil(1.2 * df.count() / rows_per_file), self.runs)
        sorted_df = df.repartitionByRange(
            num_partitions, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        with replacing(self._undelivered) as staging:
            sorted_df.write.option("maxRecordsPerFile", rows_per_file).mode(
                "append"
            ).parquet(staging.path)


def files_per_trigger(max_per_trigger: int) -> int:
    """Return the number of files, and thus the minimum number of tasks, for a batch of `max_per_trigger` rows."""
    if max_per_trigger < 1:
        raise ValueError(f"max_per_trigger must be at least 1, got {max_per_trigger}")
    return math.ceil(max_per_trigger / _MAX_ROWS_PER_FILE)


def start_query(
    writer: DataStreamWriter, folder: Folder, trigger_seconds: int | None
) -> StreamingQuery:
    """Start a query, or resume it from its checkpoint in `folder`.

    The query triggers every `trigger_seconds`. If that is unset, it processes all available input and stops.
    """
    trigger = (
        {"processingTime": f"{trigger_seconds} seconds"}
        if trigger_seconds
        else {"availableNow": True}
    )
    with session_options(folder.spark, _STREAM_OPTIONS):
        return writer.trigger(**trigger).start(
            checkpointLocation=(folder / CHECKPOINT_DIR).path
        )


def store_stateful_batch(table: BatchTable, batch: DataFrame, batch_id: int) -> None:
    """Write a stateful query's batch idempotently. A retried batch must still be evaluated to commit its state."""
    if table.has(batch_id):
        batch.write.format("noop").mode("append").save()
    else:
        table.write(batch, batch_id)


def replay(
    start_job: Callable[..., StreamingQuery],
    folder: Folder,
    *recordings: Recording,
    max_per_trigger: int = MAX_ROWS_PER_TRIGGER,
) -> None:
    """Replay recordings through a job in bounded micro-batches. `start_job` receives one stream per recording.

    The job is stopped halfway and resumed from its checkpoint. An interrupted replay continues where it stopped.
    """
    source = ReplaySource(folder, *recordings, max_per_trigger=max_per_trigger)
    for _ in source.deliveries():
        start_job(*source.streams()).awaitTermination()


def replay_topic(
    start_job: Callable[[DataFrame], StreamingQuery],
    folder: Folder,
    messages: Recording,
    starting_position: str = "earliest",
    max_per_trigger: int = MAX_ROWS_PER_TRIGGER,
) -> None:
    """Like `replay`, but the job reads the messages as a topic from `starting_position` (see `StreamReadOptions`)."""
    source = ReplaySource(folder, messages, max_per_trigger=max_per_trigger)
    for _ in source.deliveries():
        start_job(
            FileTopic(source.folder).read_stream(
                StreamReadOptions(starting_position, source.files_per_trigger)
            )
        ).awaitTermination()
