"""Kafka-backed and file-backed topics of JSON messages.

Both are read with the `TRADE_MESSAGES` schema. Rows to publish must have `message_id`, `appended_at`,
`message_key` and a `record` struct, which is serialized as the JSON value.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.functions.strict_json import to_json_object
from tapewatch.functions.times import MS_PER_SECOND
from tapewatch.primitives.groups import (
    broadcast_if_small,
    join_group_summary,
    build_pushdown_filter,
)
from tapewatch.schemas import TRADE_MESSAGES
from tapewatch.sources.files import Folder
from tapewatch.sources.stores import BatchTable, replacing

# A dropped trade is a compliance gap, so all in-sync replicas must acknowledge each message.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.retry.backoff.ms": "500",
    "kafka.compression.type": "lz4",
    "kafka.linger.ms": "5",
}

_KAFKA_OFFSET_BITS = 48


@dataclass(frozen=True)
class StreamReadOptions:
    """Starting position and per-trigger rate limit for a streaming read.

    `start` is `earliest`, `latest` or an ISO timestamp (UTC unless it has an offset). It defaults to `latest` for
    Kafka and `earliest` for file topics. `max_per_trigger` counts messages for Kafka and files for file topics.
    A query with an existing checkpoint resumes from it regardless of `start`.
    """

    start: str | None = None
    max_per_trigger: int | None = None

    @property
    def start_time(self) -> datetime | None:
        if self.start in (None, "earliest", "latest"):
            return None
        timestamp = datetime.fromisoformat(self.start)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


class Topic(Protocol):
    def read_stream(self, read_options: StreamReadOptions) -> DataFrame:
        """Read the topic as a streaming DataFrame."""

    def publish(
        self,
        messages: DataFrame,
        batch_id: int,
        order: Sequence[str] = (),
        keep_nulls: bool = False,
    ) -> None:
        """Publish one batch. If `order` is given, messages with the same key are published in that order."""


class FileTopic:
    """A topic stored as Parquet files. Publishing is idempotent per batch ID."""

    def __init__(self, folder: Folder):
        self.batches = BatchTable(folder, TRADE_MESSAGES.ddl)

    def read_stream(self, read_options: StreamReadOptions) -> DataFrame:
        if read_options.start == "latest":
            raise ValueError(
                "a folder keeps no latest offset; start at 'earliest' or at a time"
            )
        messages = self.batches.read_stream(read_options.max_per_trigger)
        return (
            messages.filter(F.col("appended_at") >= read_options.start_time)
            if read_options.start_time
            else messages
        )

    def publish(
        self,
        messages: DataFrame,
        batch_id: int,
        order: Sequence[str] = (),
        keep_nulls: bool = False,
    ) -> None:
        """Publish one batch, range-partitioned by `order` if given.

        Streams then read the files in sequence at any rate limit. Each key is ordered by file name, then row index.
        """
        if order:
            messages = messages.repartitionByRange(*order).sortWithinPartitions(
                "message_key", *order
            )
        encoded_df = messages.withColumns(
            {
                "topic_partition": F.lit(0),
                "message_value": to_json_object("record", keep_nulls),
            }
        )
        output_df = encoded_df.select(*TRADE_MESSAGES.columns)
        self.batches.write(
            output_df,
            batch_id,
            seal=lambda staging_dir: staging_dir.hand_over(
                staging_dir.data_files(), staging_dir
            ),
        )

    def republish(
        self, messages: DataFrame, order: Sequence[str] = (), keep_nulls: bool = False
    ) -> None:
        """Replace the topic's contents with `messages`, written as batch 0."""
        with replacing(self.batches.folder) as staging_dir:
            FileTopic(staging_dir).publish(messages, 0, order, keep_nulls)

    def publish_new(
        self, messages: DataFrame, order: Sequence[str] = (), keep_nulls: bool = False
    ) -> None:
        """Publish the next batch, skipping messages whose ID is already in the topic."""
        if self.batches.numbers():
            published_df = self.read().filter(
                build_pushdown_filter(messages, ["message_id"])
            )
            messages = messages.join(published_df, "message_id", "left_anti")
        self.publish(messages, self.batches.next_number(), order, keep_nulls)

    def read(self) -> DataFrame:
        return self.batches.read()

    def read_in_order(self, batch_id: int) -> DataFrame:
        """Read one batch and add `key_position`, each message's 1-based position within its key in storage order."""
        messages = self.batches.read_batch(batch_id).select(
            "*", "_metadata.file_name", "_metadata.row_index"
        )
        group_cols = ["message_key", "file_name"]
        cumulative_window = Window.partitionBy("message_key").orderBy("file_name")
        offsets_df = (
            messages.groupBy(*group_cols)
            .agg(F.count("*").alias("messages"), F.max("row_index").alias("last_row"))
            .select(
                *group_cols,
                (F.sum("messages").over(cumulative_window) - F.col("last_row")).alias(
                    "offset"
                )
            )
        )
        position = (F.col("offset") + F.col("row_index")).alias("key_position")
        return join_group_summary(
            messages, broadcast_if_small(offsets_df), group_cols
        ).select(*TRADE_MESSAGES.columns, position)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. Writes are at-least-once, so retries may publish duplicates."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self, read_options: StreamReadOptions) -> dict[str, str]:
        options = {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}
        # A high-volume symbol skews one Kafka partition, so let Spark split its offset range across tasks.
        options["minPartitions"] = str(self.spark.sparkContext.defaultParallelism)
        if read_options.start_time:
            options["startingTimestamp"] = str(
                round(read_options.start_time.timestamp() * MS_PER_SECOND)
            )
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = read_options.start or "latest"
        if read_options.max_per_trigger:
            options["maxOffsetsPerTrigger"] = str(read_options.max_per_trigger)
        return {**options, **self.options}

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **KAFKA_PRODUCER_OPTIONS,
            **self.options,
        }

    def read_stream(self, read_options: StreamReadOptions) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(
                format="kafka", **self.source_options(read_options)
            )
        )

    def publish(
        self,
        messages: DataFrame,
        batch_id: int,
        order: Sequence[str] = (),
        keep_nulls: bool = False,
    ) -> None:
        to_kafka_records(messages, order, keep_nulls).write.save(
            format="kafka", **self.sink_options()
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to the `TRADE_MESSAGES` schema, packing partition and offset into the message ID."""
    partition_bits = F.shiftleft(F.col("partition").cast("bigint"), _KAFKA_OFFSET_BITS)
    return records.select(
        (partition_bits + F.col("offset")).alias("message_id"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message_value"),
    )


def to_kafka_records(
    messages: DataFrame, order: Sequence[str], keep_nulls: bool
) -> DataFrame:
    """Build Kafka keys and values. Kafka only preserves order per producer, so `order` routes each key to one task."""
    if order:
        messages = messages.repartition("message_key").sortWithinPartitions(*order)
    return messages.select(
        F.col("message_key").alias("key"),
        to_json_object("record", keep_nulls).alias("value"),
    )
