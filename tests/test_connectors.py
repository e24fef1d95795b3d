"""Tests for the options and rows passed to Spark's Kafka and JDBC connectors.

No broker or database is required. All addresses and credentials are fake.
"""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tapewatch.schemas import RISK_SIGNALS, TRADE_MESSAGES
from tapewatch.sources.files import Folder
from tapewatch.sources.jdbc import JdbcTable
from tapewatch.sources.tables import read_table
from tapewatch.sources.topics import (
    FileTopic,
    StreamReadOptions,
    KafkaTopic,
    from_kafka_records,
)
from tests.tables import at, table, values

JDBC_URL = "jdbc:postgresql://database.invalid/compliance"


@pytest.fixture
def saved(monkeypatch):
    """Stub DataFrameWriter.save and capture the DataFrame and options of the last write."""
    last_write = {}
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: last_write.update(options, rows=writer._df),
    )
    return last_write


def test_kafka_source_defaults_to_latest_offsets(spark):
    topic = KafkaTopic(spark, "broker.invalid:9092", "trades")
    assert topic.source_options(StreamReadOptions(max_per_trigger=1000)) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "trades",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000",
    }
    assert (
        topic.source_options(StreamReadOptions("1970-01-01T00:00:02"))[
            "startingTimestamp"
        ]
        == "2000"
    )


def test_file_topic_rejects_latest_starting_position(spark, tmp_path):
    with pytest.raises(ValueError):
        FileTopic(Folder(spark, str(tmp_path))).read_stream(StreamReadOptions("latest"))


def test_kafka_message_ids_are_unique_across_partitions(spark):
    records_df = spark.createDataFrame(
        [(partition, 5, at(0), b"BTCUSDT", "é".encode()) for partition in (0, 1)],
        "partition int, offset bigint, timestamp timestamp, key binary, value binary",
    )
    assert values(from_kafka_records(records_df), *TRADE_MESSAGES.columns) == [
        (5, 0, at(0), "BTCUSDT", "é"),
        (2**48 + 5, 1, at(0), "BTCUSDT", "é"),
    ]


def test_kafka_publish_orders_messages_per_key_and_sets_acks_all(spark, saved):
    messages_df = spark.createDataFrame(
        [(message_id, "BTCUSDT", (message_id, None)) for message_id in (2, 0, 1)],
        "message_id bigint, message_key string, record struct<n: bigint, absent: string>",
    )
    KafkaTopic(spark, "broker.invalid:9092", "trades").publish(
        messages_df, 0, order=["message_id"], keep_nulls=True
    )
    assert (saved["format"], saved["topic"], saved["kafka.acks"]) == (
        "kafka",
        "trades",
        "all",
    )
    assert saved["rows"].collect() == [
        ("BTCUSDT", f'{{"n":{message_id},"absent":null}}') for message_id in range(3)
    ]


def test_jdbc_write_omits_id_column_and_reads_credentials_from_env(
    spark, saved, monkeypatch
):
    monkeypatch.setenv("JDBC_USER", "tester")
    JdbcTable(spark, JDBC_URL, RISK_SIGNALS).write(table(spark, RISK_SIGNALS, [{}]), 0)
    assert (saved["mode"], saved["dbtable"], saved["user"]) == (
        "append",
        "risk_signals",
        "tester",
    )
    assert saved["rows"].columns == RISK_SIGNALS.columns[1:]


def test_jdbc_read_is_partitioned_by_id_range(spark, monkeypatch):
    load_calls = []

    def fake_load(reader, **options):
        load_calls.append(options)
        return (
            spark.sql("SELECT 3, 90")
            if "query" in options
            else table(spark, RISK_SIGNALS, [{}])
        )

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    assert read_table(spark, JDBC_URL, RISK_SIGNALS).columns == RISK_SIGNALS.columns
    assert [
        load_calls[-1][name] for name in ("partitionColumn", "lowerBound", "upperBound")
    ] == ["id", "3", "90"]
