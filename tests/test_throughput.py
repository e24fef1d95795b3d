"""Tests for the load that a live pipeline batch puts on downstream stages. All messages are synthetic."""

from tapewatch.operators.messages import trade_messages
from tapewatch.session import session_options
from tapewatch.sources.files import Folder
from tapewatch.sources.topics import FileTopic, StreamReadOptions
from tapewatch.streaming.hold_back import PartitionConfig
from tapewatch.streaming.scoring import ScoringJob, risk_signal_table


def test_small_signal_batch_fits_one_trigger_regardless_of_shuffle_partitions(
    spark, tmp_path
):
    folder = Folder(spark, str(tmp_path))
    trade_topic = FileTopic(folder / "trades")
    signal_topic = FileTopic(folder / "signals")
    trades_df = spark.range(0, 3_000, numPartitions=1).selectExpr(
        "id AS trade_id",
        "concat('S', id % 7) AS symbol",
        "double(100 + id % 3) AS price",
        "double(1) AS quantity",
        "id * 1000 AS trade_time_ms",
        "timestamp_seconds(id) AS trade_time_iso",
        "timestamp_seconds(id) AS ingested_at",
    )
    trade_topic.publish(trade_messages(trades_df, "trade_id"), 0)
    job = ScoringJob(
        folder / "scoring",
        signal_topic,
        risk_signal_table(folder),
        partitions=PartitionConfig(count=1),
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_options(spark, spark_conf):
        query = job.start(trade_topic.read_stream(StreamReadOptions()))
    query.awaitTermination()
    assert signal_topic.read().count() == 2_970
    assert len(signal_topic.read().inputFiles()) <= 20
