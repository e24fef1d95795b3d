"""Jobs that compute window statistics and score trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.numbers import as_double
from tapewatch.functions.times import window_start_from_timestamp
from tapewatch.operators import scoring
from tapewatch.operators.messages import decode_trusted_messages, to_signal_messages
from tapewatch.operators.trades import TRADE_KEY, arrived_later_than
from tapewatch.operators.window_table import WindowStatisticsTable
from tapewatch.schemas import (
    RAW_TRADES,
    RISK_SIGNALS,
    SIGNAL_EVENTS,
    SIGNAL_RECORD,
    TRADE_EVENTS,
    TRADE_MESSAGES,
)
from tapewatch.settings import DEFAULT_RULE, SIGNAL_TOPIC, ScoringRule
from tapewatch.sources.compliance_store import SOURCE_ID_COLUMN, ComplianceStore
from tapewatch.sources.files import Folder
from tapewatch.sources.scratch import materialize, resolve_output_folder
from tapewatch.sources.stores import replace
from tapewatch.sources.tables import read_table
from tapewatch.sources.topics import FileTopic, StreamReadOptions
from tapewatch.streaming.drill import simulate_outage
from tapewatch.streaming.landing import LandingJob
from tapewatch.streaming.runner import (
    MAX_ROWS_PER_TRIGGER,
    Recording,
    files_per_trigger,
    replay_topic,
)
from tapewatch.streaming.scoring import BATCH_SECONDS, ScoringJob, risk_signal_table


def window_statistics(
    spark: SparkSession, data_dir: str, rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Compute VWAP, price and volume statistics and activity per symbol and window."""
    records = scoring.select_scorable_records(read_table(spark, data_dir, TRADE_EVENTS))
    return scoring.window_statistics(records, rule.window_seconds)


def trade_stats_join(
    spark: SparkSession, data_dir: str, rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Join each landed trade to its window statistics to explain how its scores were computed."""
    records = scoring.select_scorable_records(
        read_table(spark, data_dir, TRADE_EVENTS), "trade_id"
    )
    return scoring.with_window_statistics(records, rule.window_seconds)


def score_trades_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: ScoringRule = DEFAULT_RULE,
) -> DataFrame:
    """Score and classify every landed trade against its complete window. A rerun overwrites the stored result."""
    scored = _score_landed_trades(spark, data_dir, rule, "trade_id").select(
        "record_id",
        *TRADE_KEY,
        "price",
        "quantity",
        "window_start",
        "vwap",
        "price_zscore",
        "volume_zscore",
        "is_anomalous",
        "severity",
        "alert_type",
    )
    return replace(resolve_output_folder(spark, output_dir) / "scored_trades", scored)


def signal_publish_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: ScoringRule = DEFAULT_RULE,
) -> DataFrame:
    """Idempotently backfill the signal topic from landed trades, and return its messages."""
    topic = FileTopic(resolve_output_folder(spark, output_dir) / SIGNAL_TOPIC)
    scored = _score_landed_trades(
        spark,
        data_dir,
        rule,
        "trade_id",
        "notional_value",
        "trade_time_iso",
        "ingested_at",
    )
    signals = scoring.to_signal_records(scored, F.current_timestamp())
    messages = to_signal_messages(
        signals.withColumnsRenamed(
            {"record_id": "message_id", "ingested_at": "appended_at"}
        )
    )
    topic.publish_new(messages)
    return topic.read().select("message_id", "message_key", "message_value")


def risk_signal_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: ScoringRule = DEFAULT_RULE,
) -> DataFrame:
    """Idempotently backfill the risk signal table with anomalies from landed trades, and return them."""
    store = ComplianceStore(resolve_output_folder(spark, output_dir))
    anomalies = scoring.to_risk_signal_rows(
        _score_landed_trades(spark, data_dir, rule), "record_id", F.current_timestamp()
    )
    store.insert(RISK_SIGNALS, materialize(anomalies), [SOURCE_ID_COLUMN])
    return _format_stored_anomalies(
        store.read(RISK_SIGNALS).dropna(subset=SOURCE_ID_COLUMN), "record_id"
    ).drop("computed_at")


def window_statistics_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    late_after_seconds: int = 30,
) -> DataFrame:
    """Load on-time trades into the window statistics table, then update it with late-arriving trades."""
    raw_trades = read_table(spark, data_dir, RAW_TRADES)
    table = WindowStatisticsTable(
        resolve_output_folder(spark, output_dir) / "window_statistics"
    )
    is_late = arrived_later_than(late_after_seconds)
    table.apply(raw_trades.filter(~is_late), load=0)
    table.apply(raw_trades.filter(is_late), load=1)
    return table.read()


def score_stream_to_signal_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: ScoringRule = DEFAULT_RULE,
    start: str = "earliest",
    max_per_trigger: int = MAX_ROWS_PER_TRIGGER,
) -> DataFrame:
    """Score the trade topic as a stream, batched by broker timestamp, and return the published signals."""
    folder = resolve_output_folder(spark, output_dir)
    _run_scoring_stream(folder, data_dir, start, max_per_trigger, rule=rule)
    return _read_published_signals(folder)


def micro_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: ScoringRule = DEFAULT_RULE,
    start: str = "earliest",
    max_per_trigger: int = MAX_ROWS_PER_TRIGGER,
) -> DataFrame:
    """Score each micro-batch of the trade topic without buffering. Scores depend on micro-batch boundaries."""
    folder = resolve_output_folder(spark, output_dir)
    _run_scoring_stream(
        folder, data_dir, start, max_per_trigger, rule=rule, batch_seconds=None
    )
    return _read_published_signals(folder)


def score_stream_to_risk_signals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: ScoringRule = DEFAULT_RULE,
    start: str = "earliest",
    max_per_trigger: int = MAX_ROWS_PER_TRIGGER,
) -> DataFrame:
    """Score the trade topic as a stream, and return the anomalies written to the risk signal table."""
    folder = resolve_output_folder(spark, output_dir)
    _run_scoring_stream(folder, data_dir, start, max_per_trigger, rule=rule)
    return _format_stored_anomalies(risk_signal_table(folder).read(), "message_id")


def land_signal_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: ScoringRule = DEFAULT_RULE,
    start: str = "earliest",
    max_per_trigger: int = MAX_ROWS_PER_TRIGGER,
) -> DataFrame:
    """Score the trade topic, then ingest the resulting signal topic into the `signal_events` table."""
    folder = resolve_output_folder(spark, output_dir)
    _run_scoring_stream(
        folder, data_dir, start, max_per_trigger, rule=rule, dated_by_batch=True
    )
    job = LandingJob(folder, SIGNAL_EVENTS)
    read_options = StreamReadOptions(max_per_trigger=files_per_trigger(max_per_trigger))
    job.start(
        FileTopic(folder / SIGNAL_TOPIC).read_stream(read_options)
    ).awaitTermination()
    return job.table.read()


def score_stream_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: ScoringRule = DEFAULT_RULE,
    max_per_trigger: int = MAX_ROWS_PER_TRIGGER,
) -> DataFrame:
    """Simulate a sink failure and restart of the scoring stream, then reconcile per-batch counts in both sinks."""
    folder = resolve_output_folder(spark, output_dir)
    recording = Recording.read(spark, data_dir, TRADE_MESSAGES)
    signal_topic = FileTopic(folder / SIGNAL_TOPIC)
    anomaly_table = risk_signal_table(folder)
    job = simulate_outage(
        folder, recording, signal_topic, anomaly_table, rule, max_per_trigger
    )

    def tag_messages(messages: DataFrame, kind: str) -> DataFrame:
        return messages.select(
            window_start_from_timestamp("appended_at", BATCH_SECONDS).alias(
                "batch_start"
            ),
            F.lit(kind).alias("kind"),
        )

    # Anomalies rejected by the table are quarantined, so include the quarantine in the count.
    anomaly_ids = anomaly_table.read().select(SOURCE_ID_COLUMN)
    if job.unstorable_anomalies.numbers():
        anomaly_ids = anomaly_ids.union(
            job.unstorable_anomalies.read().select(SOURCE_ID_COLUMN)
        )
    anomalous_messages = anomaly_ids.join(
        recording.rows, F.col(SOURCE_ID_COLUMN) == F.col("message_id")
    )
    message_count, signal_count, anomaly_count = (
        F.count_if(F.col("kind") == kind) for kind in ("message", "signal", "anomaly")
    )
    return (
        tag_messages(recording.rows, "message")
        .unionByName(tag_messages(signal_topic.read(), "signal"))
        .unionByName(tag_messages(anomalous_messages, "anomaly"))
        .groupBy("batch_start")
        .agg(
            message_count.alias("messages"),
            (message_count - signal_count).alias("rejected"),
            signal_count.alias("signals"),
            anomaly_count.alias("anomalies"),
        )
    )


def _score_landed_trades(
    spark: SparkSession, data_dir: str, rule: ScoringRule, *columns: str
) -> DataFrame:
    return scoring.score_trades(
        scoring.select_scorable_records(
            read_table(spark, data_dir, TRADE_EVENTS), *columns
        ),
        rule,
    )


def _run_scoring_stream(
    folder: Folder, data_dir: str, start: str, max_per_trigger: int, **job_options
) -> None:
    job = ScoringJob(
        folder,
        FileTopic(folder / SIGNAL_TOPIC),
        risk_signal_table(folder),
        **job_options,
    )
    replay_topic(
        job.start,
        folder,
        Recording.read(folder.spark, data_dir, TRADE_MESSAGES),
        start,
        max_per_trigger,
    )
    job.finish()


def _read_published_signals(folder: Folder) -> DataFrame:
    signals = decode_trusted_messages(
        FileTopic(folder / SIGNAL_TOPIC).read(), SIGNAL_RECORD
    )
    return signals.select("message_id", *SIGNAL_RECORD.columns)


def _format_stored_anomalies(anomalies: DataFrame, id_alias: str) -> DataFrame:
    """Return stored anomalies keyed by source ID, casting decimals back to the doubles they were computed as."""
    double_columns = {
        field.name: as_double(field.name)
        for field in RISK_SIGNALS.fields
        if field.type.startswith("decimal")
    }
    return anomalies.withColumns(double_columns).select(
        F.col(SOURCE_ID_COLUMN).alias(id_alias), *RISK_SIGNALS.without("id").columns
    )
