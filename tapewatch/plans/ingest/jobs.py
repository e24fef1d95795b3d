"""Jobs that parse exchange frames and topic messages into trades."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tapewatch.operators import frames
from tapewatch.operators.alerts import open_alerts
from tapewatch.operators.messages import (
    DECODED_TRADE_SCHEMA,
    decode_trades,
    decode_trusted_messages,
    trade_messages,
)
from tapewatch.operators.scoring import score_trades, filter_to_affected_windows
from tapewatch.operators.trades import TRADE_KEY
from tapewatch.primitives.groups import first_per_key, build_pushdown_filter
from tapewatch.primitives.tasks import repartition_if_needed
from tapewatch.schemas import (
    EXCHANGE_FRAMES,
    TRADE_EVENTS,
    TRADE_MESSAGES,
    TRADE_RECORD,
    WATCHLIST,
)
from tapewatch.settings import DEFAULT_RULE, TRADE_TOPIC, ScoringRule
from tapewatch.sources.scratch import cached, materialize, resolve_output_folder
from tapewatch.sources.stores import (
    AppendTable,
    append_new,
    replace,
    run_writes_concurrently,
)
from tapewatch.sources.tables import read_table
from tapewatch.sources.topics import FileTopic
from tapewatch.streaming.ingest import IngestJob
from tapewatch.streaming.landing import LandingJob
from tapewatch.streaming.live_system import LiveSystem
from tapewatch.streaming.runner import (
    MAX_ROWS_PER_TRIGGER,
    ReplaySource,
    Recording,
    replay,
    replay_topic,
)


def ingest_frames_to_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_per_trigger: int = MAX_ROWS_PER_TRIGGER,
) -> DataFrame:
    """Stream frames into normalised trade messages keyed by symbol, and return the published messages."""
    folder = resolve_output_folder(spark, output_dir)
    topic = FileTopic(folder / TRADE_TOPIC)
    job = IngestJob(folder, topic, read_table(spark, data_dir, WATCHLIST))
    replay(
        job.start,
        folder,
        Recording.read(spark, data_dir, EXCHANGE_FRAMES),
        max_per_trigger=max_per_trigger,
    )
    published = decode_trusted_messages(topic.read(), TRADE_RECORD)
    return published.select(
        F.col("message_id").alias("frame_id"), "message_key", *TRADE_RECORD.columns
    )


def land_trade_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: str = "earliest",
    max_per_trigger: int = MAX_ROWS_PER_TRIGGER,
) -> DataFrame:
    """Land the trade topic in the `trade_events` table, including order ids, and quarantine non-JSON messages."""
    job = LandingJob(resolve_output_folder(spark, output_dir), TRADE_EVENTS)
    replay_topic(
        job.start,
        job.folder,
        Recording.read(spark, data_dir, TRADE_MESSAGES),
        start,
        max_per_trigger,
    )
    return job.table.read()


def frames_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: ScoringRule = DEFAULT_RULE,
    max_per_trigger: int = MAX_ROWS_PER_TRIGGER,
) -> DataFrame:
    """Stream frames through both topics to the dashboard, alert and archive sinks, and return each sink's status."""
    folder = resolve_output_folder(spark, output_dir)
    source = ReplaySource(
        folder,
        Recording.read(spark, data_dir, EXCHANGE_FRAMES),
        max_per_trigger=max_per_trigger,
    )
    system = LiveSystem(
        folder, read_table(spark, data_dir, WATCHLIST), rule, source.files_per_trigger
    )
    for run_index in source.deliveries():
        system.catch_up(*source.streams(), has_ended=run_index == source.runs - 1)
    return system.status()


def frame_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected frames to the dead-letter table with their reason, and reconcile row counts with the input."""
    raw_frames = read_table(spark, data_dir, EXCHANGE_FRAMES)
    observation = Observation()
    parsed = frames.parse_frames(
        raw_frames, read_table(spark, data_dir, WATCHLIST)
    ).observe(
        observation, F.count_if(F.col("reject_reason").isNull()).alias("accepted")
    )
    rejected = replace(
        resolve_output_folder(spark, output_dir) / "dead_letters",
        frames.dead_letters(parsed),
    )
    received_count = raw_frames.count()
    processed_count = observation.get["accepted"] + rejected.count()
    if received_count != processed_count:
        raise RuntimeError(
            f"{received_count} frames were received, but {processed_count} were accepted or refused"
        )
    return rejected.select("frame_id", "received_at", "reject_reason", "payload")


def dead_letter_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reprocess dead-letter frames with relaxed validation, and idempotently publish the recovered trades."""
    folder = resolve_output_folder(spark, output_dir)
    rejected = frames.dead_letters(
        frames.parse_frames(read_table(spark, data_dir, EXCHANGE_FRAMES))
    )
    replayed = materialize(
        frames.repair_frames(
            append_new(folder / "dead_letters", rejected, ["frame_id"])
        )
    )

    topic = FileTopic(folder / TRADE_TOPIC)
    recovered = trade_messages(frames.select_valid_trades(replayed), "frame_id")
    run_writes_concurrently(
        spark,
        lambda: topic.publish_new(recovered, order=["message_id"], keep_nulls=True),
        lambda: replace(folder / "unrecoverable", frames.dead_letters(replayed)),
    )
    published = decode_trusted_messages(topic.read(), TRADE_RECORD).select(
        F.col("message_id").alias("frame_id"),
        *TRADE_KEY,
        "price",
        "quantity",
        "trade_time_ms",
        "is_buyer_maker",
    )
    return published.join(
        replayed.select("frame_id", "time_repaired", "number_repaired"), "frame_id"
    )


def frames_to_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: ScoringRule = DEFAULT_RULE,
) -> DataFrame:
    """Run the end-to-end pipeline on captured frames: validate, deduplicate, archive, score and open alerts.

    Later runs on the same output folder are incremental: only windows containing unscored trades are scored.
    """
    folder = resolve_output_folder(spark, output_dir)
    watchlist = read_table(spark, data_dir, WATCHLIST)
    raw_frames = read_table(spark, data_dir, EXCHANGE_FRAMES)
    with cached(
        frames.parse_frames(repartition_if_needed(raw_frames, "frame_id"), watchlist)
    ) as parsed:
        trades = frames.select_valid_trades(parsed).withColumn(
            "symbol", F.upper("symbol")
        )
        archive, _ = run_writes_concurrently(
            spark,
            lambda: append_new(
                folder / "trades",
                first_per_key(trades, TRADE_KEY, ["frame_id"]),
                TRADE_KEY,
            ),
            lambda: append_new(
                folder / "dead_letters", frames.dead_letters(parsed), ["frame_id"]
            ),
        )
        scored = score_trades(archive, rule)
        score_table, key_filter = AppendTable(
            folder / "scored_trades", scored.schema
        ), F.lit(True)
        if score_table.folder.exists():
            key_filter = build_pushdown_filter(trades, TRADE_KEY)
            unscored = materialize(
                score_table.lacking(archive.filter(key_filter), TRADE_KEY)
            )
            scored = score_trades(
                filter_to_affected_windows(archive, unscored, rule.window_seconds), rule
            )
    score_table.append_new(scored, TRADE_KEY)
    alerts = open_alerts(
        score_table.read().filter(key_filter & F.col("is_anomalous")),
        watchlist,
        "notional_value",
    )
    return append_new(folder / "alerts", alerts, TRADE_KEY).select(
        *TRADE_KEY,
        "trade_time_ms",
        "price",
        "quantity",
        "notional_value",
        "price_zscore",
        "severity",
        "regulatory_threshold_breached",
        "fintrac_reportable",
        "status",
    )


def trade_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message in the trade topic, and flag those that fail to decode."""
    decoded = decode_trades(read_table(spark, data_dir, TRADE_MESSAGES))
    return decoded.select("message_id", "is_decoded", *DECODED_TRADE_SCHEMA.columns)


def frame_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out binary and blank frames before parsing."""
    return frames.filter_text_frames(read_table(spark, data_dir, EXCHANGE_FRAMES)).drop(
        "is_binary"
    )


def envelope_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each key in the unwrapped frames to detect schema drift in the exchange feed."""
    return frames.profile_payload_keys(read_table(spark, data_dir, EXCHANGE_FRAMES))


def trade_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every well-formed frame into a typed trade, whether or not its symbol is on the watchlist."""
    return frames.select_valid_trades(
        frames.parse_frames(read_table(spark, data_dir, EXCHANGE_FRAMES))
    )


def watchlist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the landed trades to symbols on the watchlist."""
    return frames.on_watchlist(
        read_table(spark, data_dir, TRADE_EVENTS),
        read_table(spark, data_dir, WATCHLIST),
    )
