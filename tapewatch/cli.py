"""Command-line interface to list jobs, run a job on a data folder, or run the streaming jobs continuously."""

import argparse
import dataclasses
import inspect
import logging
import os
import pkgutil
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapewatch.plans.catalog import Job, discover_jobs
from tapewatch.schemas import (
    EXCHANGE_FRAMES,
    RISK_SIGNALS,
    SIGNAL_EVENTS,
    TRADE_EVENTS,
    WATCHLIST,
)
from tapewatch.session import build_session
from tapewatch.settings import DEFAULT_RULE, SIGNAL_TOPIC, TRADE_TOPIC, ScoringRule
from tapewatch.sources.compaction import DEFAULT_FILE_BYTES
from tapewatch.sources.compliance_store import ComplianceStore
from tapewatch.sources.files import Folder
from tapewatch.sources.jdbc import JdbcTable
from tapewatch.sources.topics import FileTopic, StreamReadOptions, KafkaTopic, Topic
from tapewatch.streaming.hold_back import PartitionConfig
from tapewatch.streaming.ingest import IngestJob
from tapewatch.streaming.landing import LandingJob
from tapewatch.streaming.live_system import LiveSystem
from tapewatch.streaming.scoring import BATCH_SECONDS, ScoringJob, risk_signal_table

_THRESHOLD_VARIABLES = {
    "alert_threshold": "ZSCORE_ALERT_THRESHOLD",
    "critical_threshold": "ZSCORE_CRITICAL_THRESHOLD",
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tapewatch").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except ValueError as error:
        parser.error(str(error))


def _list_jobs_command(options: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run_job_command(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    job_kwargs = _parse_job_kwargs(job, options)
    result_df = job(_get_spark_session(), options.data_dir, **job_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=False)


def _ingest(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    frames, watchlist = _read_stream_inputs(spark, options)
    job = IngestJob(
        Folder(spark, options.output_dir),
        _topic(spark, options, options.trade_topic),
        watchlist,
    )
    job.start(frames, options.trigger_seconds).awaitTermination()


def _score(options: argparse.Namespace) -> None:
    rule, spark = _rule(options), _get_spark_session()
    folder = Folder(spark, options.output_dir)
    anomaly_table = (
        JdbcTable(spark, options.jdbc_url, RISK_SIGNALS)
        if options.jdbc_url
        else risk_signal_table(folder)
    )
    signal_topic = _topic(spark, options, options.signal_topic)
    partition_config = PartitionConfig(options.partitions, options.idle_seconds)
    job = ScoringJob(
        folder,
        signal_topic,
        anomaly_table,
        rule,
        options.batch_seconds,
        options.grace_seconds,
        partition_config,
    )
    messages = _topic(spark, options, options.trade_topic).read_stream(
        StreamReadOptions(options.start, options.max_per_trigger)
    )
    job.start(
        messages, None if options.finish else options.trigger_seconds
    ).awaitTermination()
    if options.finish:
        job.finish()


def _land(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    table_schema, topic_name = {
        TRADE_EVENTS.name: (TRADE_EVENTS, options.trade_topic),
        SIGNAL_EVENTS.name: (SIGNAL_EVENTS, options.signal_topic),
    }[options.table]
    messages = _topic(spark, options, topic_name).read_stream(
        StreamReadOptions(options.start, options.max_per_trigger)
    )
    LandingJob(Folder(spark, options.output_dir), table_schema).start(
        messages, options.trigger_seconds
    ).awaitTermination()


def _live_command(options: argparse.Namespace) -> None:
    rule, spark = _rule(options), _get_spark_session()
    frames, watchlist = _read_stream_inputs(spark, options)
    system = LiveSystem(Folder(spark, options.output_dir), watchlist, rule)
    if not options.trigger_seconds:
        return system.catch_up(frames)
    queries = system.start(frames, options.trigger_seconds)
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for query in queries:
            query.stop()


def _compact_command(options: argparse.Namespace) -> None:
    compacted_days = ComplianceStore(
        Folder(_get_spark_session(), options.store_dir)
    ).compact_archive(options.file_bytes)
    print(f"{len(compacted_days)} days compacted")


def _read_stream_inputs(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    """Return the stream of captured exchange frames and the static watchlist."""
    frames = spark.readStream.schema(EXCHANGE_FRAMES.ddl).parquet(options.frames)
    return frames, spark.read.schema(WATCHLIST.ddl).parquet(options.watchlist)


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _topic(spark: SparkSession, options: argparse.Namespace, name: str) -> Topic:
    if options.kafka:
        return KafkaTopic(spark, options.kafka, name)
    return FileTopic(Folder(spark, options.topics_dir) / name)


def _get_rule_overrides(options: argparse.Namespace) -> dict[str, float]:
    flags = {
        field.name: getattr(options, field.name)
        for field in dataclasses.fields(ScoringRule)
    }
    return {name: value for name, value in flags.items() if value is not None}


def _rule(options: argparse.Namespace) -> ScoringRule:
    """Build the scoring rule. CLI flags override environment variables, which override the defaults."""
    env_overrides = {
        name: float(os.environ[key])
        for name, key in _THRESHOLD_VARIABLES.items()
        if key in os.environ
    }
    return ScoringRule(**env_overrides | _get_rule_overrides(options))


def _parse_job_kwargs(job: Job, options: argparse.Namespace) -> dict[str, object]:
    """Parse a job's keyword arguments, casting each to the type of its default. Classes are given as `module:name`."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default is not parameter.empty
    }
    raw_values = dict(setting.partition("=")[::2] for setting in options.set)
    if options.output_dir:
        raw_values["output_dir"] = options.output_dir
    job_kwargs: dict[str, object] = (
        {"rule": _rule(options)}
        if "rule" in defaults or _get_rule_overrides(options)
        else {}
    )
    unknown_keys = sorted({*raw_values, *job_kwargs} - set(defaults))
    if unknown_keys:
        raise ValueError(
            f"{options.job} has no setting {unknown_keys[0]}; it has: {', '.join(defaults) or 'none'}"
        )
    for name, raw_value in raw_values.items():
        default = defaults[name]
        parse = (
            pkgutil.resolve_name
            if callable(default)
            else str if default is None else type(default)
        )
        job_kwargs[name] = parse(raw_value)
    return job_kwargs


def _build_parser() -> argparse.ArgumentParser:
    rule_args = argparse.ArgumentParser(add_help=False)
    rule_args.add_argument(
        "--window-seconds", type=int, help=f"by default {DEFAULT_RULE.window_seconds}"
    )
    for name, env_var in _THRESHOLD_VARIABLES.items():
        help_text = f"by default ${env_var}, or else {getattr(DEFAULT_RULE, name)}"
        rule_args.add_argument(
            f"--{name.replace('_', '-')}", type=float, help=help_text
        )

    stream_args = argparse.ArgumentParser(add_help=False)
    stream_args.add_argument(
        "--output-dir",
        required=True,
        help="the folder for this job's progress and tables",
    )
    stream_args.add_argument(
        "--trigger-seconds",
        type=int,
        default=30,
        help="0 takes what input there is and stops",
    )

    topic_args = argparse.ArgumentParser(add_help=False)
    transport_group = topic_args.add_mutually_exclusive_group(required=True)
    transport_group.add_argument(
        "--kafka", metavar="SERVERS", help="keep the topics on these Kafka brokers"
    )
    transport_group.add_argument(
        "--topics-dir", help="keep the topics as files in this folder"
    )
    topic_args.add_argument("--trade-topic", default=TRADE_TOPIC)
    topic_args.add_argument("--signal-topic", default=SIGNAL_TOPIC)

    read_args = argparse.ArgumentParser(add_help=False)
    read_args.add_argument("--start", help="earliest, latest or an ISO time")
    read_args.add_argument(
        "--max-per-trigger",
        type=int,
        help="the most messages (Kafka) or files that a trigger takes",
    )

    feed_args = argparse.ArgumentParser(add_help=False)
    feed_args.add_argument(
        "--frames",
        required=True,
        help="the folder in which captured frames land as Parquet",
    )
    feed_args.add_argument(
        "--watchlist", required=True, help="the watchlist as Parquet"
    )

    parser = argparse.ArgumentParser(
        prog="tapewatch", description="Trade surveillance on PySpark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(
        command=_list_jobs_command
    )

    run_parser = subparsers.add_parser("run", parents=[rule_args], help="run one job")
    run_parser.set_defaults(command=_run_job_command)
    run_parser.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run_parser.add_argument(
        "data_dir",
        help="the folder of input tables, or the JDBC URL of a database that has them",
    )
    run_parser.add_argument(
        "--output-dir",
        help="where a job that writes keeps its tables; by default scratch space",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another setting of the job",
    )
    run_parser.add_argument(
        "--save", metavar="PATH", help="write the result as Parquet to this new folder"
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="without --save, print this many rows",
    )

    live_parser = subparsers.add_parser(
        "live",
        parents=[stream_args, feed_args, rule_args],
        help="run all stages from frames to alerts",
    )
    live_parser.set_defaults(command=_live_command)

    ingest_parser = subparsers.add_parser(
        "ingest",
        parents=[stream_args, topic_args, feed_args],
        help="turn frames into trade messages",
    )
    ingest_parser.set_defaults(command=_ingest)

    score_parser = subparsers.add_parser(
        "score",
        parents=[stream_args, topic_args, read_args, rule_args],
        help="score arriving trade messages",
    )
    score_parser.set_defaults(command=_score)
    score_parser.add_argument(
        "--jdbc-url",
        help="store anomalies in this database instead of in the job's folder",
    )
    score_parser.add_argument(
        "--batch-seconds",
        type=int,
        default=BATCH_SECONDS,
        help="0 scores each micro-batch at once",
    )
    score_parser.add_argument(
        "--grace-seconds",
        type=int,
        default=0,
        help="how far out of order a partition may be",
    )
    score_parser.add_argument(
        "--partitions",
        type=int,
        help="how many the topic has; if given, no others are waited for",
    )
    score_parser.add_argument(
        "--idle-seconds",
        type=int,
        default=PartitionConfig.idle_seconds,
        help="the longest wait for one",
    )
    score_parser.add_argument(
        "--finish",
        action="store_true",
        help="the input has ended: score all of it and stop",
    )

    land_parser = subparsers.add_parser(
        "land",
        parents=[stream_args, topic_args, read_args],
        help="append a topic to its table",
    )
    land_parser.set_defaults(command=_land)
    land_parser.add_argument("table", choices=[TRADE_EVENTS.name, SIGNAL_EVENTS.name])

    compact_parser = subparsers.add_parser(
        "compact", help="rewrite the small files of a trade archive"
    )
    compact_parser.set_defaults(command=_compact_command)
    compact_parser.add_argument(
        "store_dir", help="the folder that holds raw_trades.parquet"
    )
    compact_parser.add_argument(
        "--file-bytes", type=int, default=DEFAULT_FILE_BYTES, help="the size to aim for"
    )
    return parser
