import json
import math
from datetime import UTC, datetime
from decimal import Decimal
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tapewatch.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from tapewatch.operators.trades import TRADE_KEY
from tapewatch.plans.storage import jobs
from tapewatch.schemas import (
    AML_ALERTS,
    AUDIT_LOG,
    COMPLIANCE_STORES,
    RAW_TRADES,
    TRADE_EVENTS,
)
from tapewatch.session import session_options
from tapewatch.settings import TRADE_TOPIC
from tapewatch.sources import compaction
from tapewatch.sources.compliance_store import ComplianceStore
from tapewatch.sources.files import Folder
from tapewatch.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tapewatch.sources.stores import (
    BatchTable,
    StateTable,
    replace,
    run_writes_concurrently,
)
from tapewatch.sources.tables import read_table
from tapewatch.sources.topics import FileTopic, StreamReadOptions
from tapewatch.streaming.runner import start_query
from tests.tables import at, ms, get_physical_plan, table, values, write_tables


@pytest.fixture
def output(spark, tmp_path):
    return Folder(spark, str(tmp_path / "out"))


def test_failed_overwrite_preserves_previous_version(spark, output):
    replace(output, spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError)):
        replace(output, spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    assert values(spark.read.parquet(output.path), "id") == [0, 1]
    assert (
        values(replace(output, spark.range(1)), "id")
        == values(spark.read.parquet(output.path), "id")
        == [0]
    )
    assert values(
        spark.read.parquet(f"{output.parent.path}/_superseded/out/0"), "id"
    ) == [0, 1]


def test_all_concurrent_writes_are_attempted_before_raising(spark):
    attempted = []
    with pytest.raises(ZeroDivisionError):
        run_writes_concurrently(
            spark, lambda: 1 / 0, lambda: attempted.append("second")
        )
    assert attempted == ["second"]


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    checkpoint_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    session = spark.newSession()
    for name, value in checkpoint_conf.items():
        session.conf.set(name, value)
    assert all(
        str(tmp_path) in path for path in materialize(session.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_folders_from_all_its_threads(spark):
    unscoped_folder = create_scratch_folder(spark)
    with scratch_scope():
        scoped_folders = [
            create_scratch_folder(spark),
            *run_writes_concurrently(spark, lambda: create_scratch_folder(spark)),
        ]
    assert [folder.exists() for folder in (unscoped_folder, *scoped_folders)] == [
        True,
        False,
        False,
    ]


def test_removing_unowned_folder_raises_permission_error(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove()


def test_state_table_deletes_only_its_own_expired_versions(spark, output):
    StateTable(output, "id bigint").write(spark.range(1), 0)
    resumed_table = StateTable(output, "id bigint")
    for version in range(13):
        resumed_table.write(spark.range(1, numPartitions=1), version)
    assert resumed_table.numbers() == [0, *range(3, 13)]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_session_options_are_restored_on_exit(spark):
    with session_options(
        spark, {"spark.sql.shuffle.partitions": "77", "spark.tapewatch.example": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "77"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    assert spark.conf.get("spark.tapewatch.example", None) is None


def test_bootstrap_creates_typed_tables_and_seeds_audit_log_once(spark, output):
    store = ComplianceStore(output)
    store.bootstrap("staging")
    store.bootstrap("production")
    for schema in COMPLIANCE_STORES:
        stored = spark.read.parquet(f"{output.path}/{schema.name}.parquet").select(
            *schema.columns
        )
        assert stored.dtypes == [(field.name, field.type) for field in schema.fields]
    audit_log = read_table(spark, output.path, AUDIT_LOG)
    [(event_type, actor, metadata)] = values(
        audit_log, "event_type", "actor", "metadata"
    )
    assert (event_type, actor, json.loads(metadata)["environment"]) == (
        "SYSTEM_INIT",
        "system",
        "staging",
    )


def test_insert_fills_defaults_and_quarantines_constraint_violations(spark, output):
    store = ComplianceStore(output)
    rows = [
        (1, "😀" * 20, "X", "HIGH"),
        (2, "A" * 21, "X", "HIGH"),
        (3, None, "X", "HIGH"),
    ]
    alerts = spark.createDataFrame(
        rows, "id bigint, symbol string, alert_type string, severity string"
    )
    started_at = datetime.now(UTC)
    store.insert(AML_ALERTS, alerts)
    quarantine = store.insert(AML_ALERTS, alerts)
    assert values(quarantine, "id", "reject_reason") == [
        (2, "too_long"),
        (3, "null_value"),
    ]
    [(status, reportable, alert_id, created_at)] = values(
        store.read(AML_ALERTS), "status", "fintrac_reportable", "alert_id", "created_at"
    )
    assert (status, reportable, len(alert_id)) == ("OPEN", False, 36)
    assert started_at <= created_at <= datetime.now(UTC)


def test_valid_and_rejected_trades_are_written_separately(spark, tmp_path, output):
    events = [
        {"price": 67500.5, "quantity": 0.25},
        {"price": -1.000000005, "quantity": 0},
        {"price": math.nan, "trade_id": None},
        {"price": math.nan, "symbol": "A" * 21},
        {"price": math.inf},
        {"price": 1e12},
        {"price": 1e9, "quantity": 1e9},
    ]
    jobs.schema_conform(spark, write_tables(tmp_path, trade_events=events), output.path)
    assert values(
        spark.read.parquet(f"{output.path}/valid"),
        "record_id",
        "price",
        "notional_value",
    ) == [
        (1, Decimal("67500.5"), Decimal("16875.13")),
        (2, Decimal("-1.00000001"), 0),
    ]
    rejected = values(
        spark.read.parquet(f"{output.path}/rejected"), "record_id", "reject_reason"
    )
    assert rejected == [
        (3, "null_value"),
        (4, "too_long"),
        (5, "not_finite"),
        (6, "overflow"),
        (7, "overflow"),
    ]


def test_interrupted_or_repeated_merge_stores_each_trade_once(spark, tmp_path, output):
    archived = [{"trade_id": 1, "price": 1}, {"trade_id": 2, "price": 2}]
    landed = [
        {"trade_id": 2, "price": 9},
        {"trade_id": 3, "price": None, "ingested_at": at(0)},
        {"trade_id": 3, "price": 9, "ingested_at": at(2)},
        {"trade_id": 3, "price": 3, "ingested_at": at(1)},
    ]
    data_dir = write_tables(tmp_path, raw_trades=archived, trade_events=landed)
    ComplianceStore(output).append(RAW_TRADES, table(spark, RAW_TRADES, archived[:1]))
    jobs.archive_trades_merge(spark, data_dir, output.path)
    merged = jobs.archive_trades_merge(spark, data_dir, output.path)
    assert values(merged, "trade_id", "price", "is_new") == [
        (1, 1, False),
        (2, 2, False),
        (3, 3, True),
    ]
    assert values(
        spark.read.parquet(f"{output.path}/quarantine/trade_events"), "record_id"
    ) == [2]


def test_archive_replay_rerun_overwrites_messages(spark, tmp_path, output):
    data_dir = write_tables(tmp_path, raw_trades=[{"trade_id": 9}, {"trade_id": 8}])
    jobs.archive_replay_to_topic(spark, data_dir, output.path)
    replayed = jobs.archive_replay_to_topic(spark, data_dir, output.path)
    assert values(replayed, "key_position", "trade_id") == [(1, 8), (2, 9)]
    topic = FileTopic(output / TRADE_TOPIC)
    batch_sizes = []
    writer = topic.read_stream(StreamReadOptions()).writeStream.foreachBatch(
        lambda batch, _: batch_sizes.append(batch.count())
    )
    start_query(writer, output / "reader", None).awaitTermination()
    assert (
        topic.read().count()
        == spark.read.parquet(topic.batches.folder.path).count()
        == sum(batch_sizes)
        == 2
    )


def test_signal_dedup_retains_removed_duplicates_for_audit(spark, tmp_path, output):
    signals = [
        {"vwap": 1, "trade_count": 11, "total_volume": 1, "computed_at": at(seconds)}
        for seconds in (5, 0, 0, 9)
    ]
    deduplicated = jobs.risk_signal_dedup(
        spark, write_tables(tmp_path, risk_signals=signals), output.path
    )
    assert values(deduplicated, "id", "replays") == [(2, 2), (3, 0)]
    assert values(spark.read.parquet(f"{output.path}/removed"), "id") == [1, 4]


class TestArchive:
    TRADES = [
        {
            "symbol": "AB"[n % 2],
            "trade_time_ms": ms(n % 3 * SECONDS_PER_DAY + 60 - n),
            "ingested_at": at(n % 4 * SECONDS_PER_HOUR),
        }
        for n in range(48)
    ]

    @pytest.fixture
    def store(self, spark, output):
        store = ComplianceStore(output)
        for load_id in range(2):
            trades = table(spark, RAW_TRADES, self.TRADES).filter(
                F.col("id") % 5 % 2 == load_id
            )
            store.append(RAW_TRADES, trades.repartition(6), TRADE_KEY)
        return store

    @staticmethod
    def files(tmp_path, *columns):
        paths = sorted(tmp_path.glob("out/raw_trades.parquet/period=*/*.parquet"))
        return [
            list(zip(*pq.read_table(path, columns=list(columns)).to_pydict().values()))
            for path in paths
        ]

    def test_append_writes_one_sorted_file_per_partition(self, store, tmp_path):
        rows_by_file = self.files(tmp_path, *TRADE_KEY)
        assert len(rows_by_file) == 2 * 3 and all(
            rows == sorted(rows) for rows in rows_by_file
        )

    def test_merge_pushes_down_key_range_and_checks_all_partitions(self, spark, store):
        landed = [
            {
                "symbol": "A",
                "trade_id": trade_id,
                "trade_time_ms": ms(9 * SECONDS_PER_DAY),
            }
            for trade_id in (47, 49)
        ]
        landed = table(spark, TRADE_EVENTS, landed)
        with session_options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            plan = get_physical_plan(store.table(RAW_TRADES).lacking(landed, TRADE_KEY))
        assert (
            "GreaterThanOrEqual(trade_id,47), LessThanOrEqual(trade_id,49), EqualTo(symbol,A)"
            in plan
        )
        store.archive(landed)
        assert values(store.read(RAW_TRADES), "trade_id") == list(range(1, 50))

    def test_compaction_writes_one_sorted_file_per_partition_and_skips_unchanged_ones(
        self, spark, store, tmp_path
    ):
        rows_before = values(store.read(RAW_TRADES), *RAW_TRADES.columns)
        assert len(store.compact_archive()) == 3
        rows_by_file = self.files(tmp_path, "symbol", "trade_time_ms")
        assert len(rows_by_file) == 3 and all(
            rows == sorted(rows) for rows in rows_by_file
        )
        assert (
            values(
                read_table(spark, store.folder.path, RAW_TRADES), *RAW_TRADES.columns
            )
            == rows_before
        )
        single_day = store.read(RAW_TRADES, ("2025-03-10", "2025-03-10"))
        assert (
            single_day.count() == 16
            and "PartitionFilters: [isnotnull(period" in get_physical_plan(single_day)
        )

        assert store.compact_archive() == []
        store.append(
            RAW_TRADES,
            table(
                spark, RAW_TRADES, [{"id": 99, "trade_time_ms": ms(SECONDS_PER_DAY)}]
            ),
        )
        assert store.compact_archive() == ["period=2025-03-10"]

    def test_file_exceeding_sort_limit_is_assembled_from_sorted_chunks(
        self, store, tmp_path, monkeypatch
    ):
        rows_before = values(store.read(RAW_TRADES), *RAW_TRADES.columns)
        original_assemble = compaction._assemble
        chunk_sizes = []

        def assemble_spy(*args):
            chunk_sizes.extend(
                pq.read_metadata(file).num_rows
                for file in tmp_path.rglob("_pieces/*/*.parquet")
            )
            original_assemble(*args)

        monkeypatch.setattr(compaction, "_ROWS_PER_SORT", 4)
        monkeypatch.setattr(compaction, "_assemble", assemble_spy)
        store.compact_archive()
        assert sum(chunk_sizes) == len(rows_before) and max(chunk_sizes) <= 5
        rows_by_file = self.files(tmp_path, "symbol", "trade_time_ms")
        assert len(rows_by_file) == 3 and all(
            rows == sorted(rows) for rows in rows_by_file
        )
        assert values(store.read(RAW_TRADES), *RAW_TRADES.columns) == rows_before

    @pytest.mark.parametrize("moves", [1, 2])
    def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
        self, spark, store, monkeypatch, moves
    ):
        original_move_to = Folder.move_to
        completed_moves = []

        def move_then_fail(folder, target):
            completed_moves.append(original_move_to(folder, target))
            if len(completed_moves) == moves:
                raise OSError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(Folder, "move_to", move_then_fail)
            store.compact_archive()
        assert values(read_table(spark, store.folder.path, RAW_TRADES), "id") == list(
            range(1, 49)
        )
        store.append(RAW_TRADES, table(spark, RAW_TRADES, [{"id": 1}, {"id": 49}]))
        store.compact_archive()
        assert values(store.read(RAW_TRADES), "id") == list(range(1, 50))

    def test_compaction_keeps_original_files_when_totals_mismatch(
        self, store, tmp_path, monkeypatch
    ):
        files_before = self.files(tmp_path, "id")
        monkeypatch.setattr(compaction, "_totals", lambda df: set(df.inputFiles()))
        with pytest.raises(RuntimeError, match="do not add up"):
            store.compact_archive()
        assert self.files(tmp_path, "id") == files_before

    def test_compaction_manifest_reports_totals_and_file_counts(self, spark, tmp_path):
        manifest = jobs.archive_compaction(
            spark, write_tables(tmp_path, raw_trades=self.TRADES)
        )
        columns = (
            "trades",
            "loads",
            "total_volume",
            "notional",
            "files_before",
            "files_after",
        )
        assert values(manifest, *columns) == [(8, 2, 8, 800, 4, 1)] * 6


def test_snapshot_reduces_files_read_without_changing_results(spark, output):
    batch_table = BatchTable(output, "id bigint, version int")
    for batch_id in range(5):
        batch_table.write(
            spark.range(batch_id, batch_id + 2, numPartitions=1).withColumn(
                "version", F.lit(batch_id)
            ),
            batch_id,
        )
        batch_table.compact(["id"], keys=["id"], after_batches=4)
    current = BatchTable(output, "id bigint, version int").read_current(["id"])
    assert values(current, "id", "version") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
    ]
    assert all(
        "_snapshots/batch=3" in path or "batch=4" in path
        for path in current.inputFiles()
    )
