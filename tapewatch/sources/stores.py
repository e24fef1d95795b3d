"""File-based output tables that stay consistent when a job is rerun or interrupted.

Files are never rewritten and output from other runs is never deleted, so earlier results remain available for
audit. Each table assumes a single writer at a time.
"""

import logging
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tapewatch.primitives.groups import first_per_key, build_pushdown_filter
from tapewatch.sources.files import Folder
from tapewatch.sources.scratch import cached
from tapewatch.sources.tables import (
    COMPACTION_STAGING_DIR,
    list_staged_partitions,
    read_parquet_table,
)

log = logging.getLogger(__name__)

PERIOD_COLUMN = "period"
BATCH_COLUMN = "batch"
SUPERSEDED_DIR = "_superseded"


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return (
        spark.range(0)
        .select(F.lit(None).cast(_to_struct_type(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )


def run_writes_concurrently(
    spark: SparkSession, *writes: Callable[[], Any]
) -> list[Any]:
    """Run independent writes concurrently and return their results.

    Every write is attempted even if one fails. The first error is raised once all have finished.
    """
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(write))
            for write in writes
        ]
    errors = [future.exception() for future in futures if future.exception()]
    for error in errors:
        log.error("a write failed: %s", error)
    if errors:
        raise errors[0]
    return [future.result() for future in futures]


def cluster_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort by `keys`, so that filters on them can skip most output files."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


class AppendTable:
    """An append-only Parquet table, optionally partitioned by the string expression `period`."""

    def __init__(
        self, folder: Folder, schema: StructType | str, period: Column | None = None
    ):
        self.folder = folder
        self.schema = _to_struct_type(schema)
        self._period = period

    def create(self) -> None:
        """Create the table if it does not exist, by writing an empty file with its schema."""
        if not self.folder.exists():
            target = (
                self.folder
                if self._period is None
                else self.folder / f"{PERIOD_COLUMN}=none"
            )
            empty_table(self.folder.spark, self.schema).write.parquet(target.path)

    def read(self, period_range: tuple[str, str] | None = None) -> DataFrame:
        """Read the table, optionally pruning partitions to the inclusive `period_range`."""
        if not self.folder.exists():
            return empty_table(self.folder.spark, self.schema)
        df = read_parquet_table(
            self.folder,
            StructType([*self.schema, StructField(PERIOD_COLUMN, StringType())]),
        )
        return (
            df.filter(F.col(PERIOD_COLUMN).between(*period_range))
            if period_range
            else df
        ).select(*self.schema.names)

    def append(self, df: DataFrame, sort_cols: Sequence[str] = ()) -> None:
        """Append `df`, rebalancing to limit the files per partition and sorting each file by `sort_cols`."""
        self.complete_swaps()
        df = df.select(*self.schema.names)
        partition_cols = []
        if self._period is not None:
            df = df.withColumn(PERIOD_COLUMN, self._period).hint(
                "rebalance", PERIOD_COLUMN
            )
            partition_cols = [PERIOD_COLUMN]
        if partition_cols or sort_cols:
            df = df.sortWithinPartitions(*partition_cols, *sort_cols)
        df.write.partitionBy(partition_cols).mode("append").parquet(self.folder.path)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose key is not already in the table, which makes reruns idempotent."""
        if not self.folder.exists():
            return self.append(df, keys)
        self.complete_swaps()
        with cached(df.select(*self.schema.names), fill=False) as incoming_df:
            self.append(self.lacking(incoming_df, keys), keys)

    def lacking(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of `df` whose key is not in the table.

        The scan is limited to the key ranges in `df` but covers every partition, because a redelivered row may have
        a different timestamp.
        """
        return df.join(
            self.read().filter(build_pushdown_filter(df, keys)).select(*keys),
            list(keys),
            "left_anti",
        )

    def import_loads(self, df: DataFrame, load_id: Column) -> None:
        """Initialize the table with the file layout that a separate append per `load_id` would produce."""
        labelled_df = df.select(
            *self.schema.names, self._period.alias(PERIOD_COLUMN), load_id.alias("load")
        )
        with replacing(self.folder) as staging_dir:
            loads_dir = staging_dir / "_loads"
            loads_dir.create_own()
            writer = labelled_df.hint(
                "rebalance", PERIOD_COLUMN, "load"
            ).write.partitionBy(PERIOD_COLUMN, "load")
            writer.mode("append").parquet(loads_dir.path)
            for period in loads_dir.data_files():
                for load_index, load_partition in enumerate(
                    (loads_dir / period).data_files()
                ):
                    source_dir = loads_dir / f"{period}/{load_partition}"
                    for file_name in source_dir.data_files():
                        (source_dir / file_name).move_to(
                            staging_dir / f"{period}/load-{load_index}-{file_name}"
                        )
            loads_dir.remove()

    def complete_swaps(self) -> None:
        """Move partitions left in staging by an interrupted compaction into the table."""
        for partition in list_staged_partitions(self.folder):
            (self.folder / COMPACTION_STAGING_DIR / partition).move_to(
                self.folder / partition
            )


def append_new(folder: Folder, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append rows whose key is not already in the table at `folder`, and return the full table."""
    table = AppendTable(folder, df.schema)
    table.append_new(df, keys)
    return table.read()


class BatchTable:
    """A table with one partition, `batch=N`, per micro-batch or load. Each is written exactly once.

    A batch is written to a hidden staging directory and committed by renaming it. Readers choose how to combine
    batches: append (`read`), overwrite (`read_latest`) or upsert by key (`read_current`). If no schema is
    declared, it is inferred from the stored files.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ):
        self.folder = folder
        self.schema = None if schema is None else _to_struct_type(schema)
        self._format = file_format

    def numbers(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        prefix = f"{BATCH_COLUMN}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.folder.names()
            if name.startswith(prefix)
        )

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def has(self, batch_id: int) -> bool:
        return self._batch(batch_id).exists()

    def write(
        self, df: DataFrame, batch_id: int, seal: Callable[[Folder], None] | None = None
    ) -> Folder | None:
        """Write `df` as the given batch and return its folder, or None if the batch is already committed.

        `seal` is a pre-commit hook, called with the staging directory before the batch becomes visible to readers.
        """
        if self.has(batch_id):
            return None
        target = self._batch(batch_id)
        with replacing(target) as staging_dir:
            df.write.save(staging_dir.path, self._format, mode="append")
            if seal:
                seal(staging_dir)
        return target

    def read(self) -> DataFrame:
        """Read the union of all batches."""
        if not self._snapshots.numbers():
            return self._load(self.folder if self.numbers() else None).drop(
                BATCH_COLUMN
            )
        base_df, changes_df = self._since_snapshot()
        return (
            base_df
            if changes_df is None
            else base_df.unionByName(changes_df.drop(BATCH_COLUMN))
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._load(self._batch(batch_id))

    def latest_folder(self, before: int | None = None) -> Folder | None:
        """Return the folder of the latest batch, considering only IDs below `before` if given."""
        batch_ids = [
            batch_id
            for batch_id in self.numbers()
            if before is None or batch_id < before
        ]
        return self._batch(batch_ids[-1]) if batch_ids else None

    def read_latest(self, before: int | None = None) -> DataFrame:
        return self._load(self.latest_folder(before))

    def read_current(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row for each key across all batches.

        The base (latest snapshot or first batch) holds most rows, so it is only anti-joined against the changed keys.
        """
        if len(self.numbers()) < 2:
            return self.read()
        base_df, changes_df = self._since_snapshot()
        if changes_df is None:
            return base_df
        latest_df = first_per_key(changes_df, keys, [F.desc(BATCH_COLUMN)]).drop(
            BATCH_COLUMN
        )
        return latest_df.unionByName(
            base_df.join(changes_df.select(*keys), list(keys), "left_anti")
        )

    def compact(
        self,
        cluster_cols: Sequence[str],
        keys: Sequence[str] = (),
        after_batches: int = 50,
    ) -> None:
        """Merge all batches into a snapshot once `after_batches` new ones accumulate, so readers open fewer files.

        The snapshot is clustered by `cluster_cols`. For upsert tables, pass `keys` to keep the latest row per key.
        """
        batch_ids = self.numbers()
        last_compacted_id = max(self._snapshots.numbers(), default=-1)
        if sum(batch_id > last_compacted_id for batch_id in batch_ids) >= after_batches:
            self._snapshots.write(
                cluster_by_keys(
                    self.read_current(keys) if keys else self.read(), cluster_cols
                ),
                batch_ids[-1],
            )

    def read_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read existing and future batches as a stream. Requires a declared schema."""
        self.folder.create()
        reader = self.folder.spark.readStream.option("recursiveFileLookup", True)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(self.folder.path, self._format, self.schema)

    @cached_property
    def _snapshots(self) -> "StateTable":
        return StateTable(self.folder / "_snapshots", self.schema)

    def _since_snapshot(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the base (latest snapshot or first batch) and the rows of any later batches with their batch ID."""
        batch_ids = self.numbers()
        snapshot_ids = self._snapshots.numbers()
        base_df = (
            self._snapshots.read_batch(snapshot_ids[-1])
            if snapshot_ids
            else self.read_batch(batch_ids[0])
        )
        change_paths = [
            self._batch(batch_id).path
            for batch_id in batch_ids
            if batch_id > max(snapshot_ids, default=batch_ids[0])
        ]
        if not change_paths:
            return base_df, None
        return base_df, self.folder.spark.read.load(
            change_paths, self._format, self.schema, basePath=self.folder.path
        )

    def _batch(self, batch_id: int) -> Folder:
        return self.folder / f"{BATCH_COLUMN}={batch_id}"

    def _load(self, folder: Folder | None) -> DataFrame:
        if folder is not None:
            return self.folder.spark.read.load(folder.path, self._format, self.schema)
        if self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return empty_table(self.folder.spark, self.schema)


class StateTable(BatchTable):
    """Versioned state that a streaming job keeps between batches. Each instance expires the old versions it wrote."""

    # A retried batch needs the previous version. The rest are retained so that in-flight reads can finish.
    _VERSIONS_KEPT = 10

    def __init__(self, folder: Folder, schema: StructType | str | None):
        super().__init__(folder, schema)
        self._written: deque[Folder] = deque()

    def write(
        self, df: DataFrame, batch_id: int, seal: Callable[[Folder], None] | None = None
    ) -> Folder | None:
        version_dir = super().write(df, batch_id, seal)
        if version_dir:
            self._written.append(version_dir)
        if len(self._written) > self._VERSIONS_KEPT:
            self._written.popleft().remove()
        return version_dir


def replace(folder: Folder, df: DataFrame, file_format: str = "parquet") -> DataFrame:
    """Replace the contents of `folder` with `df` and return the data read back from storage."""
    with replacing(folder) as staging_dir:
        df.write.save(staging_dir.path, file_format, mode="append")
    return folder.spark.read.load(folder.path, file_format, df.schema)


@contextmanager
def replacing(folder: Folder) -> Iterator[Folder]:
    """Yield an empty staging directory that replaces `folder` if the block succeeds."""
    staging_dir = folder.parent / f"_staging-{uuid4().hex}"
    staging_dir.create_own()
    try:
        yield staging_dir
    except Exception:
        staging_dir.remove()
        raise
    archive_previous_version(folder)
    staging_dir.move_to(folder)


def archive_previous_version(folder: Folder) -> None:
    """Move `folder`, if it exists, to a numbered version under the sibling `_superseded` directory."""
    if folder.exists():
        archive_dir = folder.parent / SUPERSEDED_DIR / folder.name
        folder.move_to(
            archive_dir / str(max(map(int, archive_dir.data_files()), default=-1) + 1)
        )


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
