"""Small-file compaction for partitioned, append-only tables.

A partition's new files are written to a staging directory and validated. They are then moved to `_compacted`, the old
directory is moved to `_superseded`, and the new one replaces it. Readers fall back to the copy in `_compacted`, so an
interrupted swap loses no rows.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from tapewatch.sources.files import Folder
from tapewatch.sources.stores import (
    PERIOD_COLUMN,
    AppendTable,
    archive_previous_version,
    run_writes_concurrently,
)
from tapewatch.sources.tables import COMPACTION_STAGING_DIR

DEFAULT_FILE_BYTES = 512 * 2**20

# Sorting a row takes many times its on-disk size, so large files are assembled from separately sorted chunks.
_ROWS_PER_SORT = 1_000_000

# Marker file listing a partition's data files as of its last compaction.
_COMPACTION_MARKER = "_settled"


def compact(
    table: AppendTable, order: Sequence[str], file_bytes: int = DEFAULT_FILE_BYTES
) -> list[str]:
    """Compact the partitions that have new files since their last compaction, and return their directory names.

    Output files are about `file_bytes` each and sorted by `order`. A partition is left unchanged if compaction would
    increase its file count.
    """
    table.complete_swaps()
    partitions = [
        name
        for name in sorted(table.folder.names())
        if name.startswith(f"{PERIOD_COLUMN}=")
    ]
    partitions = [name for name in partitions if not _is_compacted(table.folder / name)]
    if not partitions:
        return []
    source_df = _read_partitions(table, table.folder, partitions)
    num_files = max(
        math.ceil(
            sum((table.folder / name).size() for name in partitions) / file_bytes
        ),
        1,
    )
    num_ranges = max(math.ceil(source_df.count() / _ROWS_PER_SORT), num_files)
    staging_dir = table.folder / f"_staging-{uuid4().hex}"
    staging_dir.create_own()
    try:
        chunks_dir = staging_dir / "_pieces" if num_ranges > num_files else staging_dir
        sorted_df = source_df.repartitionByRange(
            num_ranges, PERIOD_COLUMN, *order
        ).sortWithinPartitions(PERIOD_COLUMN, *order)
        sorted_df.write.partitionBy(PERIOD_COLUMN).mode("append").parquet(
            chunks_dir.path
        )
        if num_ranges > num_files:
            _assemble(chunks_dir, staging_dir, table.schema, file_bytes)
        rewritten_partitions = sorted(set(partitions) & set(staging_dir.names()))
        if _totals(source_df) != (
            _totals(_read_partitions(table, staging_dir, rewritten_partitions))
            if rewritten_partitions
            else set()
        ):
            raise RuntimeError(
                f"the compacted files of {table.folder.path} do not add up to the old ones"
            )
        for name in partitions:
            live_dir, compacted_dir = table.folder / name, staging_dir / name
            if name in rewritten_partitions and len(compacted_dir.data_files()) <= len(
                live_dir.data_files()
            ):
                _mark_compacted(compacted_dir)
                _swap_partition(
                    live_dir,
                    compacted_dir,
                    table.folder / COMPACTION_STAGING_DIR / name,
                )
            else:
                _mark_compacted(live_dir)
    finally:
        staging_dir.remove()
    return rewritten_partitions


def _assemble(
    pieces: Folder, draft: Folder, schema: StructType, file_bytes: int
) -> None:
    """Concatenate each partition's sorted chunks from `pieces`, in order, into files in the staging directory `draft`.

    Rows are streamed through a task without being sorted again.
    """
    spark = draft.spark

    def concat_files(partition: str, file_names: list[str]) -> None:
        files = [pieces / partition / name for name in file_names]
        if len(files) > 1:
            merged_dir = draft / f"_joined-{uuid4().hex}"
            merged_df = reduce(
                DataFrame.union,
                (spark.read.schema(schema).parquet(file.path) for file in files),
            )
            merged_df.coalesce(1).write.option("maxRecordsPerFile", 0).parquet(
                merged_dir.path
            )
            files = [merged_dir / name for name in merged_dir.data_files()]
        files[0].move_to(draft / partition / file_names[0])

    concat_jobs = [
        partial(concat_files, partition, file_names)
        for partition in pieces.data_files()
        for file_names in _group_files_by_size(pieces / partition, file_bytes)
    ]
    num_cores = spark.sparkContext.defaultParallelism
    for start in range(0, len(concat_jobs), num_cores):
        run_writes_concurrently(spark, *concat_jobs[start : start + num_cores])


def _group_files_by_size(partition_dir: Folder, file_bytes: int) -> list[list[str]]:
    """Pack a partition's files, in order, into groups of at most `file_bytes`. A larger file gets its own group."""
    file_groups, remaining_bytes = [], 0
    for name in partition_dir.data_files():
        size = (partition_dir / name).size()
        if size > remaining_bytes:
            file_groups.append([])
            remaining_bytes = file_bytes
        file_groups[-1].append(name)
        remaining_bytes -= size
    return file_groups


def _read_partitions(
    table: AppendTable, base_dir: Folder, partitions: Sequence[str]
) -> DataFrame:
    schema = StructType([*table.schema, StructField(PERIOD_COLUMN, StringType())])
    reader = base_dir.spark.read.schema(schema).option("basePath", base_dir.path)
    return reader.parquet(*((base_dir / name).path for name in partitions))


def _totals(rows: DataFrame) -> set:
    """Return control totals per partition: the row count, a checksum of all columns and each decimal column's sum."""
    decimal_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    checksum = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    return set(
        rows.groupBy(PERIOD_COLUMN)
        .agg(F.count("*"), checksum, *map(F.sum, decimal_cols))
        .collect()
    )


def _swap_partition(
    live_dir: Folder, compacted_dir: Folder, pending_dir: Folder
) -> None:
    # A pending directory left by an interrupted run may be missing rows that were appended since.
    archive_previous_version(pending_dir)
    compacted_dir.move_to(pending_dir)
    archive_previous_version(live_dir)
    pending_dir.move_to(live_dir)


def _mark_compacted(partition_dir: Folder) -> None:
    partition_dir.write_text(_COMPACTION_MARKER, "\n".join(partition_dir.data_files()))


def _is_compacted(partition_dir: Folder) -> bool:
    return _COMPACTION_MARKER in partition_dir.names() and partition_dir.read_text(
        _COMPACTION_MARKER
    ) == "\n".join(partition_dir.data_files())
