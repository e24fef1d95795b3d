"""Helpers for materializing the intermediate tables of multi-pass operators and joining them back to the corpus."""

from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tapewatch.primitives.groups import MAX_BROADCAST_BYTES_CONF
from tapewatch.session import session_options
from tapewatch.sources.files import Folder
from tapewatch.sources.scratch import create_scratch_folder, scratch_scope

_DEFAULT_BROADCAST_BYTES = 32 * 2**20

# Upstream shuffle files are no longer needed once a table has been written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared scratch folder, so its lineage is truncated and it survives executor loss."""
    return _store(df, create_scratch_folder(df.sparkSession))


def stage_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the DataFrame returned by `build`, then delete the intermediate tables it staged."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return _store(build(), folder)


def stage_results(
    spark: SparkSession, build: Callable[[], Iterable[DataFrame]]
) -> list[DataFrame]:
    """Like `stage_result`, but for multiple DataFrames that share intermediate tables."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return [_store(df, folder / str(index)) for index, df in enumerate(build())]


def broadcast_if_small(staged_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged table if it is small, to avoid shuffling the other side of a join.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(staged_df) if fits_broadcast(staged_df) else staged_df


def fits_broadcast(staged_df: DataFrame) -> bool:
    """Check whether a staged table's estimated size is within the broadcast limit.

    Supported column types are numbers, structs of numbers, and arrays of either.
    """
    array_bytes = (
        _estimate_array_bytes(F.col(field.name), field.dataType)
        for field in staged_df.schema
    )
    row_bytes = F.lit(_estimate_fixed_bytes(staged_df.schema)) + sum(array_bytes)
    max_bytes = int(
        staged_df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)
        )
    )
    return (staged_df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def document_key() -> Column:
    """Return a composite key that identifies a document even if its `doc_id` is null or duplicated.

    Rows with the same ID and text are treated as one document.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid4().hex}"


def _store(df: DataFrame, folder: Folder) -> DataFrame:
    with session_options(folder.spark, _SHUFFLE_CLEANUP_CONF):
        df.write.mode("append").parquet(folder.path)
    return folder.spark.read.schema(df.schema).parquet(folder.path)


def _estimate_array_bytes(column: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, ArrayType):
        return _estimate_fixed_bytes(data_type.elementType) * F.zeroifnull(
            F.array_size(column)
        ).cast("long")
    fields = data_type.fields if isinstance(data_type, StructType) else []
    return sum(
        _estimate_array_bytes(column[field.name], field.dataType) for field in fields
    )


def _estimate_fixed_bytes(data_type: DataType) -> int:
    fields = data_type.fields if isinstance(data_type, StructType) else []
    return (
        8
        + 8 * bool(fields)
        + sum(_estimate_fixed_bytes(field.dataType) for field in fields)
    )
