"""Scratch space in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tapewatch.sources.files import Folder

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list[Folder] | None] = ContextVar(
    "scratch folders", default=None
)


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty folder accessible to all executors. It is deleted when its scope or the application exits."""
    folder = Folder(spark, f"{_shared_folder(spark)}/tapewatch-{uuid4().hex}")
    folder.create_own()
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is None:
        folder.remove_at_exit()
    else:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit, so streaming jobs do not accumulate them."""
    scoped_folders: list[Folder] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the output folder at `path`, or a new scratch folder if no path is given."""
    return Folder(spark, path) if path else create_scratch_folder(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read them back, to truncate lineage and survive executor loss."""
    spark = rows.sparkSession
    path = create_scratch_folder(spark).path
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, fill: bool = True) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the context and unpersist them on exit.

    If `fill` is true, populate the cache eagerly so that concurrent writes do not each recompute the data.
    """
    try:
        rows.persist()
        if fill:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tapewatch-"))
    return spark.sparkContext.getCheckpointDir()
