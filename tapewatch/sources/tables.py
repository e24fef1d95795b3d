"""Readers for input tables, each stored as a `<table>.parquet` file or folder in the data directory."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapewatch.schemas import Layout
from tapewatch.sources.files import Folder
from tapewatch.sources.jdbc import JdbcTable

log = logging.getLogger(__name__)

# Compacted partitions are staged here before they replace the originals.
COMPACTION_STAGING_DIR = "_compacted"


def read_table(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Read a table with its declared schema. `data_dir` may be a directory or a JDBC URL."""
    if data_dir.startswith("jdbc:"):
        return JdbcTable(spark, data_dir, layout).read()
    return read_parquet_table(
        Folder(spark, f"{data_dir}/{layout.name}.parquet"), layout.ddl
    ).select(*layout.columns)


def read_parquet_table(table_dir: Folder, schema: StructType | str) -> DataFrame:
    """Read a Parquet table, including partitions left in staging by an interrupted compaction."""
    df = table_dir.spark.read.schema(schema).parquet(table_dir.path)
    for partition in list_staged_partitions(table_dir):
        reader = table_dir.spark.read.schema(schema).option(
            "basePath", (table_dir / COMPACTION_STAGING_DIR).path
        )
        df = df.unionByName(
            reader.parquet((table_dir / COMPACTION_STAGING_DIR / partition).path)
        )
    return df


def list_staged_partitions(table_dir: Folder) -> list[str]:
    return [
        name
        for name in (table_dir / COMPACTION_STAGING_DIR).data_files()
        if not (table_dir / name).exists()
    ]


def read_if_available(
    spark: SparkSession, data_dir: str, layout: Layout
) -> DataFrame | None:
    """Read an optional table, returning None if it is missing or unreadable."""
    try:
        df = read_table(spark, data_dir, layout)
        df.isEmpty()
    except (PySparkException, Py4JJavaError) as error:
        log.warning("table %s is unavailable: %s", layout.name, error)
        return None
    return df
