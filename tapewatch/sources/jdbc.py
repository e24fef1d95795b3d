"""JDBC-backed tables for the compliance stores."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapewatch.schemas import Layout

# Read credentials from environment variables to keep them off the command line.
_CREDENTIAL_ENV_VARS = {"user": "JDBC_USER", "password": "JDBC_PASSWORD"}


def credentials_from_environment() -> dict[str, str]:
    return {
        option: os.environ[env_var]
        for option, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }


@dataclass(frozen=True)
class JdbcTable:
    """A database table with the name and columns defined by `layout` and a database-generated `id`.

    `options` are passed through to Spark's JDBC source and default to the credentials from the environment.
    `connections` limits the number of tasks that access the database concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    layout: Layout
    options: Mapping[str, str] = field(
        default_factory=credentials_from_environment, repr=False
    )
    connections: int = 8

    def table_options(self) -> dict[str, str]:
        return {
            "url": self.url,
            "dbtable": self.layout.name,
            "numPartitions": str(self.connections),
            **self.options,
        }

    def read(self) -> DataFrame:
        """Read the table with its declared schema, range-partitioned on the first column if it is a bigint."""
        options = self.table_options()
        key = self.layout.fields[0]
        if key.type == "bigint":
            query = f"SELECT min({key.name}) AS lowest, max({key.name}) AS highest FROM {self.layout.name}"
            min_id, max_id = self.spark.read.load(
                format="jdbc", url=self.url, query=query, **self.options
            ).first()
            options.update(
                partitionColumn=key.name,
                lowerBound=str(min_id or 0),
                upperBound=str(max_id or 0),
            )
        return self.spark.read.load(format="jdbc", **options).to(
            StructType.fromDDL(self.layout.ddl)
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Insert one batch. Tasks commit independently, so a retry may insert duplicates."""
        columns = self.layout.without("id").columns
        df.select(*columns).write.save(
            format="jdbc", mode="append", **self.table_options()
        )
