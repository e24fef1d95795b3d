"""Helpers for creating a Spark session and temporarily overriding the config of an existing one."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike legacy INT96, this encoding has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs in one micro-batch generate more classes than the default cache size of 100, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_OPTIONS_LOCK = RLock()


def build_session(
    app_name: str = "tapewatch",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the project's default config. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_SPARK_CONF, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set SQL options and restore the previous values on exit. A lock serializes concurrent callers."""
    with _OPTIONS_LOCK:
        previous_options = {key: spark.conf.get(key, None) for key in options}
        try:
            for key, value in options.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_options.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
