"""Executor helpers: repartitioning for CPU-heavy stages, and serializing the Python code that runs in tasks."""

import sys
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame

Code = TypeVar("Code", bound=Callable)


def repartition_if_needed(source_df: DataFrame, id_column: str) -> DataFrame:
    """Repartition a scan evenly across all cores, unless it already has enough input splits to balance the load.

    JSON compresses well but parses slowly, so a batch can be small on disk and still be CPU-intensive.
    """
    num_cores = source_df.sparkSession.sparkContext.defaultParallelism
    return (
        source_df.repartition(num_cores, id_column)
        if source_df.rdd.getNumPartitions() < 2 * num_cores
        else source_df
    )


def runs_in_tasks(code: Code) -> Code:
    """Register a function's or class's module for pickling by value, so executors do not need this package installed.

    The decorated code may use helpers from its own module, but not from other modules of the package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[code.__module__])
    return code
