"""Buffer streaming rows until their group is complete, so results do not depend on micro-batch boundaries.

Pending rows are stored in a table. The state store would hold one list per group, so a burst in a single
symbol would have to fit in one task.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.times import US_PER_SECOND
from tapewatch.sources.files import Folder
from tapewatch.sources.stores import BatchTable, StateTable, run_writes_concurrently

log = logging.getLogger(__name__)

_CLOCKS_FILE = "_clocks.json"


@dataclass(frozen=True)
class PartitionConfig:
    """Watermark settings for a stream of individually ordered partitions. The slowest one sets the watermark.

    A partition more than `idle_seconds` behind the fastest is considered idle and ignored. Until `count`
    partitions have been seen, the missing ones are assumed to be at the stream's start time.
    """

    count: int | None = None
    idle_seconds: int = 120

    def reached(self, start_us: int, latest_us: list[int]) -> int:
        positions = (
            latest_us
            if self.count and len(latest_us) >= self.count
            else [start_us, *latest_us]
        )
        return min(
            position
            for position in positions
            if position >= max(latest_us) - self.idle_seconds * US_PER_SECOND
        )


class DelayBuffer:
    """Passes each row to `emit` once, when the watermark on the `arrival` column reaches the row's `due_at`.

    `emit` receives the rows and a step number. After a failure it is called again with the same rows and step.
    Micro-batch n is step 2n, and odd steps are reserved for `flush`. Late rows, whose group has already been
    emitted, are still emitted, but trigger a warning and are also written to `stragglers`.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        arrival: str,
        due_at: Column,
        emit: Callable[[DataFrame, int], None],
        partition_col: str | None = None,
        partitions: PartitionConfig = PartitionConfig(count=1),
    ):
        self.stragglers = BatchTable(folder / "stragglers", schema)
        self._waiting = StateTable(folder / "waiting", schema)
        self._arrival = F.unix_micros(arrival)
        self._due_at = F.unix_micros(due_at)
        self._emit = emit
        self._partition = F.col(partition_col) if partition_col else F.lit("all")
        self._partitions = partitions

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        step = 2 * batch_id
        pending_df = self._waiting.read_latest(before=step)
        batch_df = batch_df.select(*pending_df.columns)
        watermark_state = self._advance(self._clocks(before=step), batch_df, step)
        # A union uses the session of its left side, and only the batch's session has the query's configuration.
        combined_df = batch_df.unionByName(pending_df)
        is_pending = F.coalesce(
            self._due_at > F.lit(watermark_state["closed"]), F.lit(False)
        )
        run_writes_concurrently(
            combined_df.sparkSession,
            lambda: self._emit(combined_df.filter(~is_pending), step),
            lambda: self._keep(combined_df.filter(is_pending), watermark_state, step),
        )

    def flush(self) -> None:
        """Emit all pending rows. Call this after the input has ended and the query has terminated."""
        steps = self._waiting.numbers()
        if steps and steps[-1] % 2 == 0:
            pending_df = self._waiting.read_batch(steps[-1])
            step = steps[-1] + 1
            self._emit(pending_df, step)
            self._keep(pending_df.limit(0), self._clocks(before=step), step)

    def waiting(self) -> DataFrame:
        return self._waiting.read_latest()

    def _advance(self, watermark_state: dict, batch_df: DataFrame, step: int) -> dict:
        """Return the updated start time (`began`), max arrival per partition (`latest`) and watermark (`closed`)."""
        is_late = self._due_at <= F.lit(watermark_state["closed"])
        agg_exprs = F.min(self._arrival), F.max(self._arrival), F.count_if(is_late)
        partition_stats = batch_df.groupBy(self._partition).agg(*agg_exprs).collect()
        if not partition_stats:
            return watermark_state
        partitions, min_arrivals, max_arrivals, late_counts = zip(*partition_stats)
        if sum(late_counts):
            log.warning(
                "%d rows came after their group was closed, and are judged without it",
                sum(late_counts),
            )
            self.stragglers.write(batch_df.filter(is_late), step)
        latest_by_partition = dict(watermark_state["latest"])
        for partition, max_arrival in zip(map(str, partitions), max_arrivals):
            latest_by_partition[partition] = max(
                max_arrival, latest_by_partition.get(partition, max_arrival)
            )
        start_us = (
            watermark_state["began"] if watermark_state["latest"] else min(min_arrivals)
        )
        watermark = self._partitions.reached(
            start_us, list(latest_by_partition.values())
        )
        return {
            "began": start_us,
            "latest": latest_by_partition,
            "closed": max(watermark, watermark_state["closed"] or watermark),
        }

    def _clocks(self, before: int) -> dict:
        version_dir = self._waiting.latest_folder(before)
        return (
            json.loads(version_dir.read_text(_CLOCKS_FILE))
            if version_dir
            else {"began": None, "latest": {}, "closed": None}
        )

    def _keep(self, pending_df: DataFrame, watermark_state: dict, step: int) -> None:
        self._waiting.write(
            pending_df,
            step,
            seal=lambda staging_dir: staging_dir.write_text(
                _CLOCKS_FILE, json.dumps(watermark_state)
            ),
        )
