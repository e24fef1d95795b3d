"""Score each trade on arrival against a rolling baseline of its symbol's prices, without waiting for a window."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewatch.functions.numbers import is_positive
from tapewatch.functions.statistics import exceeds_threshold, severity
from tapewatch.functions.times import floor_div
from tapewatch.operators.trades import TRADE_KEY
from tapewatch.primitives.groups import top_n_per_key
from tapewatch.primitives.ordered import with_row_number
from tapewatch.schemas import TRADE_EVENTS
from tapewatch.settings import DEFAULT_RULE, ScoringRule
from tapewatch.sources.files import Folder
from tapewatch.sources.scratch import cached, scratch_scope
from tapewatch.sources.stores import BatchTable, StateTable, run_writes_concurrently
from tapewatch.streaming.runner import start_query

_ARRIVAL_ORDER = ("ingested_at", "record_id")


class RunningBaselineJob:
    """Emits records whose price is an outlier relative to the previous `baseline_size` records of their symbol.

    Each symbol's latest records are persisted between batches in a state table. Keyed state would also work, but
    would route all trades of a hot symbol through one task. Here a task scores `block_records` records at a time.
    """

    INPUT = TRADE_EVENTS.only("record_id", *TRADE_KEY, "price", "ingested_at")

    def __init__(
        self,
        folder: Folder,
        rule: ScoringRule = DEFAULT_RULE,
        baseline_size: int = 100,
        min_baseline: int = 20,
        block_records: int = 10_000,
    ):
        self.folder = folder
        self.anomalies = BatchTable(folder / "anomalies")
        self._baselines = StateTable(folder / "baselines", self.INPUT.ddl)
        self._rule = rule
        self._baseline_size = baseline_size
        self._min_baseline = min_baseline
        self._block_records = block_records

    def start(
        self, trades: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        valid_trades = trades.filter(
            F.col("symbol").isNotNull() & is_positive("price")
        ).select(*self.INPUT.columns)
        return start_query(
            valid_trades.writeStream.foreachBatch(self._process),
            self.folder,
            trigger_seconds,
        )

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        previous_baselines = self._baselines.read_latest(before=batch_id).withColumn(
            "is_new", F.lit(False)
        )
        deduplicated = (
            previous_baselines.unionByName(batch.withColumn("is_new", F.lit(True)))
            .groupBy(*self.INPUT.columns)
            .agg(F.min("is_new").alias("is_new"))
        )
        with scratch_scope(), cached(deduplicated) as records:
            latest_first = [F.desc(name) for name in _ARRIVAL_ORDER]
            baselines = top_n_per_key(
                records, ["symbol"], latest_first, self._baseline_size, "age"
            )
            run_writes_concurrently(
                records.sparkSession,
                lambda: self.anomalies.write(self._judge(records), batch_id),
                lambda: self._baselines.write(
                    baselines.select(*self.INPUT.columns), batch_id
                ),
            )

    def _judge(self, records: DataFrame) -> DataFrame:
        """Detect outliers in per-symbol blocks, replicating each block's last rows into the next as its baseline."""
        own_block = floor_div("position", self._block_records)
        last_dependent_block = floor_div(
            F.col("position") + self._baseline_size, self._block_records
        )
        output_cols = ["record_id", *TRADE_KEY, "price"]
        blocks = (
            with_row_number(records, ["symbol"], _ARRIVAL_ORDER, "position")
            .withColumn("block", F.explode(F.sequence(own_block, last_dependent_block)))
            .select(
                *output_cols,
                "block",
                "position",
                (F.col("is_new") & (F.col("block") == own_block)).alias("is_due"),
            )
        )
        schema = f"{self.INPUT.only(*output_cols).ddl}, baseline_count int, baseline_mean double, price_zscore double"
        detect_outliers = _make_outlier_detector(
            self._baseline_size, self._min_baseline, self._rule.alert_threshold
        )
        return (
            blocks.groupBy("symbol", "block")
            .applyInArrow(detect_outliers, schema)
            .filter(exceeds_threshold("price_zscore", self._rule.alert_threshold))
            .withColumn("severity", severity("price_zscore", self._rule))
        )


def _make_outlier_detector(
    baseline_size: int, min_baseline: int, threshold: float
) -> Callable[[pa.Table], pa.Table]:
    """Build a vectorized outlier detector for one block. A SQL window frame would aggregate baselines row by row."""

    def detect_outliers(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        prices = block["price"].to_numpy()
        counts = np.minimum(np.arange(len(prices), dtype=np.int32), baseline_size)
        scored_indices = np.flatnonzero(
            block["is_due"].to_numpy() & (counts >= max(min_baseline, 2))
        )
        counts = counts[scored_indices]
        previous_prices = prices[scored_indices - 1]

        # Center on the previous price so that a constant baseline has a standard deviation of exactly 0.
        padded = np.concatenate([np.full(baseline_size, np.nan), prices])
        offsets = (
            sliding_window_view(padded, baseline_size)[scored_indices]
            - previous_prices[:, None]
        )
        mean = np.nansum(offsets, axis=1) / counts
        stddev = np.sqrt(
            np.nansum((offsets - mean[:, None]) ** 2, axis=1) / (counts - 1)
        )
        zscores = (prices[scored_indices] - previous_prices - mean) / np.where(
            stddev > 0, stddev, np.inf
        )
        return (
            block.take(scored_indices)
            .drop_columns(["block", "position", "is_due"])
            .append_column("baseline_count", pa.array(counts))
            .append_column("baseline_mean", pa.array(previous_prices + mean))
            .append_column("price_zscore", pa.array(zscores))
            .filter(np.abs(zscores) > threshold)
        )

    return detect_outliers
