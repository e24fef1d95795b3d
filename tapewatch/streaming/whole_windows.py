"""Score streaming trades against their complete window once it is finalized."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapewatch.functions.times import add_seconds, window_start_from_ms
from tapewatch.operators.scoring import score_trades
from tapewatch.operators.trades import TRADE_KEY, arrived_later_than, has_finite_values
from tapewatch.schemas import TRADE_EVENTS
from tapewatch.settings import ALLOWED_LATENESS_SECONDS, DEFAULT_RULE, ScoringRule
from tapewatch.sources.files import Folder
from tapewatch.sources.stores import BatchTable, run_writes_concurrently
from tapewatch.streaming.hold_back import DelayBuffer
from tapewatch.streaming.runner import start_query


class FinalizedWindowJob:
    """Emits each window's anomalies once, when ingestion time is `lateness_seconds` past the window's end.

    Trades that exceed the allowed lateness are written to `too_late` instead of being scored.
    """

    INPUT = TRADE_EVENTS.only(
        "record_id", *TRADE_KEY, "price", "quantity", "trade_time_ms", "ingested_at"
    )

    def __init__(
        self,
        folder: Folder,
        rule: ScoringRule = DEFAULT_RULE,
        lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
    ):
        self.folder = folder
        self.anomalies = BatchTable(folder / "anomalies")
        self.too_late = BatchTable(folder / "too_late")
        self._rule = rule
        self._is_too_late = arrived_later_than(lateness_seconds)
        closes_at = add_seconds(
            window_start_from_ms("trade_time_ms", rule.window_seconds),
            rule.window_seconds + lateness_seconds,
        )
        self.open_windows = DelayBuffer(
            folder, self.INPUT.ddl, "ingested_at", closes_at, self._score
        )

    def start(
        self, trades: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        writer = trades.filter(has_finite_values()).writeStream.foreachBatch(
            self.open_windows.process
        )
        return start_query(writer, self.folder, trigger_seconds)

    def finish(self) -> None:
        """Flush the remaining open windows at the end of the input."""
        self.open_windows.flush()

    def _score(self, trades: DataFrame, step_id: int) -> None:
        anomalies = (
            score_trades(trades.filter(~self._is_too_late).distinct(), self._rule)
            .filter("is_anomalous")
            .select(
                "record_id",
                *TRADE_KEY,
                "price",
                "window_start",
                "trade_count",
                "vwap",
                "price_zscore",
                "severity"
            )
        )
        run_writes_concurrently(
            trades.sparkSession,
            lambda: self.anomalies.write(anomalies, step_id),
            lambda: self.too_late.write(trades.filter(self._is_too_late), step_id),
        )
