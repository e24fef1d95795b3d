"""Compute a sliding-window VWAP per symbol from the trade stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewatch.functions.statistics import vwap
from tapewatch.operators.trades import WINDOW_KEY
from tapewatch.schemas import TRADE_EVENTS
from tapewatch.settings import ALLOWED_LATENESS_SECONDS
from tapewatch.sources.files import Folder
from tapewatch.sources.stores import BatchTable
from tapewatch.streaming.runner import start_query, store_stateful_batch
from tapewatch.streaming.watermarks import filter_on_time_trades


class SlidingVwapJob:
    """Maintains each symbol's VWAP over windows of `window_seconds` that slide every `slide_seconds`.

    Each batch upserts the windows it updated, so open windows can be queried immediately. A window is evicted from
    state once no on-time trade can update it.
    """

    INPUT = TRADE_EVENTS.only(
        "symbol", "price", "quantity", "trade_time_ms", "ingested_at"
    )

    def __init__(
        self,
        folder: Folder,
        window_seconds: int = 300,
        slide_seconds: int = 60,
        lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
    ):
        self.folder = folder
        self._windows = BatchTable(folder / "windows")
        self._window = F.window(
            "event_time", f"{window_seconds} seconds", f"{slide_seconds} seconds"
        )
        self._lateness_seconds = lateness_seconds

    def start(
        self, trades: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        agg_exprs = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
            "trade_count": F.count("*"),
            "total_volume": F.sum("quantity"),
            "vwap": vwap(),
            "low_price": F.min("price"),
            "high_price": F.max("price"),
        }
        windows = (
            filter_on_time_trades(trades, self._lateness_seconds)
            .groupBy("symbol", self._window)
            .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
            .drop("window")
        )
        writer = windows.writeStream.outputMode("update").foreachBatch(self._upsert)
        return start_query(writer, self.folder, trigger_seconds)

    def vwaps(self) -> DataFrame:
        return self._windows.read_current(WINDOW_KEY)

    def _upsert(self, updated_windows: DataFrame, batch_id: int) -> None:
        store_stateful_batch(self._windows, updated_windows, batch_id)
        self._windows.compact(WINDOW_KEY, keys=WINDOW_KEY)
