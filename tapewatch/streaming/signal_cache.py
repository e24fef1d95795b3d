"""Maintain the cache of live values from the signal stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapewatch.operators.live_values import to_cache_entries, merge_cache_entries
from tapewatch.schemas import SIGNAL_EVENTS
from tapewatch.sources.files import Folder
from tapewatch.sources.stores import StateTable
from tapewatch.streaming.runner import start_query

_CACHE_ENTRY_SCHEMA = "symbol string, updated_at timestamp, record_id bigint, vwap double, zscore double, anomalies bigint"


class SignalCacheJob:
    """Upserts each batch into a table with one row per symbol.

    Each batch is merged into the version written by the previous batch, so retries are idempotent.
    """

    INPUT = SIGNAL_EVENTS.only(
        "record_id", "symbol", "vwap", "price_zscore", "is_anomalous", "computed_at"
    )

    def __init__(self, folder: Folder):
        self.folder = folder
        self._versions = StateTable(folder / "cache", _CACHE_ENTRY_SCHEMA)

    def start(
        self, signals: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        return start_query(
            to_cache_entries(signals).writeStream.foreachBatch(self._upsert),
            self.folder,
            trigger_seconds,
        )

    def cache(self) -> DataFrame:
        return self._versions.read_latest()

    def _upsert(self, entries: DataFrame, batch_id: int) -> None:
        previous = self._versions.read_latest(before=batch_id)
        self._versions.write(
            merge_cache_entries(previous.unionByName(entries)), batch_id
        )
