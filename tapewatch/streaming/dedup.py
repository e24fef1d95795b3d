"""Streaming job that deduplicates an at-least-once feed so each trade is written exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewatch.functions.columns import all_present
from tapewatch.operators.trades import TRADE_KEY
from tapewatch.primitives.groups import first_per_key
from tapewatch.schemas import TRADE_EVENTS
from tapewatch.sources.files import Folder
from tapewatch.sources.scratch import cached
from tapewatch.sources.stores import BatchTable, run_writes_concurrently
from tapewatch.streaming.runner import start_query

_TRADE_VALUE_COLUMNS = ("price", "quantity", "trade_time_ms", "is_buyer_maker")


class DedupJob:
    """Appends the first record per symbol and trade ID to `trades`, and records with a missing key to `keyless`.

    Duplicates can have different values, and `dropDuplicates` keeps an arbitrary one within a batch. It is therefore
    applied to the keys only, to identify new keys, and the earliest record for each is then selected from the batch.
    Key state never expires, because a duplicate can arrive at any time.
    """

    INPUT = TRADE_EVENTS.only(
        "record_id", *TRADE_KEY, *_TRADE_VALUE_COLUMNS, "ingested_at"
    )

    def __init__(self, folder: Folder):
        self.folder = folder
        self.trades = BatchTable(folder / "trades")
        self.keyless = BatchTable(folder / "keyless")

    def start(
        self, records: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        records = records.select(
            *TRADE_KEY, "record_id", *_TRADE_VALUE_COLUMNS, "ingested_at"
        )
        new_keys_df = (
            records.filter(all_present(*TRADE_KEY)).select(*TRADE_KEY).dropDuplicates()
        )
        writer = records.unionByName(
            new_keys_df, allowMissingColumns=True
        ).writeStream.foreachBatch(self._write)
        return start_query(writer, self.folder, trigger_seconds)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch skips both writes. Eager caching still evaluates it, which is required to commit the state.
        with cached(batch_df) as cached_df:
            is_record = F.col("record_id").isNotNull()
            new_records_df = cached_df.filter(is_record).join(
                cached_df.filter(~is_record), list(TRADE_KEY), "left_semi"
            )
            run_writes_concurrently(
                batch_df.sparkSession,
                lambda: self.trades.write(
                    first_per_key(
                        new_records_df, TRADE_KEY, ["ingested_at", "record_id"]
                    ),
                    batch_id,
                ),
                lambda: self.keyless.write(
                    cached_df.filter(~all_present(*TRADE_KEY)), batch_id
                ),
            )
