"""Streaming job that applies review actions to a stored alert table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewatch.operators.workflow import apply_actions, has_known_status
from tapewatch.primitives.groups import build_pushdown_filter
from tapewatch.schemas import ALERT_ACTIONS, AML_ALERTS
from tapewatch.sources.files import Folder
from tapewatch.sources.scratch import scratch_scope
from tapewatch.sources.stores import (
    BatchTable,
    cluster_by_keys,
    run_writes_concurrently,
)
from tapewatch.streaming.runner import start_query

_INITIAL_VERSION = 0


class AlertWorkflowJob:
    """Appends actions to a ledger and upserts the alerts affected by each batch.

    Affected alerts are recomputed from their initial rows and full action history, so duplicate deliveries count
    once and late actions are applied in event-time order. Both tables are clustered by `alert_id` and compacted
    as they grow, so a small batch reads only the files that contain its alerts.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.quarantine = BatchTable(folder / "quarantine" / ALERT_ACTIONS.name)
        self._alerts = BatchTable(
            folder / "alerts", f"{AML_ALERTS.ddl}, actions_applied bigint"
        )
        self._ledger = BatchTable(folder / "ledger", ALERT_ACTIONS.ddl)

    def load(self, alerts: DataFrame) -> None:
        """Store the initial alert state if not already loaded."""
        initial_df = alerts.withColumn("actions_applied", F.lit(0).cast("bigint"))
        self._alerts.write(cluster_by_keys(initial_df, ["alert_id"]), _INITIAL_VERSION)

    def start(
        self, actions: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        return start_query(
            actions.writeStream.foreachBatch(self._process),
            self.folder,
            trigger_seconds,
        )

    def alerts(self) -> DataFrame:
        return self._alerts.read_current(["id"])

    def _process(self, actions: DataFrame, batch_id: int) -> None:
        alert_filter = build_pushdown_filter(actions, ["alert_id"])
        initial_df = (
            self._alerts.read_batch(_INITIAL_VERSION)
            .filter(alert_filter)
            .drop("actions_applied")
        )
        valid_df = actions.filter(has_known_status())
        unknown_alert_df = valid_df.join(
            initial_df, "alert_id", "left_anti"
        ).withColumn("reason", F.lit("unknown_alert"))
        unknown_status_df = actions.filter(~has_known_status()).withColumn(
            "reason", F.lit("unknown_status")
        )

        def upsert_alerts() -> None:
            self._ledger.write(valid_df.sortWithinPartitions("alert_id"), batch_id)
            affected_ids_df = (
                self._ledger.read_batch(batch_id).select("alert_id").distinct()
            )
            updated_df = apply_actions(
                initial_df.join(affected_ids_df, "alert_id", "left_semi"),
                self._ledger.read()
                .filter(alert_filter)
                .join(affected_ids_df, "alert_id", "left_semi"),
            )
            self._alerts.write(
                updated_df.filter(F.col("actions_applied") > 0),
                _INITIAL_VERSION + 1 + batch_id,
            )

        rejected_df = unknown_status_df.unionByName(unknown_alert_df)
        with scratch_scope():
            run_writes_concurrently(
                actions.sparkSession,
                upsert_alerts,
                lambda: self.quarantine.write(rejected_df, batch_id),
            )
        self._ledger.compact(["alert_id"])
        self._alerts.compact(["alert_id"], keys=["id"])
