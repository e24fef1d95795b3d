"""Streaming job that records every review action in the audit trail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewatch.operators.audit import build_action_events
from tapewatch.operators.workflow import validate_actions, with_previous_status
from tapewatch.primitives.groups import first_per_key, build_pushdown_filter
from tapewatch.schemas import AML_ALERTS
from tapewatch.sources.compliance_store import ComplianceStore
from tapewatch.sources.scratch import cached, scratch_scope
from tapewatch.sources.stores import BatchTable, cluster_by_keys
from tapewatch.streaming.runner import start_query

_ALERT_STATE = AML_ALERTS.only("alert_id", "status", "reviewed_at")


class ActionAuditJob:
    """Appends one audit event per action, with the alert's previous status or the rejection reason.

    Accepted actions are stored in a ledger sorted by `alert_id`. Each batch reads only the alerts it references.
    """

    def __init__(self, store: ComplianceStore):
        self.folder = store.folder / "action_audit"
        self._store = store
        self._alerts = BatchTable(self.folder / "alerts", _ALERT_STATE.ddl)
        self._ledger = BatchTable(
            self.folder / "ledger",
            "alert_id string, acted_at timestamp, action_id bigint, status string",
        )

    def load(self, alerts: DataFrame) -> None:
        """Store the initial alert state if not already loaded, keeping the row with the lowest `id` per `alert_id`."""
        deduplicated_df = first_per_key(alerts, ["alert_id"], ["id"]).select(
            *_ALERT_STATE.columns
        )
        self._alerts.write(cluster_by_keys(deduplicated_df, ["alert_id"]), 0)

    def start(
        self, actions: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        return start_query(
            actions.writeStream.foreachBatch(self._log), self.folder, trigger_seconds
        )

    def _log(self, actions: DataFrame, batch_id: int) -> None:
        alert_filter = build_pushdown_filter(actions, ["alert_id"])
        with scratch_scope(), cached(
            validate_actions(actions, self._alerts.read().filter(alert_filter))
        ) as validated_df:
            accepted_df = validated_df.filter(F.col("refusal").isNull()).select(
                *self._ledger.schema.names
            )
            self._ledger.write(accepted_df.sortWithinPartitions("alert_id"), batch_id)
            history_df = (
                self._ledger.read()
                .filter(alert_filter)
                .join(accepted_df, "alert_id", "left_semi")
            )
            self._store.log(
                build_action_events(with_previous_status(validated_df, history_df))
            )
        self._ledger.compact(["alert_id"])
