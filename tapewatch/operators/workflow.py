"""Alert lifecycle operations: repeat suppression, assignment and review actions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.columns import first_matching_label
from tapewatch.functions.times import (
    SECONDS_PER_DAY,
    US_PER_SECOND,
    add_seconds,
    floor_div,
)
from tapewatch.primitives.chains import find_reachable_nodes
from tapewatch.primitives.groups import join_group_summary
from tapewatch.primitives.measures import max_measure, min_measure, sum_measure
from tapewatch.primitives.ordered import with_running_aggregates, with_row_number
from tapewatch.settings import ALERT_STATUSES
from tapewatch.sources.scratch import materialize

_ACTION_SORT_COLUMNS = ("acted_at", "action_id")
_ALERT_GROUP_KEY = ("symbol", "alert_type")


def has_known_status() -> Column:
    """Check whether an action's `new_status` is a known alert status, ignoring case. Never null."""
    return F.coalesce(F.upper("new_status").isin(*ALERT_STATUSES), F.lit(False))


def select_valid_actions(actions: DataFrame) -> DataFrame:
    """Return the distinct actions that have an alert id and a known status, with the status in upper case."""
    valid_actions = actions.filter(F.col("alert_id").isNotNull() & has_known_status())
    return valid_actions.withColumn("new_status", F.upper("new_status")).distinct()


def apply_actions(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """Update each alert with the valid actions newer than its last review, and count them in `actions_applied`.

    The latest action sets `status`, `reviewed_by` and `reviewed_at`. `report_reference_id` and `notes` take the
    latest non-null value. The result does not depend on the order in which actions arrived.
    """
    action = F.struct(
        *_ACTION_SORT_COLUMNS, "new_status", "actor", "report_reference_id", "note"
    )
    timeline = (
        select_valid_actions(actions)
        .select(
            "alert_id",
            F.col("acted_at").alias("at"),
            "action_id",
            action.alias("action"),
        )
        .unionByName(
            alerts.select("alert_id", F.col("reviewed_at").alias("at"), "id"),
            allowMissingColumns=True,
        )
    )

    def struct_if_present(*fields: str) -> Column:
        action = F.col("action")
        return F.when(
            action[fields[0]].isNotNull(),
            F.struct(*(action[name] for name in (*_ACTION_SORT_COLUMNS, *fields))),
        )

    # In descending time order, the actions preceding an alert row are exactly those newer than its last review.
    aggregated = with_running_aggregates(
        timeline,
        ["alert_id"],
        [F.desc_nulls_last("at"), F.asc_nulls_first("action_id"), "id"],
        {
            "actions_applied": sum_measure(F.col("action_id").isNotNull().cast("int")),
            "last_action": max_measure(struct_if_present("new_status", "actor")),
            "last_filing": max_measure(struct_if_present("report_reference_id")),
            "last_note": max_measure(struct_if_present("note")),
        },
    )
    changes = aggregated.filter(
        F.col("id").isNotNull() & (F.col("actions_applied") > 0)
    ).drop("alert_id")
    last_action = F.col("last_action")
    updates = {
        "status": F.coalesce(last_action["new_status"], "status"),
        "reviewed_by": F.when(last_action.isNotNull(), last_action["actor"]).otherwise(
            F.col("reviewed_by")
        ),
        "reviewed_at": F.coalesce(last_action["acted_at"], "reviewed_at"),
        "report_reference_id": F.coalesce(
            "last_filing.report_reference_id", "report_reference_id"
        ),
        "notes": F.coalesce("last_note.note", "notes"),
        "actions_applied": F.coalesce("actions_applied", F.lit(0)),
    }
    return (
        alerts.join(changes, "id", "left")
        .withColumns(updates)
        .select(*alerts.columns, "actions_applied")
    )


def validate_actions(actions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Deduplicate actions and add `status`, the alert's `stored_status` and any rejection reason (`refusal`).

    `alerts` must be unique on `alert_id` and include `status` and `reviewed_at`. An action at or before
    `reviewed_at` is stale.
    """
    stored_alerts = alerts.withColumnRenamed("status", "stored_status").withColumn(
        "exists", F.lit(True)
    )
    rejection_rules = {
        "unknown_alert": F.col("exists").isNull(),
        "unknown_status": ~has_known_status(),
        "stale": F.col("acted_at") <= F.col("reviewed_at"),
    }
    distinct_actions = actions.select(
        "alert_id", *_ACTION_SORT_COLUMNS, "new_status", "actor"
    ).distinct()
    return (
        join_group_summary(distinct_actions, stored_alerts, ["alert_id"], "left")
        .withColumns(
            {
                "status": F.upper("new_status"),
                "refusal": first_matching_label(rejection_rules),
            }
        )
        .drop("new_status", "reviewed_at", "exists")
    )


def with_previous_status(validated: DataFrame, history: DataFrame) -> DataFrame:
    """Add `previous_status` to each accepted action. `history` must hold all accepted actions for the same alerts."""
    measures = {"before": max_measure(F.struct(*_ACTION_SORT_COLUMNS, "status"))}
    lagged = with_running_aggregates(
        history.distinct(), ["alert_id"], _ACTION_SORT_COLUMNS, measures
    ).select("action_id", "before")
    previous_status = F.when(
        F.col("refusal").isNull(), F.coalesce("before.status", "stored_status")
    )
    return (
        validated.join(lagged, "action_id", "left")
        .withColumn("previous_status", previous_status)
        .drop("before")
    )


def build_status_history(actions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per alert and run of consecutive actions with the same status."""
    row_count = sum_measure(F.lit(1))
    numbered = with_running_aggregates(
        select_valid_actions(
            actions.select("alert_id", *_ACTION_SORT_COLUMNS, "new_status", "actor")
        ),
        ["alert_id"],
        _ACTION_SORT_COLUMNS,
        before={
            "earlier_actions": row_count,
            "previous": max_measure(F.struct(*_ACTION_SORT_COLUMNS, "new_status")),
        },
        overall={"all_actions": row_count},
    ).fillna({"earlier_actions": 0})
    status_changes = numbered.filter(
        ~F.col("new_status").eqNullSafe(F.col("previous.new_status"))
    ).drop("previous")
    status_runs = with_running_aggregates(
        materialize(status_changes),
        ["alert_id"],
        [F.desc("earlier_actions")],
        before={
            "later_runs": row_count,
            "next": min_measure(F.struct("earlier_actions", "acted_at")),
        },
        overall={"all_runs": row_count},
    )
    return status_runs.select(
        "alert_id",
        (F.col("all_runs") - F.coalesce("later_runs", F.lit(0)))
        .cast("int")
        .alias("status_number"),
        F.col("new_status").alias("status"),
        F.col("acted_at").alias("valid_from"),
        F.col("next.acted_at").alias("valid_to"),
        F.col("actor").alias("changed_by"),
        (
            F.coalesce("next.earlier_actions", "all_actions") - F.col("earlier_actions")
        ).alias("actions"),
        F.col("next").isNull().alias("is_current"),
    )


def assign_alerts(alerts: DataFrame, active_days: int = 7) -> DataFrame:
    """Rank open alerts by priority and assign them round-robin to reviewers active in the last `active_days`."""
    open_alerts = alerts.filter(F.col("status") == "OPEN").select(
        "id",
        "alert_id",
        "created_at",
        (F.col("severity") == "CRITICAL").alias("is_critical"),
        F.coalesce("fintrac_reportable", F.lit(False)).alias("is_reportable"),
    )
    priority_order = [
        F.desc("is_critical"),
        F.desc("is_reportable"),
        "created_at",
        "id",
    ]
    queue = with_row_number(open_alerts, [], priority_order, "queue_position")

    active_since = alerts.agg(
        add_seconds(F.max("reviewed_at"), -active_days * SECONDS_PER_DAY)
    ).scalar()
    reviewers = alerts.filter(F.col("reviewed_at") >= active_since).select(
        F.col("reviewed_by").alias("assigned_to")
    )
    numbered_reviewers = with_row_number(
        reviewers.dropna().distinct(), [], ["assigned_to"], "turn"
    )
    reviewer_number = (
        F.try_mod(F.col("queue_position") - 1, F.lit(numbered_reviewers.count())) + 1
    )
    return (
        queue.withColumn("turn", reviewer_number)
        .join(numbered_reviewers, "turn", "left")
        .select("id", "alert_id", "queue_position", "assigned_to")
    )


def group_alerts_by_cooldown(
    alerts: DataFrame, cooldown_seconds: int = 300
) -> DataFrame:
    """Map each alert to the lead alert of the same symbol and type whose cooldown period contains it.

    An alert becomes a lead if the previous lead's cooldown has expired, or if it is CRITICAL and that lead is
    not. Suppressed alerts do not extend the cooldown, so each lead depends on the previous one. To avoid
    scanning a high-volume symbol sequentially in one task, each alert gets a pointer to the alert that would
    succeed it as lead, and the leads are found by traversing those pointers.
    """
    cooldown_us = cooldown_seconds * US_PER_SECOND
    alert_times = alerts.select(
        *_ALERT_GROUP_KEY,
        "id",
        F.unix_micros("created_at").alias("at"),
        (F.col("severity") == "CRITICAL").alias("is_critical"),
    )
    lead_ids = find_reachable_nodes(
        _build_chain_nodes(alert_times, cooldown_us)
    ).withColumnRenamed("node", "id")

    # A cooldown-length time bucket has at most two leads, and an alert's lead is in the same or previous bucket.
    sort_key = F.struct("at", "id")
    bucket = floor_div("at", cooldown_us)
    leads = (
        alert_times.join(lead_ids, "id", "left_semi")
        .withColumn("slot", F.explode(F.array(bucket, bucket + 1)))
        .groupBy(*_ALERT_GROUP_KEY, "slot")
        .agg(F.collect_list(sort_key).alias("leads"))
    )
    return (
        join_group_summary(
            alert_times.withColumn("slot", bucket), leads, [*_ALERT_GROUP_KEY, "slot"]
        )
        .withColumn(
            "lead_id",
            F.array_max(F.filter("leads", lambda lead: lead <= sort_key))["id"],
        )
        .select(
            "id",
            *_ALERT_GROUP_KEY,
            (F.col("lead_id") != F.col("id")).alias("is_suppressed"),
            "lead_id",
        )
    )


def _build_chain_nodes(alert_times: DataFrame, cooldown_us: int) -> DataFrame:
    """Build one chain node per alert.

    Chains start at the first alert of each group and after every gap of at least `cooldown_us`.
    """
    is_alert = F.col("delay") == 0
    sort_key = F.when(is_alert, F.struct("at", "id"))
    alerts_and_cooldown_ends = alert_times.withColumn(
        "delay", F.explode(F.lit([0, cooldown_us]))
    ).withColumn("at", F.col("at") + F.col("delay"))
    lookahead = with_running_aggregates(
        alerts_and_cooldown_ends,
        _ALERT_GROUP_KEY,
        [F.desc("at"), "delay", F.desc("id")],
        before={
            "next_alert": min_measure(sort_key),
            "next_critical": min_measure(F.when(F.col("is_critical"), sort_key)),
        },
        overall={"first_alert": min_measure(sort_key)},
    )
    successor = F.when(~is_alert, F.col("next_alert")).when(
        ~F.col("is_critical"), F.col("next_critical")
    )
    is_before_gap = is_alert & (F.col("next_alert.at") >= F.col("at") + cooldown_us)

    def build_node_struct(node: Column, next_node: Column, is_start: Column) -> Column:
        return F.struct(
            node.alias("node"), next_node.alias("follower"), is_start.alias("is_start")
        )

    node_structs = F.array(
        build_node_struct(
            F.col("id"), successor, F.col("id") == F.col("first_alert.id")
        ),
        build_node_struct(
            F.when(is_before_gap, F.col("next_alert.id")), F.lit(None), F.lit(True)
        ),
    )
    return (
        lookahead.select(F.inline(node_structs))
        .filter(F.col("node").isNotNull())
        .groupBy("node")
        .agg(F.min("follower")["id"].alias("next"), F.max("is_start").alias("is_start"))
    )
