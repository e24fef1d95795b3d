"""Explicit schemas for every table and message. Schemas are never inferred from data."""

from dataclasses import dataclass

AMOUNT_TYPE = "decimal(20,8)"
MONEY_TYPE = "decimal(20,2)"
ZSCORE_TYPE = "decimal(10,4)"
MODEL_SCORE_TYPE = "decimal(10,6)"
TOTAL_AMOUNT_TYPE = "decimal(38,8)"
TOTAL_MONEY_TYPE = "decimal(38,2)"

# Subtotals leave precision headroom for further arithmetic. At precision 38, Spark reduces the scale and rounds.
SUBTOTAL_AMOUNT_TYPE = "decimal(30,8)"
SUBTOTAL_MONEY_TYPE = "decimal(30,2)"

_CURRENT_TIMESTAMP_SQL = "current_timestamp()"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. `default` is the SQL expression used when an insert omits the column."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: str | None = None


@dataclass(frozen=True)
class Layout:
    """A named table or message schema. `clock` is the timestamp column holding the time a row was recorded."""

    name: str
    fields: tuple[Field, ...]
    clock: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def only(self, *names: str) -> "Layout":
        """Return a copy of this schema with only the named fields, in the given order."""
        fields_by_name = dict(zip(self.columns, self.fields))
        return Layout(
            self.name, tuple(fields_by_name[name] for name in names), self.clock
        )

    def without(self, *names: str) -> "Layout":
        return Layout(
            self.name,
            tuple(field for field in self.fields if field.name not in names),
            self.clock,
        )


WATCHLIST = Layout(
    "watchlist",
    (
        Field("symbol", "string", required=True),
        Field("list_position", "int", required=True),
        Field("review_threshold", MONEY_TYPE),
    ),
)

EXCHANGE_FRAMES = Layout(
    "exchange_frames",
    (
        Field("frame_id", "bigint", required=True),
        Field("received_at", "timestamp", required=True),
        Field("is_binary", "boolean", required=True),
        Field("payload", "string"),
    ),
    clock="received_at",
)

TRADE_MESSAGES = Layout(
    "trade_messages",
    (
        Field("message_id", "bigint", required=True),
        Field("topic_partition", "int", required=True),
        Field("appended_at", "timestamp", required=True),
        Field("message_key", "string"),
        Field("message_value", "string"),
    ),
    clock="appended_at",
)

# JSON payload schema for messages on the trade topic.
TRADE_RECORD = Layout(
    "trade_record",
    (
        Field("event_type", "string"),
        Field("symbol", "string"),
        Field("trade_id", "bigint"),
        Field("price", "double"),
        Field("quantity", "double"),
        Field("notional_value", "double"),
        Field("buyer_order_id", "bigint"),
        Field("seller_order_id", "bigint"),
        Field("trade_time_ms", "bigint"),
        Field("trade_time_iso", "string"),
        Field("is_buyer_maker", "boolean"),
        Field("ingested_at", "string"),
    ),
)

# JSON payload schema for messages on the signal topic.
SIGNAL_RECORD = Layout(
    "signal_record",
    (
        Field("symbol", "string"),
        Field("trade_id", "bigint"),
        Field("price", "double"),
        Field("quantity", "double"),
        Field("notional_value", "double"),
        Field("vwap", "double"),
        Field("price_zscore", "double"),
        Field("volume_zscore", "double"),
        Field("is_anomalous", "boolean"),
        Field("severity", "string", required=True),
        Field("alert_type", "string", required=True),
        Field("window_start", "string", required=True),
        Field("window_end", "string", required=True),
        Field("trade_time_iso", "string"),
        Field("computed_at", "string"),
    ),
)


def _build_landing_schema(name: str, record_schema: Layout, clock: str) -> Layout:
    """Build the landing table schema for a decoded topic: add `record_id` and type the `clock` column as timestamp."""
    payload_fields = (field for field in record_schema.fields if field.name != clock)
    fields = (
        Field("record_id", "bigint", required=True),
        *payload_fields,
        Field(clock, "timestamp", required=True),
    )
    return Layout(name, fields, clock)


TRADE_EVENTS = _build_landing_schema("trade_events", TRADE_RECORD, clock="ingested_at")
SIGNAL_EVENTS = _build_landing_schema(
    "signal_events", SIGNAL_RECORD, clock="computed_at"
)

RAW_TRADES = Layout(
    "raw_trades",
    (
        Field("id", "bigint", required=True),
        Field("symbol", "string", required=True, max_length=20),
        Field("trade_id", "bigint", required=True),
        Field("price", AMOUNT_TYPE, required=True),
        Field("quantity", AMOUNT_TYPE, required=True),
        Field("notional_value", MONEY_TYPE, required=True),
        Field("is_buyer_maker", "boolean", required=True),
        Field("trade_time_ms", "bigint", required=True),
        Field("trade_time_iso", "timestamp", required=True),
        Field(
            "ingested_at", "timestamp", required=True, default=_CURRENT_TIMESTAMP_SQL
        ),
    ),
    clock="ingested_at",
)

RISK_SIGNALS = Layout(
    "risk_signals",
    (
        Field("id", "bigint", required=True),
        Field("symbol", "string", required=True, max_length=20),
        Field("window_start", "timestamp", required=True),
        Field("window_end", "timestamp", required=True),
        Field("vwap", AMOUNT_TYPE, required=True),
        Field("price_zscore", ZSCORE_TYPE),
        Field("volume_zscore", ZSCORE_TYPE),
        Field("trade_count", "int", required=True),
        Field("total_volume", AMOUNT_TYPE, required=True),
        Field("anomaly_score", MODEL_SCORE_TYPE),
        Field("is_anomalous", "boolean", default="false"),
        Field(
            "computed_at", "timestamp", required=True, default=_CURRENT_TIMESTAMP_SQL
        ),
    ),
    clock="computed_at",
)

AML_ALERTS = Layout(
    "aml_alerts",
    (
        Field("id", "bigint", required=True),
        Field("alert_id", "string", required=True, default="uuid()"),
        Field("symbol", "string", required=True, max_length=20),
        Field("alert_type", "string", required=True, max_length=50),
        Field("severity", "string", required=True, max_length=20),
        Field("price_at_alert", AMOUNT_TYPE),
        Field("volume_at_alert", AMOUNT_TYPE),
        Field("notional_at_alert", MONEY_TYPE),
        Field("zscore_at_alert", ZSCORE_TYPE),
        Field("anomaly_score", MODEL_SCORE_TYPE),
        Field("regulatory_threshold_breached", "boolean", default="false"),
        Field("fintrac_reportable", "boolean", default="false"),
        Field("report_reference_id", "string", max_length=100),
        Field("status", "string", max_length=20, default="'OPEN'"),
        Field("reviewed_by", "string", max_length=100),
        Field("reviewed_at", "timestamp"),
        Field("notes", "string"),
        Field("created_at", "timestamp", required=True, default=_CURRENT_TIMESTAMP_SQL),
    ),
    clock="created_at",
)

AUDIT_LOG = Layout(
    "compliance_audit_log",
    (
        Field("id", "bigint", required=True),
        Field("event_type", "string", required=True, max_length=50),
        Field("alert_id", "string"),
        Field("actor", "string", required=True, max_length=100),
        Field("action", "string", required=True),
        Field("metadata", "string"),
        Field("created_at", "timestamp", required=True, default=_CURRENT_TIMESTAMP_SQL),
    ),
    clock="created_at",
)

ALERT_ACTIONS = Layout(
    "alert_actions",
    (
        Field("action_id", "bigint", required=True),
        Field("alert_id", "string"),
        Field("new_status", "string"),
        Field("actor", "string"),
        Field("report_reference_id", "string"),
        Field("note", "string"),
        Field("acted_at", "timestamp", required=True),
    ),
    clock="acted_at",
)

API_REQUESTS = Layout(
    "api_requests",
    (
        Field("request_id", "bigint", required=True),
        Field("endpoint", "string", required=True),
        Field("symbol", "string"),
        Field("status", "string"),
        Field("row_limit", "int"),
        Field("requested_at", "timestamp", required=True),
    ),
    clock="requested_at",
)

ANALYST_QUESTIONS = Layout(
    "analyst_questions",
    (
        Field("question_id", "bigint", required=True),
        Field("question", "string", required=True),
        Field("symbol", "string"),
        Field("asked_at", "timestamp", required=True),
        Field("responder", "string"),
        Field("output_tokens", "int"),
        Field("context_used", "boolean"),
        Field("answered_at", "timestamp"),
    ),
    clock="asked_at",
)

COMPLIANCE_STORES = (RAW_TRADES, RISK_SIGNALS, AML_ALERTS, AUDIT_LOG)
INPUT_TABLES = (
    WATCHLIST,
    EXCHANGE_FRAMES,
    TRADE_MESSAGES,
    TRADE_EVENTS,
    SIGNAL_EVENTS,
    *COMPLIANCE_STORES,
    ALERT_ACTIONS,
    API_REQUESTS,
    ANALYST_QUESTIONS,
)
