"""A small synthetic dataset of edge cases, including deliberately corrupted frames and messages.

Timestamps fall on and next to every time boundary the jobs use, the data is skewed so that one symbol holds half of
the rows, keys and whole rows are duplicated, and every nullable column contains some nulls.
"""

import json
import math
from datetime import datetime
from random import Random

from tapewatch import schemas
from tests.tables import START_MS, at

SYMBOLS = (
    ["BTCUSDT"] * 8 + ["ETHUSDT"] * 3 + ["SOLUSDT", "btcusdt", "ÉTH😀", "", "X" * 21]
)
STATUSES = [
    "OPEN",
    "OPEN",
    "UNDER_REVIEW",
    "ESCALATED",
    "STR_FILED",
    "CLOSED",
    "open",
    " OPEN",
    "",
    "S" * 21,
]
ENDPOINTS = "/risk/vwap /risk/signals /risk/dashboard /compliance/alerts /compliance/audit /compliance/summary".split()
OFFICERS = ["ada", "Zoe", "émile", "😀", "Ａ"]
EDGE_CASE_NUMBERS = [
    0.0,
    -1.0,
    math.nan,
    math.inf,
    2.5e12,
    999_999_999_999.0,
    0.000000005,
    1.234567895,
]
MALFORMED_JSON = [
    None,
    "",
    "  x\n",
    "{}",
    "[]",
    "null",
    "17",
    '"text"',
    '{"data": null}',
    "{'s': 'BTCUSDT'}",
]
EDGE_CASE_JSON_VALUES = [
    None,
    "",
    "n/a",
    "NaN",
    "1e999",
    "1,234.5",
    " 1",
    "12",
    1.5,
    -1,
    True,
    "true",
    2**63,
    [1],
    {"p": 1},
]


class EdgeCaseDataGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        trades = self._trades()
        rows_by_table = {
            schemas.WATCHLIST: [
                {"symbol": symbol, "review_threshold": threshold}
                for symbol, threshold in (
                    ("BTCUSDT", 300),
                    ("ETHUSDT", 200),
                    ("ÉTH😀", None),
                    ("solusdt", 0),
                )
            ],
            schemas.EXCHANGE_FRAMES: [
                self._frame(trade) for trade in self._with_resends(trades)
            ],
            schemas.TRADE_MESSAGES: [
                self._message(trade) for trade in self._with_resends(trades)
            ],
            schemas.TRADE_EVENTS: [
                self._event(trade) for trade in self._with_resends(trades[20:])
            ],
            schemas.RAW_TRADES: [
                self._archived(trade) for trade in trades if not self._chance(0.05)
            ],
            schemas.SIGNAL_EVENTS: [
                self._signal(trade) for trade in self._with_resends(trades[::3])
            ],
            schemas.RISK_SIGNALS: [self._risk_signal() for _ in range(600)],
            schemas.AML_ALERTS: [self._alert() for _ in range(450)],
            schemas.ALERT_ACTIONS: [self._action() for _ in range(200)],
            schemas.AUDIT_LOG: [self._audit_event() for _ in range(200)],
            schemas.API_REQUESTS: [self._request() for _ in range(260)],
            schemas.ANALYST_QUESTIONS: [self._question() for _ in range(30)],
        }
        return {
            schema.name: self._roughen(schema, rows)
            for schema, rows in rows_by_table.items()
        }

    def _roughen(self, schema: schemas.Layout, rows: list[dict]) -> list[dict]:
        """Shuffle rows, fill in missing keys, inject nulls, and add duplicates to tables with at-least-once delivery."""
        self.random.shuffle(rows)
        key_column = schema.columns[0]
        for row_number, row in enumerate(rows):
            row.setdefault(key_column, row_number)
            row.update(
                {
                    field.name: None
                    for field in schema.fields
                    if not field.required and self._chance(0.02)
                }
            )
        duplicates = (
            self.random.choices(rows, k=len(rows) // 10)
            if key_column in ("record_id", "action_id")
            else []
        )
        return rows + duplicates

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _instant(self) -> datetime:
        return at(150 * self.random.randint(-8, 8), self.pick([0, 0, 0, 1, -1]))

    def _trades(self) -> list[dict]:
        trades = []
        for burst in range(170):
            symbol = self.pick(SYMBOLS)
            start_ms = 30_000 * self.random.randint(-35, 35) - 86_400_000 * self.pick(
                [0] * 20 + [1, 7, 8]
            )
            burst_size = (
                self.pick([14, 35]) if burst % 12 == 0 else self.pick([1, 1, 2, 4])
            )
            for index in range(burst_size):
                offset_ms = start_ms + self.pick(
                    [0, 0, 1, 2_000, 4_001, 5_000, 5_001, 29_999]
                )
                price_offset = (
                    self.pick([0, 3, 40, -60])
                    if index == 0
                    else self.pick([0] * 30 + [1])
                )
                delay_us = self.pick(
                    [0] * 30
                    + [30_000_000, 30_000_001, 600_000_000, 600_000_001, -1, -(10**10)]
                )
                trades.append(
                    {
                        "symbol": symbol,
                        "trade_id": len(trades),
                        "price": (
                            1.0001
                            if symbol == "SOLUSDT"
                            else round(100 + price_offset + self.random.random() / 9, 2)
                        ),
                        "quantity": self.pick([1.0, 1.0, 1.0, 0.5, 2.0, 3.0, 0.0]),
                        "buyer_order_id": 3 * burst + self.pick([0, 0, 0, 1, 3]),
                        "seller_order_id": 3 * burst + self.pick([1, 2]),
                        "trade_time_ms": START_MS + offset_ms,
                        "is_buyer_maker": self._chance(0.5),
                        "ingested_at": at(0, offset_ms * 1000 + delay_us),
                    }
                )
        return trades

    def _with_resends(self, trades: list[dict]) -> list[dict]:
        resent_trades = self.random.choices(trades, k=len(trades) // 20)
        return trades + [
            {**trade, "quantity": 2.0, "ingested_at": self._instant()}
            for trade in resent_trades
        ]

    def _corrupted(self, fields: dict, wrap: bool = False) -> str | None:
        if self._chance(0.12):
            fields[self.pick([key for key in fields if key not in ("s", "symbol")])] = (
                self.pick(EDGE_CASE_JSON_VALUES)
            )
        if self._chance(0.04):
            del fields[self.pick(list(fields))]
        payload = json.dumps(
            {"stream": "trades", "data": fields} if wrap else fields,
            indent=self.pick([None, 1]),
        )
        return (
            self.pick(
                [*MALFORMED_JSON, payload[:-5], payload + " x", payload + payload]
            )
            if self._chance(0.06)
            else payload
        )

    def _frame(self, trade: dict) -> dict:
        fields = {
            "E": trade["trade_time_ms"] + 2,
            "s": trade["symbol"],
            "t": trade["trade_id"],
            "p": str(trade["price"]),
            "q": trade["quantity"],
            "b": trade["buyer_order_id"],
            "T": trade["trade_time_ms"],
            "m": trade["is_buyer_maker"],
        }
        payload = self._corrupted(fields, wrap=self._chance(0.5))
        return {
            "payload": payload,
            "received_at": trade["ingested_at"],
            "is_binary": self._chance(0.01),
        }

    def _message(self, trade: dict) -> dict:
        return {
            "message_key": trade["symbol"].upper(),
            "topic_partition": self.pick([0, 0, 1]),
            "appended_at": trade["ingested_at"],
            "message_value": self._corrupted(
                {name: trade[name] for name in trade if name != "ingested_at"}
            ),
        }

    def _event(self, trade: dict) -> dict:
        return {
            **trade,
            **{
                name: self.pick(EDGE_CASE_NUMBERS)
                for name in ("price", "quantity")
                if self._chance(0.04)
            },
        }

    def _archived(self, trade: dict) -> dict:
        return {**trade, "notional_value": round(trade["price"] * trade["quantity"], 1)}

    def _signal(self, trade: dict) -> dict:
        return {
            **self._event(trade),
            "vwap": self.pick([100.000000005, 1e-9, -1e-9, 12345678.9, math.nan]),
            "price_zscore": self.pick(
                [-3.0, -1.0, -0.00001, 1.0, 3.00005, 5.5, 1e7, math.inf]
            ),
            "is_anomalous": self._chance(0.4),
            "window_start": "2025-03-09 00:00:00",
            "window_end": "2025-03-09 00:00:30",
            "severity": self.pick(["NORMAL"] * 8 + ["HIGH", "CRITICAL"]),
            "computed_at": self.pick(
                [
                    self._instant(),
                    trade["ingested_at"],
                    trade["ingested_at"] + (at(120) - at()),
                ]
            ),
        }

    def _risk_signal(self) -> dict:
        window_start = self.pick(
            [self._instant(), at(150 * self.random.randint(-14, 14))]
        )
        return {
            "symbol": self.pick(SYMBOLS),
            "window_start": window_start,
            "window_end": window_start + (at(150) - at()),
            "vwap": self.pick(["0.00000001", 100]),
            "price_zscore": self.pick([0, -5, 5, -5.0001]),
            "trade_count": 11,
            "total_volume": 11,
            "is_anomalous": self._chance(0.6),
            "computed_at": self.pick([window_start, self._instant()]),
        }

    def _alert_id(self) -> str:
        return f"alert-{self.pick([0, self.random.randint(1, 90), self.random.randint(1, 90)])}"

    def _alert(self) -> dict:
        return {
            "alert_id": self._alert_id(),
            "symbol": self.pick(SYMBOLS),
            "alert_type": self.pick(["PRICE_ANOMALY", "PRICE_ANOMALY", "WASH_TRADING"]),
            "severity": self.pick(["HIGH"] * 5 + ["CRITICAL", "critical"]),
            "notional_at_alert": self.pick([0, 10.05, 5000]),
            "zscore_at_alert": self.pick([-4, 3.5, 6]),
            "fintrac_reportable": self._chance(0.3),
            "report_reference_id": self.pick([None, "", "RPT-1"]),
            "status": self.pick(STATUSES),
            "reviewed_by": self.pick(OFFICERS),
            "reviewed_at": self.pick(
                [None, self._instant(), self._instant(), at(86_400)]
            ),
            "notes": self.pick([None, "first look"]),
            "created_at": self.pick(
                [self._instant(), at(30 * self.random.randint(-40, 40))]
            ),
        }

    def _action(self) -> dict:
        return {
            "alert_id": self._alert_id(),
            "new_status": self.pick(STATUSES),
            "actor": self.pick([None, *OFFICERS]),
            "report_reference_id": self.pick([None, None, "RPT-2", "RPT-3"]),
            "note": self.pick([None, None, "", "two\nlines"]),
            "acted_at": self._instant(),
        }

    def _audit_event(self) -> dict:
        metadata = {
            "status": self.pick([*STATUSES, 7, None]),
            "symbol": self.pick([*SYMBOLS[7:], 7, None]),
            "context_used": self.pick([True, False, "true", None]),
        }
        return {
            "event_type": self.pick(
                [
                    "ALERT_QUERY",
                    "AI_COMPLIANCE_QUERY",
                    "AI_COMPLIANCE_RESPONSE",
                    "ALERT_STATUS_CHANGE",
                ]
            ),
            "alert_id": self._alert_id(),
            "actor": self.pick([*OFFICERS, "😀" * 100, "a" * 101]),
            "action": f"Response generated ({self.pick([0, 12, 10**9, '١'])} tokens)"
            + self.pick(["", "", "\n"]),
            "metadata": json.dumps(metadata) + self.pick(["", "", "", "}"]),
            "created_at": self._instant(),
        }

    def _request(self) -> dict:
        return {
            "endpoint": self.pick([*ENDPOINTS, "/risk/vwap/"]),
            "symbol": self.pick([None, "éth😀", " BTCUSDT", *SYMBOLS[7:]]),
            "status": self.pick([None, *STATUSES]),
            "row_limit": self.pick([None, -1, 0, 1, 200, 201, 500, 501]),
            "requested_at": self.pick(
                [self._instant(), self._instant(), at(-(10**6)), at(10**6)]
            ),
        }

    def _question(self) -> dict:
        return {
            "question": self.pick(["", ' "Why?" \\ %s {0} $1\n', "😀" * 250]),
            "symbol": self.pick([None, "unknown", *SYMBOLS[7:]]),
            "asked_at": self._instant(),
            "responder": self.pick([None, "assistant"]),
            "output_tokens": self.pick([None, 12]),
            "context_used": self.pick([None, True, False]),
            "answered_at": self.pick([None, self._instant()]),
        }
