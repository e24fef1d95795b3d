"""Thresholds, limits and constants shared across jobs."""

from dataclasses import dataclass

WINDOW_SECONDS = 30
CACHE_TTL_SECONDS = 300
ALLOWED_LATENESS_SECONDS = 600

# Number of most recent alerts included in the executive summary.
SUMMARY_ALERT_LIMIT = 1_000

TRADE_TOPIC = "raw-trades"
SIGNAL_TOPIC = "market-risk-signals"

# Symbols listed at the top of every analyst briefing, in display order.
HEADLINE_SYMBOLS = ("BTCUSDT", "ETHUSDT", "SOLUSDT", "XRPUSDT")

# Alert statuses. STR_FILED means that a suspicious transaction report was filed with the regulator.
REVIEW_QUEUES = ("OPEN", "UNDER_REVIEW", "ESCALATED", "STR_FILED")
ALERT_STATUSES = (*REVIEW_QUEUES, "CLOSED")


@dataclass(frozen=True)
class ScoringRule:
    """The baseline window for scoring a trade, and the z-score thresholds above which it is HIGH or CRITICAL."""

    window_seconds: int = WINDOW_SECONDS
    alert_threshold: float = 3.0
    critical_threshold: float = 5.0

    def __post_init__(self) -> None:
        if self.window_seconds <= 0:
            raise ValueError(
                f"window_seconds must be positive, got {self.window_seconds}"
            )
        if not 0 <= self.alert_threshold <= self.critical_threshold:
            raise ValueError(
                "thresholds must satisfy 0 <= alert_threshold <= critical_threshold"
            )


@dataclass(frozen=True)
class ListLimit:
    """The default and maximum row limits for a list query."""

    default: int
    maximum: int

    def check(self, limit: int) -> int:
        """Validate and return `limit`. Raises if it is out of range, since silent truncation would be misleading."""
        if not 0 <= limit <= self.maximum:
            raise ValueError(f"limit must be between 0 and {self.maximum}, got {limit}")
        return limit


DEFAULT_RULE = ScoringRule()
SIGNAL_LIST_LIMIT = ListLimit(default=50, maximum=500)
ALERT_LIST_LIMIT = ListLimit(default=50, maximum=200)
AUDIT_LIST_LIMIT = ListLimit(default=100, maximum=1000)
