"""Render live values, recent signals and recent alerts as the prompt context for an analyst's question.

The context is selected by recency and the question's symbol only, never by the question text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.text import (
    format_decimal,
    format_fixed_point,
    format_boolean,
    render_template,
)
from tapewatch.functions.times import format_iso_timestamp
from tapewatch.operators.listings import RANK_COLUMN, order_newest_first
from tapewatch.operators.live_values import active_alerts, is_live, build_entry_struct
from tapewatch.operators.requests import UNFILTERED_SCOPE, normalize_scope
from tapewatch.primitives.groups import join_group_summary, top_n_per_key
from tapewatch.settings import CACHE_TTL_SECONDS, HEADLINE_SYMBOLS

MAX_LINES_PER_SECTION = 10

# Text and templates for the context and prompt, grouped by section.
DASHBOARD_HEADING = "=== LIVE MARKET RISK SIGNALS ==="
DASHBOARD_LINE_TEMPLATE = "{symbol}: VWAP={vwap}, Z-Score={zscore}"
ALERT_COUNT_LINE_TEMPLATE = "Active Alerts: {active_alerts}"
DASHBOARD_UNAVAILABLE_MESSAGE = "Live signals: temporarily unavailable"
SIGNALS_HEADING = "=== RECENT RISK SIGNALS ==="
SIGNAL_LINE_TEMPLATE = (
    "Symbol: {symbol} | VWAP: {vwap} | Price Z-Score: {price_zscore} | Anomalous: {is_anomalous}"
    " | Window: {window_start} to {window_end}"
)
NO_SIGNALS_MESSAGE = "No risk signals in database yet."
ALERTS_HEADING = "=== ACTIVE AML ALERTS ==="
ALERT_LINE_TEMPLATE = (
    "Alert: {alert_type} | Symbol: {symbol} | Severity: {severity}"
    " | FINTRAC Reportable: {fintrac_reportable} | Status: {status}"
)
NO_ALERTS_MESSAGE = "No AML alerts currently active."
PROMPT_PREAMBLE = "Here is the current live market risk and compliance data:"
PROMPT_INSTRUCTION = (
    "Based on this live data, please answer the following compliance question:"
)


def render_dashboard_section(
    cache: DataFrame,
    symbols: Sequence[str] = HEADLINE_SYMBOLS,
    ttl_seconds: int = CACHE_TTL_SECONDS,
) -> DataFrame:
    """Return a single row whose `block` lists the live values for `symbols` and the active alert count."""
    entries = [
        F.max(F.when(F.col("symbol") == symbol, build_entry_struct()))
        for symbol in symbols
    ]
    summary = cache.agg(
        F.array(*entries).alias("entries"),
        F.max("updated_at").alias("now"),
        active_alerts(),
    )

    def render_line(symbol: Column, entry: Column) -> Column:
        live_entry = F.when(
            is_live(entry["updated_at"], F.col("now"), ttl_seconds), entry
        )
        formatted_values = {
            "vwap": format_fixed_point(live_entry["vwap"], 8),
            "zscore": format_fixed_point(live_entry["zscore"], 4),
        }
        return render_template(
            DASHBOARD_LINE_TEMPLATE, symbol=symbol, **formatted_values
        )

    lines = F.zip_with(F.lit(list(symbols)), "entries", render_line)
    return summary.select(
        F.concat_ws(
            "\n",
            F.lit(DASHBOARD_HEADING),
            lines,
            render_template(ALERT_COUNT_LINE_TEMPLATE),
        ).alias("block")
    )


def with_signal_section(questions: DataFrame, signals: DataFrame) -> DataFrame:
    """Add `signal_count` and a `block` of the latest signals for each question's symbol, or all symbols if unset.

    Each block is rendered once per symbol, regardless of how many questions use it.
    """
    sort_order = order_newest_first("computed_at")
    latest_per_symbol = top_n_per_key(
        signals.filter(F.col("symbol") != UNFILTERED_SCOPE),
        ["symbol"],
        sort_order,
        MAX_LINES_PER_SECTION,
        RANK_COLUMN,
    )
    latest_overall = signals.orderBy(*sort_order).limit(MAX_LINES_PER_SECTION)
    line = render_template(
        SIGNAL_LINE_TEMPLATE,
        vwap=format_decimal("vwap"),
        price_zscore=format_decimal("price_zscore"),
        is_anomalous=format_boolean("is_anomalous"),
        window_start=format_iso_timestamp("window_start", separator=" "),
        window_end=format_iso_timestamp("window_end", separator=" "),
    )
    sections = (
        latest_per_symbol.select(*signals.columns, F.col("symbol").alias("scope"))
        .unionByName(latest_overall.withColumn("scope", F.lit(UNFILTERED_SCOPE)))
        .groupBy("scope")
        .agg(
            F.count("*").cast("int").alias("signal_count"),
            _render_section(SIGNALS_HEADING, line, "computed_at"),
        )
    )
    scoped_questions = questions.withColumn("scope", normalize_scope("symbol"))
    joined_df = join_group_summary(scoped_questions, sections, ["scope"], "left").drop(
        "scope"
    )
    return joined_df.fillna({"signal_count": 0, "block": NO_SIGNALS_MESSAGE})


def render_alert_section(alerts: DataFrame) -> DataFrame:
    """Return a single row with `alert_count` and a `block` of the latest alerts, regardless of status or symbol."""
    line = render_template(
        ALERT_LINE_TEMPLATE, fintrac_reportable=format_boolean("fintrac_reportable")
    )
    return (
        alerts.orderBy(*order_newest_first("created_at"))
        .limit(MAX_LINES_PER_SECTION)
        .agg(
            F.count("*").cast("int").alias("alert_count"),
            _render_section(ALERTS_HEADING, line, "created_at"),
        )
        .withColumn(
            "block",
            F.when(F.col("alert_count") > 0, F.col("block")).otherwise(
                NO_ALERTS_MESSAGE
            ),
        )
    )


def assemble_prompts(
    questions: DataFrame,
    cache: DataFrame | None,
    signals: DataFrame | None,
    alerts: DataFrame | None,
) -> DataFrame:
    """Build the `context` and `prompt` for each question. Sources passed as None are unavailable and are skipped."""
    sections = [
        (
            F.lit(DASHBOARD_UNAVAILABLE_MESSAGE)
            if cache is None
            else render_dashboard_section(cache).scalar()
        )
    ]
    if signals is not None:
        questions = with_signal_section(questions, signals)
        sections.append(F.col("block"))
    if alerts is not None:
        sections.append(render_alert_section(alerts).select("block").scalar())
    prompt = F.concat_ws(
        "\n\n", F.lit(PROMPT_PREAMBLE), "context", F.lit(PROMPT_INSTRUCTION), "question"
    )
    return questions.withColumn("context", F.concat_ws("\n\n", *sections)).select(
        "question_id", "context", prompt.alias("prompt")
    )


def _render_section(heading: str, line: Column, timestamp_col: str) -> Column:
    """Aggregate a small group of rows into a section: the heading followed by one line per row, newest first."""
    lines = F.sort_array(
        F.collect_list(F.struct(timestamp_col, "id", line.alias("line"))), asc=False
    )["line"]
    return F.concat_ws("\n", F.lit(heading), lines).alias("block")
