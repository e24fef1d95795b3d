"""Jobs that build prompts for analysts' questions and generate answers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.operators import briefing
from tapewatch.operators.answers import (
    ANSWER_SCHEMA,
    LanguageModelClient,
    RuleBasedResponder,
    answer_prompts,
)
from tapewatch.operators.audit import build_question_events, build_response_events
from tapewatch.operators.live_values import build_cache
from tapewatch.schemas import AML_ALERTS, ANALYST_QUESTIONS, RISK_SIGNALS, SIGNAL_EVENTS
from tapewatch.sources.compliance_store import ComplianceStore
from tapewatch.sources.scratch import materialize, resolve_output_folder
from tapewatch.sources.stores import AppendTable
from tapewatch.sources.tables import read_if_available, read_table


def context_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the live dashboard as the first section of the briefing, or a fallback message if it is unavailable."""
    signals = read_if_available(spark, data_dir, SIGNAL_EVENTS)
    if signals is None:
        return spark.range(1).select(
            F.lit(briefing.DASHBOARD_UNAVAILABLE_MESSAGE).alias("block")
        )
    return briefing.render_dashboard_section(build_cache(signals))


def context_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the ten latest stored signals for each question's symbol as a section of the briefing."""
    questions = read_table(spark, data_dir, ANALYST_QUESTIONS)
    signals = read_table(spark, data_dir, RISK_SIGNALS)
    return briefing.with_signal_section(questions, signals).select(
        "question_id", "signal_count", "block"
    )


def context_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the ten latest alerts as the last section of the briefing."""
    return briefing.render_alert_section(read_table(spark, data_dir, AML_ALERTS))


def analyst_prompts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each question to the audit log and build its prompt from whichever of the three sources are available."""
    questions = read_table(spark, data_dir, ANALYST_QUESTIONS)
    ComplianceStore(resolve_output_folder(spark, output_dir)).log(
        build_question_events(questions)
    )
    live_signals, signals, alerts = (
        read_if_available(spark, data_dir, schema)
        for schema in (SIGNAL_EVENTS, RISK_SIGNALS, AML_ALERTS)
    )
    return briefing.assemble_prompts(
        questions,
        None if live_signals is None else build_cache(live_signals),
        signals,
        alerts,
    )


def analyst_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    client_factory: Callable[[], LanguageModelClient] = RuleBasedResponder,
) -> DataFrame:
    """Send each prompt to a model, store the answer and token counts, and audit-log the question and response.

    Questions that already have an answer are skipped. If every call for a question fails, it is returned with its
    `error`, appended to `failures` and retried on the next run. `client_factory` defaults to a rule-based stub.
    """
    folder = resolve_output_folder(spark, output_dir)
    answers = AppendTable(folder / "answers", ANSWER_SCHEMA)
    unanswered = analyst_prompts(spark, data_dir, folder.path).join(
        answers.read(), "question_id", "left_anti"
    )
    responses = materialize(answer_prompts(unanswered, client_factory))
    failures = responses.filter(F.col("error").isNotNull())
    answers.append(responses.filter(F.col("error").isNull()), ["question_id"])
    AppendTable(folder / "failures", ANSWER_SCHEMA).append(failures)
    ComplianceStore(folder).log(build_response_events(answers.read()))
    return answers.read().unionByName(failures)
