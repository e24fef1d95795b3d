"""Tests for analyst prompts and answers. All questions and model responses are synthetic."""

import pytest

from tapewatch.operators.answers import answer_prompts
from tapewatch.plans.analyst import jobs
from tapewatch.schemas import AUDIT_LOG
from tapewatch.sources.tables import read_table
from tests.tables import at, values, write_tables

QUESTIONS = [{"question": "Anything odd?", "symbol": "btcusdt"}]


@pytest.fixture
def data(spark, tmp_path):
    return write_tables(
        tmp_path,
        analyst_questions=QUESTIONS,
        signal_events=[
            {
                "vwap": 1e7,
                "price_zscore": -0.00001,
                "is_anomalous": True,
                "computed_at": at(300),
            },
            {"symbol": "ETHUSDT", "vwap": 1.0, "computed_at": at(0)},
        ],
        risk_signals=[
            {"vwap": "0.00000001", "price_zscore": -5.5, "window_end": at(30, 500)}
        ],
        aml_alerts=[{"fintrac_reportable": True}],
    )


def test_renders_full_prompt(spark, data):
    assert values(jobs.analyst_prompts(spark, data), "prompt")[0].split("\n") == [
        "Here is the current live market risk and compliance data:",
        "",
        "=== LIVE MARKET RISK SIGNALS ===",
        "BTCUSDT: VWAP=10000000.00000000, Z-Score=0.0000",
        "ETHUSDT: VWAP=None, Z-Score=None",
        "SOLUSDT: VWAP=None, Z-Score=None",
        "XRPUSDT: VWAP=None, Z-Score=None",
        "Active Alerts: 1",
        "",
        "=== RECENT RISK SIGNALS ===",
        "Symbol: BTCUSDT | VWAP: 0.00000001 | Price Z-Score: -5.5000 | Anomalous: None"
        " | Window: 2025-03-09 00:00:00+00:00 to 2025-03-09 00:00:30.000500+00:00",
        "",
        "=== ACTIVE AML ALERTS ===",
        "Alert: PRICE_ANOMALY | Symbol: BTCUSDT | Severity: HIGH | FINTRAC Reportable: True | Status: None",
        "",
        "Based on this live data, please answer the following compliance question:",
        "",
        "Anything odd?",
    ]


def test_context_falls_back_when_sources_are_unavailable(spark, tmp_path):
    data_dir = write_tables(tmp_path, analyst_questions=QUESTIONS, aml_alerts=[])
    (tmp_path / "signal_events.parquet").write_text("not Parquet")
    assert values(jobs.context_dashboard(spark, data_dir), "block") == [
        "Live signals: temporarily unavailable"
    ]
    assert values(jobs.analyst_prompts(spark, data_dir), "context") == [
        "Live signals: temporarily unavailable\n\nNo AML alerts currently active."
    ]


def test_question_is_answered_and_audited_once(spark, data, tmp_path):
    class NeverCalledModel:
        name = "second model"

    output_dir = str(tmp_path / "out")
    jobs.analyst_answers(spark, data, output_dir)
    answers_df = jobs.analyst_answers(spark, data, output_dir, NeverCalledModel)
    [(answer, responder, tokens)] = values(
        answers_df, "answer", "responder", "output_tokens"
    )
    assert responder == "rule-based"
    assert "5.50, is critical" in answer and answer.endswith("alerts: 1.")
    assert values(read_table(spark, output_dir, AUDIT_LOG), "actor", "action") == [
        ("compliance-analyst", "Query: Anything odd?"),
        ("rule-based", f"Response generated ({tokens} tokens)"),
    ]


def test_failed_question_is_retried_on_next_run(spark, data, tmp_path):
    class UnreachableModel:
        name = "unreachable"

        def complete(self, instructions, prompt, max_tokens):
            raise ConnectionError("made-up outage")

    output_dir = str(tmp_path / "out")
    failed_df = jobs.analyst_answers(spark, data, output_dir, UnreachableModel)
    assert values(failed_df, "answer", "error") == [
        (None, "ConnectionError: made-up outage")
    ]
    assert values(
        jobs.analyst_answers(spark, data, output_dir), "responder", "error"
    ) == [("rule-based", None)]
    assert values(read_table(spark, output_dir, AUDIT_LOG), "actor") == [
        "compliance-analyst",
        "rule-based",
    ]
    assert values(spark.read.parquet(f"{output_dir}/failures"), "responder") == [
        "unreachable"
    ]


def test_failed_calls_are_retried_without_failing_the_job(spark):
    class FlakyModel:
        name = "flaky"

        def __init__(self):
            self.seen = set()

        def complete(self, instructions, prompt, max_tokens):
            if prompt == "hopeless" or prompt not in self.seen:
                self.seen.add(prompt)
                raise TimeoutError("no reply")
            return prompt.upper(), 3, max_tokens

    prompts_df = spark.createDataFrame(
        [(1, "fine"), (2, "hopeless")], "question_id bigint, prompt string"
    )
    responses_df = answer_prompts(
        prompts_df, FlakyModel, max_tokens=9, first_wait_seconds=0.001
    )
    assert values(
        responses_df, "question_id", "answer", "output_tokens", "context_used", "error"
    ) == [
        (1, "FINE", 9, True, None),
        (2, None, None, False, "TimeoutError: no reply"),
    ]
