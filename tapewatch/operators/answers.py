"""Send grounded prompts to a language model from the executors.

The caller supplies a factory that returns a `LanguageModelClient`. It is called once per task, so the client and
its connections never need to be pickled. `RuleBasedResponder` is the fallback when no model is available.
"""

import re
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple, Protocol

import pandas as pd
from pyspark.sql import DataFrame

from tapewatch.operators.briefing import PROMPT_INSTRUCTION
from tapewatch.primitives.tasks import runs_in_tasks
from tapewatch.settings import DEFAULT_RULE

_ALERT_THRESHOLD = DEFAULT_RULE.alert_threshold
_CRITICAL_THRESHOLD = DEFAULT_RULE.critical_threshold

SYSTEM_PROMPT = (
    "You assist anti-money-laundering officers who watch crypto markets. Answer briefly and only from the data"
    f" in the message. A z-score beyond {_ALERT_THRESHOLD:g} is an anomaly. One beyond {_CRITICAL_THRESHOLD:g} is"
    " critical, and a suspicious transaction report should be considered. Point out what is reportable to FINTRAC."
)

ANSWER_SCHEMA = (
    "question_id bigint, answer string, error string, responder string, input_tokens int, output_tokens int,"
    " context_used boolean, answered_at timestamp"
)


class ModelResponse(NamedTuple):
    answer: str
    input_tokens: int
    output_tokens: int


class LanguageModelClient(Protocol):
    """Interface for language model clients. `complete` is called concurrently and must be thread-safe."""

    name: str

    def complete(
        self, instructions: str, prompt: str, max_tokens: int
    ) -> ModelResponse:
        """Return the response to a single prompt, or raise an exception on failure."""


class RuleBasedResponder:
    """Rule-based fallback that summarises the prompt context and ignores the question. Counts words as tokens."""

    name = "rule-based"

    def complete(
        self, instructions: str, prompt: str, max_tokens: int
    ) -> ModelResponse:
        context = prompt.partition(PROMPT_INSTRUCTION)[0]
        max_zscore = max(
            (
                abs(float(score))
                for score in re.findall(r"Z-Score(?:=|: )(-?[0-9.]+)", context)
            ),
            default=0,
        )
        if max_zscore > _CRITICAL_THRESHOLD:
            summary = f"The largest z-score, {max_zscore:.2f}, is critical; consider a suspicious transaction report."
        elif max_zscore > _ALERT_THRESHOLD:
            summary = f"The largest z-score, {max_zscore:.2f}, is anomalous."
        else:
            summary = "No z-score is anomalous."
        words = f"{summary} Reportable among the recent alerts: {context.count('Reportable: True')}.".split()
        words = words[:max_tokens]
        return ModelResponse(
            " ".join(words), len(instructions.split()) + len(prompt.split()), len(words)
        )


def answer_prompts(
    prompts: DataFrame,
    connect: Callable[[], LanguageModelClient] = RuleBasedResponder,
    max_tokens: int = 1_000,
    num_tasks: int | None = None,
    calls_per_task: int = 4,
    max_attempts: int = 3,
    first_wait_seconds: float = 1.0,
) -> DataFrame:
    """Return one response per `question_id`, with token counts. Persist the result: recomputing it repeats the calls.

    At most `num_tasks` * `calls_per_task` calls run concurrently. Failed calls are retried with exponential backoff.
    If all attempts fail, the row has an `error` instead of an answer and the job continues.
    """
    if max_attempts < 1:
        raise ValueError(f"attempts must be at least 1, got {max_attempts}")
    waits = [0.0] + [first_wait_seconds * 2**retry for retry in range(max_attempts - 1)]
    answer_partition = partial(
        _answer_batches,
        connect=connect,
        max_tokens=max_tokens,
        threads=calls_per_task,
        waits=waits,
    )
    # Runtime depends on call latency rather than data size, so spread even a small input across all cores.
    num_tasks = num_tasks or prompts.sparkSession.sparkContext.defaultParallelism
    return (
        prompts.select("question_id", "prompt")
        .repartition(num_tasks, "question_id")
        .mapInPandas(answer_partition, ANSWER_SCHEMA)
    )


@runs_in_tasks
def _answer_batches(
    batches: Iterator[pd.DataFrame],
    connect: Callable[[], LanguageModelClient],
    max_tokens: int,
    threads: int,
    waits: list[float],
) -> Iterator[pd.DataFrame]:
    client = connect()

    def complete_with_retries(prompt: str) -> dict:
        result = dict.fromkeys(ModelResponse._fields)
        for wait in waits:
            if wait:
                time.sleep(wait)
            try:
                result.update(
                    zip(
                        ModelResponse._fields,
                        client.complete(SYSTEM_PROMPT, prompt, max_tokens),
                    ),
                    error=None,
                )
                break
            except Exception as error:
                result["error"] = f"{type(error).__name__}: {error}"
        return {
            **result,
            "context_used": result["error"] is None,
            "answered_at": pd.Timestamp.now("UTC"),
        }

    with ThreadPoolExecutor(threads) as pool:
        for batch in batches:
            responses = pd.DataFrame(pool.map(complete_with_retries, batch["prompt"]))
            yield responses.assign(
                question_id=batch["question_id"].to_numpy(), responder=client.name
            )
