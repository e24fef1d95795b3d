"""Recovery drill that replays recorded messages to verify that the scoring job recovers from a sink outage."""

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tapewatch.settings import DEFAULT_RULE, ScoringRule
from tapewatch.sources.files import Folder
from tapewatch.sources.topics import Topic
from tapewatch.streaming.runner import MAX_ROWS_PER_TRIGGER, ReplaySource, Recording
from tapewatch.streaming.scoring import AnomalySink, ScoringJob

log = logging.getLogger(__name__)

_OUTAGE_MESSAGE = "the signal topic is down for a recovery drill"


class _UnreachableTopic:
    def publish(self, messages: DataFrame, batch_id: int) -> None:
        raise ConnectionError(_OUTAGE_MESSAGE)


def simulate_outage(
    folder: Folder,
    recording: Recording,
    signal_topic: Topic,
    anomaly_sink: AnomalySink,
    rule: ScoringRule = DEFAULT_RULE,
    max_per_trigger: int = MAX_ROWS_PER_TRIGGER,
) -> ScoringJob:
    """Score a recording in three runs, with the signal topic unavailable during the second.

    The first batch of that run writes its anomalies but is not committed, and the job stops with the remaining
    input unread. After the restart, both outputs must match those of an uninterrupted run.
    """
    source = ReplaySource(folder, recording, max_per_trigger=max_per_trigger, runs=3)
    job, failing_job = (
        ScoringJob(folder, topic, anomaly_sink, rule)
        for topic in (signal_topic, _UnreachableTopic())
    )
    for run_index in source.deliveries():
        try:
            (failing_job if run_index == 1 else job).start(
                *source.streams()
            ).awaitTermination()
        except StreamingQueryException as error:
            if _OUTAGE_MESSAGE not in str(error):
                raise
            log.warning(
                "the job stopped as planned and is restarted: %s", _OUTAGE_MESSAGE
            )
    job.finish()
    return job
