"""Build a hash chain over the audit log to make it tamper-evident.

Each hourly digest is a single SHA-256 over the ordered event digests, so it cannot be parallelised. The preceding
steps run in parallel: hashing the events and, for large hours, sorting the digests and concatenating them into chunks.
A single task then only has to stream an hour's chunks through the hash. The chain itself has one small row per hour.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.times import SECONDS_PER_HOUR, floor_to_multiple
from tapewatch.primitives.groups import transform_by_group_size
from tapewatch.primitives.tasks import runs_in_tasks
from tapewatch.schemas import AUDIT_LOG

_GENESIS_HASH = "0" * 64
_EVENTS_PER_CHUNK = 100
_HOUR_SCHEMA = "hour bigint, events bigint, hour_digest string"


def event_digest() -> Column:
    """Return an event's SHA-256. Fields are length-prefixed so that moving text between them changes the digest."""
    fields = [
        F.unix_micros(name) if name == "created_at" else F.col(name)
        for name in AUDIT_LOG.columns
    ]
    string_fields = (field.cast("string") for field in fields)
    prefixed_fields = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in string_fields
    )
    return F.sha2(
        F.concat(*(F.coalesce(text, F.lit("-")) for text in prefixed_fields)), 256
    )


def build_hash_chain(audit_log: DataFrame) -> DataFrame:
    """Return the event count, hourly digest and cumulative chain digest for each UTC hour that has events."""
    hour = floor_to_multiple(F.unix_seconds("created_at"), SECONDS_PER_HOUR)
    digests = audit_log.select(
        hour.alias("hour"),
        "id",
        event_digest().alias("digests"),
        F.lit(1).alias("events"),
    )

    def chunk_digests(large_hours_df: DataFrame) -> DataFrame:
        sorted_df = large_hours_df.repartitionByRange(
            "hour", "id"
        ).sortWithinPartitions("hour", "id")
        return sorted_df.mapInPandas(_concat_digest_chunks, digests.schema)

    return (
        transform_by_group_size(
            digests, ["hour"], small=lambda df: df, large=chunk_digests
        )
        .repartition("hour")
        .sortWithinPartitions("hour", "id")
        .mapInPandas(_compute_hourly_digests, _HOUR_SCHEMA)
        .repartition(1)
        .sortWithinPartitions("hour")
        .mapInPandas(_chain_hourly_digests, f"{_HOUR_SCHEMA}, chain_digest string")
        .select(
            F.timestamp_seconds("hour").alias("hour_start"),
            "events",
            "hour_digest",
            "chain_digest",
        )
    )


@runs_in_tasks
def _concat_digest_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        chunks = batch.groupby(["hour", batch.index // _EVENTS_PER_CHUNK])
        yield chunks.agg(
            {"id": "first", "digests": "".join, "events": "sum"}
        ).reset_index("hour")


@runs_in_tasks
def _compute_hourly_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    batch_groups = (
        group for batch in batches for group in batch.groupby("hour", sort=False)
    )
    hourly_rows = []
    for hour, hour_groups in groupby(batch_groups, key=itemgetter(0)):
        hasher, event_count = hashlib.sha256(), 0
        for _, chunks in hour_groups:
            hasher.update("".join(chunks["digests"]).encode())
            event_count += int(chunks["events"].sum())
        hourly_rows.append(
            {"hour": hour, "events": event_count, "hour_digest": hasher.hexdigest()}
        )
    if hourly_rows:
        yield pd.DataFrame(hourly_rows)


@runs_in_tasks
def _chain_hourly_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    chain_digest = _GENESIS_HASH
    for batch in batches:
        chain_digests = []
        for hour_digest in batch["hour_digest"]:
            chain_digest = hashlib.sha256(
                (chain_digest + hour_digest).encode()
            ).hexdigest()
            chain_digests.append(chain_digest)
        yield batch.assign(chain_digest=chain_digests)
