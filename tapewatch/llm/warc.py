"""Read and write WARC web archives as a chunk table, with one row per payload chunk of each record.

Payloads move between the JVM, Python and storage only in chunks, so a record can be far larger than a row or a
task's memory. Each chunk read carries the running SHA-256 of the payload, so the last chunk holds the full payload
digest and no reassembly is needed to compute it.

Tasks open the archives through `pyarrow.fs`, so they must be on a filesystem that it supports.
"""

from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewatch.llm.staging import broadcast_if_small, stage
from tapewatch.llm.warc_files import read_warc_file, whole_records, write_warc_files
from tapewatch.primitives.groups import join_group_summary
from tapewatch.sources.files import Folder

CHUNK_BYTES = 2**20

_ARCHIVE_SCHEMA = "archive string, n_records long, n_bytes long"
_CHUNK_SCHEMA = """
    archive string, record_no long, record_id string, headers map<string, string>, http_head string, raw_head binary,
    chunk_no long, is_last boolean, data binary, bytes_so_far long, digest_so_far string
"""
_BATCH_BYTES = 2**22
_BATCH_ROWS = 2**10
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def build_page_records(
    pages: DataFrame, captured_at: datetime | None = None, min_revisit_bytes: int = 100
) -> DataFrame:
    """Build a WARC record, as `head` and `payload` columns, for each row of `pages(page_id, url, html)`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` gets the response
    record and the rest become revisit records with no payload. Null html is treated as empty, a null or empty URL
    becomes `about:blank`, and a page with a null id is always a response. Duplicate rows produce duplicate records.
    Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    captures = captures.withColumn("digest", F.sha2("payload", 256))
    candidates = stage(
        captures.where(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    originals = candidates.groupBy("digest").agg(F.min("page_id").alias("original"))
    revisits = stage(
        join_group_summary(candidates, originals, ["digest"]).where(
            F.col("page_id") != F.col("original")
        )
    )

    is_revisit = F.col("original").isNotNull()
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.length("payload"),
    }
    http_header = _format_header_block("HTTP/1.1 200 OK", http_fields)
    stored_payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _target_uri(F.col("url")),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(http_header).cast("long") + F.length(stored_payload),
    }
    return captures.join(
        broadcast_if_small(revisits), ["page_id", "digest"], "left"
    ).select(
        F.concat(_format_header_block("WARC/1.1", warc_fields), http_header).alias(
            "head"
        ),
        stored_payload.alias("payload"),
    )


def write_archives(
    records: DataFrame,
    folder: str,
    chunk_bytes: int = CHUNK_BYTES,
    file_bytes: int = 10**9,
    gzip_level: int = 3,
) -> DataFrame:
    """Eagerly write `records(head, payload)` to `folder` and return a manifest of `archive`, `n_records`, `n_bytes`.

    Files roll over after the record that reaches `file_bytes`. File names are unique per call, so existing files are
    never overwritten, while a retried task replaces its own output. Empty input writes no files.
    """
    # Chunk 0 holds the headers; the payload starts at chunk 1.
    chunk_no = F.col("chunk_no")
    last_chunk_no = F.ceil(F.length("payload") / chunk_bytes).cast("int")
    payload_chunk = F.substr(
        "payload", (chunk_no - 1) * chunk_bytes + 1, F.lit(chunk_bytes)
    )
    chunks = records.select(
        "head",
        "payload",
        F.explode(F.sequence(F.lit(0), last_chunk_no)).alias("chunk_no"),
    ).select(
        F.when(chunk_no == 0, F.col("head").cast("binary"))
        .otherwise(payload_chunk)
        .alias("data"),
        (chunk_no == last_chunk_no).alias("is_last"),
    )
    return _write_partitions(chunks, folder, file_bytes, gzip_level)


def write_chunks(
    chunks: DataFrame, folder: str, file_bytes: int = 10**9, gzip_level: int = 3
) -> DataFrame:
    """Copy a chunk table's records byte for byte into new archives and return a manifest like `write_archives`.

    Use this to filter or repack archives whose records are too large for one row. Chunks may be in any order: they
    are repartitioned by record, sorted and streamed. Duplicate chunks are written once. Other columns are ignored, as
    are chunks with a null key, data or `is_last`. A missing chunk fails the job with an error that identifies it.
    """
    record_key = ["archive", "record_no"]
    valid_chunks = chunks.select(
        *record_key, "chunk_no", F.concat("raw_head", "data").alias("data"), "is_last"
    ).dropna()
    sorted_chunks = valid_chunks.repartition(*record_key).sortWithinPartitions(
        *record_key, "chunk_no"
    )
    return _write_partitions(
        sorted_chunks, folder, file_bytes, gzip_level, whole_records
    )


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the files listed in `archives(archive)` into a chunk table, using one task per file.

    `headers` holds the WARC fields with lowercased names. `data` holds only the payload: HTTP headers are split off,
    and content and transfer encodings are not decoded. A record's first chunk has the raw WARC and HTTP headers in
    `raw_head`. Null and duplicate paths are ignored. A corrupt file fails the job with an error that names it.
    """
    schema = _ddl_to_arrow_schema(_CHUNK_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (
            archive for batch in batches for archive in batch["archive"].to_pylist()
        ):
            for chunk in read_warc_file(archive, chunk_bytes):
                rows.append(chunk)
                buffered_bytes += (
                    len(chunk["data"])
                    + len(chunk["http_head"])
                    + len(chunk["raw_head"])
                )
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    paths = archives.select("archive").dropna()
    return (
        paths.repartitionByRange(max(paths.count(), 1), "archive")
        .distinct()
        .mapInArrow(read_partition, _CHUNK_SCHEMA)
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record in a chunk table, with the payload size and digest computed during the read.

    A revisit gets its size, digest and `refers_to` page id from the referenced record, or nulls if that is missing.
    """
    headers = F.col("headers")
    records = stage(
        chunks.where("is_last").select(
            "archive",
            "record_id",
            headers["warc-type"].alias("record_type"),
            headers["warc-target-uri"].alias("url"),
            headers["warc-page-id"].try_cast("long").alias("page_id"),
            headers["warc-refers-to"].alias("original_id"),
            F.col("bytes_so_far").alias("payload_bytes"),
            F.col("digest_so_far").alias("payload_digest"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    original = F.struct(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    originals = (
        records.where(~is_revisit & F.col("record_id").isNotNull())
        .groupBy(F.col("record_id").alias("original_id"))
        .agg(F.min(original).alias("original"))
        .select("original_id", "original.*")
    )
    revisits = records.where(is_revisit).drop("payload_bytes", "payload_digest")
    resolved = join_group_summary(revisits, originals, ["original_id"], "left")
    return (
        records.where(~is_revisit)
        .unionByName(resolved, allowMissingColumns=True)
        .drop("original_id")
    )


def _write_partitions(
    chunks: DataFrame,
    folder: str,
    file_bytes: int,
    gzip_level: int,
    to_chunks: Callable[[Iterator], Iterator] = iter,
) -> DataFrame:
    """Stream each partition to its own files. `to_chunks` converts the rows to `(data, is_last)` tuples."""
    target = Folder(chunks.sparkSession, folder)
    target.create()
    path_prefix = f"{target.qualified_path.removeprefix('file:')}/{uuid4().hex[:12]}"
    schema = _ddl_to_arrow_schema(_ARCHIVE_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            tuple(value.as_py() for value in row)
            for batch in batches
            for row in zip(*batch.columns)
        )
        files = write_warc_files(
            to_chunks(rows),
            f"{path_prefix}-{TaskContext.get().partitionId():06}",
            file_bytes,
            gzip_level,
        )
        yield pa.RecordBatch.from_pylist(files, schema)

    return stage(chunks.mapInArrow(write_partition, _ARCHIVE_SCHEMA))


def _format_header_block(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block, including the terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _record_id(page_id_col: str) -> Column:
    """Build a deterministic name-based UUID, so revisits can reference their response and retries reuse the ids."""
    md5_hex = F.md5(F.concat_ws(":", F.col(page_id_col).cast("string"), "digest"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
