"""Test WARC reading and writing. All pages and corrupt archives are synthetic."""

import gzip
import os
import tracemalloc
from datetime import UTC, datetime
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tapewatch.llm import warc
from tapewatch.llm.warc_files import (
    to_arrow_location,
    read_warc_file,
    whole_records,
    write_warc_files,
)
from tests.tables import values

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né\x00" * 4


def digest(text):
    return sha256((text or "").encode()).hexdigest()


def test_round_trips_edge_case_pages(spark, tmp_path):
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.invalid/x y\r\nWARC-Type: revisit", "x" * 99),
        (4, "http://a.invalid/é", "x" * 99),
        (5, "http://a.invalid/", "é" * 50),
        (-6, "http://a.invalid/", "é" * 50),
        (7, "http://a.invalid/", WARC_LIKE_PAYLOAD),
        (7, "http://a.invalid/", WARC_LIKE_PAYLOAD),
        (8, "http://a.invalid/", WARC_LIKE_PAYLOAD),
        (9, "http://a.invalid/", "😀" * 1_000_000),
        (None, "http://a.invalid/", "é" * 50),
    ]
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA).withColumns(
        dict.fromkeys(["payload", "digest"], F.lit("stale"))
    )
    archives_df = warc.write_archives(
        warc.build_page_records(pages_df),
        str(tmp_path),
        chunk_bytes=99_999,
        file_bytes=1,
    )
    index_df = warc.build_record_index(warc.read_chunks(archives_df.union(archives_df)))
    revisits = {5: ("revisit", -6), 8: ("revisit", 7)}
    expected = [
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            *revisits.get(page_id, ("response", None)),
        )
        for page_id, _, html in sorted(pages, key=lambda row: (row[0] is None, row[0]))
    ]
    assert (
        values(
            index_df,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
        == expected
    )
    assert values(index_df.filter("page_id IN (1, 3)"), "url") == [
        "about:blank",
        "http://a.invalid/x%20y%0D%0AWARC-Type:%20revisit",
    ]
    assert values(archives_df, "n_records") == [1] * len(pages)
    assert sorted(map(str, tmp_path.iterdir())) == values(archives_df, "archive")


def test_file_format_and_cumulative_chunk_digests(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "http://a.invalid/", "abcdefgh")], PAGES_SCHEMA
    )
    records_df = warc.build_page_records(
        pages_df, datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)
    )
    archives_df = warc.write_archives(records_df, str(tmp_path), chunk_bytes=5)
    chunks_df = warc.read_chunks(archives_df, chunk_bytes=3)
    assert values(
        chunks_df, "chunk_no", "data", "is_last", "bytes_so_far", "digest_so_far"
    ) == [
        (0, b"abc", False, 3, digest("abc")),
        (1, b"def", False, 6, digest("abcdef")),
        (2, b"gh", True, 8, digest("abcdefgh")),
    ]
    assert gzip.decompress(
        Path(*values(archives_df, "archive")).read_bytes()
    ).decode().split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        f"WARC-Record-ID: {values(chunks_df, 'record_id')[0]}",
        "WARC-Date: 2025-01-02T03:04:05Z",
        "WARC-Target-URI: http://a.invalid/",
        "WARC-Page-ID: 1",
        f"WARC-Payload-Digest: sha256:{digest('abcdefgh')}",
        "Content-Type: application/http; msgtype=response",
        "Content-Length: 86",
        "",
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: 8",
        *("", "abcdefgh", "", ""),
    ]


def test_copies_selected_records_byte_for_byte_from_shuffled_and_duplicate_chunks(
    spark, tmp_path
):
    def make_record(record_type, payload):
        headers = f"WARC-Type: {record_type}\r\nWARC-Concurrent-To: <urn:a>\r\nWARC-Concurrent-To: <urn:b>"
        return (
            f"WARC/1.0\r\n{headers}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
            + payload
            + b"\r\n\r\n"
        )

    expected = [
        make_record("resource", bytes(range(256)) * 40),
        make_record("resource", b""),
    ]
    (tmp_path / "in.warc").write_bytes(
        expected[0] + make_record("request", b"GET") + expected[1]
    )
    chunks_df = warc.read_chunks(
        spark.range(1).select(F.lit(f"file:{tmp_path}/in.warc").alias("archive")), 100
    )
    selected_df = chunks_df.filter("headers['warc-type'] = 'resource'").withColumn(
        "head", F.lit("stale")
    )
    duplicated_df = selected_df.union(selected_df).union(
        selected_df.withColumn("data", F.lit(None).cast("binary"))
    )
    archives_df = warc.write_chunks(
        duplicated_df.repartition(5, "chunk_no"), str(tmp_path / "out"), file_bytes=1
    )
    assert sorted(
        gzip.decompress(Path(path).read_bytes())
        for path in values(archives_df, "archive")
    ) == sorted(expected)
    assert warc.write_chunks(chunks_df.limit(0), str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("missing", range(6))
def test_rejects_record_with_missing_chunk(missing):
    rows = [
        ("a.warc", record_no, chunk_no, b"x", chunk_no == 2)
        for record_no in range(2)
        for chunk_no in range(3)
    ]
    with pytest.raises(
        ValueError, match=f"chunk {missing % 3} of record {missing // 3} of a.warc"
    ):
        list(whole_records(iter(rows[:missing] + rows[missing + 1 :])))


@pytest.mark.parametrize("spell", [os.path.relpath, "file://{}".format])
def test_resolves_output_paths_like_spark(spark, tmp_path, spell):
    output_dir = tmp_path / "crawl 100% é"
    records_df = warc.build_page_records(
        spark.createDataFrame([(1, "http://a.invalid/", "abc")], PAGES_SCHEMA)
    )
    archives_df = warc.write_archives(records_df, spell(output_dir))
    assert (
        values(warc.read_chunks(archives_df), "data") == [b"abc"]
        and len(list(output_dir.iterdir())) == 1
    )


def test_converts_remote_paths_to_arrow_uris():
    assert (
        to_arrow_location("s3a://bucket/a b/c%.warc") == "s3://bucket/a%20b/c%25.warc"
    )
    assert (
        to_arrow_location("hdfs://host.invalid:8020/a.warc")
        == "hdfs://host.invalid:8020/a.warc"
    )


def test_handles_empty_input(spark, tmp_path):
    archives_df = warc.write_archives(
        warc.build_page_records(spark.createDataFrame([], PAGES_SCHEMA)), str(tmp_path)
    )
    assert warc.build_record_index(
        warc.read_chunks(archives_df)
    ).count() == 0 and not list(tmp_path.iterdir())


def test_streams_large_record_with_bounded_memory(tmp_path):
    chunk, n_chunks = b"x" * 2**20, 100
    header = f"WARC/1.1\r\nContent-Length: {n_chunks * len(chunk)}\r\n\r\n".encode()
    chunks = iter(
        [(header, False), *((chunk, i == n_chunks) for i in range(1, n_chunks + 1))]
    )
    tracemalloc.start()
    [file_info] = write_warc_files(chunks, f"{tmp_path}/huge", file_bytes=1, level=1)
    sizes = [
        row["bytes_so_far"] for row in read_warc_file(file_info["archive"], len(chunk))
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes[-1] == n_chunks * len(chunk) and peak_bytes < 8 * len(chunk)


def test_failed_write_leaves_no_archive_and_retries_are_idempotent(tmp_path):
    record = (b"WARC/1.1\r\nContent-Length: 0\r\n\r\n", True)

    def yield_then_fail():
        yield from [record] * 3
        raise OSError("made-up loss")

    with pytest.raises(OSError):
        write_warc_files(yield_then_fail(), f"{tmp_path}/part", 1, 1)
    assert not list(tmp_path.glob("*.gz"))
    for _ in range(2):
        write_warc_files(iter([record] * 3), f"{tmp_path}/part", 1, 1)
    assert len(list(tmp_path.glob("*.gz"))) == 3


def test_reads_uncompressed_third_party_archive(tmp_path):
    record = (
        b"WARC/1.0\nwarc-type: resource\nNote: one\n two\ncontent-length: 2\n\nhi\n\n"
    )
    (tmp_path / "a.warc").write_bytes(record * 2)
    records = [
        (row["record_no"], row["headers"]["note"], row["data"])
        for row in read_warc_file(f"{tmp_path}/a.warc", 9)
    ]
    assert records == [(0, "one two", b"hi"), (1, "one two", b"hi")]


@pytest.mark.parametrize(
    "damaged",
    [b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort", b"WARC/1.1\r\n\r\n", b"junk"],
)
def test_corrupt_archive_error_includes_file_name(tmp_path, damaged):
    (tmp_path / "bad.warc").write_bytes(damaged)
    with pytest.raises(ValueError, match="record 0 of .*bad.warc"):
        list(read_warc_file(f"{tmp_path}/bad.warc", 4))
