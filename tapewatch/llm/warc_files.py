"""Streaming WARC (ISO 28500) file I/O within a task. At most one chunk of a record is held in memory."""

import hashlib
import io
import zlib
from collections.abc import Iterator
from itertools import count
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem

_RECORD_END = b"\r\n\r\n"
_MAX_HEAD_BYTES = 2**24
_GZIP_WBITS = 16 + zlib.MAX_WBITS

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_arrow_location(path: str) -> str:
    """Convert an absolute, unescaped Spark path to a path or URI that `pyarrow.fs` accepts."""
    scheme, has_host, rest = path.partition("://")
    if not has_host:
        return path.removeprefix("file:")
    host, _, object_path = rest.partition("/")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/{quote(object_path)}"


def whole_records(
    rows: Iterator[tuple[str, int, int, bytes, bool]],
) -> Iterator[tuple[bytes, bool]]:
    """Yield `(data, is_last)` from sorted `(archive, record_no, chunk_no, data, is_last)` rows.

    Duplicate chunks are skipped, and a missing chunk raises `ValueError`.
    """
    previous_key = expected_key = None
    for archive, record_no, chunk_no, data, is_last in rows:
        key = archive, record_no, chunk_no
        if key == previous_key:
            continue
        expected_key = expected_key or (archive, record_no, 0)
        if key != expected_key:
            break
        yield data, is_last
        previous_key = key
        expected_key = None if is_last else (archive, record_no, chunk_no + 1)
    if expected_key:
        archive, record_no, chunk_no = expected_key
        raise ValueError(
            f"chunk {chunk_no} of record {record_no} of {archive} is missing"
        )


def write_warc_files(
    chunks: Iterator[tuple[bytes, bool]], prefix: str, file_bytes: int, level: int
) -> list[dict]:
    """Write `(data, is_last)` chunks to `<prefix>-N.warc.gz`, one gzip member per record, and return a manifest.

    Temporary files are renamed only once all are complete, so a failed task attempt leaves no partial archive.
    """
    fs, path_prefix = FileSystem.from_uri(to_arrow_location(prefix))
    folder = path_prefix.rpartition("/")[0]
    temp_files = {}
    chunk = next(chunks, None)
    while chunk:
        temp_path = f"{folder}/_draft-{uuid4().hex}"
        n_records = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            while chunk and (not n_records or file.tell() < file_bytes):
                compressor, is_last = zlib.compressobj(level, wbits=_GZIP_WBITS), False
                while not is_last:
                    data, is_last = chunk
                    file.write(compressor.compress(data))
                    chunk = next(chunks, None)
                file.write(compressor.compress(_RECORD_END) + compressor.flush())
                n_records += 1
            temp_files[temp_path] = {"n_records": n_records, "n_bytes": file.tell()}

    manifest = []
    for file_no, (temp_path, stats) in enumerate(temp_files.items()):
        suffix = f"-{file_no:04}.warc.gz"
        fs.move(temp_path, path_prefix + suffix)
        manifest.append({"archive": prefix + suffix, **stats})
    return manifest


def read_warc_file(archive: str, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of every record in a plain or compressed file. An empty payload yields one empty chunk."""
    fs, path = FileSystem.from_uri(to_arrow_location(archive))
    with io.BufferedReader(fs.open_input_stream(path), 2**16) as file:
        try:
            for record_no in count():
                while file.peek(1)[:1] in (b"\r", b"\n"):
                    file.read(1)
                if not file.peek(1):
                    return
                for chunk in _iter_record_chunks(file, chunk_bytes):
                    yield {"archive": archive, "record_no": record_no, **chunk}
        except (OSError, ValueError) as error:
            raise ValueError(
                f"cannot read record {record_no} of {archive}: {error}"
            ) from error


def _iter_record_chunks(file: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    warc_header = _read_header_block(file, _MAX_HEAD_BYTES)
    headers = _parse_headers(warc_header)
    block_bytes = int(headers["content-length"])
    has_http = headers.get("content-type", "").startswith("application/http")
    http_header = (
        _read_header_block(file, min(block_bytes, _MAX_HEAD_BYTES)) if has_http else b""
    )
    payload_bytes = block_bytes - len(http_header)

    digest, bytes_read = hashlib.sha256(), 0
    for chunk_no in count():
        read_size = min(chunk_bytes, payload_bytes - bytes_read)
        data = file.read(read_size)
        if len(data) < read_size:
            raise ValueError("it is cut short")
        digest.update(data)
        bytes_read += read_size
        yield {
            "record_id": headers.get("warc-record-id"),
            "headers": headers,
            "http_head": http_header.decode("latin-1"),
            "raw_head": b"" if chunk_no else warc_header + http_header,
            "chunk_no": chunk_no,
            "is_last": bytes_read == payload_bytes,
            "data": data,
            "bytes_so_far": bytes_read,
            "digest_so_far": digest.hexdigest(),
        }
        if bytes_read == payload_bytes:
            return


def _read_header_block(file: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, consuming at most `max_bytes`."""
    header_block = bytearray()
    while (line := file.readline(max_bytes - len(header_block))).strip(b"\r\n"):
        header_block += line
    return bytes(header_block + line)


def _parse_headers(header_block: bytes) -> dict[str, str]:
    """Parse WARC header fields into a dict keyed by lowercased name, unfolding continuation lines."""
    unfolded = (
        header_block.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    version, *lines = unfolded.rstrip("\n").split("\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError("it has no WARC header with a length")
    return headers
