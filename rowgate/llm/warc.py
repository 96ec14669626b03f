"""Reading and writing WARC 1.1 records."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from rowgate.sources.task_files import expand_rows, open_file

HTTP_RESPONSE = "application/http;msgtype=response"

_GZIP_MAGIC = b"\x1f\x8b"
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n|\Z")
_BUFFER_BYTES = 4 * 1024 * 1024
_RECORD_SCHEMA = """
    file string, record_id string, record_type string, target_uri string, refers_to string,
    headers map<string, string>, http_head string, payload binary"""


def serialize_record(
    headers: Mapping[str, str | None], block: bytes, level: int
) -> bytes:
    """Serialize a record as a gzip member that readers can seek to. Omit null or empty headers."""
    fields = {**headers, "Content-Length": str(len(block))}
    lines = [
        f"{name}: {value}".replace("\r", "%0D")
        for name, value in fields.items()
        if value
    ]
    header_bytes = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()
    return zlib.compress(header_bytes + block + b"\r\n\r\n", level, wbits=31)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (keyed by lowercase name) and block. Raise on corrupt input."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with a WARC version")
        headers, name = {}, ""
        while (line := stream.readline().decode(errors="replace")).strip():
            if line[0] in " \t":
                headers[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if len(block) < int(headers["content-length"]):
            raise ValueError("the last record is cut off")
        yield headers, block


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head (including the trailing blank line) and payload."""
    head_end = _END_OF_HEAD.search(message).end()
    return message[:head_end], message[head_end:]


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """Open an archive as a binary stream, decompressing it if it is gzipped."""
    with open_file(path) as file:
        stream = io.BufferedReader(file, _BUFFER_BYTES)
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2)[:2] == _GZIP_MAGIC
            else stream
        )


def list_archives(spark: SparkSession, directory: str, suffix: str) -> DataFrame:
    """Recursively list paths ending in ``suffix``, with or without ``.gz``, in a ``file`` column.

    Spark assigns the files to partitions by size without reading their contents.
    """
    options = {
        "pathGlobFilter": f"*{{{suffix},{suffix}.gz}}",
        "recursiveFileLookup": "true",
    }
    return (
        spark.read.format("binaryFile")
        .load(directory, **options)
        .select("path")
        .toDF("file")
    )


def read_warc(spark: SparkSession, directory: str) -> DataFrame:
    """Read the WARC files under a directory into one row per record. Tasks stream the files.

    HTTP messages are split into ``http_head`` and ``payload``; other blocks go into ``payload``.
    """

    def parse_archive(file: str) -> Iterator[dict]:
        with open_archive(file) as stream:
            for headers, block in read_records(stream):
                is_http = headers.get("content-type", "").startswith("application/http")
                http_head, payload = split_http(block) if is_http else (b"", block)
                yield {
                    "file": file,
                    "record_id": headers.get("warc-record-id"),
                    "record_type": headers.get("warc-type"),
                    "target_uri": headers.get("warc-target-uri"),
                    "refers_to": headers.get("warc-refers-to"),
                    "headers": headers,
                    "http_head": http_head.decode("latin-1") or None,
                    "payload": payload,
                }

    return expand_rows(
        list_archives(spark, directory, ".warc"), parse_archive, _RECORD_SCHEMA
    )
