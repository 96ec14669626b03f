"""Convert legacy ARC crawls to WARC with payload deduplication.

The archives are streamed twice. The first pass hashes every HTTP payload, and Spark selects one
original from each group of duplicates. The second pass writes one WARC file per ARC file. Only
digests and identifiers are shuffled, never payloads.
"""

import ipaddress
import posixpath
import re
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct

from rowgate.llm.arc import ArcReader, ArcRecord
from rowgate.llm.documents import join_stored
from rowgate.llm.warc import (
    HTTP_RESPONSE,
    list_archives,
    open_archive,
    serialize_record,
    split_http,
)
from rowgate.sources.scratch import materialize, scratch_scope
from rowgate.sources.task_files import expand_rows, create_output_folder, published

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURES_SCHEMA = """
    file string, offset long, record_id string, url string, date string, http_head string,
    digest string"""
_MANIFEST_SCHEMA = """
    arc_file string, warc_file string, arc_version int, n_records long, n_revisits long,
    skipped_bytes long, is_cut_off boolean"""


def convert_arc(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    min_revisit_bytes: int = 100,
    precedence: Column | None = None,
    gzip_level: int = 4,
) -> DataFrame:
    """Convert the ``.arc`` and ``.arc.gz`` files under a folder to WARC files in a new folder.

    - The version block becomes ``warcinfo``, HTTP and DNS captures become ``response``, and all
      others become ``resource``. Record IDs derive from file and offset, so retries are idempotent.
    - Complete HTTP captures with identical payloads of at least ``min_revisit_bytes`` are
      deduplicated: the first is kept as the response and the rest become ``revisit`` records.
      Captures are ordered by ``precedence`` (ascending, nulls last), an expression over ``url``,
      ``date`` and ``http_head``, with ties broken by date, file and offset.
    - Corrupt input does not fail the job; see :class:`~rowgate.llm.arc.ArcReader`.

    Returns the manifest, one row per file with record counts and corruption metrics. It is written
    last, as the Parquet table ``manifest``, so it also serves as a completion marker.
    """
    warc_folder = create_output_folder(spark, warc_folder)
    files = list_archives(spark, arc_folder, ".arc")
    sort_key = col("date") if precedence is None else precedence
    sort_cols = [
        sort_key.isNull().alias("is_last"),
        sort_key.alias("precedence"),
        "date",
        "file",
        "offset",
    ]
    with scratch_scope():
        captures = expand_rows(
            files,
            partial(_iter_revisit_candidates, min_revisit_bytes),
            _CAPTURES_SCHEMA,
        )
        capture = struct(*sort_cols, "record_id", "url").alias("capture")
        captures = materialize(captures.select("digest", capture))
        digest_groups = captures.groupBy("digest").agg(
            F.min("capture").alias("original"), count("*").alias("n")
        )
        originals = digest_groups.where(col("n") > 1).select(
            "digest", "original.record_id", "original.url", "original.date"
        )
        duplicates = join_stored(captures, materialize(originals), ["digest"]).where(
            col("capture.record_id") != col("record_id")
        )
        revisit = struct("capture.offset", "record_id", "url", "date")
        revisits_by_file = duplicates.groupBy("capture.file").agg(
            collect_list(revisit).alias("revisits")
        )
        tasks = files.join(materialize(revisits_by_file), "file", "left")
        tasks = tasks.repartitionByRange(max(len(files.inputFiles()), 1), "file")
        manifest = expand_rows(
            tasks, partial(_convert_file, warc_folder, gzip_level), _MANIFEST_SCHEMA
        )
        manifest.write.parquet(f"{warc_folder}/manifest")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{warc_folder}/manifest")


def _iter_revisit_candidates(min_bytes: int, file: str) -> Iterator[dict]:
    """Yield metadata for each capture in a file that is eligible for deduplication."""
    with open_archive(file) as stream:
        for record in ArcReader(stream):
            if not _is_http(record) or record.is_truncated:
                continue
            http_head, payload = split_http(record.content)
            if len(payload) >= min_bytes:
                yield {
                    "file": file,
                    "offset": record.offset,
                    "record_id": _make_record_id(file, record),
                    "url": record.url,
                    "date": _format_warc_date(record),
                    "http_head": http_head.decode("latin-1"),
                    "digest": _compute_digest(payload),
                }


def _convert_file(
    folder: str, level: int, file: str, revisits: list[dict] | None
) -> Iterator[dict]:
    originals_by_offset = {revisit["offset"]: revisit for revisit in revisits or []}
    stem = re.sub(r"\.arc(\.gz)?$", "", posixpath.basename(file))
    warc_path = f"{folder}/{stem}-{sha256(file.encode()).hexdigest()[:16]}.warc.gz"
    with open_archive(file) as stream, published(warc_path) as output:
        reader, record_count = ArcReader(stream), 0
        for record_count, record in enumerate(reader, 1):
            headers, block = _to_warc_record(
                record, originals_by_offset.get(record.offset)
            )
            base_headers = {
                "WARC-Record-ID": _make_record_id(file, record),
                "WARC-Date": _format_warc_date(record),
            }
            headers = (
                base_headers | headers | {"WARC-Block-Digest": _compute_digest(block)}
            )
            output.write(serialize_record(headers, block, level))
    yield {
        "arc_file": file,
        "warc_file": warc_path,
        "arc_version": reader.version,
        "n_records": record_count,
        "n_revisits": len(originals_by_offset),
        "skipped_bytes": reader.skipped_bytes,
        "is_cut_off": reader.is_cut_off,
    }


def _to_warc_record(record: ArcRecord, original: dict | None) -> tuple[dict, bytes]:
    """Return the type-specific WARC headers and the content block for an ARC record."""
    if record.describes_file:
        return {"WARC-Type": "warcinfo", "Content-Type": "text/plain"}, record.content
    is_http = _is_http(record)
    http_head, payload = (
        split_http(record.content) if is_http else (b"", record.content)
    )
    mime_type = record.mime if "/" in record.mime else "application/octet-stream"
    headers = {
        "WARC-Type": (
            "response" if is_http or record.url.startswith("dns:") else "resource"
        ),
        "WARC-Target-URI": _to_uri(record.url),
        "WARC-IP-Address": _parse_ip_address(record.ip),
        "WARC-Truncated": "unspecified" if record.is_truncated else None,
        "WARC-Payload-Digest": _compute_digest(payload),
        "Content-Type": HTTP_RESPONSE if is_http else mime_type,
    }
    if original is None:
        return headers, record.content
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": _to_uri(original["url"]),
        "WARC-Refers-To-Date": original["date"],
    }
    return headers | revisit_headers, http_head


def _is_http(record: ArcRecord) -> bool:
    return record.content.startswith(b"HTTP/") and not record.describes_file


def _make_record_id(file: str, record: ArcRecord) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{file}#{record.offset}').urn}>"


def _format_warc_date(record: ArcRecord) -> str:
    return f"{record.date.isoformat()}Z"


def _compute_digest(content: bytes) -> str:
    return f"sha256:{sha256(content).hexdigest()}"


def _to_uri(url: str) -> str:
    return url.replace(" ", "%20")


def _parse_ip_address(text: str) -> str | None:
    """Return the IP address, or None if it is invalid or unspecified.

    ARC writers used ``0.0.0.0``, ``-`` or a hostname when the address was unknown.
    """
    try:
        return None if ipaddress.ip_address(text).is_unspecified else text
    except ValueError:
        return None
