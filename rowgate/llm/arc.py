"""Reader for ARC versions 1 and 2, the web archive format that preceded WARC.

Each record is a header line ending in the content length, followed by that many bytes. The first
record, whose URL starts with ``filedesc:``, declares the format version.
"""

import gzip
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

_COMMON_HEADER_FIELDS = r"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<mime>.*?)"
_V2_HEADER_FIELDS = r" (?:\d+|-) \S+ \S+ (?:\d+|-) \S+"
_HEADER_PATTERNS = {
    1: re.compile(rf"{_COMMON_HEADER_FIELDS} (?P<length>\d{{1,15}})\s*", re.ASCII),
    2: re.compile(
        rf"{_COMMON_HEADER_FIELDS}{_V2_HEADER_FIELDS} (?P<length>\d{{1,15}})\s*",
        re.ASCII,
    ),
}
_MAX_LINE_BYTES = 64 * 1024
_READ_BYTES = 1024 * 1024


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record. ``offset`` is the byte offset of its header line in the uncompressed file."""

    offset: int
    url: str
    ip: str
    date: datetime
    mime: str
    content: bytes
    is_truncated: bool

    @property
    def describes_file(self) -> bool:
        """Whether this record is the version block rather than a capture."""
        return self.url.startswith("filedesc:")


class ArcReader:
    """Iterate over the records in an uncompressed ARC stream.

    Malformed header lines are skipped and counted in ``skipped_bytes``. If the stream ends
    unexpectedly, ``is_cut_off`` is set; a record with incomplete content is marked as truncated.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self.version = 1
        self.skipped_bytes = 0
        self.is_cut_off = False

    def __iter__(self) -> Iterator[ArcRecord]:
        offset = 0
        try:
            while line := self._stream.readline(_MAX_LINE_BYTES):
                record = self._record(line, offset) if line.strip() else None
                offset += len(line)
                if record is None:
                    self.skipped_bytes += len(line.strip())
                    continue
                if record.describes_file:
                    self.version = 2 if record.content.startswith(b"2 ") else 1
                offset += len(record.content)
                self.is_cut_off = record.is_truncated
                yield record
        except (EOFError, gzip.BadGzipFile, zlib.error):
            self.is_cut_off = True

    def _record(self, line: bytes, offset: int) -> ArcRecord | None:
        text = line.decode(errors="replace")
        # The version block is parsed before the version is known; the v1 pattern matches both.
        fields = _HEADER_PATTERNS[
            1 if text.startswith("filedesc:") else self.version
        ].fullmatch(text)
        if fields is None:
            return None
        try:
            date = datetime.fromisoformat(
                f"{fields['date'][:8]}T{fields['date'][8:14]:0<6}"
            )
        except ValueError:
            return None
        # Read in bounded chunks because a corrupt length field could be huge.
        chunks, remaining = [], int(fields["length"])
        while chunk := self._stream.read(min(remaining, _READ_BYTES)):
            chunks.append(chunk)
            remaining -= len(chunk)
        content = b"".join(chunks)
        return ArcRecord(
            offset,
            fields["url"],
            fields["ip"],
            date,
            fields["mime"],
            content,
            remaining > 0,
        )
