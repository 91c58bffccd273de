"""Parser for legacy ARC web archives (v1 and v2). Each record is a header line and a block of the declared length."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple

from flawmill.llm.archive_files import read_exactly

VERSION_BLOCK_PREFIX = "filedesc://"

# Header line patterns by ARC version. Some crawlers write URLs and content types that contain spaces, so
# the line is anchored on its date and parsed from the right.
_LEADING_FIELDS = (
    r"(?P<url>.+) (?P<ip_address>\S+) (?P<date>\d{12}|\d{14}) (?P<content_type>.*)"
)
HEADER_LINES = {
    1: re.compile(rf"{_LEADING_FIELDS} (?P<length>\d+)", re.ASCII),
    2: re.compile(
        rf"{_LEADING_FIELDS} (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\S+) (?P<filename>\S+)"
        r" (?P<length>\d+)",
        re.ASCII,
    ),
}


class ArcRecord(NamedTuple):
    """An ARC record. ``offset`` is the byte offset of its header line in the uncompressed file."""

    offset: int
    version: int
    url: str
    ip_address: str
    date: datetime
    content_type: str
    block: bytes


def iter_arc_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield all records in a file, including version blocks, which set the ARC version for subsequent records."""
    version, offset = None, 0
    for line in stream:
        start, offset = offset, offset + len(line)
        header = line.rstrip(b"\r\n").decode("latin-1")
        if not header:
            continue
        is_version_block = header.startswith(VERSION_BLOCK_PREFIX)
        declared_length = header.rpartition(" ")[2]
        if version is None and not is_version_block:
            raise ValueError("the file does not start with a version block")
        if not declared_length.isdecimal():
            raise ValueError(f"the line at byte {start} declares no length")
        block = read_exactly(stream, int(declared_length))
        offset += len(block)
        if is_version_block:
            version = _parse_version(block)
        elif (separator := stream.readline(2)).strip(b"\r\n"):
            raise ValueError(
                f"the record at byte {start} does not end where its length says"
            )
        else:
            offset += len(separator)
        if not (fields := HEADER_LINES[version].fullmatch(header)):
            raise ValueError(
                f"the line at byte {start} is no header of version {version}"
            )
        date = datetime.fromisoformat(
            f"{fields['date'][:8]}T{fields['date'][8:]}"
        ).replace(tzinfo=timezone.utc)
        yield ArcRecord(
            start,
            version,
            fields["url"],
            fields["ip_address"],
            date,
            fields["content_type"],
            block,
        )


def _parse_version(block: bytes) -> int:
    version = block.partition(b" ")[0]
    if not version.isdigit() or int(version) not in HEADER_LINES:
        raise ValueError(f"unknown ARC version {version[:20]!r}")
    return int(version)
