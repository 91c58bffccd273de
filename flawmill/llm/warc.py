"""Read and write WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flawmill.llm.archive_files import (
    CORRUPT_ARCHIVE_ERRORS,
    open_archive,
    read_exactly,
    scan_archives,
    split_http,
)
from flawmill.operators.batches import describe_error, flat_map
from flawmill.operators.relational import salted_join

HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
RECORD_END = b"\r\n\r\n"

RECORD_SCHEMA = """record_id string, record_type string, url string, date timestamp, content_type string,
    refers_to string, http_head string, payload binary, payload_bytes long, payload_digest string, error string"""


def sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting empty header fields and adding the block's digest and length."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": str(len(block)),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in all_fields.items() if value),
    ]
    return "\r\n".join(lines).encode() + RECORD_END + block + RECORD_END


def iter_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its block, verifying any SHA-1 block digest."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:20]!r}")
        fields, name = {}, ""
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip()
            else:
                raw_name, _, value = line.partition(":")
                fields[name := raw_name.lower()] = value.strip()
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record declares no length")
        block = read_exactly(stream, int(fields["content-length"]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError("a record does not end where its length says")
        _verify_block_digest(fields.get("warc-block-digest", ""), block)
        yield fields, block


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read every ``file`` under ``path`` into one row per record. ``payload`` is null unless ``payloads`` is true.

    ``payload_digest`` is the base32 SHA-1 of the payload as read. A revisit record has no payload, so it has a null
    ``payload_bytes`` and uses its declared digest. A corrupt file yields the records before the corruption, followed
    by one row with only the ``error``. An empty folder yields no rows.
    """
    null_fields = (None,) * (len(StructType.fromDDL(RECORD_SCHEMA)) - 1)

    def parse_archive(content: bytes) -> Iterator[tuple]:
        try:
            for fields, block in iter_warc_records(open_archive(content)):
                yield *_to_record_row(fields, block, payloads), None
        except CORRUPT_ARCHIVE_ERRORS as error:
            yield *null_fields, describe_error(error)

    return flat_map(scan_archives(spark, path), "content", parse_archive, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add an ``original`` struct with the record each revisit refers to, or null otherwise. Scans ``records`` twice."""
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.select(
        F.col("record_id").alias("refers_to"), F.struct("*").alias("original")
    )
    resolved = salted_join(
        records.where(is_revisit),
        originals.dropDuplicates(["refers_to"]),
        ["refers_to"],
    )
    return resolved.unionByName(non_revisits, allowMissingColumns=True)


def _to_record_row(
    fields: dict[str, str], block: bytes, include_payload: bool
) -> tuple:
    record_type, date, content_type = (
        fields.get(name) for name in ("warc-type", "warc-date", "content-type")
    )
    is_http = (content_type or "").startswith("application/http")
    http_head, payload = split_http(block) if is_http else (b"", block)
    if record_type == "revisit":
        payload = None
        size = None
        digest = fields.get("warc-payload-digest", "")
    else:
        size, digest = len(payload), sha1_digest(payload)
    return (
        fields.get("warc-record-id"),
        record_type,
        fields.get("warc-target-uri", "").strip("<>") or None,
        datetime.fromisoformat(date) if date else None,
        content_type,
        fields.get("warc-refers-to"),
        http_head.decode("latin-1") if is_http else None,
        payload if include_payload else None,
        size,
        digest.removeprefix("sha1:") or None,
    )


def _verify_block_digest(declared_digest: str, block: bytes) -> None:
    algorithm, _, expected = declared_digest.upper().partition(":")
    if algorithm == "SHA1":
        actual = hashlib.sha1(block).digest()
        if expected not in (base64.b32encode(actual).decode(), actual.hex().upper()):
            raise ValueError("a record does not match its digest")
