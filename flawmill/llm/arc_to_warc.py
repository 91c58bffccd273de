"""Convert legacy ARC archives to WARC files with deduplicated payloads.

The first pass lists the records and the second rewrites them. Revisit records are selected between the passes
using only the listing, so deduplication never groups the payloads themselves.
"""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flawmill.llm.arc import VERSION_BLOCK_PREFIX, ArcRecord, iter_arc_records
from flawmill.llm.archive_files import (
    CORRUPT_ARCHIVE_ERRORS,
    gzip_member,
    open_archive,
    scan_archives,
    split_http,
    write_archives,
)
from flawmill.llm.tasks import stored
from flawmill.llm.warc import (
    HTTP_RESPONSE_CONTENT_TYPE,
    IDENTICAL_PAYLOAD_PROFILE,
    format_record,
    sha1_digest,
)
from flawmill.operators.batches import describe_error, flat_map
from flawmill.operators.relational import LookupTable, salted_join
from flawmill.sources.files import clean_path

LISTING_SCHEMA = """offset long, record_id string, record_type string, url string, date string, http_head string,
    payload_bytes long, payload_sha256 binary, error string"""

UNKNOWN_ADDRESSES = ("-", "0", "0.0.0.0")


def convert_archives(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert each ARC file under ``source`` to a WARC file in the new directory ``target``, and list the records.

    Version blocks become warcinfo records, HTTP responses become response records, and the rest become resource
    records. Record IDs are deterministic, derived from the file and offset. Among responses with identical payloads
    of at least ``min_revisit_bytes``, the first is kept and the rest become revisit records that refer to it.
    ``precedence`` is the sort key, an expression over ``url``, ``date`` or ``http_head`` that defaults to ``date``.
    Nulls sort last, and ties are broken by file and offset.

    Empty payloads get no special handling, and large payloads are not truncated. A corrupt file is converted up to
    the first error and gets an extra listing row with ``error`` set. An empty directory yields no records.
    """
    files = scan_archives(spark, source)
    null_fields = (None,) * (len(StructType.fromDDL(LISTING_SCHEMA)) - 1)

    def list_records(archive: dict) -> Iterator[tuple]:
        try:
            for record in iter_arc_records(open_archive(archive["content"])):
                yield *_to_listing_row(archive["file"], record), None
        except CORRUPT_ARCHIVE_ERRORS as error:
            yield *null_fields, describe_error(error)

    archives = files.select("file", F.struct("file", "content").alias("archive"))
    records = flat_map(archives, "archive", list_records, LISTING_SCHEMA)
    listing = stored(
        records.withColumn(
            "rank", F.col("date") if precedence is None else precedence
        ).drop("http_head")
    )
    revisits = stored(_find_revisits(listing, min_revisit_bytes))

    revisits_by_file = revisits.groupBy("file").agg(
        F.collect_list(F.struct("offset", "original")).alias("revisits")
    )
    inputs = (
        LookupTable(revisits_by_file, ["file"])
        .attach(files)
        .select(F.struct("file", "content", "revisits").alias("archive"))
    )
    write_archives(
        flat_map(inputs, "archive", _convert_archive, "content binary"),
        clean_path(target),
        ".warc.gz",
    )

    record_type = F.when(F.col("original").isNotNull(), "revisit").otherwise(
        F.col("record_type")
    )
    return listing.join(revisits, ["file", "offset"], "left").select(
        "file",
        "offset",
        "record_id",
        record_type.alias("record_type"),
        "url",
        "payload_bytes",
        F.col("original.record_id").alias("refers_to"),
        "error",
    )


def _find_revisits(listing: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``file`` and ``offset`` of each duplicate response, with the ``original`` that stores its payload."""
    responses = listing.where(
        (F.col("record_type") == "response") & (F.col("payload_bytes") >= min_bytes)
    )
    sort_key = F.struct(
        F.col("rank").isNull().alias("unranked"),
        "rank",
        "file",
        "offset",
        "record_id",
        "url",
        "date",
    )
    payload_groups = responses.groupBy("payload_sha256").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    )
    originals = payload_groups.where(F.col("copies") > 1).select(
        "payload_sha256",
        F.struct("first.record_id", "first.url", "first.date").alias("original"),
    )
    candidates = responses.select("payload_sha256", "file", "offset", "record_id")
    matched = salted_join(candidates, originals, ["payload_sha256"], "inner")
    return matched.where(F.col("record_id") != F.col("original.record_id")).select(
        "file", "offset", "original"
    )


def _to_listing_row(file: str, record: ArcRecord) -> tuple:
    fields, http_head, payload = _to_warc_parts(file, record)
    metadata = (
        fields.get(f"WARC-{name}")
        for name in ("Record-ID", "Type", "Target-URI", "Date")
    )
    # WARC readers expect SHA-1, but it is vulnerable to collision attacks, so deduplicate on SHA-256.
    return (
        record.offset,
        *metadata,
        http_head.decode("latin-1"),
        len(payload),
        hashlib.sha256(payload).digest(),
    )


def _convert_archive(archive: dict) -> Iterator[tuple[bytes]]:
    originals_by_offset = {
        revisit["offset"]: revisit["original"] for revisit in archive["revisits"] or ()
    }
    members = [
        gzip_member(
            _build_warc_record(
                archive["file"], record, originals_by_offset.get(record.offset)
            )
        )
        for record in _iter_readable_records(archive["content"])
    ]
    if members:
        yield (b"".join(members),)


def _iter_readable_records(content: bytes) -> Iterator[ArcRecord]:
    """Yield records up to the first corruption error, which the listing pass has already recorded."""
    try:
        yield from iter_arc_records(open_archive(content))
    except CORRUPT_ARCHIVE_ERRORS:
        return


def _build_warc_record(file: str, record: ArcRecord, original: dict | None) -> bytes:
    fields, http_head, payload = _to_warc_parts(file, record)
    if fields["WARC-Type"] != "warcinfo":
        fields["WARC-Payload-Digest"] = sha1_digest(payload)
    if original is None:
        return format_record(fields, http_head + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }
    return format_record(fields | revisit_fields, http_head)


def _to_warc_parts(
    file: str, record: ArcRecord
) -> tuple[dict[str, str | None], bytes, bytes]:
    """Convert an ARC record to WARC header fields, an HTTP header block (empty if absent) and a payload."""
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{record.offset}')}>",
        "WARC-Date": record.date.isoformat().replace("+00:00", "Z"),
        "Content-Type": _percent_encode(record.content_type, " ")
        or "application/octet-stream",
    }
    if record.url.startswith(VERSION_BLOCK_PREFIX):
        return fields | {"WARC-Type": "warcinfo"}, b"", record.block
    fields["WARC-Target-URI"] = _percent_encode(record.url)
    fields["WARC-IP-Address"] = (
        None
        if record.ip_address in UNKNOWN_ADDRESSES
        else _percent_encode(record.ip_address)
    )
    if record.block.startswith(b"HTTP/"):
        return fields | {
            "WARC-Type": "response",
            "Content-Type": HTTP_RESPONSE_CONTENT_TYPE,
        }, *split_http(record.block)
    return fields, b"", record.block


def _percent_encode(field: str, extra_safe_chars: str = "") -> str:
    return quote(field, string.punctuation + extra_safe_chars, "latin-1")
