"""Tests for ARC and WARC handling. All archives, both valid and corrupt, are synthetic."""

import gzip
import io
import zlib

import pytest

from flawmill.llm.arc import iter_arc_records
from flawmill.llm.arc_to_warc import convert_archives
from flawmill.llm.warc import (
    format_record,
    read_warc,
    iter_warc_records,
    resolve_revisits,
)
from tests.support import at, collect_rows, collect_sorted_tuples

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
HEADER_LIKE_BODY = b"<p>\nhttp://inner.example/ 192.0.2.9 19990101000000 text/html 3\n\r\n\r\n\xff\x00</p>"


def record(header: str, block: bytes) -> bytes:
    return f"{header} {len(block)}\n".encode("latin-1") + block + b"\n"


ARC_V1_RECORDS = [
    record(
        "filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
        b"1 0 Test\nURL IP-address and so on\n",
    ),
    record(
        "http://a.example/caf\xe9 menu 192.0.2.1 19961104142103 text/html; charset=x",
        HTTP_HEADER + HEADER_LIKE_BODY,
    ),
    record("dns:a.example 192.0.2.2 199611041421 text/dns", b"abc"),
    record("http://a.example/empty 0.0.0.0 19961104142105 no-type", HTTP_HEADER),
]
ARC_V2_RECORDS = [
    record(
        "filedesc://two.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 two.arc",
        b"2 0 Test\nURL and so on\n",
    ),
    record(
        "http://b.example/ 192.0.2.3 19950101000000 text/html 200 fa12 - 209 two.arc",
        HTTP_HEADER + HEADER_LIKE_BODY,
    ),
    record(
        "http://b.example/empty 192.0.2.3 19970101000000 text/html 200 - - 400 two.arc",
        b"HTTP/1.0 200 OK\n\n",
    ),
    record(
        "http://b.example/long 192.0.2.3 19970101000000 text/html 200 - - 500 two.arc",
        HTTP_HEADER + b"x" * (17 << 20),
    ),
]


def test_arc_v1_and_v2_round_trip_through_warc(spark, tmp_path):
    (source_dir := tmp_path / "arc").mkdir()
    (source_dir / "one.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (source_dir / "two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, ARC_V2_RECORDS))
    )
    manifest_df = convert_archives(
        spark, str(source_dir), str(tmp_path / "warc"), min_revisit_bytes=1
    )
    records_df = read_warc(spark, str(tmp_path / "warc"))
    by_url = {row["url"]: row for row in collect_rows(resolve_revisits(records_df))}

    columns = "record_id", "record_type", "url", "refers_to", "error"
    assert collect_sorted_tuples(manifest_df, *columns) == collect_sorted_tuples(
        records_df, *columns
    )
    assert {
        url: (row["record_type"], row["payload_bytes"])
        for url, row in by_url.items()
        if url
    } == {
        "http://a.example/caf%E9%20menu": ("revisit", None),
        "dns:a.example": ("resource", 3),
        "http://a.example/empty": ("response", 0),
        "http://b.example/": ("response", len(HEADER_LIKE_BODY)),
        "http://b.example/empty": ("response", 0),
        "http://b.example/long": ("response", 17 << 20),
    }
    revisit = by_url["http://a.example/caf%E9%20menu"]
    dns_row = by_url["dns:a.example"]
    assert (revisit["date"], revisit["http_head"]) == (
        at("1996-11-04 14:21:03"),
        HTTP_HEADER.decode(),
    )
    assert revisit["original"]["payload"] == HEADER_LIKE_BODY
    assert revisit["payload_digest"] == revisit["original"]["payload_digest"]
    assert (dns_row["date"], dns_row["payload_digest"]) == (
        at("1996-11-04 14:21"),
        "VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5",
    )
    first_members = [
        zlib.decompressobj(31).decompress(file.read_bytes())
        for file in tmp_path.glob("warc/*.warc.gz")
    ]
    record_types = [
        fields["warc-type"]
        for member in first_members
        for fields, _ in iter_warc_records(io.BytesIO(member))
    ]
    assert record_types == ["warcinfo", "warcinfo"]


def test_reports_corruption_and_keeps_earlier_records(spark, tmp_path):
    (tmp_path / "cut.arc").write_bytes(b"".join(ARC_V1_RECORDS)[:-5])
    manifest_df = convert_archives(
        spark, str(tmp_path / "cut.arc"), str(tmp_path / "warc")
    )
    assert collect_sorted_tuples(manifest_df, "error")[-2:] == [
        (None,),
        ("ValueError: a record declares 33 bytes but has 29",),
    ]
    corrupt_record = format_record({"WARC-Type": "resource"}, b"abc").replace(
        b"abc", b"abd"
    )
    (tmp_path / "warc" / "other.warc").write_bytes(corrupt_record)
    assert collect_sorted_tuples(
        read_warc(spark, str(tmp_path / "warc")), "record_type", "error"
    ) == [
        (None, "ValueError: a record does not match its digest"),
        ("resource", None),
        ("response", None),
        ("warcinfo", None),
    ]


def test_empty_directory_yields_no_records(spark, tmp_path):
    (source_dir := tmp_path / "arc").mkdir()
    assert convert_archives(spark, str(source_dir), str(tmp_path / "warc")).count() == 0
    assert read_warc(spark, str(tmp_path / "warc")).count() == 0


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (ARC_V1_RECORDS[1], "does not start with a version block"),
        (ARC_V1_RECORDS[0].replace(b"\n1 0", b"\n3 0"), "unknown ARC version"),
        (ARC_V2_RECORDS[0] + ARC_V1_RECORDS[2], "no header of version 2"),
        (
            ARC_V1_RECORDS[0] + ARC_V1_RECORDS[2].replace(b" 3\n", b" 2\n"),
            "does not end where its length says",
        ),
        (
            ARC_V1_RECORDS[0] + ARC_V1_RECORDS[2].replace(b" 3\n", b" -3\n"),
            "declares no length",
        ),
        (ARC_V1_RECORDS[0] + ARC_V1_RECORDS[2].replace(b"199611", b"199613"), "month"),
    ],
    ids=[
        "no version block",
        "version",
        "fields",
        "short length",
        "negative length",
        "date",
    ],
)
def test_rejects_malformed_files(content, complaint):
    with pytest.raises(ValueError, match=complaint):
        list(iter_arc_records(io.BytesIO(content)))


def test_later_version_block_changes_header_format():
    records = iter_arc_records(
        io.BytesIO(b"".join(ARC_V1_RECORDS + ARC_V2_RECORDS[:2]))
    )
    assert [arc_record.version for arc_record in records] == [1, 1, 1, 1, 2, 2]
