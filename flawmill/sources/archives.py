"""Read zip and tar.gz payloads. A corrupt archive is flagged in its output row and never fails the job.

Members are read into rows and never extracted to disk, so member names cannot be used for path traversal.
"""

from __future__ import annotations

import io
import lzma
import struct
import tarfile
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import IO

from pyspark.sql import DataFrame

from flawmill.operators.batches import flat_map
from flawmill.sources.xml_pieces import PIECE_SCHEMA, Outline, needs_pieces

# Standard file name of the catalog in published archives.
CATALOG_MEMBER = "cwec_latest.xml"

# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    tarfile.TarError,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    IndexError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def inspect_zips(archives: DataFrame) -> DataFrame:
    """Replace ``payload`` with the name of its XML ``member``, or a ``zip_error``: bad_zip or no_xml.

    Prefers :data:`CATALOG_MEMBER` and falls back to the first member ending in ``.xml`` (case-insensitive).
    """

    def inspect_zip(payload: bytes | None) -> list[tuple]:
        try:
            archive, member = _find_xml_member(payload)
            if member is None:
                return [(None, "no_xml")]
            _count_stream_bytes(archive.open(member))
        except _CORRUPT_ARCHIVE_ERRORS:
            return [(None, "bad_zip")]
        return [(member.filename, None)]

    return flat_map(archives, "payload", inspect_zip, "member string, zip_error string")


def extract_zip_xml(archives: DataFrame) -> DataFrame:
    """Like :func:`inspect_zips`, with the member's bytes in ``xml``. A large member is streamed into ``piece`` rows."""
    return flat_map(
        archives,
        "payload",
        unzip_xml,
        f"member string, zip_error string, {PIECE_SCHEMA}",
    )


def unzip_xml(payload: bytes | None) -> Iterable[tuple]:
    """Return ``(member, zip_error, xml, piece)`` tuples for one archive, decompressing one piece at a time."""
    try:
        archive, member = _find_xml_member(payload)
        if member is None:
            return [(None, "no_xml", None, None)]
        if not needs_pieces(member.file_size):
            return [
                (
                    member.filename,
                    None,
                    archive.open(member).read(member.file_size + 1),
                    None,
                )
            ]
        outline = Outline(archive.open(member))
    except _CORRUPT_ARCHIVE_ERRORS:
        return [(None, "bad_zip", None, None)]
    return (
        (member.filename, None, *piece)
        for piece in outline.pieces(archive.open(member))
    )


def inspect_tarballs(archives: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``regular_files`` count, which is null unless every file is fully readable."""

    def count_files(body: bytes | None) -> list[tuple]:
        _, members = _open_tarball(body)
        return [(None if members is None else len(members),)]

    return flat_map(archives, "body", count_files, "regular_files bigint")


def explode_tarballs(archives: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per regular file, with a zero-based ``member_no``, ``member`` and ``content``.

    An archive with any read error produces a single row of nulls and no partial results.
    """

    def extract_files(body: bytes | None) -> Iterator[tuple]:
        archive, members = _open_tarball(body)
        if members is None:
            yield None, None, None
            return
        for member_no, member in enumerate(members):
            yield member_no, member.name, archive.extractfile(member).read()

    return flat_map(
        archives, "body", extract_files, "member_no int, member string, content binary"
    )


def _find_xml_member(
    payload: bytes | None,
) -> tuple[zipfile.ZipFile, zipfile.ZipInfo | None]:
    archive = zipfile.ZipFile(io.BytesIO(payload or b""))
    candidates = (name for name in archive.namelist() if name.lower().endswith(".xml"))
    name = min(
        candidates, key=lambda candidate: candidate != CATALOG_MEMBER, default=None
    )
    return archive, None if name is None else archive.getinfo(name)


def _open_tarball(
    body: bytes | None,
) -> tuple[tarfile.TarFile | None, list[tarfile.TarInfo] | None]:
    """Validate the archive in a streaming pass and return it with its regular files, or ``(None, None)`` if corrupt.

    The standard library treats a corrupt header as the end of the archive and stops before the gzip checksum, so
    validation continues to EOF and checks that only padding remains.
    """
    try:
        archive = tarfile.open(
            fileobj=io.BytesIO(body or b""),
            mode="r:gz",
            encoding="utf-8",
            errors="replace",
        )
        files = [
            m
            for m in archive
            if m.isfile() and _count_stream_bytes(archive.extractfile(m)) == m.size
        ]
        archive.fileobj.seek(archive.offset)
        return (
            (None, None)
            if any(block.strip(b"\0") for block in _blocks(archive.fileobj))
            else (archive, files)
        )
    except _CORRUPT_ARCHIVE_ERRORS:
        return None, None


def _blocks(stream: IO[bytes]) -> Iterator[bytes]:
    return iter(lambda: stream.read(1 << 16), b"")


def _count_stream_bytes(stream: IO[bytes]) -> int:
    return sum(map(len, _blocks(stream)))
