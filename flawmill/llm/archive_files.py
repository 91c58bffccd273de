"""Read and write whole web archive files on any file system available to the Spark session.

Each task holds one compressed file and one of its records in memory at a time. Crawlers split archives into files
of 100 MB to 1 GB; Spark reads files of up to 2 GB.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flawmill.sources.files import join_path, clean_path, hadoop_path, list_names

GZIP_MAGIC = b"\x1f\x8b"
COMPRESSION_LEVEL = 3

# Exceptions raised when reading a truncated or corrupt archive.
CORRUPT_ARCHIVE_ERRORS = (ValueError, EOFError, gzip.BadGzipFile, zlib.error)

HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
READ_CHUNK_BYTES = 1 << 24


def gzip_member(record: bytes) -> bytes:
    """Compress a record as a separate gzip member so that readers can seek to any record in a file."""
    return zlib.compress(record, COMPRESSION_LEVEL, 16 + zlib.MAX_WBITS)


def open_archive(content: bytes) -> BinaryIO:
    """Open an archive as a binary stream, decompressing it if it is gzipped."""
    return (
        gzip.open(io.BytesIO(content))
        if content.startswith(GZIP_MAGIC)
        else io.BytesIO(content)
    )


def read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes, in chunks so that a corrupt length cannot exhaust memory."""
    chunks, remaining = [], length
    while remaining > 0 and (chunk := stream.read(min(remaining, READ_CHUNK_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise ValueError(
            f"a record declares {length} bytes but has {length - remaining}"
        )
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its header block (including the terminating blank line) and payload."""
    separator = HTTP_HEAD_END.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def http_header(http_head: Column | str, name: str) -> Column:
    """Extract the first value of the HTTP header ``name``, or null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract(http_head, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def scan_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` recursively, returning one row per ``file`` with its binary ``content``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(clean_path(path))
    )
    return files.select(F.col("path").alias("file"), "content")


def write_archives(files: DataFrame, output_dir: str, extension: str) -> None:
    """Write each ``content`` value (concatenated gzip members) as a file in the new directory ``output_dir``.

    Spark's text writer provides an atomic commit but appends a line separator to every row. To keep the gzip valid,
    each file ends with an empty gzip member whose last byte is supplied by that separator.
    """
    empty_member = gzip_member(b"")
    rows = files.select(F.concat("content", F.lit(empty_member[:-1])).cast("string"))
    rows.write.options(
        maxRecordsPerFile=1, compression="none", lineSep=empty_member[-1:].decode()
    ).text(output_dir)
    spark = files.sparkSession
    for name in list_names(spark, output_dir):
        if name.endswith(".txt"):
            file_system, source_path = hadoop_path(spark, join_path(output_dir, name))
            _, target_path = hadoop_path(
                spark, join_path(output_dir, name.removesuffix(".txt") + extension)
            )
            if not file_system.rename(source_path, target_path):
                raise OSError(
                    f"cannot give {name} in {output_dir} the extension {extension}"
                )
