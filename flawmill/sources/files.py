"""Path utilities and whole-file reads for any file system available to the Spark session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def clean_path(path: str | None, param_name: str = "path") -> str:
    """Strip surrounding whitespace and one pair of matching quotes from a job's path parameter. Raise if blank."""
    text = str(path or "").strip()
    if text[:1] in ("'", '"') and text[1:].endswith(text[0]):
        text = text[1:-1].strip()
    if not text:
        raise ValueError(f"{param_name} must not be blank")
    return text


def join_path(folder: str, *parts: str) -> str:
    return "/".join([folder.rstrip("/"), *parts])


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a directory (non-recursive). Return an empty list if it does not exist."""
    fs, jvm_path = hadoop_path(spark, folder)
    if not fs.exists(jvm_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jvm_path)]


def folder_size(spark: SparkSession, folder: str) -> int:
    fs, jvm_path = hadoop_path(spark, folder)
    return fs.getContentSummary(jvm_path).getLength()


def require_files(spark: SparkSession, path: str) -> str:
    """Return the cleaned path or glob pattern, raising ``FileNotFoundError`` if nothing matches it."""
    cleaned = clean_path(path)
    fs, jvm_path = hadoop_path(spark, cleaned)
    if not fs.globStatus(jvm_path):
        raise FileNotFoundError(f"no payload at {cleaned}")
    return cleaned


def scan_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file, with ``path``, ``content`` and ``text`` (null unless the content is valid UTF-8).

    Raises if the path has no files, because missing input would otherwise look like an empty catalog.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(require_files(spark, path))
    )
    if files.select("path").isEmpty():
        raise FileNotFoundError(f"no payload at {clean_path(path)}")
    return files.select(
        "path",
        "content",
        F.try_validate_utf8(F.col("content").cast("string")).alias("text"),
    )
