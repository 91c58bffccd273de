"""Read and parse the labelled code dataset from JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flawmill.functions.arrays import evaluate_once
from flawmill.functions.json import ANY_OBJECT, parse_json_object
from flawmill.functions.text import ASCII_WHITESPACE, is_blank
from flawmill.sources.files import clean_path

SAMPLE_COLUMNS = [
    "sample_id",
    "repo",
    "code",
    "label",
    "cwe_id",
    "summary",
    "split",
    "reviewed",
    "path",
    "stars",
    "is_corrupt",
]
CORRUPT_LINE = "corrupt_line"

_SAMPLE_SCHEMA = """struct<sample_id: string, repo: string, code: string, label: bigint, cwe_id: string, summary: string,
                    split: string, reviewed: boolean, meta: struct<path: string, stars: bigint>>"""


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of JSON Lines files as raw text, with columns ``file_path`` and ``json_line``."""
    lines = spark.read.text(clean_path(path), lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("value").alias("json_line"),
    )


def parse_samples(lines: DataFrame) -> DataFrame:
    """Replace ``json_line`` with typed sample columns, dropping blank lines.

    A line that is not a single complete JSON object is flagged ``is_corrupt``, with its raw text in ``corrupt_line``.
    """
    return _parse_json_lines(lines, _SAMPLE_SCHEMA).select(
        *lines.drop("json_line").columns,
        *(
            f"sample.meta.{name}" if name in ("path", "stars") else f"sample.{name}"
            for name in SAMPLE_COLUMNS[:-1]
        ),
        F.col("sample").isNull().alias("is_corrupt"),
        CORRUPT_LINE,
    )


def parse_objects(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse JSON lines with ``schema``, keeping malformed lines in ``corrupt_line`` and dropping blank ones."""
    parsed = _parse_json_lines(
        lines, f"struct<{schema.toDDL()}>" if schema.names else ANY_OBJECT
    )
    return parsed.select(
        *(F.col("sample")[name].alias(name) for name in schema.names), CORRUPT_LINE
    )


def _parse_json_lines(lines: DataFrame, schema: str) -> DataFrame:
    non_blank_lines = lines.where(~is_blank("json_line", ASCII_WHITESPACE))
    parsed = non_blank_lines.withColumn(
        "sample", evaluate_once(parse_json_object("json_line", schema))
    )
    return parsed.withColumn(
        CORRUPT_LINE, F.when(F.col("sample").isNull(), F.col("json_line"))
    )
