"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
import re
import tarfile
import zipfile
from collections.abc import Iterable
from datetime import datetime, timezone
from decimal import Decimal
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flawmill.plans import QUERY_MODULES, discover_queries
from flawmill.sources.tables import SCHEMAS


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 timestamp as UTC."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc)


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table. ``schema`` is an input table name or a DDL string. Omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def make_df(spark, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_rows(path: Path, schema: str, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by the selected columns from left to right."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in collect_rows(selected_df.orderBy(*selected_df.columns))
    ]


def python_workers_per_task(df: DataFrame) -> int:
    """Return the maximum number of ``MapInArrow`` operators chained without a shuffle.

    Each operator has its own Python worker process and holds its own batch.
    """

    def max_chain_length(node, chain_length: int) -> int:
        name, children = node.nodeName(), node.children()
        chain_length = (
            0 if name == "Exchange" else chain_length + (name == "MapInArrow")
        )
        return max(
            [
                chain_length,
                *(
                    max_chain_length(children.apply(i), chain_length)
                    for i in range(children.size())
                ),
            ]
        )

    return max_chain_length(df._jdf.queryExecution().sparkPlan(), 0)


def shuffle_keys(df: DataFrame) -> list[list[str]]:
    """Return the partitioning columns of each hash shuffle in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        re.findall(r"(\w+)#", key)
        for key in re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    ]


def only(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def get_sql_queries() -> dict[str, str]:
    """Return the reference SQL by query name, skipping queries that have none."""
    constants = {
        name: sql
        for module_name in QUERY_MODULES
        for name, sql in vars(
            import_module(f"flawmill.plans.{module_name}_sql")
        ).items()
    }
    return {
        name: constants[name.upper()]
        for name in discover_queries()
        if name.upper() in constants
    }


def make_zip(*members: tuple[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_tarball(*members: tuple[str, bytes | str | None]) -> bytes:
    """Build a tar.gz archive from ``(name, content)`` pairs.

    Pass bytes for a regular file, a target path string for a symlink, or None for a directory.
    """
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz") as archive:
        for name, content in members:
            member = tarfile.TarInfo(name)
            if isinstance(content, bytes):
                member.size = len(content)
                archive.addfile(member, io.BytesIO(content))
            else:
                member.type, member.linkname = (
                    (tarfile.SYMTYPE, content) if content else (tarfile.DIRTYPE, "")
                )
                archive.addfile(member)
    return buffer.getvalue()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that columns and rows match in any order, comparing floats with a relative ``tolerance``."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not actual:
        return
    columns = list(expected[0])
    assert sorted(actual[0]) == sorted(
        columns
    ), f"columns {list(actual[0])}, expected {columns}"
    sorted_actual, sorted_expected = (
        sorted(
            ([_normalize_value(row[c]) for c in columns] for row in rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(sorted_actual, sorted_expected):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(columns, actual_row, expected_row)
            if not _is_close(a, b, tolerance)
        }
        assert (
            not mismatches
        ), f"(actual, expected) {mismatches} in the row that starts {expected_row[:3]}"


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return float(value) if isinstance(value, Decimal) else value


def _row_sort_key(row: list) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance * 1e-3) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    return a == b
