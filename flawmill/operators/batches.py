"""``mapInArrow`` helpers for Python logic that has no native Spark expression.

Both mappers replace one column with new ones and pass the others through as Arrow data. Spark cannot prune
columns through them, so callers should select only the columns they need first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from operator import length_hint
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Flush buffered output once it holds this many characters, bytes and array elements.
FLUSH_SIZE = 4_000_000

# Rows per chunk: large enough to amortise the call overhead, small enough to fit in the CPU cache.
CHUNK_ROWS = 64


def flat_map(
    rows: DataFrame, column: str, expand: Callable[[Any], Iterable[tuple]], schema: str
) -> DataFrame:
    """Return one row per tuple that ``expand`` yields for each value of ``column``.

    Output batches are flushed by size, so an input that expands to many times its size does not exhaust task memory.
    """
    result_schema = StructType.fromDDL(schema)
    passthrough_schema = rows.drop(column).schema
    arrow_types = to_arrow_schema(result_schema).types

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        passthrough = [
            batch[name].take(pa.array(row_indices)) for name in passthrough_schema.names
        ]
        computed = [
            pa.array(values, dtype) for values, dtype in zip(zip(*results), arrow_types)
        ]
        return pa.RecordBatch.from_arrays(
            [*passthrough, *computed], [*passthrough_schema.names, *result_schema.names]
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, results, buffered_size = [], [], 0
            for row_index, value in enumerate(batch[column]):
                for result in expand(value.as_py()):
                    row_indices.append(row_index)
                    results.append(result)
                    buffered_size += len(result) + sum(map(length_hint, result))
                    if buffered_size >= FLUSH_SIZE:
                        yield build_batch(batch, row_indices, results)
                        row_indices, results, buffered_size = [], [], 0
            if results:
                yield build_batch(batch, row_indices, results)

    return rows.mapInArrow(
        process_partition, StructType([*passthrough_schema, *result_schema])
    )


def map_chunks(
    rows: DataFrame,
    column: str,
    compute: Callable[[list], list[pa.Array]],
    schema: str,
    setup: Callable[[], None] = lambda: None,
    keep: bool = False,
    record_failures: bool = False,
) -> DataFrame:
    """Apply ``compute`` to chunks of ``column`` and add its results as columns. Drops ``column`` unless ``keep``.

    ``setup`` runs once per task. Null inputs produce nulls, and duplicates within a chunk are computed once. An
    exception fails the job unless ``record_failures`` is set, in which case the chunk is bisected to isolate the
    failing values. Those also produce nulls, with the cause recorded in ``error``.
    """
    result_schema = StructType.fromDDL(schema)
    passthrough_schema = (rows if keep else rows.drop(column)).schema
    arrow_types = to_arrow_schema(result_schema).types

    def bisect_chunk(chunk: pa.RecordBatch) -> list[pa.RecordBatch]:
        return process_chunk(chunk[: len(chunk) // 2]) + process_chunk(
            chunk[len(chunk) // 2 :]
        )

    def process_chunk(chunk: pa.RecordBatch) -> list[pa.RecordBatch]:
        distinct = chunk[column].drop_null().unique()
        if len(distinct) > 1 and distinct.nbytes > FLUSH_SIZE:
            return bisect_chunk(chunk)
        results, error = [pa.nulls(len(distinct), dtype) for dtype in arrow_types], None
        try:
            if len(distinct):
                results = compute(distinct.to_pylist())
        except Exception as exc:
            if not record_failures:
                raise
            if len(distinct) > 1:
                return bisect_chunk(chunk)
            error = describe_error(exc)
        indices = pc.index_in(chunk[column], distinct)
        computed = [
            result.take(indices)
            for result in [*results, pa.array([error] * len(distinct), pa.string())]
        ]
        columns = [*(chunk[name] for name in passthrough_schema.names), *computed]
        return [
            pa.RecordBatch.from_arrays(
                columns, [*passthrough_schema.names, *result_schema.names, "error"]
            )
        ]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        setup()
        for batch in batches:
            for start in range(0, len(batch), CHUNK_ROWS):
                yield from process_chunk(batch.slice(start, CHUNK_ROWS))

    return rows.mapInArrow(
        process_partition,
        StructType([*passthrough_schema, *result_schema]).add("error", "string"),
    )


def describe_error(error: Exception) -> str:
    """Format the error message for a failed row. ``MemoryError`` is re-raised because it is a task-level failure."""
    if isinstance(error, MemoryError):
        raise error
    return f"{type(error).__name__}: {error}"
