"""Look up corpus-wide statistics for words, shingles or anchors without creating a Spark row per key.

Documents are checkpointed in compressed packs of a few megabytes. Each pack emits one request per distinct key and
sends one compressed block of requests to each bucket. A bucket receives all requests for its keys and returns one
response per request, in the same order. A second pass then processes each pack with its responses. Even a hot key
that appears in a third of all documents costs only one request per pack, and no task holds more than a pack or a
bucket.

In a large corpus, one block per (pack, bucket) pair would result in many tiny blocks. In that case blocks are routed
through relays in a two-stage shuffle, where each relay handles sqrt(packs) packs and sqrt(buckets) buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flawmill.llm.kernels import bounded_slices, range_offsets, run_start_mask
from flawmill.llm.tasks import (
    make_schema_caster,
    group_round_robin,
    map_batches,
    map_groups,
    task_count,
    ensure_parallelism,
)
from flawmill.llm.texts import byte_lengths, numbers
from flawmill.sources.scratch import checkpoint

PACK_BYTES = 8 << 20
BLOCK_SCHEMA = "pack long, bucket long, content binary"
DIRECT_BUCKETS = 1024

# A pack id combines the partition id and the pack's index in it. A prime stride spreads ids evenly across tasks.
PACKS_PER_PARTITION = 65_537
ROW_BITS = 18


class Pack(NamedTuple):
    number: int
    rows: pa.Table

    def row_ids(self) -> np.ndarray:
        """Return row ids that are unique across the corpus, even for duplicate rows."""
        return (self.number << ROW_BITS) + np.arange(len(self.rows))


class Packs:
    """Rows with a ``text`` column, checkpointed in packs so that every later pass reads the same data."""

    def __init__(self, rows: DataFrame, pack_bytes: int = PACK_BYTES) -> None:
        row_overhead = (pack_bytes >> ROW_BITS) + 1

        def build_packs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pack_ids = pack_numbers(TaskContext.get().partitionId())
            for batch in batches:
                for row_slice in bounded_slices(
                    byte_lengths(batch["text"]) + row_overhead, pack_bytes
                ):
                    yield pa.record_batch(
                        {
                            "pack": [next(pack_ids)],
                            "content": [_compress(pa.table(batch[row_slice]))],
                        }
                    )

        self._packs = checkpoint(
            ensure_parallelism(rows).mapInArrow(
                build_packs, "pack long, content binary"
            )
        )
        self.count = self._packs.count()
        self.buckets = task_count(rows.sparkSession, self.count)
        self._relay_width = (
            math.isqrt(self.buckets) + 1 if self.buckets > DIRECT_BUCKETS else 1
        )

    def ask(self, questions: Callable[[Pack], pa.Table]) -> DataFrame:
        """Build request blocks for every pack. ``questions`` must return a table sorted by its ``bucket`` column."""
        width = self._relay_width

        def build_request_blocks(batch: pa.RecordBatch) -> Iterator[pa.Table]:
            for pack_id, content in zip(batch["pack"].to_pylist(), batch["content"]):
                requests = questions(Pack(pack_id, _decompress(content)))
                payload = requests if width > 1 else requests.drop_columns("bucket")
                yield _blocks(
                    payload, pack=pack_id, bucket=numbers(requests["bucket"]) // width
                )

        return self._relayed(
            map_batches(self._packs, build_request_blocks, BLOCK_SCHEMA),
            "pack",
            "bucket",
        )

    def summarize(
        self,
        requests: DataFrame,
        aggregate: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``aggregate`` to each bucket's requests and return the resulting rows."""
        return map_groups(
            requests,
            "bucket",
            self.buckets,
            lambda blocks: [aggregate(_decode_blocks(blocks, "pack")[0])],
            schema,
        )

    def answer(
        self, requests: DataFrame, handler: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        """Build response blocks. ``handler`` takes a bucket's requests, with their ``pack``, and returns a row for each."""
        is_relayed = self._relay_width > 1

        def build_response_blocks(blocks: pa.Table) -> Iterator[pa.Table]:
            bucket_requests, bounds = _decode_blocks(blocks, "pack")
            responses = handler(bucket_requests)
            if is_relayed:
                responses = responses.append_column("pack", bucket_requests["pack"])
            yield blocks.drop_columns("content").append_column(
                "content", _compress_ranges(responses, bounds)
            )

        return self._relayed(
            map_groups(
                requests, "bucket", self.buckets, build_response_blocks, BLOCK_SCHEMA
            ),
            "bucket",
            "pack",
        )

    def revisit(
        self,
        responses: DataFrame,
        compute: Callable[[Pack, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup the packs with ``responses`` on ``pack`` and apply ``compute`` to each pack and its responses."""
        cast_to_schema = make_schema_caster(schema)

        def process_pack(pack_row: pa.Table, pack_responses: pa.Table) -> pa.Table:
            return cast_to_schema(
                compute(
                    Pack(
                        pack_row["pack"][0].as_py(), _decompress(pack_row["content"][0])
                    ),
                    pack_responses,
                )
            )

        grouped_packs, grouped_responses = (
            group_round_robin(rows, "pack", self.buckets)
            for rows in (self._packs, responses)
        )
        return grouped_packs.cogroup(grouped_responses).applyInArrow(
            process_pack, schema
        )

    def _relayed(
        self, blocks: DataFrame, sender_col: str, receiver_col: str
    ) -> DataFrame:
        """Regroup blocks keyed by (sender, receiver group) into blocks keyed by (sender group, receiver)."""
        if (width := self._relay_width) == 1:
            return blocks

        def regroup(relay_blocks: pa.Table) -> Iterator[pa.Table]:
            group_ids = dict(
                zip(("pack", "bucket"), divmod(relay_blocks["relay"][0].as_py(), width))
            )
            rows = _decode_blocks(relay_blocks.sort_by(sender_col), sender_col)[
                0
            ].sort_by(receiver_col)
            yield _blocks(
                rows.drop_columns(receiver_col),
                **group_ids | {receiver_col: numbers(rows[receiver_col])},
            )

        bucket_group = (
            F.floor(F.col("bucket") / width)
            if sender_col == "bucket"
            else F.col("bucket")
        )
        routed_blocks = blocks.withColumn(
            "relay", F.col("pack") % width * width + bucket_group
        )
        return map_groups(routed_blocks, "relay", self.buckets, regroup, BLOCK_SCHEMA)


def pack_numbers(partition_id: int) -> Iterator[int]:
    """Yield a partition's pack ids. Raise once exhausted, as further ids would collide with the next partition's."""
    yield from range(
        partition_id * PACKS_PER_PARTITION, (partition_id + 1) * PACKS_PER_PARTITION
    )
    raise ValueError(
        f"partition {partition_id} fills more than {PACKS_PER_PARTITION} packs; repartition the documents"
    )


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket, preserving sort order."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(np.int64)


def row_id_to_pack(row_id: Column) -> Column:
    return F.shiftright(row_id, ROW_BITS)


def read_response_columns(blocks: pa.Table, *names: str) -> list[np.ndarray]:
    """Read the named columns from a pack's response blocks, in request order."""
    if not len(blocks):
        return [np.zeros(0, np.int64) for _ in names]
    responses = pa.concat_tables(map(_decompress, blocks.sort_by("bucket")["content"]))
    return [numbers(responses[name]) for name in names]


def _blocks(
    rows: pa.Table, pack: np.ndarray | int, bucket: np.ndarray | int
) -> pa.Table:
    """Compress each run of rows with the same ``pack`` and ``bucket`` into one block."""
    pack, bucket = np.broadcast_arrays(pack, bucket)
    starts = np.flatnonzero(run_start_mask(pack, bucket))
    contents = _compress_ranges(rows, np.append(starts, len(rows)))
    return pa.table(
        {"pack": pack[starts], "bucket": bucket[starts], "content": contents}
    )


def _decode_blocks(blocks: pa.Table, sender_col: str) -> tuple[pa.Table, np.ndarray]:
    """Decompress blocks into one table that includes ``sender_col``, and return it with the blocks' row offsets."""
    tables = [_decompress(content) for content in blocks["content"]]
    rows = pa.concat_tables(tables).combine_chunks()
    sizes = np.array([len(table) for table in tables])
    if sender_col not in rows.column_names:
        rows = rows.append_column(
            sender_col, pa.array(np.repeat(numbers(blocks[sender_col]), sizes))
        )
    return rows, range_offsets(sizes)


def _compress_ranges(table: pa.Table, bounds: np.ndarray) -> pa.Array:
    return pa.array(
        [_compress(table[start:stop]) for start, stop in zip(bounds, bounds[1:])],
        pa.binary(),
    )


def _compress(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return zstandard.compress(sink.getvalue(), 1)


def _decompress(content: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(zstandard.decompress(content.as_buffer())).read_all()
