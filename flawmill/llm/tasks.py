"""Helpers for partitioning operator work across tasks and materializing reused intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flawmill.session import setting
from flawmill.sources.scratch import materialize

# Minimum on-disk bytes per task. Below this, the overhead of an extra task outweighs the gain.
MIN_TASK_BYTES = 1 << 20

# Task limit, unless the configured partition count is higher. Beyond it, a task processes several groups sequentially.
MOST_TASKS = 20_011

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def task_count(spark: SparkSession, at_least: int = 1) -> int:
    """Return the configured shuffle partition count (one per core if unset), with a minimum of ``at_least``."""
    n_partitions = (
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    return max(int(n_partitions), at_least)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition the input only if it consists of a few mid-sized files that Spark would read with too few tasks."""
    size_bytes = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    tasks = min(
        rows.sparkSession.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    needs_repartition = (
        0 < len(rows.inputFiles()) < tasks and size_bytes < 32 * tasks * MIN_TASK_BYTES
    )
    return rows.repartition(tasks) if needs_repartition else rows


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to the shared scratch directory and clean up the shuffle files that are no longer needed."""
    with setting(rows.sparkSession, SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(rows)


def group_round_robin(rows: DataFrame, key: str, tasks: int) -> GroupedData:
    """Group by an integer key, assigning keys to tasks round-robin. Hashing would leave a third of the tasks idle."""
    tasks = min(tasks, task_count(rows.sparkSession, MOST_TASKS))
    assigned_df = rows.withColumn("_task", F.pmod(key, F.lit(tasks)).cast("int"))
    return assigned_df.repartitionById(tasks, "_task").groupBy("_task", key)


def map_groups(
    rows: DataFrame,
    key: str,
    tasks: int,
    func: Callable[[pa.Table], Iterable[pa.Table]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. ``key`` must be a bucket id column that bounds the group size."""
    cast_to_schema = make_schema_caster(schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(pa.Table.from_batches(batches).drop_columns("_task")):
            yield from cast_to_schema(result).to_batches()

    return group_round_robin(rows, key, tasks).applyInArrow(process_group, schema)


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Iterable[pa.Table]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow record batch and cast the results to ``schema``."""
    cast_to_schema = make_schema_caster(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for result in func(batch):
                yield from cast_to_schema(result).to_batches()

    return rows.mapInArrow(process_partition, schema)


def make_schema_caster(schema: str | StructType) -> Callable[[pa.Table], pa.Table]:
    """Return a function that selects and casts an Arrow table's columns to match a Spark schema."""
    arrow_schema = to_arrow_schema(
        (StructType.fromDDL(schema) if isinstance(schema, str) else schema).toNullable()
    )
    return lambda table: table.select(arrow_schema.names).cast(arrow_schema)


def select_documents(docs: DataFrame, with_others: bool = False) -> DataFrame:
    """Select ``doc_id``, ``text`` and optionally an ``others`` struct holding the full row with its text emptied."""
    extra_cols = (
        [F.struct("*").withField("text", F.left("text", F.lit(0))).alias("others")]
        if with_others
        else []
    )
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def restored(rows: DataFrame, text: Column) -> DataFrame:
    """Restore the rows that :func:`select_documents` saved in ``others``, replacing non-null texts with ``text``."""
    row = F.col("others").withField(
        "text", F.when(F.col("others.text").isNotNull(), text)
    )
    return rows.select(row.alias("row")).select("row.*")


def with_struct_fields(
    rows: DataFrame, fields: Column, names: Iterable[str]
) -> DataFrame:
    """Add the named struct fields as top-level columns, replacing any existing columns with the same names."""
    tmp_col = "_" * (1 + max(map(len, rows.columns)))
    return (
        rows.withColumn(tmp_col, fields)
        .withColumns({name: F.col(tmp_col)[name] for name in names})
        .drop(tmp_col)
    )
