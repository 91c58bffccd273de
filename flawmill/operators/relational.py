"""Relational operators that handle data skew, where one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flawmill.sources.scratch import checkpoint

BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 64 << 20

# A salted join salts at most HOT_KEYS keys, with one salt per ROWS_PER_SALT rows, up to MAX_SALTS per key.
HOT_KEYS = 2_000
ROWS_PER_SALT = 250
MAX_SALTS = 2_000
STREAM_SALTS = 32


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan, or each streaming micro-batch, evenly across all cores. Large scans are unchanged.

    Use this on the input of expensive per-row processing, before any shuffle.
    """
    if df.isStreaming or _is_small_scan(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def repartition_by_unique_key(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition by a unique column into the configured number of shuffle partitions, or one per core if unset.

    Spark would otherwise coalesce partitions by size, leaving cores idle when rows are small but expensive to process.
    """
    spark = rows.sparkSession
    num_partitions = (
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    return rows.repartition(int(num_partitions), unique_key)


def compute_per_distinct_value(
    rows: DataFrame,
    columns: Sequence[str],
    compute: Callable[[DataFrame], DataFrame],
    how: str = "inner",
    use_all_cores: bool = False,
) -> DataFrame:
    """Apply ``compute`` to the distinct values of ``columns`` and join its output back in place of those columns.

    ``compute`` receives the distinct values with a unique ``digest`` column, which it must preserve as the join key.
    Rows with no result are kept only if ``how`` is left. Duplicates are dropped before the shuffle on ``digest``.
    With ``use_all_cores``, the distinct values of a small scan are then repartitioned for parallelism.
    """
    hashes = [
        F.coalesce(F.sha2(F.col(name).cast("string"), 256), F.lit(""))
        for name in columns
    ]
    keyed = rows.withColumn("digest", F.unhex(F.sha2(F.concat_ws("|", *hashes), 256)))
    distinct = keyed.select("digest", *columns).dropDuplicates(["digest"])
    results = compute(
        repartition_by_unique_key(distinct, "digest")
        if use_all_cores and _is_small_scan(rows)
        else distinct
    )
    return balanced_join(
        keyed.drop(*columns), results, ["digest"], how, costly=True
    ).drop("digest")


def top_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based ``rank`` column.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows of a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key, sorting by ``order_by`` descending with nulls last."""
    return top_per_key(rows, key, [F.desc(column) for column in order_by], 1).drop(
        "rank"
    )


def latest_overall(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the single latest row, sorting by ``order_by`` descending with nulls last."""
    return rows.orderBy(*[F.desc(column) for column in order_by]).limit(1)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def full_outer_join_all(*dfs: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Full outer join DataFrames in a single shuffle. Each must have at most one row per key.

    Without a key the result is exactly one row, even if every input is empty.
    """
    combined = union_by_name(*dfs)
    aggregations = [
        F.first(name, ignorenulls=True).alias(name)
        for name in combined.columns
        if name not in key
    ]
    return combined.groupBy(*key).agg(*aggregations)


def enrich(rows: DataFrame, *features: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left-join ``rows`` to each feature DataFrame. Each must have at most one row per key."""
    return reduce(
        lambda left, right: left.join(right, list(key), "left"), features, rows
    )


def summarize_distinct_values(
    rows: DataFrame, column: str, by: Sequence[str] = (), n: int = 50
) -> DataFrame:
    """Collect a column's first ``n`` distinct strings, in code point order, into a comma-separated ``profile``."""
    distinct = rows.select(*by, column).distinct()
    first_n = (
        top_per_key(distinct, by, [column], n)
        if by
        else distinct.orderBy(column).limit(n)
    )
    return first_n.groupBy(*by).agg(
        F.array_join(F.sort_array(F.collect_list(column)), ", ").alias("profile")
    )


def running_and_total_sums(
    value: Column, key: Sequence[str], date_column: str
) -> tuple[Column, Column]:
    """Return the running and total sums of daily values per key. One row per day keeps window partitions small."""
    window_spec = Window.partitionBy(*key).orderBy(date_column)
    return (
        F.sum(value).over(
            window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        F.sum(value).over(
            window_spec.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup with few rows per key, salting hot keys to spread them across tasks.

    Lookup rows are replicated only for hot keys; any other key has less than ``1 / HOT_KEYS`` of the fact rows.
    Adaptive query execution is not enough: it cannot split a hot key when the lookup is aggregated by that key.
    ``how`` is inner, left, left_semi or left_anti. The join keys of ``facts`` are read twice.
    """
    hashed_facts = _with_origin_hash(facts)
    if facts.isStreaming:
        sides = [
            df.withColumn("_salts", F.lit(STREAM_SALTS))
            for df in (hashed_facts, lookup)
        ]
    else:
        key_hash = F.xxhash64(*key)
        key_counts = facts.groupBy(key_hash.alias("_hot")).agg(
            F.count("*").alias("_rows")
        )
        hot_keys = (
            key_counts.where(F.col("_rows") > ROWS_PER_SALT)
            .orderBy(F.desc("_rows"), "_hot")
            .limit(HOT_KEYS)
        )
        salts_per_key = F.least(
            F.ceil(F.col("_rows") / ROWS_PER_SALT), F.lit(MAX_SALTS)
        ).alias("_salts")
        salt_counts = F.broadcast(hot_keys.select("_hot", salts_per_key))
        sides = [
            df.join(salt_counts, key_hash == F.col("_hot"), "left")
            for df in (hashed_facts, lookup)
        ]
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_facts = sides[0].select(
        *facts.columns, F.pmod("_origin", num_salts).alias("_salt")
    )
    replicated_lookup = sides[1].select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return _join(salted_facts, replicated_lookup, [*key, "_salt"], how, condition).drop(
        "_salt"
    )


def balanced_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "left",
    costly: bool = False,
) -> DataFrame:
    """Join with :func:`salted_join`, or with a plain join when ``facts`` is too small for skew to matter.

    The result is the same either way. Set ``costly`` to checkpoint ``facts`` before salting, which reads it twice.
    """
    if has_tiny_inputs(facts):
        return _join(facts, lookup, key, how, None)
    return salted_join(checkpoint(facts) if costly else facts, lookup, key, how)


def has_tiny_inputs(rows: DataFrame) -> bool:
    """Check whether every source table of ``rows`` is within the auto-broadcast threshold, without running a job.

    Returns False for streams, tables of unknown size, and sessions with automatic broadcast joins disabled.
    """
    if rows.isStreaming:
        return False
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return all(
        int(leaves.apply(i).stats().sizeInBytes()) <= threshold
        for i in range(leaves.size())
    )


class LookupTable:
    """A lookup table that uses a broadcast join if within the row and byte limits, and a salted join otherwise."""

    def __init__(
        self, rows: DataFrame, key: Sequence[str], broadcast_rows: int = BROADCAST_ROWS
    ) -> None:
        self.rows = rows
        self.key = list(key)
        row_sizes = rows.select(
            F.octet_length(F.to_json(F.struct(*rows.columns))).alias("bytes")
        )
        row_count, total_bytes = (
            row_sizes.limit(broadcast_rows + 1)
            .agg(F.count("*"), F.sum("bytes"))
            .first()
        )
        self.is_empty = row_count == 0
        self.is_small = (
            row_count <= broadcast_rows and (total_bytes or 0) <= BROADCAST_BYTES
        )

    def attach(self, facts: DataFrame, condition: Column | None = None) -> DataFrame:
        """Left-join ``facts`` to this table on the key and an optional extra ``condition``."""
        return self._join(facts, "left", condition)

    def keep(self, facts: DataFrame) -> DataFrame:
        """Return the rows of ``facts`` whose key exists in this table (left semi join)."""
        return self._join(facts, "left_semi", None)

    def _join(self, facts: DataFrame, how: str, condition: Column | None) -> DataFrame:
        if not self.is_small:
            return salted_join(facts, self.rows, self.key, how, condition)
        # limit(0) tells the optimizer that the right side is empty, so it can eliminate the join.
        lookup = self.rows.limit(0) if self.is_empty else F.broadcast(self.rows)
        return _join(facts, lookup, self.key, how, condition)


def _is_small_scan(df: DataFrame) -> bool:
    return df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism


def _with_origin_hash(rows: DataFrame) -> DataFrame:
    """Add ``_origin``, a hash that distinguishes duplicate rows and is stable across task retries.

    Parquet rows are hashed by file path and row index. Other rows fall back to their values and partition ID, so
    duplicates share a hash only if they were already in the same partition.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
        return rows.withColumn(
            "_origin", F.hash(metadata["file_path"], metadata["row_index"])
        )
    except AnalysisException:
        return rows.withColumn("_origin", F.hash(*rows.columns, F.spark_partition_id()))


def _join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    right_aliases = {name: f"_right_{name}" for name in key}
    join_conditions = [
        F.col(name) == F.col(alias) for name, alias in right_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
