"""Ordered window operations for skewed keys that are too large for one task.

A window partitioned by key sends all of a key's rows to one task. Here the rows are first range-partitioned into
roughly equal ranges. Windows run within each range, and one summary row per key and range carries state across
ranges. The input is read twice, once to sample the range bounds, so callers should checkpoint expensive inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flawmill.operators.relational import has_tiny_inputs
from flawmill.sources.scratch import checkpoint


class RangePartitions:
    """Range-partitions ``rows`` by ``key`` and ``order`` and adds a ``_range`` ID. Tiny inputs use a single range."""

    def __init__(
        self, rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
    ) -> None:
        self.key, self.order = key, order
        if has_tiny_inputs(rows):
            self.rows = rows.withColumn("_range", F.lit(0))
        else:
            # Range bounds are sampled, so checkpoint to ensure that all readers see the same ranges.
            self.rows = checkpoint(
                rows.repartitionByRange(*key, *order).withColumn(
                    "_range", F.spark_partition_id()
                )
            )

    def window(self) -> WindowSpec:
        """Return an ordered window partitioned by key and range."""
        return Window.partitionBy(*self.key, "_range").orderBy(*self.order)

    def with_previous(self, rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the last non-null ``value`` among the key's preceding rows as column ``name``.

        ``rows`` must be ``self.rows``, optionally with extra columns.
        """
        key = self.key
        with_value = rows.withColumn("_value", value)
        last_in_range = F.max_by(
            "_value", F.when(F.col("_value").isNotNull(), F.struct(*self.order))
        )
        carryover = with_value.groupBy(*key, "_range").agg(
            F.last(last_in_range, ignorenulls=True)
            .over(_preceding_rows_window(key, ["_range"]))
            .alias("_carried")
        )
        previous_in_range = F.last("_value", ignorenulls=True).over(
            _preceding_rows_window([*key, "_range"], self.order)
        )
        return (
            with_value.join(carryover, [*key, "_range"])
            .withColumn(name, F.coalesce(previous_in_range, "_carried"))
            .select(*rows.drop("_range").columns, name)
        )


def with_position(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each key, and ``last_position``, the key's row count."""
    partitioned = RangePartitions(rows, key, order).rows
    offsets = partitioned.groupBy(*key, "_range").agg(
        F.coalesce(
            F.sum(F.count("*")).over(_preceding_rows_window(key, ["_range"])), F.lit(0)
        ).alias("_offset"),
        F.sum(F.count("*")).over(Window.partitionBy(*key)).alias("last_position"),
    )
    position = F.col("_offset") + F.row_number().over(
        Window.partitionBy(*key, "_range").orderBy(*order)
    )
    return partitioned.join(offsets, [*key, "_range"]).select(
        *rows.columns, position.alias("position"), "last_position"
    )


def _preceding_rows_window(key: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
