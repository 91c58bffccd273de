"""Load named vectors from the ``model_weights`` table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawmill.sources.files import join_path, list_names
from flawmill.sources.scratch import app_scoped_folder

# Maximum number of vector elements to broadcast to the executors (128 MB).
MAX_BROADCAST_ELEMENTS = 16_000_000


class Vectors(NamedTuple):
    names: list[str]
    matrix: np.ndarray

    def numbered(self) -> np.ndarray:
        """Return the rows sorted numerically by name. The names must be integer indices (0, 1, 2, ...)."""
        return self.matrix[np.argsort([int(name) for name in self.names])]


def collect_vectors(
    weights: DataFrame, kinds: Sequence[str], max_elements: int = MAX_BROADCAST_ELEMENTS
) -> dict[str, Vectors] | None:
    """Collect the vectors by kind, or return None if they exceed ``max_elements``. Raises if a kind is missing."""
    selected = weights.where(F.col("weight_kind").isin(*kinds))
    if (selected.agg(F.sum(F.size("weights"))).first()[0] or 0) > max_elements:
        return None
    return _group_by_kind(selected.toArrow(), kinds)


def distribute_vectors(
    weights: DataFrame, kinds: Sequence[str]
) -> Callable[[], dict[str, Vectors]]:
    """Return a task-side loader for vectors of any size. Each executor fetches them once from the shared folder."""
    spark = weights.sparkSession
    folder = app_scoped_folder(spark, "vectors")
    weights.where(F.col("weight_kind").isin(*kinds)).write.parquet(folder)
    part_files = [
        name for name in list_names(spark, folder) if name.startswith("part-")
    ]
    for name in part_files:
        spark.sparkContext.addFile(join_path(folder, name))
    return lambda: _group_by_kind(
        pq.read_table([SparkFiles.get(name) for name in part_files]), kinds
    )


def _group_by_kind(table: pa.Table, kinds: Sequence[str]) -> dict[str, Vectors]:
    vectors_by_kind = {}
    for kind in kinds:
        rows = table.filter(pc.field("weight_kind") == kind).sort_by("weight_name")
        if not rows.num_rows:
            raise ValueError(f"the model has no vectors of kind {kind!r}")
        matrix = pc.list_flatten(rows["weights"]).to_numpy().reshape(rows.num_rows, -1)
        vectors_by_kind[kind] = Vectors(rows["weight_name"].to_pylist(), matrix)
    return vectors_by_kind
