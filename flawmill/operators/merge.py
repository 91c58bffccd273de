"""Table merges expressed as change data capture (CDC) rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.functions.text import null_to_empty
from flawmill.operators.relational import latest_per_key

CHANGE_TYPE = "change_type"
COMMIT_VERSION = "commit_version"
INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"


def diff_by_marker(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    marker: str,
    force: Column | None = None,
) -> DataFrame:
    """Compute the changes that sync ``stored`` to ``incoming`` by comparing the ``marker`` column.

    A row is updated only if its marker differs or ``force`` is true. Null and empty markers compare equal. Only
    the key and marker of ``stored`` are read, so deletes carry only their key and updates have no preimage.
    """
    stored_markers = stored.select(*key, null_to_empty(marker).alias("_stored_marker"))
    is_changed = F.col("_stored_marker") != null_to_empty(marker)
    change_type = (
        F.when(F.col("_incoming").isNull(), DELETE)
        .when(F.col("_stored_marker").isNull(), INSERT)
        .when(is_changed if force is None else is_changed | force, POSTIMAGE)
    )
    return (
        incoming.withColumn("_incoming", F.lit(True))
        .join(stored_markers, list(key), "full")
        .select(*incoming.columns, change_type.alias(CHANGE_TYPE))
        .where(F.col(CHANGE_TYPE).isNotNull())
    )


def diff_by_content(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compute the changes that sync ``stored`` to ``incoming`` by comparing non-key columns as strings.

    Each update produces a preimage and a postimage. Nulls and empty strings compare equal.
    """
    value_columns = [name for name in incoming.columns if name not in key]
    old, new = F.col("old"), F.col("new")
    pairs = stored.select(*key, F.struct(*value_columns).alias("old")).join(
        incoming.select(*key, F.struct(*value_columns).alias("new")), list(key), "full"
    )
    is_changed = reduce(
        or_,
        (
            null_to_empty(old[c].cast("string")) != null_to_empty(new[c].cast("string"))
            for c in value_columns
        ),
    )
    change_types = (
        F.when(old.isNull(), F.lit([INSERT]))
        .when(new.isNull(), F.lit([DELETE]))
        .when(is_changed, F.lit([PREIMAGE, POSTIMAGE]))
    )
    return (
        pairs.withColumn(CHANGE_TYPE, F.explode(change_types))
        .withColumn("image", F.when(is_upsert(), new).otherwise(old))
        .select(*key, "image.*", CHANGE_TYPE)
    )


def is_upsert() -> Column:
    """Return true for inserts and update postimages, the change rows that hold a key's new values."""
    return F.col(CHANGE_TYPE).isin(INSERT, POSTIMAGE)


def compact_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest change for each key across commits, ignoring preimages."""
    return latest_per_key(
        changes.where(F.col(CHANGE_TYPE) != PREIMAGE), key, [COMMIT_VERSION]
    )


def apply_changes(
    stored: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply ``changes`` to ``stored``. Each key must have at most one change, excluding its preimage."""
    unchanged = stored.join(changes.select(*key), list(key), "left_anti")
    return changes.where(is_upsert()).select(*stored.columns).unionByName(unchanged)
