"""Plain Parquet tables with atomic commits, so that a failed job cannot corrupt them.

Each release (table version) is written to a staging directory and committed with a single rename. Reads scan the
latest directories of each partition, so a merge rewrites only the affected partitions. A table referenced by name
is also registered as a view in the session catalog, where it can be queried with SQL.

Committed data is never overwritten or deleted. Like a streaming checkpoint, a table requires a file system with
atomic rename and a single writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flawmill.operators.merge import (
    CHANGE_TYPE,
    COMMIT_VERSION,
    POSTIMAGE,
    apply_changes,
)
from flawmill.sources.files import (
    join_path,
    clean_path,
    folder_size,
    hadoop_path,
    list_names,
)
from flawmill.sources.scratch import materialize, short_lived_scratch

# Release kinds: a full table overwrite, a rewrite of some partitions, or an append to some partitions.
REPLACED = "replaced"
MERGED = "merged"
ADDED = "added"
_RELEASE_NAME = re.compile(rf"(\d+)-({REPLACED}|{MERGED}|{ADDED})-(\d+)")
_TABLE_NAME = re.compile(r"\w+(\.\w+)?", re.ASCII)
_STAGING = "staging-"
_ROWS = "rows"
_CHANGES = "changes"
_PARTITION = "_partition"

# Target partition size. A merge that finds a partition at least twice this size may repartition the table.
PARTITION_BYTES = 512 << 20


class Release(NamedTuple):
    version: int
    kind: str
    partitions: int
    path: str


class StoredTable:
    """A versioned Parquet table at ``location``: a path, or a table name resolved under its database directory.

    The first write creates it; until then it reads as empty if ``schema`` is given. Rows are hash-partitioned on the
    ``partition_by`` expressions, which must be determined by ``key`` and default to the first key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str | StructType | None = None,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        location = clean_path(location, "table location")
        self.name = location if _TABLE_NAME.fullmatch(location) else None
        self.path = table_folder(spark, location)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.partition_by = list(partition_by or key[:1])

    def releases(self) -> list[Release]:
        """List the committed releases, oldest first."""
        names = list_names(self.spark, self.path)
        matches = [
            _RELEASE_NAME.fullmatch(name)
            for name in names
            if not name.startswith((".", "_", _STAGING))
        ]
        if not all(matches):
            raise ValueError(
                f"{self.path} holds files that are not a stored table; choose another location"
            )
        return sorted(
            Release(int(m[1]), m[2], int(m[3]), join_path(self.path, m[0]))
            for m in matches
        )

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table does not exist."""
        return max((release.version for release in self.releases()), default=0)

    def require(self) -> StoredTable:
        """Return the table, or raise if it is missing, so that a mistyped input path is not synced as empty."""
        if not self.releases():
            raise FileNotFoundError(f"no table at {self.path}")
        return self

    def folders(self, partitions: set[int] | None = None) -> list[str]:
        """List the active data directories of the table or the given partitions. Superseded ones may be expired."""
        folders = []
        resolved = set()
        releases = self.releases()
        for release in reversed(releases):
            if (
                release.partitions != releases[-1].partitions
                or len(resolved) == release.partitions
            ):
                break
            for name in list_names(self.spark, join_path(release.path, _ROWS)):
                if (
                    name.isdigit()
                    and int(name) not in resolved
                    and (partitions is None or int(name) in partitions)
                ):
                    folders.append(join_path(release.path, _ROWS, name))
                if name.isdigit() and release.kind != ADDED:
                    resolved.add(int(name))
        return folders

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read an immutable snapshot, optionally pruned to the partitions that the rows in ``around`` hash to."""
        num_partitions = self._partitions()
        partition_ids = (
            None
            if around is None or num_partitions == 1
            else self._touched(around, num_partitions)
        )
        return self._scan(
            self.folders(partition_ids), self.schema or self.require().stored_schema()
        )

    def stored_schema(self) -> StructType:
        """Return the schema of the Parquet files, regardless of the declared schema."""
        return self.spark.read.parquet(*self.folders()).schema

    def beside(self, name: str) -> DataFrame:
        """Read a sidecar table committed with the latest release."""
        return self.spark.read.parquet(
            join_path(self.require().releases()[-1].path, name)
        )

    def changes(self, since: int = 0) -> DataFrame:
        """Read the change feed written by :meth:`apply` from version ``since`` onward, with ``commit_version``."""
        release_paths = [
            release.path for release in self.releases() if release.version >= since
        ]
        folders = [
            join_path(path, _CHANGES)
            for path in release_paths
            if _CHANGES in list_names(self.spark, path)
        ]
        return self._scan(folders, _change_schema(self.schema))

    def stream_changes(self, files_per_batch: int | None = None) -> DataFrame:
        """Read :meth:`changes` as a stream that picks up subsequent merges."""
        reader = self.spark.readStream.schema(_change_schema(self.schema))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(join_path(self.path, f"*-{MERGED}-*", _CHANGES))

    def changes_lead_on_from(self, version: int) -> bool:
        """Return whether the change feed is contiguous after ``version``: only merges, and no expired releases."""
        newer_releases = [
            release for release in self.releases() if release.version > version
        ]
        return (
            sum(release.kind == MERGED for release in newer_releases)
            == self.version() - version
        )

    def register(self) -> None:
        """Create or replace a named table's view over its active directories. Called on every write."""
        if self.name and (folders := self.folders()):
            pattern = join_path(
                self.path,
                "{"
                + ",".join(
                    folder[len(join_path(self.path, "")) :] for folder in folders
                )
                + "}",
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.name} AS SELECT * FROM parquet.`{pattern}`"
            )

    def reset_if_retired(self, retired: Sequence[str]) -> None:
        """Truncate and reset to the declared schema if the files have a ``retired`` column (case-insensitive)."""
        if self.releases() and count_matching_columns(
            self.stored_schema().names, retired
        ):
            self.replace(self._scan([], self.schema))

    def replace(
        self,
        rows: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        **sidecars: DataFrame,
    ) -> None:
        """Overwrite the table with ``rows``. ``check`` validates the staged data and aborts the commit if it raises."""
        rows = self._conform(rows)
        with self._staging() as staging:
            rows.write.parquet(folder := join_path(staging, _ROWS, "0"))
            if check:
                check(self._scan([folder], self.schema))
            self._publish(staging, REPLACED, 1, sidecars)

    def insert_new(self, rows: DataFrame) -> None:
        """Insert only the rows whose key is not already in the table, so that repeated calls are idempotent."""
        if not self.releases():
            return self.replace(rows)
        with short_lived_scratch(self.spark), self._staging() as staging:
            new_rows = materialize(
                self._conform(rows).join(self.read(around=rows), self.key, "left_anti")
            )
            if affected := self._touched(new_rows, self._partitions()):
                if self._wanted_partitions(affected) > self._partitions():
                    self._merge(
                        new_rows.withColumn(CHANGE_TYPE, F.lit(POSTIMAGE)), staging, {}
                    )
                else:
                    self._write(new_rows, staging, self._partitions(), affected)
                    self._publish(staging, ADDED, self._partitions(), {})

    def upsert(self, rows: DataFrame, **sidecars: DataFrame) -> None:
        """Upsert ``rows`` (one per key), replacing any existing row with the same key."""
        if not self.releases():
            return self.replace(rows, **sidecars)
        with short_lived_scratch(self.spark), self._staging() as staging:
            self._merge(
                materialize(self._conform(rows)).withColumn(
                    CHANGE_TYPE, F.lit(POSTIMAGE)
                ),
                staging,
                sidecars,
            )

    def apply(self, changes: DataFrame) -> None:
        """Merge CDC rows (at most one per key, excluding preimages) and record them in the change feed."""
        version = F.lit(self.version() + 1).cast("long")
        versioned_changes = self._conform(changes, CHANGE_TYPE).withColumn(
            COMMIT_VERSION, version
        )
        with self._staging() as staging:
            versioned_changes.write.parquet(folder := join_path(staging, _CHANGES))
            self._merge(self._scan([folder], versioned_changes.schema), staging, {})

    def _merge(
        self, changes: DataFrame, staging: str, sidecars: dict[str, DataFrame]
    ) -> None:
        num_partitions = self._partitions()
        if not (
            affected := (
                self._touched(changes, num_partitions) if self.releases() else {0}
            )
        ):
            return self.register()
        paths = self.folders(affected)
        if (target_count := self._wanted_partitions(affected)) > num_partitions:
            paths = self.folders()
            num_partitions = target_count
            affected = set(range(target_count))
        self._write(
            apply_changes(self._scan(paths, self.schema), changes, self.key),
            staging,
            num_partitions,
            affected,
        )
        self._publish(staging, MERGED, num_partitions, sidecars)

    def _partitions(self) -> int:
        return next((release.partitions for release in reversed(self.releases())), 1)

    def _wanted_partitions(self, affected: set[int]) -> int:
        """Return the target partition count: a power of two, no lower than the current count.

        The total table size is computed only if the first affected partition is oversized.
        """
        if self._size({min(affected)}) < 2 * PARTITION_BYTES:
            return self._partitions()
        return max(
            self._partitions(), 1 << (self._size() // PARTITION_BYTES).bit_length() - 1
        )

    def _size(self, partitions: set[int] | None = None) -> int:
        return sum(
            folder_size(self.spark, folder) for folder in self.folders(partitions)
        )

    def _touched(self, rows: DataFrame, num_partitions: int) -> set[int]:
        if num_partitions == 1:
            return set() if rows.isEmpty() else {0}
        return {
            r[0]
            for r in rows.select(hash_partition_id(self.partition_by, num_partitions))
            .distinct()
            .collect()
        }

    def _write(
        self, rows: DataFrame, staging: str, num_partitions: int, affected: set[int]
    ) -> None:
        """Write a directory for each affected partition, including those that are now empty."""
        folder = join_path(staging, _ROWS)
        if num_partitions == 1:
            return rows.write.parquet(join_path(folder, "0"))
        partitioned = rows.withColumn(
            _PARTITION, hash_partition_id(self.partition_by, num_partitions)
        )
        partitioned.hint("rebalance", _PARTITION).write.partitionBy(_PARTITION).parquet(
            folder
        )
        written = set(list_names(self.spark, folder))
        for partition in affected:
            if (name := f"{_PARTITION}={partition}") in written:
                self._rename(join_path(folder, name), join_path(folder, str(partition)))
            else:
                self._scan([], self.schema).write.parquet(
                    join_path(folder, str(partition))
                )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return (
                self.spark.range(0)
                .select(F.inline(F.array(F.lit(None).cast(schema.toNullable()))))
                .limit(0)
            )
        return self.spark.read.schema(schema).parquet(*folders)

    def _conform(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        if self.schema is None:
            self.schema = rows.drop(*extra_cols).schema
            return rows
        return rows.select(*self.schema.names, *extra_cols)

    @contextmanager
    def _staging(self) -> Iterator[str]:
        """Yield a staging directory for the next release. Uncommitted data is deleted on exit."""
        staging = join_path(
            self.path, f"{_STAGING}{uuid.uuid4().hex}-{self.version() + 1}"
        )
        try:
            yield staging
        finally:
            fs, jvm_path = hadoop_path(self.spark, staging)
            fs.delete(jvm_path, True)

    def _publish(
        self,
        staging: str,
        kind: str,
        num_partitions: int,
        sidecars: dict[str, DataFrame],
    ) -> None:
        for name, df in sidecars.items():
            df.write.parquet(join_path(staging, name))
        version = int(staging.rpartition("-")[2])
        if self.version() >= version:
            raise OSError(f"another job has written to {self.path}")
        self._rename(
            staging, join_path(self.path, f"{version:010d}-{kind}-{num_partitions}")
        )
        self.register()

    def _rename(self, source: str, target: str) -> None:
        fs, jvm_path = hadoop_path(self.spark, source)
        if not fs.rename(jvm_path, hadoop_path(self.spark, target)[1]):
            raise OSError(f"could not rename {source} to {target}")


def table_folder(spark: SparkSession, location: str) -> str:
    """Resolve a table name to its directory under the database location. Return a path unchanged."""
    if not _TABLE_NAME.fullmatch(location):
        return location
    database, _, table = location.lower().rpartition(".")
    return join_path(
        spark.catalog.getDatabase(
            database or spark.catalog.currentDatabase()
        ).locationUri,
        table,
    )


def hash_partition_id(expressions: Sequence[str], num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(*map(F.expr, expressions)), F.lit(num_partitions))


def count_matching_columns(columns: Sequence[str], wanted: Sequence[str]) -> int:
    """Count the ``wanted`` names that appear in ``columns`` (case-insensitive)."""
    return len({name.lower() for name in columns} & {name.lower() for name in wanted})


def save_table(
    rows: DataFrame, location: str, check: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Overwrite the table at ``location`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, location)
    table.replace(rows, check)
    return table.read()


def _change_schema(schema: StructType) -> StructType:
    return (
        StructType(list(schema)).add(CHANGE_TYPE, "string").add(COMMIT_VERSION, "long")
    )
