"""Landing zone for the raw XML of every catalog version, partitioned by catalog and version.

Writes are append-only. A snapshot is written only if it was fetched after the stored one, so replays are
idempotent. Reads return the most recently fetched snapshot of each version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawmill.operators.relational import repartition_by_unique_key, latest_per_key
from flawmill.sources.files import join_path, clean_path, list_names, require_files
from flawmill.sources.scratch import checkpoint, materialize
from flawmill.sources.xml_pieces import PIECE_SCHEMA, document_bytes, is_first_piece

VERSION_KEY = ["catalog_id", "version_id"]
_FETCH_ORDER = ["fetched_at", "fetch_id"]
_SCHEMA = f"fetch_id bigint, fetched_at timestamp, {PIECE_SCHEMA}, catalog_id bigint, version_id string"


def write_snapshots(documents: DataFrame, root: str) -> None:
    """Store the last fetched ``xml`` of each version byte for byte, even if malformed. Scans ``documents`` twice."""
    spark = documents.sparkSession
    root = clean_path(root)
    candidates = documents.select(
        *VERSION_KEY, *_FETCH_ORDER, F.lit(False).alias("landed")
    )
    if list_names(spark, root):
        candidates = candidates.union(
            _scan_snapshots(spark, root).select(
                *VERSION_KEY, *_FETCH_ORDER, F.lit(True)
            )
        )
    new_fetches = latest_per_key(
        candidates, VERSION_KEY, [*_FETCH_ORDER, "landed"]
    ).where(~F.col("landed"))
    snapshots = repartition_by_unique_key(
        documents.select(*VERSION_KEY, *_FETCH_ORDER, "xml", "piece"), "fetch_id"
    )
    snapshots.join(new_fetches, "fetch_id", "left_semi").write.mode(
        "append"
    ).partitionBy(*VERSION_KEY).parquet(root)


def read_snapshots(
    spark: SparkSession, root: str, catalog_id: int | None = None, version_id: str = "*"
) -> DataFrame:
    """Read the latest snapshot of each version, optionally for one catalog or version. Raise if none exist."""
    snapshots = _scan_snapshots(spark, root, catalog_id, version_id)
    latest = materialize(
        latest_per_key(
            snapshots.select(*VERSION_KEY, *_FETCH_ORDER), VERSION_KEY, _FETCH_ORDER
        )
    )
    if latest.isEmpty():
        raise FileNotFoundError(f"no payload at {clean_path(root)}")
    return snapshots.join(latest, "fetch_id", "left_semi")


def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Return the size and SHA-256 of every stored version, flagging each catalog's current version."""
    metadata_cols = {
        "xml_bytes": document_bytes(),
        "xml_sha256": F.coalesce("piece.xml_sha256", F.sha2("xml", 256)),
    }
    metadata = (
        _scan_snapshots(spark, root)
        .where(is_first_piece())
        .withColumns(metadata_cols)
        .drop("xml", "piece")
    )
    digests = checkpoint(metadata.hint("rebalance"))
    current = digests.groupBy("catalog_id").agg(
        F.max_by("fetch_id", F.struct(*_FETCH_ORDER)).alias("fetch_id")
    )
    return (
        latest_per_key(digests, VERSION_KEY, _FETCH_ORDER)
        .join(
            current.select("fetch_id", F.lit(True).alias("is_current")),
            "fetch_id",
            "left",
        )
        .fillna({"is_current": False})
        .select(*VERSION_KEY, "fetch_id", "xml_bytes", "xml_sha256", "is_current")
    )


def _scan_snapshots(
    spark: SparkSession, root: str, catalog_id: int | None = None, version_id: str = "*"
) -> DataFrame:
    root = clean_path(root)
    path = (
        root
        if catalog_id is None
        else join_path(root, f"catalog_id={catalog_id}", f"version_id={version_id}")
    )
    return (
        spark.read.schema(_SCHEMA)
        .option("basePath", root)
        .parquet(require_files(spark, path))
    )
