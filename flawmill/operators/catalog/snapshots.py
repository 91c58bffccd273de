"""Parse full catalog snapshots from fetched zip archives and compute the changes to bronze."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.functions.time import format_iso_time
from flawmill.operators.catalog.silver import CONTENT_COLUMNS, WEAKNESS_KEY
from flawmill.operators.catalog.sync import FETCH_ORDER, version_id
from flawmill.operators.merge import diff_by_marker
from flawmill.operators.relational import (
    balanced_join,
    latest_per_key,
    compute_per_distinct_value,
)
from flawmill.operators.sequences import with_position
from flawmill.sources.archives import extract_zip_xml
from flawmill.sources.catalog_xml import check_archives, shred_archives, shred_documents
from flawmill.sources.scratch import materialize

LAST_MODIFIED_COLUMN = "content_history_last_modified"
LARGE_ARCHIVE_BYTES = 1 << 20


def validate_snapshots(fetches: DataFrame) -> DataFrame:
    """Return one row per fetch with its XML member, and a ``reject_reason`` if it is not safe to merge."""
    is_failed = F.col("error_type").isNotNull()
    payloads = fetches.select(
        "fetch_id",
        "catalog_id",
        "error_type",
        F.when(~is_failed, F.col("payload")).alias("payload"),
    )
    reason = F.coalesce(
        F.when(is_failed, "fetch_error"), "zip_error", "xml_error"
    ).alias("reject_reason")
    checked = compute_per_distinct_value(
        payloads, ["payload"], check_archives, use_all_cores=True
    )
    return checked.select(
        "fetch_id", "catalog_id", "member", "xml_bytes", "records", reason
    )


def filter_valid_records(parsed_records: DataFrame) -> DataFrame:
    """Drop the rows for rejected documents from the output of ``shred_documents``."""
    return parsed_records.where(F.col("xml_error").isNull()).drop("xml_error")


def snapshot_records(fetches: DataFrame) -> DataFrame:
    """Return one row per weakness per valid fetch. Most payloads are duplicates, so each is parsed only once."""
    return compute_per_distinct_value(
        _select_archives(fetches), ["payload"], _parse_archives, use_all_cores=True
    )


def get_latest_snapshot_records(fetches: DataFrame) -> DataFrame:
    """Return the records of each catalog's latest valid fetch.

    The latest fetch is almost always valid, so earlier fetches are parsed only for catalogs where it is not.
    """
    metadata = fetches.where(F.col("error_type").isNull()).select(
        "catalog_id", *FETCH_ORDER
    )
    latest_records = _parse_fetches_by_id(
        fetches,
        materialize(
            latest_per_key(metadata, ["catalog_id"], FETCH_ORDER).select("fetch_id")
        ),
    )
    fallback_ids = materialize(
        balanced_join(
            metadata, get_catalog_ids(latest_records), ["catalog_id"], "left_anti"
        ).select("fetch_id")
    )
    if fallback_ids.isEmpty():
        return latest_records
    fallback_records = _parse_fetches_by_id(fetches, fallback_ids)
    latest_fallbacks = latest_per_key(fallback_records, ["catalog_id"], FETCH_ORDER)
    return latest_records.unionByName(
        fallback_records.join(latest_fallbacks, "fetch_id", "left_semi")
    )


def get_catalog_ids(records: DataFrame) -> DataFrame:
    return records.select("catalog_id").distinct()


def filter_by_catalogs(df: DataFrame, catalogs: DataFrame) -> DataFrame:
    return balanced_join(df, catalogs.select("catalog_id"), ["catalog_id"], "left_semi")


def compute_bronze_changes(bronze: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the changes that sync bronze to one snapshot per catalog. Other catalogs are unaffected.

    A stored row is updated only if its modification date differs, even if the incoming date is older. Upserted
    rows carry the version and timestamp of their fetch.
    """
    return _diff_against_bronze(bronze, get_catalog_ids(records), records)


def compute_net_bronze_changes(bronze: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the net effect of :func:`compute_bronze_changes` over successive snapshots, without iterating.

    A snapshot upserts a weakness if and only if the catalog's previous snapshot has no row with the same ID and
    modification date. Each ID in the final snapshot therefore resolves to its latest upsert. Only upserts from
    the first snapshot depend on the contents of bronze. Merging the same snapshots is idempotent.
    """
    snapshots = _number_snapshots(records)
    pairs = _pair_with_previous_snapshot(
        records.select(*WEAKNESS_KEY, "fetch_id", LAST_MODIFIED_COLUMN), snapshots
    )
    current = F.col("now")
    previous = F.col("before")
    position = F.col("position")
    is_upserted = current.isNotNull() & ~current[LAST_MODIFIED_COLUMN].eqNullSafe(
        previous[LAST_MODIFIED_COLUMN]
    )
    latest_upserts = (
        pairs.groupBy(*WEAKNESS_KEY)
        .agg(
            F.max_by(current["fetch_id"], F.when(is_upserted, position)).alias(
                "fetch_id"
            ),
            F.bool_or(is_upserted & (position > 1)).alias("rewritten"),
            F.max_by(current.isNotNull(), position).alias("survives"),
        )
        .where("survives")
    )
    final_records = records.join(latest_upserts, [*WEAKNESS_KEY, "fetch_id"])
    return _diff_against_bronze(
        bronze, snapshots.where(position == 1), final_records, force=F.col("rewritten")
    )


def diff_snapshots(records: DataFrame) -> DataFrame:
    """Count the differences between each snapshot and the previous snapshot of the same catalog.

    ``silent_edits`` counts rows that changed without a new modification date, which a date-based merge misses.
    """
    digest = F.unhex(F.sha2(F.to_json(F.array(*CONTENT_COLUMNS)), 256)).alias("digest")
    fingerprints = materialize(
        records.select(*WEAKNESS_KEY, *FETCH_ORDER, LAST_MODIFIED_COLUMN, digest)
    )
    current, previous = F.col("now"), F.col("before")
    same_date = current[LAST_MODIFIED_COLUMN] == previous[LAST_MODIFIED_COLUMN]
    same_content = current["digest"] == previous["digest"]
    change_conditions = {
        "added": previous.isNull(),
        "removed": current.isNull(),
        "redated": ~same_date,
        "silent_edits": same_date & ~same_content,
        "unchanged": same_date & same_content,
    }
    return (
        _pair_with_previous_snapshot(
            fingerprints.drop("fetched_at"), _number_snapshots(fingerprints)
        )
        .groupBy("catalog_id", "position")
        .agg(
            F.max(current["fetch_id"]).alias("fetch_id"),
            F.max(previous["fetch_id"]).alias("previous_fetch_id"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in change_conditions.items()
            ],
        )
        .select("fetch_id", "catalog_id", "previous_fetch_id", *change_conditions)
    )


def _select_archives(fetches: DataFrame) -> DataFrame:
    return fetches.where(F.col("error_type").isNull()).select(
        "catalog_id", *FETCH_ORDER, version_id(), "payload"
    )


def _unzip_archives(archives: DataFrame) -> DataFrame:
    return (
        extract_zip_xml(archives)
        .where(F.col("zip_error").isNull())
        .drop("member", "zip_error")
    )


def _parse_archives(archives: DataFrame) -> DataFrame:
    """Parse small archives in the task that unzips them, and rebalance the chunks of large ones before parsing."""
    is_large = F.octet_length("payload") > LARGE_ARCHIVE_BYTES
    rebalanced_chunks = _unzip_archives(archives.where(is_large)).hint("rebalance")
    return filter_valid_records(
        shred_archives(archives.where(~is_large)).unionByName(
            shred_documents(rebalanced_chunks)
        )
    )


def _parse_fetches_by_id(fetches: DataFrame, fetch_ids: DataFrame) -> DataFrame:
    # The IDs are materialized, so Spark knows their size and can broadcast them instead of shuffling the payloads.
    return materialize(
        _parse_archives(
            _select_archives(fetches.join(fetch_ids, "fetch_id", "left_semi"))
        )
    )


def _diff_against_bronze(
    bronze: DataFrame,
    catalogs: DataFrame,
    records: DataFrame,
    force: Column | None = None,
) -> DataFrame:
    lineage = {
        "source_version_id": F.col("version_id"),
        "ingested_at_utc": format_iso_time("fetched_at"),
    }
    stored = filter_by_catalogs(
        bronze.select(*WEAKNESS_KEY, LAST_MODIFIED_COLUMN), catalogs
    )
    return diff_by_marker(
        stored, records.withColumns(lineage), WEAKNESS_KEY, LAST_MODIFIED_COLUMN, force
    )


def _number_snapshots(records: DataFrame) -> DataFrame:
    return with_position(
        records.select("catalog_id", *FETCH_ORDER).distinct(),
        ["catalog_id"],
        FETCH_ORDER,
    )


def _pair_with_previous_snapshot(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the current (``now``) and previous (``before``) record per weakness and snapshot ``position``.

    One of the two may be null.
    """
    record = F.struct(*records.drop(*WEAKNESS_KEY).columns)
    current_and_next_positions = F.sequence(
        "position", F.least(F.col("position") + 1, "last_position")
    )
    return (
        balanced_join(
            records,
            snapshots.select("fetch_id", "position", "last_position"),
            ["fetch_id"],
            "inner",
        )
        .select(
            *WEAKNESS_KEY,
            record.alias("record"),
            F.posexplode(current_and_next_positions).alias("age", "position"),
        )
        .groupBy(*WEAKNESS_KEY, "position")
        .agg(
            F.first(F.when(F.col("age") == 0, F.col("record")), ignorenulls=True).alias(
                "now"
            ),
            F.first(F.when(F.col("age") == 1, F.col("record")), ignorenulls=True).alias(
                "before"
            ),
        )
    )
