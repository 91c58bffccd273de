"""Version-based change detection: classify each catalog fetch as completed, skipped or failed."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.functions.text import is_truthy, mask_url, null_to_empty, strip
from flawmill.operators.relational import (
    balanced_join,
    latest_per_key,
    repartition_small_scan,
)
from flawmill.operators.sequences import RangePartitions
from flawmill.sources.archives import inspect_zips
from flawmill.sources.landing import VERSION_KEY
from flawmill.sources.scratch import checkpoint, materialize

FETCH_ORDER = ["fetched_at", "fetch_id"]
COMPLETED = "completed"
SKIPPED = "skipped"
FAILED = "failed"


def version_id() -> Column:
    """Return a fingerprint of the publisher's ETag and Last-Modified headers."""
    headers = F.concat(
        strip(null_to_empty("etag"), '"'), F.lit("|"), null_to_empty("last_modified")
    )
    return F.substring(F.sha2(headers, 256), 1, 16).alias("version_id")


class FetchEvaluation(NamedTuple):
    """The ``status`` and ``reason`` of every fetch, and the ``unzipped`` output for payloads that had to be read."""

    fetches: DataFrame
    unzipped: DataFrame

    def documents(self) -> DataFrame:
        """Return the unzipped rows of completed fetches. Requires an evaluation run with ``extract_zip_xml``."""
        completed = self.fetches.where(F.col("status") == COMPLETED).select(
            *VERSION_KEY, *FETCH_ORDER
        )
        return repartition_small_scan(
            self.unzipped.select("fetch_id", "xml", "piece")
        ).join(completed, "fetch_id")


def evaluate_fetches(
    fetches: DataFrame,
    ledger: DataFrame | None = None,
    unzip: Callable[[DataFrame], DataFrame] = inspect_zips,
) -> FetchEvaluation:
    """Assign a status to each fetch not yet in the ``ledger``, resuming from the ledger's sync state.

    A fetch is skipped if it is not forced and its version matches the catalog's last completed fetch. This needs
    no sequential processing: a valid fetch is skipped only when it repeats that same version, so the active
    version is always that of the previous valid fetch and all fetches can be evaluated in parallel.

    A late-arriving fetch, older than one already completed, is skipped as superseded to avoid a catalog rollback.
    """
    metadata = _select_fetch_metadata(fetches)
    if ledger is None:
        pending = metadata.withColumns(
            {"saved_version": F.lit(None).cast("string"), "late": F.lit(False)}
        )
    else:
        new_fetches = metadata.join(ledger, "fetch_id", "left_anti")
        saved_state = get_sync_state(ledger).select(
            "catalog_id",
            F.col("version_id").alias("saved_version"),
            F.struct(*FETCH_ORDER).alias("saved_at"),
        )
        is_late = F.coalesce(F.struct(*FETCH_ORDER) < F.col("saved_at"), F.lit(False))
        pending = checkpoint(
            balanced_join(new_fetches, saved_state, ["catalog_id"])
            .withColumn("late", is_late)
            .drop("saved_at")
        )
    partitions = RangePartitions(pending, ["catalog_id"], FETCH_ORDER)
    unzipped = _unzip_required_payloads(
        fetches, partitions, unzip, continues=ledger is not None
    )

    unzip_results = unzipped.select("fetch_id", "member", "zip_error").distinct()
    valid_version = F.when(F.col("member").isNotNull(), F.col("version_id"))
    with_active_version = partitions.with_previous(
        partitions.rows.join(unzip_results, "fetch_id", "left"),
        valid_version,
        "in_force",
    )
    is_unchanged = ~F.col("forced") & (
        F.col("version_id") == F.coalesce("in_force", "saved_version")
    )
    reason = (
        F.when(F.col("error_type").isNotNull(), "fetch_error")
        .when(is_unchanged, "source_unchanged")
        .when(F.col("late"), "superseded")
        .otherwise(F.col("zip_error"))
    )
    is_skipped = reason.isin("source_unchanged", "superseded")
    status = (
        F.when(reason.isNull(), COMPLETED).when(is_skipped, SKIPPED).otherwise(FAILED)
    )
    return FetchEvaluation(
        materialize(
            with_active_version.select(
                *metadata.columns, status.alias("status"), reason.alias("reason")
            )
        ),
        unzipped,
    )


def get_sync_state(ledger: DataFrame) -> DataFrame:
    """Return each catalog's last completed fetch from the ledger of evaluated fetches."""
    return latest_per_key(
        ledger.where(F.col("status") == COMPLETED), ["catalog_id"], FETCH_ORDER
    ).select(
        "catalog_id",
        "version_id",
        "last_modified",
        *FETCH_ORDER,
        "trigger_type",
        "run_id",
    )


def _select_fetch_metadata(fetches: DataFrame) -> DataFrame:
    return fetches.select(
        "fetch_id",
        "catalog_id",
        "fetched_at",
        "trigger_type",
        "last_modified",
        "error_type",
        "error_message",
        version_id(),
        is_truthy("force_flag").alias("forced"),
        mask_url("source_url").alias("masked_url"),
    )


def _unzip_required_payloads(
    fetches: DataFrame,
    partitions: RangePartitions,
    unzip: Callable[[DataFrame], DataFrame],
    continues: bool,
) -> DataFrame:
    """Unzip only the payloads of fetches whose status cannot be determined from their headers.

    In each run of consecutive fetches with the same version, the first fetch and any forced ones are unzipped.
    The rest are unzipped only if the first is corrupt. In an incremental sync (``continues``), a catalog is
    skipped if all its fetches are unforced and match its saved version.
    """
    payloads = fetches.select("fetch_id", "payload")
    window = partitions.window()
    version = F.col("version_id")
    previous_version = F.lag("version_id").over(window)
    run_start_id = F.last(
        F.when(~version.eqNullSafe(previous_version), F.col("fetch_id")),
        ignorenulls=True,
    ).over(window)
    candidates = partitions.rows.where(F.col("error_type").isNull() & ~F.col("late"))
    if continues:
        forced_or_changed = candidates.where(
            F.col("forced") | ~version.eqNullSafe(F.col("saved_version"))
        )
        candidates = balanced_join(
            candidates,
            forced_or_changed.select("catalog_id").distinct(),
            ["catalog_id"],
            "left_semi",
        )
    # Materialize the IDs so Spark knows their size and can broadcast them instead of shuffling the payloads.
    version_runs = materialize(
        candidates.select("fetch_id", "forced", run_start_id.alias("run"))
    )
    is_first_or_forced = (F.col("fetch_id") == F.col("run")) | F.col("forced")
    first_pass = materialize(
        unzip(
            repartition_small_scan(payloads).join(
                version_runs.where(is_first_or_forced), "fetch_id", "left_semi"
            )
        )
    )

    corrupt_runs = first_pass.where(F.col("zip_error").isNotNull()).select(
        F.col("fetch_id").alias("run")
    )
    fallback_fetches = materialize(
        version_runs.where(~is_first_or_forced).join(corrupt_runs, "run", "left_semi")
    )
    return (
        first_pass
        if fallback_fetches.isEmpty()
        else first_pass.union(
            materialize(unzip(payloads.join(fallback_fetches, "fetch_id", "left_semi")))
        )
    )
