"""Compare the named queries that read archives against a sequential reference implementation."""

import hashlib
import json
from collections import Counter

import pytest

from flawmill.operators.intake.workspaces import FILE_METADATA_COLUMNS
from flawmill.plans import (
    analysis,
    catalog,
    inputs,
    intake,
    reports_sql,
    search,
    search_sql,
    streams,
)
from tests import by_hand
from tests.support import (
    assert_same_rows,
    only,
    read_rows,
    collect_rows,
    run_sql,
    write_rows,
)


@pytest.fixture(scope="module")
def fetches(data_dir):
    return read_rows(data_dir, "catalog_fetches")


@pytest.fixture(scope="module")
def bronze(data_dir):
    return read_rows(data_dir, "weakness_bronze")


@pytest.fixture(scope="module")
def uploads(data_dir):
    return [
        request
        for request in read_rows(data_dir, "editor_requests")
        if request["route"] == "upload"
    ]


@pytest.fixture(scope="module")
def silvers(bronze, fetches):
    """Return the expected silver rows before and after merging the latest snapshots."""
    return by_hand.silver(bronze), by_hand.silver(
        by_hand.merge_latest_snapshots(bronze, fetches)
    )


@pytest.fixture(scope="module")
def rebuilt_index(data_dir, bronze, fetches, tmp_path_factory):
    merged_path = write_rows(
        tmp_path_factory.mktemp("merged") / "rows.parquet",
        "weakness_bronze",
        by_hand.merge_latest_snapshots(bronze, fetches),
    )
    entries = run_sql(
        data_dir,
        f"WITH weakness_bronze AS (FROM '{merged_path}') {search_sql.SEARCH_INDEX_BUILD}",
    )
    return only(
        entries, "catalog_id", "weakness_id", "title", "word_count", "embedding"
    )


def test_sync_status(spark, data_dir, fetches):
    outcomes = by_hand.expected_fetch_outcomes(fetches)
    expected = [
        dict(
            zip(
                ["fetch_id", "version_id", "status", "reason"],
                [
                    f["fetch_id"],
                    by_hand.compute_version_id(f),
                    *outcomes[f["fetch_id"]],
                ],
            )
        )
        for f in fetches
    ]
    assert_same_rows(
        catalog.catalog_sync_status(spark, data_dir).select(*expected[0]), expected
    )


def test_sync_state(spark, data_dir, fetches):
    latest_by_catalog = {
        f["catalog_id"]: {**f, "version_id": by_hand.compute_version_id(f)}
        for f in by_hand.completed(fetches)
    }
    state_df = catalog.catalog_sync_state(spark, data_dir)
    assert_same_rows(state_df, only(latest_by_catalog.values(), *state_df.columns))


def test_failure_alerts(spark, data_dir, fetches):
    alerts = {
        alert["fetch_id"]: alert
        for alert in collect_rows(catalog.failure_alerts(spark, data_dir))
    }
    failure_reasons = {
        fetch_id: reason
        for fetch_id, (status, reason) in by_hand.expected_fetch_outcomes(
            fetches
        ).items()
        if status == "failed"
    }
    assert alerts.keys() == failure_reasons.keys()
    for fetch in (fetch for fetch in fetches if fetch["fetch_id"] in failure_reasons):
        alert = alerts[fetch["fetch_id"]]
        assert alert["error_type"] == (
            fetch["error_type"] or failure_reasons[fetch["fetch_id"]]
        )
        assert alert["error_message"] == (
            (fetch["error_message"] or "").strip() or alert["error_type"]
        )
        assert json.loads(alert["alert_json"])["occurred_at_utc"] == fetch[
            "fetched_at"
        ].isoformat(timespec="microseconds")


def test_snapshot_validation(spark, data_dir, fetches):
    expected = []
    for fetch in fetches:
        member, xml, _ = by_hand.unzip(
            fetch["payload"] if fetch["error_type"] is None else None
        )
        records, reason = by_hand.parse_snapshot(fetch)
        sizes = {
            "xml_bytes": None if xml is None else len(xml),
            "records": None if records is None else len(records),
        }
        expected.append(
            {
                **only([fetch], "fetch_id", "catalog_id")[0],
                "member": member,
                **sizes,
                "reject_reason": reason,
            }
        )
    assert_same_rows(catalog.snapshot_validation(spark, data_dir), expected)


def test_snapshot_landing(spark, data_dir, fetches):
    completed = by_hand.completed(fetches)
    current_fetch_ids = {fetch["catalog_id"]: fetch["fetch_id"] for fetch in completed}
    expected = [
        {
            "catalog_id": catalog_id,
            "version_id": version_id,
            "fetch_id": fetch["fetch_id"],
            "xml_bytes": len(by_hand.unzip(fetch["payload"])[1]),
            "xml_sha256": hashlib.sha256(
                by_hand.unzip(fetch["payload"])[1]
            ).hexdigest(),
            "is_current": current_fetch_ids[catalog_id] == fetch["fetch_id"],
        }
        for (catalog_id, version_id), fetch in {
            (f["catalog_id"], by_hand.compute_version_id(f)): f for f in completed
        }.items()
    ]
    assert_same_rows(catalog.snapshot_landing(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query", [catalog.catalog_shred, catalog.catalog_nested_fields]
)
def test_parsed_records(spark, data_dir, fetches, query):
    records = [
        {**fetch, **record}
        for fetch in by_hand.get_valid_fetches(fetches)
        for record in by_hand.parse_snapshot(fetch)[0]
    ]
    result_df = query(spark, data_dir)
    assert_same_rows(result_df, only(records, *result_df.columns))


def test_snapshot_diff(spark, data_dir, fetches):
    expected, previous_by_catalog = [], {}
    for fetch in by_hand.get_valid_fetches(fetches):
        previous_id, old = previous_by_catalog.get(fetch["catalog_id"], (None, {}))
        new = {
            record["weakness_id"]: record for record in by_hand.parse_snapshot(fetch)[0]
        }
        matched_pairs = [(old[key], new[key]) for key in old.keys() & new.keys()]
        date_changed_count = sum(
            a[by_hand.LAST_MODIFIED_COLUMN] != b[by_hand.LAST_MODIFIED_COLUMN]
            for a, b in matched_pairs
        )
        unchanged_count = sum(a == b for a, b in matched_pairs)
        expected.append(
            {
                **only([fetch], "fetch_id", "catalog_id")[0],
                "previous_fetch_id": previous_id,
                "added": len(new.keys() - old.keys()),
                "removed": len(old.keys() - new.keys()),
                "redated": date_changed_count,
                "silent_edits": len(matched_pairs)
                - date_changed_count
                - unchanged_count,
                "unchanged": unchanged_count,
            }
        )
        previous_by_catalog[fetch["catalog_id"]] = fetch["fetch_id"], new
    assert_same_rows(catalog.snapshot_diff(spark, data_dir), expected)


def test_bronze_merge(spark, data_dir, bronze, fetches):
    assert_same_rows(
        catalog.bronze_merge(spark, data_dir),
        by_hand.merge_latest_snapshots(bronze, fetches),
    )


@pytest.mark.parametrize(
    "query", [catalog.catalog_refresh, streams.stream_catalog_refresh]
)
def test_catalog_refresh(spark, data_dir, bronze, fetches, query):
    assert_same_rows(
        query(spark, data_dir), by_hand.expected_refresh_overview(bronze, fetches)
    )


def test_catalog_rebuild(spark, data_dir, fetches):
    landed_fetches = {
        (f["catalog_id"], by_hand.compute_version_id(f)): f
        for f in by_hand.completed(fetches)
    }
    rebuilt_bronze = by_hand.merged(
        [], by_hand.get_valid_fetches(list(landed_fetches.values()))
    )
    result_df = catalog.catalog_rebuild(spark, data_dir)
    silver_by_key = by_hand.silver(rebuilt_bronze)
    assert len(result_df.columns) == 12
    expected = [
        row
        for row in rebuilt_bronze
        if (row["catalog_id"], row["weakness_id"]) in silver_by_key
    ]
    assert_same_rows(result_df, only(expected, *result_df.columns))


def test_catalog_dashboard(spark, data_dir, bronze, fetches, tmp_path):
    refreshed_bronze = by_hand.merged(
        bronze, by_hand.get_valid_fetches(by_hand.completed(fetches))
    )
    bronze_path = write_rows(
        tmp_path / "bronze.parquet", "weakness_bronze", refreshed_bronze
    )
    sql = f"""
        WITH weakness_bronze AS (FROM '{bronze_path}')
        SELECT * FROM ({reports_sql.DEPRECATED_RATIO})
        JOIN ({reports_sql.INGEST_TREND}) ON ingest_date_utc = metric_date_utc AND ingest_date_kst = metric_date_kst
        LEFT JOIN ({reports_sql.SEARCH_TEXT_QUALITY}) USING (metric_date_utc, metric_date_kst),
        ({reports_sql.LAYER_COUNTS})"""
    result_df = catalog.catalog_dashboard(spark, data_dir)
    daily_metrics = [
        {name: 0 if value is None else value for name, value in row.items()}
        for row in run_sql(data_dir, sql)
    ]
    assert_same_rows(result_df, only(daily_metrics, *result_df.columns))


def test_silver_change_feed(spark, data_dir, silvers):
    old, new = silvers
    expected = [
        {**new[key], "change_type": "insert"} for key in new.keys() - old.keys()
    ]
    expected += [
        {**old[key], "change_type": "delete"} for key in old.keys() - new.keys()
    ]
    for key in old.keys() & new.keys():
        if any(
            (value or "") != (new[key][name] or "") for name, value in old[key].items()
        ):
            expected += [
                {**old[key], "change_type": "update_preimage"},
                {**new[key], "change_type": "update_postimage"},
            ]
    assert_same_rows(catalog.silver_change_feed(spark, data_dir), expected)


def test_synced_index_matches_full_rebuild(spark, data_dir, silvers, rebuilt_index):
    old, new = silvers
    changed_keys = {
        key
        for key, row in new.items()
        if row["search_text"] != old.get(key, {}).get("search_text")
    }
    expected = [
        {
            **row,
            "newly_embedded": (row["catalog_id"], row["weakness_id"]) in changed_keys,
        }
        for row in rebuilt_index
    ]
    assert_same_rows(search.search_index_sync(spark, data_dir), expected)


def test_streamed_index_matches_full_rebuild(spark, data_dir, rebuilt_index):
    assert_same_rows(streams.stream_index_sync(spark, data_dir), rebuilt_index)


def test_upload_validation(spark, data_dir, uploads):
    expected = [
        {
            "request_id": request["request_id"],
            "reject_reason": reason,
            "body_bytes": len(request["body"] or b""),
            "regular_files": None if reason else len(files),
        }
        for request in uploads
        for files, reason in [by_hand.upload(request)]
    ]
    assert_same_rows(intake.upload_validation(spark, data_dir), expected)


def test_upload_manifest(spark, data_dir, uploads):
    manifest_entries = {
        (row["request_id"], row["path"])
        for row in collect_rows(intake.upload_manifest(spark, data_dir))
    }
    assert manifest_entries == {
        (request["request_id"], path)
        for request in uploads
        for path in by_hand.expected_stored_files([request])
    }


@pytest.mark.parametrize(
    "query", [intake.workspace_upload, streams.stream_workspace_upload]
)
def test_workspace_files(spark, data_dir, uploads, query):
    assert_same_rows(
        query(spark, data_dir),
        only(by_hand.expected_stored_files(uploads).values(), *FILE_METADATA_COLUMNS),
    )


def test_workspace_listing(spark, data_dir, uploads):
    entries = {}
    for path, file in by_hand.expected_stored_files(uploads).items():
        *folders, name = path.split("/")
        directory = ""
        for folder in folders:
            entries[f"{directory}{folder}/"] = (
                directory,
                folder,
                "directory",
                None,
                None,
            )
            directory += f"{folder}/"
        entries[path] = directory, name, "file", file["size"], file["last_modified"]
    counts = Counter(entry[0] for entry in entries.values())
    listing_df = intake.workspace_listing(spark, data_dir)
    assert_same_rows(
        listing_df,
        [
            dict(zip(listing_df.columns, [path, *entry, counts[entry[0]]]))
            for path, entry in entries.items()
        ],
    )


def test_workspace_scan(spark, data_dir, uploads):
    detector = inputs.detector(spark, data_dir)
    expected = []
    for path, file in by_hand.expected_stored_files(uploads).items():
        if path.lower().endswith(".js"):
            try:
                probability = by_hand.probability(detector, file["content"].decode())
                prediction = "VULNERABLE" if probability > 0.5 else "SAFE"
            except UnicodeDecodeError:
                probability, prediction = None, "UNREADABLE"
            expected.append(
                {
                    **file,
                    "prediction": prediction,
                    "vulnerability_prob": probability,
                    "priority": None,
                }
            )
    rank_by_folder = Counter()
    vulnerable_rows = [row for row in expected if row["prediction"] == "VULNERABLE"]
    for row in sorted(
        vulnerable_rows,
        key=lambda row: (-round(row["vulnerability_prob"], 9), row["path"]),
    ):
        rank_by_folder[row["folder"]] += 1
        row["priority"] = rank_by_folder[row["folder"]]
    findings_df = analysis.workspace_scan(spark, data_dir)
    assert_same_rows(findings_df, only(expected, *findings_df.columns))
