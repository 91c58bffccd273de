"""Tests for catalog version checks and the jobs that maintain the bronze and silver tables."""

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from flawmill.jobs import catalog as jobs
from flawmill.operators.catalog.alerts import build_alert_records
from flawmill.operators.catalog.silver import SILVER_SCHEMA, to_silver
from flawmill.operators.catalog.sync import evaluate_fetches, get_sync_state
from flawmill.sources.archives import extract_zip_xml
from flawmill.sources.landing import write_snapshots, read_snapshots
from flawmill.sources.store import StoredTable, save_table
from tests import by_hand
from tests.samples import START, catalog, make_fetch, generate_fetch_history, weakness
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    collect_rows,
    collect_sorted_tuples,
    write_rows,
)

EXISTING_BRONZE_ROWS = [
    {
        "catalog_id": 1,
        "weakness_id": "1",
        "description": "stored",
        "content_history_last_modified": "2024-01-01",
    },
    {"catalog_id": 1, "weakness_id": "2", "description": "stored"},
    {
        "catalog_id": 1,
        "weakness_id": "3",
        "description": "stored",
        "content_history_last_modified": "2024-01-01",
    },
    {"catalog_id": 9, "weakness_id": "1", "description": "never fetched"},
]


@pytest.fixture
def tables(spark, tmp_path):
    tables = jobs.CatalogTables(spark, str(tmp_path / "weaknesses"))
    tables.bronze.replace(make_df(spark, "weakness_bronze", EXISTING_BRONZE_ROWS))
    return tables


def make_fetches_df(spark, *fetches):
    return make_df(spark, "catalog_fetches", list(fetches))


def test_version_check_compares_with_last_completed_version(spark):
    evaluated = evaluate_fetches(
        make_fetches_df(
            spark,
            make_fetch(1, '""a"'),
            make_fetch(2, "a", payload=None),
            make_fetch(3, "b", payload=None),
            make_fetch(4, "a", force_flag="on"),
            make_fetch(5, "a", force_flag="\tYES\u00a0"),
            make_fetch(6, "b", error_type=""),
            make_fetch(7, "b"),
            make_fetch(8, "a", "not xml"),
            make_fetch(9, "a", catalog_id=2),
        )
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            evaluated.fetches, "fetch_id", "status", "reason"
        )
    ] == [
        ("completed", None),
        ("skipped", "source_unchanged"),
        ("failed", "bad_zip"),
        ("skipped", "source_unchanged"),
        ("completed", None),
        ("failed", "fetch_error"),
        ("completed", None),
        ("completed", None),
        ("completed", None),
    ]
    assert collect_sorted_tuples(evaluated.unzipped, "fetch_id") == [
        (1,),
        (3,),
        (4,),
        (5,),
        (7,),
        (8,),
        (9,),
    ]


def test_unchanged_payload_is_unzipped_only_after_corrupt_payload(spark, tables):
    first_batch = [
        make_fetch(1, "a"),
        make_fetch(2, "a"),
        make_fetch(3, "b", payload=None),
        make_fetch(4, "b"),
        make_fetch(5, "c"),
        make_fetch(6, "c"),
    ]
    evaluated = jobs.validate_new_fetches(make_fetches_df(spark, *first_batch), tables)
    assert collect_sorted_tuples(evaluated.unzipped, "fetch_id") == [
        (1,),
        (3,),
        (4,),
        (5,),
    ]
    jobs.record_fetches(evaluated.fetches, tables)
    assert jobs.validate_new_fetches(
        make_fetches_df(spark, make_fetch(7, "c")), tables
    ).unzipped.isEmpty()


def test_only_http_urls_are_masked(spark):
    # The URL signatures are dummy values.
    urls = [
        "https://a.test/x?sig=1\n#f",
        "http://a.test/x#f?sig=1",
        "store://a/x?sig=1",
        None,
    ]
    evaluated = evaluate_fetches(
        make_fetches_df(
            spark, *(make_fetch(i, "a", source_url=url) for i, url in enumerate(urls))
        )
    )
    assert [
        url
        for _, url in collect_sorted_tuples(evaluated.fetches, "fetch_id", "masked_url")
    ] == [
        "https://a.test/x",
        "http://a.test/x",
        *urls[2:],
    ]


@pytest.mark.parametrize("seed, polls", [(1, 6), (2, 12), (3, 120)])
def test_refresh_matches_sequential_snapshot_merges(
    spark, tables, many_partitions, seed, polls
):
    history = generate_fetch_history(seed, polls)
    jobs.apply_fetches(make_fetches_df(spark, *history), tables)
    assert_same_rows(
        tables.overview(),
        by_hand.expected_refresh_overview(
            make_arrow_table("weakness_bronze", EXISTING_BRONZE_ROWS).to_pylist(),
            history,
        ),
    )
    ledger = collect_sorted_tuples(tables.ledger.read(), "fetch_id", "status", "reason")
    assert {
        fetch_id: (status, reason) for fetch_id, status, reason in ledger
    } == by_hand.expected_fetch_outcomes(history)


def test_changed_then_reverted_row_is_rewritten(spark, tables):
    versions = [
        catalog(weakness("1", "2025-01-01"), weakness("2", "", "silent edit")),
        catalog(
            weakness("1", text="reverted"),
            weakness("2", "", "another"),
            weakness("3", text="restored"),
        ),
    ]
    jobs.apply_fetches(
        make_fetches_df(
            spark, make_fetch(1, "a", versions[0]), make_fetch(2, "b", versions[1])
        ),
        tables,
    )
    assert collect_sorted_tuples(
        tables.bronze.read(),
        "catalog_id",
        "weakness_id",
        "description",
        "ingested_at_utc",
    ) == [
        (1, "1", "reverted", "2026-02-23T00:02:00.000000+00:00"),
        (1, "2", "stored", None),
        (1, "3", "restored", "2026-02-23T00:02:00.000000+00:00"),
        (9, "1", "never fetched", None),
    ]


@pytest.mark.parametrize(
    "failing", ["weaknesses", "weaknesses_silver", "weaknesses_ledger"]
)
def test_interrupted_refresh_completes_on_next_run(
    spark, tables, tmp_path, monkeypatch, failing
):
    history = [
        *generate_fetch_history(4, 10),
        make_fetch(99, "z", error_type="Timeout"),
    ]
    source = write_rows(
        tmp_path / "fetches" / "all.parquet", "catalog_fetches", history
    )
    original_publish = StoredTable._publish

    def publish_or_raise(table, *args):
        if table.path.endswith(failing):
            raise OSError("stopped")
        return original_publish(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(StoredTable, "_publish", publish_or_raise)
        jobs.refresh_catalog(spark, source, tables.bronze.path)
    counts = jobs.refresh_catalog(spark, source, tables.bronze.path)

    expected = by_hand.expected_refresh_overview(
        make_arrow_table("weakness_bronze", EXISTING_BRONZE_ROWS).to_pylist(), history
    )
    assert_same_rows(tables.overview(), expected)
    assert counts == {
        "bronze_count": len(expected),
        "silver_count": len(expected),
        "deprecated_rows": 0,
        "empty_search_text": 0,
    }
    failed_ids = sorted(
        (fetch_id,)
        for fetch_id, (status, _) in by_hand.expected_fetch_outcomes(history).items()
        if status == "failed"
    )
    assert collect_sorted_tuples(tables.alerts.read(), "fetch_id") == failed_ids
    assert tables.silver.changes().count() == len(expected)


def test_incremental_run_resumes_from_saved_state(spark, tables):
    first_batch = [make_fetch(5, "a", catalog(weakness("7")), last_modified="Monday")]
    second_batch = [
        make_fetch(4, "old", catalog(weakness("8"))),
        make_fetch(6, "a", last_modified="Monday"),
        make_fetch(7, "b", catalog()),
    ]
    assert jobs.apply_fetches(make_fetches_df(spark, *first_batch), tables)
    assert collect_sorted_tuples(
        get_sync_state(tables.ledger.read()),
        "fetch_id",
        "last_modified",
        "trigger_type",
    ) == [(5, "Monday", "timer")]
    assert jobs.apply_fetches(
        make_fetches_df(spark, *first_batch, *second_batch), tables
    )
    assert not jobs.apply_fetches(
        make_fetches_df(spark, *first_batch, *second_batch), tables
    )
    assert collect_sorted_tuples(
        tables.ledger.read(), "fetch_id", "reason", "reject_reason"
    ) == [
        (4, "superseded", None),
        (5, None, None),
        (6, "source_unchanged", None),
        (7, None, "no_records"),
    ]
    assert collect_sorted_tuples(tables.bronze.read(), "catalog_id", "weakness_id") == [
        (1, "7"),
        (9, "1"),
    ]


def test_landing_a_version_again_replaces_only_that_version(spark, tmp_path):
    root = str(tmp_path / "landing")
    batches = [
        [make_fetch(1, "a", b"\xff<one"), make_fetch(2, "b", "two")],
        [make_fetch(4, "b", "four")],
        [make_fetch(3, "b", "three")],
    ]
    for batch in [*batches, batches[0]]:
        write_snapshots(
            evaluate_fetches(
                make_fetches_df(spark, *batch), unzip=extract_zip_xml
            ).documents(),
            root,
        )
    assert collect_sorted_tuples(spark.read.parquet(root), "fetch_id") == [
        (1,),
        (2,),
        (4,),
    ]
    assert collect_sorted_tuples(read_snapshots(spark, root), "fetch_id", "xml") == [
        (1, b"\xff<one"),
        (4, b"four"),
    ]
    assert len(list((tmp_path / "landing" / "catalog_id=1").glob("version_id=*"))) == 2
    assert collect_sorted_tuples(
        read_snapshots(spark, root, 1, by_hand.compute_version_id({"etag": "b"})), "xml"
    ) == [(b"four",)]
    with pytest.raises(FileNotFoundError):
        read_snapshots(spark, root, 2)


def test_merges_xml_files_into_bronze(spark, tables, tmp_path):
    path = tmp_path / "catalog.xml"
    path.write_text(
        catalog(
            weakness("1", "2020-01-01", "older date"),
            weakness("2", "", "same date"),
            weakness("4", text="new"),
        )
    )
    assert jobs.merge_xml(spark, f" '{path}' ", "v2", tables.bronze.path) == {
        "parsed_records": 3,
        "bronze_count": 4,
    }
    version = tables.bronze.version()
    jobs.merge_xml(spark, str(path), "v3", tables.bronze.path)
    assert tables.bronze.version() == version
    merged_df = tables.bronze.read().where("catalog_id = 1")
    assert collect_sorted_tuples(
        merged_df, "weakness_id", "description", "source_version_id"
    ) == [
        ("1", "older date", "v2"),
        ("2", "stored", None),
        ("4", "new", "v2"),
    ]
    assert (
        jobs.merge_xml(spark, str(path), "v2", str(tmp_path / "absent"))["bronze_count"]
        == 3
    )


def test_landed_version_can_be_replayed(spark, tables):
    jobs.apply_fetches(
        make_fetches_df(
            spark,
            make_fetch(1, "a", catalog(weakness("5"))),
            make_fetch(2, "b", catalog(weakness("6"))),
        ),
        tables,
    )
    jobs.merge_landed(
        spark, by_hand.compute_version_id({"etag": "a"}), tables.bronze.path
    )
    assert collect_sorted_tuples(tables.bronze.read(), "catalog_id", "weakness_id") == [
        (1, "5"),
        (9, "1"),
    ]


@pytest.mark.parametrize(
    "files, reason",
    [
        ([catalog(weakness("1"))[:-3]], "bad_xml"),
        ([catalog()], "no_records"),
        ([catalog(weakness("1"))] * 2, "duplicate_id"),
    ],
)
def test_invalid_snapshot_leaves_bronze_unchanged(
    spark, tables, tmp_path, files, reason
):
    (tmp_path / "xml").mkdir()
    for i, xml in enumerate(files):
        (tmp_path / "xml" / f"{i}.xml").write_text(xml)
    with pytest.raises(ValueError, match=reason):
        jobs.merge_xml(spark, str(tmp_path / "xml"), "v", tables.bronze.path)
    assert tables.bronze.version() == 1


def test_blank_arguments_and_missing_inputs_raise(spark, tmp_path):
    for path, version in [(" '' ", "v"), ("a.xml", " ")]:
        with pytest.raises(ValueError, match="blank"):
            jobs.merge_xml(spark, path, version, str(tmp_path / "bronze"))
    for path in (tmp_path, tmp_path / "missing.xml"):
        with pytest.raises(FileNotFoundError):
            jobs.merge_xml(spark, str(path), "v", str(tmp_path / "bronze"))
    with pytest.raises(FileNotFoundError):
        jobs.transform_silver(spark, str(tmp_path / "bronze"))


def test_silver_location():
    assert jobs.silver_location(" /lake/weaknesses/ ") == "/lake/weaknesses_silver"
    assert jobs.silver_location("", " /lake/search ") == "/lake/search"
    with pytest.raises(ValueError):
        jobs.silver_location(" ", "")


def test_silver_drops_deprecated_rows_and_builds_search_text(spark):
    titles = [
        "  deprecated: gone",
        "\tDEPRECATED:  tab\nfirst",
        "Not DEPRECATED: a\u00a0b",
        None,
    ]
    bronze_df = make_df(
        spark,
        "weakness_bronze",
        [
            {"weakness_id": str(i), "title": t, "potential_mitigations": " [] "}
            for i, t in enumerate(titles)
        ],
    )
    assert collect_sorted_tuples(to_silver(bronze_df), "search_text") == [
        ("CWE-1 tab first []",),
        ("CWE-2 Not DEPRECATED: a\u00a0b []",),
        ("CWE-3 []",),
    ]


def test_silver_is_reset_once_and_rerun_is_noop(spark, tables):
    save_table(
        tables.bronze.read().select(
            "catalog_id",
            F.lit("x").alias("weakness_id"),
            F.lit(1).alias("IS_Deprecated"),
        ),
        tables.silver.path,
    )
    assert jobs.transform_silver(spark, tables.bronze.path)["silver_count"] == 4
    version = tables.silver.version()
    tables.bronze.upsert(tables.bronze.read().fillna(""))
    jobs.transform_silver(spark, tables.bronze.path)
    assert tables.silver.version() == version
    assert (
        tables.silver.stored_schema().names == to_silver(tables.bronze.read()).columns
    )


def test_audit_counts_invalid_rows_in_stored_table(spark, tables):
    rows = [{"title": " Deprecated: x", "search_text": "x"}, {"search_text": "  "}, {}]
    tables.silver.replace(
        make_df(spark, SILVER_SCHEMA, [{"catalog_id": 5, **row} for row in rows])
    )
    audit_df = (
        jobs.audit_catalogs(spark, tables.bronze.path)
        .where("catalog_id = 5")
        .drop("catalog_id")
    )
    assert collect_rows(audit_df) == [
        {
            "bronze_count": 0,
            "silver_count": 3,
            "deprecated_rows": 1,
            "empty_search_text": 2,
        }
    ]


def test_alert_includes_run_id_only_when_present(spark):
    schema = """component string, trigger_type string, error_type string, error_message string,
                occurred_at_utc timestamp, run_id string, context map<string, string>"""
    failure = {
        "component": "c",
        "trigger_type": "t",
        "error_type": "Timeout",
        "occurred_at_utc": START,
        "context": {},
    }
    failures_df = make_df(
        spark,
        schema,
        [
            {**failure, "error_message": "\u2003", "run_id": ""},
            {**failure, "error_message": " x ", "run_id": "7"},
        ],
    )
    first, second = (
        json.loads(text)
        for _, text in collect_sorted_tuples(
            build_alert_records(failures_df), "error_message", "alert_json"
        )
    )
    assert (first["error_message"], first["context"], "run_id" in first) == (
        "Timeout",
        {},
        False,
    )
    assert (second["error_message"], second["run_id"]) == ("x", "7")
