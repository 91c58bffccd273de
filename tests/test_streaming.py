"""Streaming results match batch results regardless of micro-batch boundaries, restarts and replays."""

import random
from pathlib import Path

import pytest

from flawmill.jobs.catalog import CatalogTables, sync_silver
from flawmill.jobs.intake import WorkspaceStore
from flawmill.jobs.search import SearchIndex
from flawmill.operators.analysis.scoring import score
from flawmill.operators.intake.requests import ingest_scripts
from flawmill.operators.intake.workspaces import FILE_METADATA_COLUMNS
from flawmill.operators.reports.compute import hourly_load
from flawmill.operators.reports.cost import compute_daily_cost, with_usage_cost
from flawmill.operators.reports.job_runs import rollup_runs
from flawmill.operators.search.entries import build_index_entries
from flawmill.plans import inputs, reports
from flawmill.sources.files import list_names
from flawmill.sources.scratch import shared_folder
from flawmill.sources.store import save_table
from flawmill.sources.tables import read_table
from flawmill.streaming import catalog, editor, telemetry
from flawmill.streaming.runner import STATE_SETTINGS, StreamOptions
from tests import by_hand
from tests.samples import generate_fetch_history
from tests.support import assert_same_rows, only, read_rows, collect_rows, write_rows


@pytest.fixture
def options(tmp_path):
    return StreamOptions(str(tmp_path / "checkpoint"), files_per_batch=1)


def delete_last_commit(options: StreamOptions) -> None:
    """Simulate a crash between the last batch's write and its checkpoint commit, so that Spark replays that batch."""
    commits_dir = Path(options.checkpoint) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_batches_with_replay(
    source_dir: Path, table: str, rows: list[dict], options: StreamOptions, run_stream
):
    """Write the rows as three files, running the stream after each. Every restart replays the previous batch."""
    batch_size = -(-len(rows) // 3)
    for part in range(3):
        write_rows(
            source_dir / f"{part}.parquet",
            table,
            rows[part * batch_size : (part + 1) * batch_size],
        )
        if part:
            delete_last_commit(options)
        result = run_stream(str(source_dir))
    return result


def read_shuffled_rows(data_dir: str, table: str) -> list[dict]:
    rows = read_rows(data_dir, table)
    random.Random(0).shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "table", ["billing_usage", "job_run_periods", "node_samples", "ml_metrics"]
)
def test_summary_streams_match_batch(spark, tiny_dir, tmp_path, options, table):
    target = str(tmp_path / "table")
    source_df = read_table(spark, tiny_dir, table)
    prices = read_table(spark, tiny_dir, "list_prices")
    runs = read_table(spark, tiny_dir, "ml_runs")
    start_stream, static_inputs, batch_transform = {
        "billing_usage": (
            telemetry.follow_usage,
            [prices],
            lambda df: compute_daily_cost(with_usage_cost(df, prices)),
        ),
        "job_run_periods": (telemetry.follow_job_runs, [], rollup_runs),
        "node_samples": (telemetry.follow_node_samples, [], hourly_load),
        "ml_metrics": (
            telemetry.follow_ml_metrics,
            [runs, inputs.DEFAULT_WINDOW],
            lambda _: reports.ml_metric_summary(spark, tiny_dir),
        ),
    }[table]
    actual_df = run_batches_with_replay(
        tmp_path / "in",
        table,
        read_shuffled_rows(tiny_dir, table),
        options,
        lambda source: start_stream(
            spark, source, *static_inputs, target, options
        ).result(),
    )
    assert_same_rows(actual_df, batch_transform(source_df))
    assert [spark.conf.get(name, None) for name in STATE_SETTINGS] == [None] * len(
        STATE_SETTINGS
    )


def test_catalog_refresh(spark, tmp_path, options):
    history = by_hand.sort_fetches(generate_fetch_history(5, 30))
    tables = CatalogTables(spark, str(tmp_path / "weaknesses"))

    def run_stream(source: str) -> list[int]:
        catalog.start_catalog_refresh_stream(
            spark, source, tables, options
        ).awaitTermination()
        return [
            table.version() for table in (tables.bronze, tables.silver, tables.ledger)
        ]

    scratch_before = list_names(spark, shared_folder(spark))
    versions = run_batches_with_replay(
        tmp_path / "in", "catalog_fetches", history, options, run_stream
    )
    assert all(
        name in scratch_before or name.startswith("rdd-")
        for name in list_names(spark, shared_folder(spark))
    )
    assert_same_rows(tables.overview(), by_hand.expected_refresh_overview([], history))
    rejected_ids = [
        fetch["fetch_id"]
        for fetch in by_hand.completed(history)
        if by_hand.parse_snapshot(fetch)[1]
    ]
    assert sorted(
        row["fetch_id"]
        for row in collect_rows(tables.ledger.read().where("reject_reason = 'bad_xml'"))
    ) == sorted(rejected_ids)
    assert run_stream(str(tmp_path / "in")) == versions


def test_index_syncs_with_silver(spark, tiny_dir, tmp_path, options):
    tables = CatalogTables(spark, str(tmp_path / "weaknesses"))
    bronze = inputs.bronze(spark, tiny_dir)
    index = SearchIndex(spark, str(tmp_path / "index"), inputs.encoder(spark, tiny_dir))
    for release in (
        bronze.where("weakness_id < '3'"),
        bronze.where("weakness_id > '2'").withColumn("title", bronze["description"]),
    ):
        tables.bronze.replace(release)
        sync_silver(tables)
        catalog.start_index_sync_stream(
            tables.silver, index, options
        ).awaitTermination()
        delete_last_commit(options)
    columns = index.entries().drop("silver_version", "embedded_version").columns
    assert_same_rows(
        index.entries().select(columns),
        build_index_entries(tables.silver.read(), index.encoder).select(columns),
    )


def test_index_syncs_after_silver_reset(spark, tiny_dir, tmp_path, options):
    tables = CatalogTables(spark, str(tmp_path / "weaknesses"))
    bronze = inputs.bronze(spark, tiny_dir)
    index = SearchIndex(spark, str(tmp_path / "index"), inputs.encoder(spark, tiny_dir))
    tables.bronze.replace(bronze)
    sync_silver(tables)
    stream = catalog.start_index_sync_stream(
        tables.silver, index, StreamOptions(options.checkpoint, "200 milliseconds")
    )
    try:
        stream.processAllAvailable()
        save_table(bronze, tables.silver.path)
        tables.bronze.replace(bronze.where("weakness_id < '3'"))
        sync_silver(tables)
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert_same_rows(
        index.entries().select(tables.silver.key),
        tables.silver.read().select(tables.silver.key),
    )


def test_uploads(spark, data_dir, tmp_path, options):
    store = WorkspaceStore(spark, str(tmp_path / "store"))
    requests = read_shuffled_rows(data_dir, "editor_requests")
    run_batches_with_replay(
        tmp_path / "in",
        "editor_requests",
        requests,
        options,
        lambda source: editor.start_upload_stream(
            spark, source, store, options
        ).awaitTermination(),
    )
    assert_same_rows(
        store.files.read().select(FILE_METADATA_COLUMNS),
        only(by_hand.expected_stored_files(requests).values(), *FILE_METADATA_COLUMNS),
    )
    assert store.rejected.read().count() == sum(
        request["route"] == "upload" and by_hand.upload(request)[1] is not None
        for request in requests
    )


def test_script_verdicts(spark, data_dir, tmp_path, options):
    detector = inputs.detector(spark, data_dir)
    target = str(tmp_path / "verdicts")
    requests = read_shuffled_rows(data_dir, "editor_requests")
    run_batches_with_replay(
        tmp_path / "in",
        "editor_requests",
        requests,
        options,
        lambda source: editor.start_script_scoring_stream(
            spark, source, detector, target, options
        ).awaitTermination(),
    )
    verdicts = editor.read_verdicts(spark, target)
    expected = collect_rows(
        score(ingest_scripts(inputs.requests(spark, data_dir)), detector).select(
            verdicts.columns
        )
    )
    assert_same_rows(verdicts, expected)
    ticket_id = next(row["ticket_id"] for row in expected if row["ticket_id"])
    assert_same_rows(
        editor.read_verdicts(spark, target, ticket_id),
        [row for row in expected if row["ticket_id"] == ticket_id],
    )
