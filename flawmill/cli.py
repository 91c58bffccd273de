"""Command-line interface. Each job is a subcommand with options generated from its function signature."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawmill.functions.time import ReportWindow
from flawmill.jobs import analysis, catalog, intake
from flawmill.jobs.search import SearchIndex, migrate_silver
from flawmill.models.detector import AttentionPoolingDetector, Detector
from flawmill.models.encoder import WordVectorEncoder
from flawmill.models.language import import_language_model
from flawmill.models.saved import load_detector
from flawmill.operators.intake.requests import get_accepted_scripts, ingest_scripts
from flawmill.operators.relational import repartition_small_scan
from flawmill.operators.reports.cost import Workspace
from flawmill.operators.search.ranking import routed_search, with_columns
from flawmill.plans import discover_queries, reports
from flawmill.plans.inputs import DEFAULT_WINDOW
from flawmill.session import build_session
from flawmill.sources.tables import read_files
from flawmill.streaming import catalog as catalog_streams
from flawmill.streaming import editor, telemetry
from flawmill.streaming.runner import StreamOptions

PREVIEW_ROWS = 20


def query(
    spark: SparkSession, name: str, data: str, as_of: str = "", days: int = 30
) -> DataFrame:
    """Run a named query on a data directory. --as-of sets the report time: an ISO timestamp or "now"."""
    query_fn = discover_queries().get(name)
    if query_fn is None:
        raise ValueError(f"there is no query {name!r}; see the list command")
    accepts_window = "window" in inspect.signature(query_fn).parameters
    return query_fn(
        spark,
        data,
        **({"window": _build_report_window(as_of, days)} if accepts_window else {}),
    )


def workspace_cost(
    spark: SparkSession,
    data: str,
    workspace_id: str,
    name: str = "",
    url: str = "",
    as_of: str = "",
    days: int = 30,
) -> DataFrame:
    """Report the daily cost of a workspace, with its name and URL."""
    return reports.daily_cost_report(
        spark,
        data,
        _build_report_window(as_of, days),
        Workspace(workspace_id, name, url),
    )


def import_bronze(spark: SparkSession, source: str, bronze: str) -> None:
    """Initialize or overwrite the bronze table from existing Parquet files."""
    catalog.CatalogTables(spark, bronze).bronze.replace(
        read_files(spark, source, "weakness_bronze")
    )


def catalog_dashboard(
    spark: SparkSession, bronze: str, silver: str = "", as_of: str = "", days: int = 30
) -> DataFrame:
    """Report daily ingestion, deprecations and blank search text for the bronze and silver tables."""
    return catalog.catalog_dashboard(
        spark, bronze, silver, _build_report_window(as_of, days)
    )


def sync_index(spark: SparkSession, silver: str, index: str, weights: str) -> None:
    """Build the search index or sync it with the silver table."""
    _load_search_index(spark, index, weights).sync(catalog.silver_table(spark, silver))


def cut_over_search(
    spark: SparkSession, bronze: str, index: str, weights: str, silver: str = ""
) -> DataFrame:
    """Migrate a silver table from the legacy schema, audit it and rebuild the index."""
    return migrate_silver(
        catalog.CatalogTables(spark, bronze, silver),
        _load_search_index(spark, index, weights),
    )


def search(
    spark: SparkSession, text: str, index: str, weights: str, catalog_id: int = 1
) -> DataFrame:
    """Run a single query against the search index."""
    search_index = _load_search_index(spark, index, weights)
    search_index.table.require()
    query_df = spark.createDataFrame(
        [(1, catalog_id, text)],
        "request_id bigint, catalog_id bigint, query_text string",
    )
    entries = search_index.entries().where(F.col("catalog_id") == catalog_id)
    hits = with_columns(
        routed_search(query_df, entries, search_index.encoder), entries, ["title"]
    )
    return hits.select("rank", "search_mode", "weakness_id", "score", "title").orderBy(
        "rank"
    )


def analyze(
    spark: SparkSession,
    source: str,
    target: str,
    weights: str = "",
    model_folder: str = "",
) -> DataFrame:
    """Score scripts and compute attributions, using the detector in --weights or the transformer in --model-folder."""
    scripts = repartition_small_scan(
        get_accepted_scripts(read_files(spark, source, "editor_requests"))
    )
    return analysis.analyze_scripts(
        scripts, _resolve_detector(spark, weights, model_folder), target, whole=True
    )


def explain(
    spark: SparkSession,
    source: str,
    index: str,
    silver: str,
    weights: str,
    target: str,
    model_folder: str = "",
    language_model: str = "",
) -> DataFrame:
    """Score submitted scripts, search the index and generate explanations with --language-model (module:name)."""
    runs = repartition_small_scan(
        ingest_scripts(read_files(spark, source, "editor_requests")).drop("code")
    )
    detector = _resolve_detector(spark, "" if model_folder else weights, model_folder)
    search_index = _load_search_index(spark, index, weights)
    weaknesses = catalog.open_table(spark, silver)
    search_index.table.require()
    model = import_language_model(language_model) if language_model else None
    return analysis.analyze_submissions(
        runs,
        detector,
        search_index.entries(),
        weaknesses,
        search_index.encoder,
        model,
        target,
    )


def follow_fetches(
    spark: SparkSession,
    options: StreamOptions,
    source: str,
    bronze: str,
    silver: str = "",
) -> None:
    """Stream catalog fetches into the bronze and silver tables."""
    tables = catalog.CatalogTables(spark, bronze, silver)
    catalog_streams.start_catalog_refresh_stream(
        spark, source, tables, options
    ).awaitTermination()


def follow_silver(
    spark: SparkSession, options: StreamOptions, silver: str, index: str, weights: str
) -> None:
    """Sync the search index, then stream the silver table's change feed into it."""
    table = catalog.silver_table(spark, silver)
    search_index = _load_search_index(spark, index, weights)
    search_index.sync(table)
    catalog_streams.start_index_sync_stream(
        table, search_index, options
    ).awaitTermination()


def follow_scripts(
    spark: SparkSession,
    options: StreamOptions,
    source: str,
    target: str,
    weights: str = "",
    model_folder: str = "",
) -> None:
    """Score a stream of submitted scripts and write the predictions to a table."""
    editor.start_script_scoring_stream(
        spark, source, _resolve_detector(spark, weights, model_folder), target, options
    ).awaitTermination()


def follow_uploads(
    spark: SparkSession, options: StreamOptions, source: str, store: str
) -> None:
    """Stream uploads into the workspace store."""
    editor.start_upload_stream(
        spark, source, intake.WorkspaceStore(spark, store), options
    ).awaitTermination()


def follow_usage(
    spark: SparkSession, options: StreamOptions, source: str, prices: str, target: str
) -> DataFrame:
    """Stream usage records into a daily cost table."""
    return telemetry.follow_usage(
        spark, source, read_files(spark, prices, "list_prices"), target, options
    ).result()


def follow_job_runs(
    spark: SparkSession, options: StreamOptions, source: str, target: str
) -> DataFrame:
    """Stream run periods into a table of job runs."""
    return telemetry.follow_job_runs(spark, source, target, options).result()


def follow_node_samples(
    spark: SparkSession, options: StreamOptions, source: str, target: str
) -> DataFrame:
    """Stream node samples into an hourly utilization table."""
    return telemetry.follow_node_samples(spark, source, target, options).result()


def follow_ml_metrics(
    spark: SparkSession,
    options: StreamOptions,
    source: str,
    runs: str,
    target: str,
    as_of: str = "",
    days: int = 30,
) -> DataFrame:
    """Stream logged metrics into a table of each run's latest and best values."""
    runs_df = read_files(spark, runs, "ml_runs")
    return telemetry.follow_ml_metrics(
        spark, source, runs_df, _build_report_window(as_of, days), target, options
    ).result()


COMMANDS = [
    query,
    workspace_cost,
    import_bronze,
    catalog.refresh_catalog,
    catalog.merge_xml,
    catalog.merge_landed,
    catalog.rebuild_catalog,
    catalog.transform_silver,
    catalog.audit_catalogs,
    catalog_dashboard,
    sync_index,
    cut_over_search,
    search,
    intake.load_uploads,
    intake.list_workspace,
    intake.load_scripts,
    intake.load_dataset,
    intake.load_json_lines,
    intake.describe_json_lines,
    analyze,
    explain,
    analysis.ticket_results,
    follow_fetches,
    follow_silver,
    follow_scripts,
    editor.read_verdicts,
    follow_uploads,
    follow_usage,
    follow_job_runs,
    follow_node_samples,
    follow_ml_metrics,
]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flawmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(job=None)
    for job in COMMANDS:
        summary = job.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(job=job)
        signature = inspect.signature(job)
        for name, parameter in signature.parameters.items():
            if name == "options":
                subparser.add_argument("--checkpoint", required=True)
                subparser.add_argument(
                    "--interval",
                    help='keep running, with a batch every "1 minute" for example',
                )
                subparser.add_argument("--files-per-batch", type=int)
            elif name != "spark":
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    type=int if parameter.annotation == "int" else str,
                    required=parameter.default is parameter.empty,
                    default=parameter.default,
                )
        if signature.return_annotation == "DataFrame":
            subparser.add_argument(
                "--output",
                help="write the result to this new Parquet folder, instead of a preview",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    output = arguments.pop("output", None)
    if job is None:
        for name, query_fn in discover_queries().items():
            print(f"{name:34}{query_fn.__doc__.splitlines()[0]}")
        return
    if "checkpoint" in arguments:
        arguments["options"] = StreamOptions(
            *map(arguments.pop, ["checkpoint", "interval", "files_per_batch"])
        )
    try:
        result = job(SparkSession.getActiveSession() or build_session(), **arguments)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(1, f"flawmill: {error}\n")
    if output:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        result.show(PREVIEW_ROWS, truncate=60)
    elif result is not None:
        print(json.dumps(result))


def _build_report_window(as_of: str, days: int) -> ReportWindow:
    if not as_of:
        return replace(DEFAULT_WINDOW, days=days)
    timestamp = (
        datetime.now(timezone.utc) if as_of == "now" else datetime.fromisoformat(as_of)
    )
    return ReportWindow(
        timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc), days
    )


def _load_search_index(spark: SparkSession, path: str, weights: str) -> SearchIndex:
    return SearchIndex(
        spark, path, WordVectorEncoder(read_files(spark, weights, "model_weights"))
    )


def _resolve_detector(spark: SparkSession, weights: str, model_folder: str) -> Detector:
    if bool(weights) == bool(model_folder):
        raise ValueError("give either --weights or --model-folder")
    if model_folder:
        return load_detector(spark, model_folder)
    return AttentionPoolingDetector.from_weights(
        read_files(spark, weights, "model_weights")
    )
