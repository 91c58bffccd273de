"""Reports on the health of the catalog tables.

Each bronze row stores the timestamp of the load that last wrote it, so the daily reports count current rows by
their last ingestion time. They do not measure the volume of each load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.functions.arrays import evaluate_once
from flawmill.functions.text import is_blank
from flawmill.functions.time import ReportWindow, parse_iso_time, utc_date
from flawmill.operators.catalog.silver import audit_silver, is_deprecated, search_text


def count_layer_rows(
    bronze: DataFrame, silver: DataFrame, window: ReportWindow
) -> DataFrame:
    """Return one row with the bronze and silver row counts and their difference."""
    return audit_silver(bronze, silver).select(
        *window.generated_at(),
        "bronze_count",
        "silver_count",
        (F.col("bronze_count") - F.col("silver_count")).alias("count_gap"),
    )


def filter_recently_ingested(bronze: DataFrame, window: ReportWindow) -> DataFrame:
    """Parse ``ingested_at`` and keep rows ingested within the window. Rows with unparseable timestamps are dropped."""
    parsed = bronze.withColumn(
        "ingested_at", evaluate_once(parse_iso_time(F.col("ingested_at_utc")))
    )
    return parsed.where(window.covers("ingested_at"))


def compute_ingest_trend(bronze: DataFrame, window: ReportWindow) -> DataFrame:
    """Compute the ingested row count, distinct source version count and latest ingestion time per day."""
    return _aggregate_by_day(
        bronze,
        window,
        "ingest_date",
        F.count("*").alias("ingested_rows"),
        F.count_distinct("source_version_id").alias("distinct_source_versions"),
        *window.both_zones(F.max("ingested_at"), "latest_ingest_time"),
    )


def compute_deprecated_ratio(bronze: DataFrame, window: ReportWindow) -> DataFrame:
    """Compute the daily percentage of deprecated weaknesses."""
    row_count = F.count("*")
    deprecated_count = F.count_if(is_deprecated())
    return _aggregate_by_day(
        bronze,
        window,
        "metric_date",
        row_count.alias("total_rows"),
        deprecated_count.alias("deprecated_rows"),
        _percentage(deprecated_count, row_count, 2).alias("deprecated_ratio_pct"),
    )


def compute_search_text_quality(bronze: DataFrame, window: ReportWindow) -> DataFrame:
    """Compute the daily percentage of non-deprecated weaknesses whose recomputed search text is blank."""
    row_count = F.count("*")
    blank_count = F.count_if(is_blank(search_text(), " "))
    return _aggregate_by_day(
        bronze.where(~is_deprecated()),
        window,
        "metric_date",
        row_count.alias("evaluated_rows"),
        blank_count.alias("empty_search_text_rows"),
        _percentage(blank_count, row_count, 4).alias("empty_search_text_ratio_pct"),
    )


def build_dashboard(
    bronze: DataFrame, silver: DataFrame, window: ReportWindow
) -> DataFrame:
    """Compute the three daily reports in one pass over bronze and add the layer counts to every row."""
    row_count = F.count("*")
    deprecated_count = F.count_if(is_deprecated())
    daily_metrics = _aggregate_by_day(
        bronze,
        window,
        "metric_date",
        row_count.alias("ingested_rows"),
        F.count_distinct("source_version_id").alias("distinct_source_versions"),
        F.max("ingested_at").alias("latest_ingest_time_utc"),
        deprecated_count.alias("deprecated_rows"),
        _percentage(deprecated_count, row_count, 2).alias("deprecated_ratio_pct"),
        (row_count - deprecated_count).alias("evaluated_rows"),
        F.count_if(~is_deprecated() & is_blank(search_text(), " ")).alias(
            "empty_search_text_rows"
        ),
    )
    counts = (
        count_layer_rows(bronze, silver, window)
        .select("bronze_count", "silver_count", "count_gap")
        .first()
    )
    return daily_metrics.withColumns(
        {name: F.lit(count).cast("bigint") for name, count in counts.asDict().items()}
    )


def _aggregate_by_day(
    bronze: DataFrame, window: ReportWindow, prefix: str, *measures: Column
) -> DataFrame:
    """Aggregate by both UTC date and local date, so that a dashboard can roll up by either."""
    dates = {
        f"{prefix}_utc": utc_date("ingested_at"),
        f"{prefix}_kst": utc_date(window.local("ingested_at")),
    }
    return (
        filter_recently_ingested(bronze, window)
        .withColumns(dates)
        .groupBy(*dates)
        .agg(*measures)
        .orderBy(*dates)
    )


def _percentage(numerator: Column, denominator: Column, scale: int) -> Column:
    # Use decimal division so that ties are represented exactly and round half up.
    return F.round((numerator * 100).cast("decimal(20,0)") / denominator, scale).cast(
        "double"
    )
