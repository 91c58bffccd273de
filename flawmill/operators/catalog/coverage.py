"""Coverage of the catalog's weaknesses by the code dataset's labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawmill.functions.text import extract_cwe_id
from flawmill.operators.catalog.silver import WEAKNESS_KEY, is_deprecated


def get_samples_with_weakness(samples: DataFrame) -> DataFrame:
    """Extract ``weakness_id`` from ``cwe_id`` and drop the samples that have none."""
    return samples.withColumn("weakness_id", extract_cwe_id("cwe_id")).where(
        F.col("weakness_id").isNotNull()
    )


def compute_weakness_coverage(samples: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count samples and repositories per weakness, including unreferenced weaknesses and IDs not in the catalog."""
    sample_counts = (
        get_samples_with_weakness(samples)
        .where(F.col("catalog_id").isNotNull())
        .groupBy(*WEAKNESS_KEY)
        .agg(F.count("*").alias("samples"), F.count_distinct("repo").alias("repos"))
    )
    status = F.when(is_deprecated(), "deprecated").otherwise("active")
    return (
        bronze.select(*WEAKNESS_KEY, status.alias("catalog_status"), "title")
        .join(sample_counts, WEAKNESS_KEY, "full")
        .fillna({"catalog_status": "unknown", "samples": 0, "repos": 0})
    )
