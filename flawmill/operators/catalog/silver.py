"""The silver layer: active weaknesses with their search text and no lineage columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.functions.text import is_blank, null_to_empty
from flawmill.operators.relational import full_outer_join_all

WEAKNESS_KEY = ["catalog_id", "weakness_id"]

# Weakness attributes sourced from the catalog, in table column order.
CONTENT_COLUMNS = [
    "title",
    "description",
    "extended_description",
    "alternative_terms",
    "potential_mitigations",
    "likelihood_of_exploit",
    "demonstrative_examples",
    "selected_observed_examples",
    "vulnerability_mapping_notes",
]

# Columns from the legacy silver schema. A table that has any of them is rebuilt.
RETIRED_COLUMNS = [
    "is_deprecated",
    "content_history_last_modified",
    "source_version_id",
    "ingested_at_utc",
]

SILVER_SCHEMA = "catalog_id bigint, " + ", ".join(
    f"{name} string" for name in ["weakness_id", *CONTENT_COLUMNS, "search_text"]
)


def is_deprecated() -> Column:
    """Return true if the title starts with ``DEPRECATED:``, which is how catalogs mark a deprecated weakness."""
    return F.upper(F.ltrim(null_to_empty("title"))).startswith("DEPRECATED:")


def search_text() -> Column:
    """Concatenate the ID, title (without its deprecation prefix), both descriptions and mitigations into one line."""
    text = F.concat_ws(
        " ",
        F.concat(F.lit("CWE-"), null_to_empty("weakness_id")),
        F.regexp_replace("title", r"(?i)^\s*DEPRECATED:", ""),
        "description",
        "extended_description",
        "potential_mitigations",
    )
    # The pattern skips single spaces, which need no replacement and make up nearly all matches of a plain \s+.
    return F.trim(F.regexp_replace(text, r"\s(?:\s+|(?<! ))", " "))


def to_silver(bronze: DataFrame) -> DataFrame:
    return bronze.where(~is_deprecated()).select(
        *WEAKNESS_KEY, *CONTENT_COLUMNS, search_text().alias("search_text")
    )


def audit_silver(
    bronze: DataFrame, silver: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows in both layers and the silver rows that must not be indexed (deprecated or blank search text)."""
    has_blank_text = (
        is_blank("search_text", " ")
        if "search_text" in map(str.lower, silver.columns)
        else F.lit(True)
    )
    counts = full_outer_join_all(
        bronze.groupBy(*by).agg(F.count("*").alias("bronze_count")),
        silver.groupBy(*by).agg(
            F.count("*").alias("silver_count"),
            F.count_if(is_deprecated()).alias("deprecated_rows"),
            F.count_if(has_blank_text).alias("empty_search_text"),
        ),
        key=by,
    )
    return counts.fillna(0, [name for name in counts.columns if name not in by])
