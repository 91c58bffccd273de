"""Per-script agreement between attribution methods. Every metric is computed within a single row."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.functions.arrays import array_mean, min_max_scale, top_positions
from flawmill.functions.statistics import correlation, mean_spearman
from flawmill.operators.analysis.attribution import METHODS
from flawmill.operators.analysis.importance import blend_scores, clean_tokens

METHOD_PAIRS = {
    f"{first}_{second}": (first, second) for first, second in combinations(METHODS, 2)
}

# Thresholds that the mean Spearman coefficient must exceed for high and medium consistency.
HIGH_ABOVE, MEDIUM_ABOVE = 0.7, 0.5


def top_tokens(attributions: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-scoring token positions per script and method, including special tokens."""

    def rank_top_k(scores: Column) -> Column:
        return F.transform(
            top_positions(scores, k),
            lambda pos, i: F.struct(
                (i + 1).alias("rank"),
                pos.alias("pos"),
                F.get("tokens", pos).alias("token"),
                scores[pos].alias("score"),
            ),
        )

    return _explode_by_method(attributions, rank_top_k).select(
        "request_id", "method", F.inline("values")
    )


def top_token_overlap(attributions: DataFrame, k: int = 5) -> DataFrame:
    """Count the distinct tokens that the methods share among their top ``k`` positions."""
    top_k = attributions.select(
        "request_id",
        *[
            F.transform(
                top_positions(F.col(m), k), lambda pos: F.get("tokens", pos)
            ).alias(m)
            for m in METHODS
        ],
    )
    return top_k.select(
        "request_id",
        *[
            F.array_size(F.array_intersect(*methods)).alias(name)
            for name, methods in METHOD_PAIRS.items()
        ],
        F.array_size(reduce(F.array_intersect, METHODS)).alias("all_three"),
        F.lit(k).alias("k"),
    )


def score_histogram(attributions: DataFrame, bins: int = 20) -> DataFrame:
    """Count tokens per script, method and normalised score bin. Bins are 1-based, and the last includes 1.0."""

    def assign_bins(scores: Column) -> Column:
        return F.transform(
            min_max_scale(scores),
            lambda value: F.least((value * bins).cast("int") + 1, F.lit(bins)),
        )

    token_count = F.size("values") - F.size(F.array_remove("values", F.col("bin")))
    return (
        _explode_by_method(attributions, assign_bins)
        .withColumn("bin", F.explode(F.array_distinct("values")))
        .select(
            "request_id", "method", "bin", token_count.cast("bigint").alias("tokens")
        )
    )


def method_correlation(attributions: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations and p-values per method pair, for scripts with at least 3 tokens."""
    pairs = attributions.where(F.size("ig") > 2).select(
        "request_id", F.size("ig").alias("n"), *_correlations()
    )
    unpivoted = pairs.unpivot(["request_id", "n"], list(METHOD_PAIRS), "pair", "values")
    return unpivoted.select("request_id", "pair", "n", "values.*")


def attribution_summary(attributions: DataFrame) -> DataFrame:
    """Return one row per script with its verdict, size, top token per method and agreement between methods."""
    top_token_columns = []
    for method in METHODS:
        max_score = F.array_max(method)
        top_token_columns.append(
            F.get("tokens", F.array_position(method, max_score).cast("int") - 1).alias(
                f"{method}_top_token"
            )
        )
        top_token_columns.append(max_score.alias(f"{method}_top_score"))
    agreement = F.col("mean_spearman")
    consistency = (
        F.when(agreement > HIGH_ABOVE, "high")
        .when(agreement > MEDIUM_ABOVE, "medium")
        .otherwise("low")
    )
    summary = attributions.select(
        "request_id",
        "prediction",
        "vulnerability_prob",
        "code_chars",
        F.array_size("tokens").alias("token_count"),
        F.array_size(F.array_distinct(F.array_compact(clean_tokens()))).alias(
            "important_tokens"
        ),
        array_mean(blend_scores()).alias("mean_importance"),
        *top_token_columns,
        mean_spearman(*METHODS).alias("mean_spearman"),
    )
    return summary.withColumn(
        "consistency", F.when(F.col("token_count") > 2, consistency)
    )


def _correlations() -> list[Column]:
    return [correlation(*methods).alias(name) for name, methods in METHOD_PAIRS.items()]


def _explode_by_method(
    attributions: DataFrame, compute: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per script and method, with ``values`` computed from that method's scores."""
    by_method = F.array(
        *[
            F.struct(F.lit(m).alias("method"), compute(F.col(m)).alias("values"))
            for m in METHODS
        ]
    )
    return attributions.select("request_id", F.inline(by_method))
