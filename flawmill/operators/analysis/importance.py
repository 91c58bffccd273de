"""Derive token importance and HTML code highlighting from attribution scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.functions.arrays import bind, min_max_scale
from flawmill.functions.text import escape_html

# Special tokens and subword prefixes used by common tokenizers.
SPECIAL_TOKENS = ("<s>", "</s>", "[CLS]", "[SEP]", "[PAD]")
SUBWORD_PREFIXES = ("##", "Ġ")

# Importance thresholds (exclusive) and highlight colours for the severity bands.
CRITICAL_ABOVE, MEDIUM_ABOVE = 0.4, 0.25
SEVERITY_COLOURS = {"critical": "ff6b6b", "medium": "ffa94d", "low": "51cf66"}
SPAN = '<span style="background-color: #{}; color: white; font-weight: bold; padding: 2px 4px; border-radius: 2px;">'

_WORD_CHARACTERS = r"\p{L}\p{N}_"


def blend_scores() -> Column:
    """Return the element-wise mean of the normalised integrated gradients and attention scores."""
    return F.zip_with(
        min_max_scale(F.col("ig")),
        min_max_scale(F.col("attention")),
        lambda a, b: (a + b) / 2,
    )


def clean_tokens() -> Column:
    """Lower-case each token and remove subword markers. Special tokens and single characters become null."""

    def clean(token: Column) -> Column:
        word = token
        for prefix in SUBWORD_PREFIXES:
            word = F.replace(word, F.lit(prefix))
        return F.when(~token.isin(*SPECIAL_TOKENS), F.lower(word))

    return F.transform(
        F.transform("tokens", clean), lambda word: F.when(F.length(word) > 1, word)
    )


def important_tokens() -> Column:
    """Return each distinct cleaned token with its ``importance``: its max blended score divided by the script's max."""

    def keep_max_per_token(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: ~item["token"].eqNullSafe(
                F.get(sorted_items, i + 1)["token"]
            ),
        )

    def with_importance(scores: Column) -> Column:
        return bind(
            F.array_max(scores),
            lambda max_score: F.zip_with(
                clean_tokens(), scores, lambda t, s: to_struct(t, s, max_score)
            ),
        )

    def to_struct(token: Column, score: Column, max_score: Column) -> Column:
        return F.struct(
            token.alias("token"),
            F.when(max_score > 0, score / max_score).otherwise(0.0).alias("importance"),
        )

    valid_tokens = F.filter(
        bind(blend_scores(), with_importance), lambda item: item["token"].isNotNull()
    )
    return bind(F.sort_array(valid_tokens), keep_max_per_token)


def band(importance: Column) -> Column:
    return (
        F.when(importance > CRITICAL_ABOVE, "critical")
        .when(importance > MEDIUM_ABOVE, "medium")
        .otherwise("low")
    )


def compute_token_importance(attributions: DataFrame, *columns: str) -> DataFrame:
    """Return one row per script and distinct cleaned token, with its importance and severity band."""
    tokens = attributions.select("request_id", *columns, F.inline(important_tokens()))
    return tokens.withColumn("band", band(F.col("importance")))


def build_token_risk_profile(attributions: DataFrame) -> DataFrame:
    """Aggregate frequency and importance by token and prediction, across all scripts."""
    return (
        compute_token_importance(attributions, "prediction")
        .groupBy("token", "prediction")
        .agg(
            F.count("*").alias("scripts"),
            F.count_if(F.col("band") == "critical").alias("critical_scripts"),
            F.avg("importance").alias("mean_importance"),
            F.max("importance").alias("max_importance"),
        )
    )


def with_highlighting(attributions: DataFrame) -> DataFrame:
    """Add ``html``, the full escaped ``code`` with important words highlighted, and ``spans``, the highlight count.

    The code is split once, with each HTML entity as its own segment, so markup is never matched as a word.
    """
    opening_tags = F.create_map(
        *[
            F.lit(x)
            for name, colour in SEVERITY_COLOURS.items()
            for x in (name, SPAN.format(colour))
        ]
    )
    tags_by_word = F.map_from_entries(
        F.transform(
            F.filter(
                important_tokens(), lambda t: t["token"].rlike(f"^[{_WORD_CHARACTERS}]")
            ),
            lambda t: F.struct(t["token"], opening_tags[band(t["importance"])]),
        )
    )
    segments = F.regexp_extract_all(
        escape_html(F.col("code")),
        F.lit(f"&[^;]+;|[{_WORD_CHARACTERS}]+|[^&{_WORD_CHARACTERS}]+"),
        0,
    )

    def highlight_segments(tags: Column) -> Column:
        return F.transform(
            segments,
            lambda s: F.coalesce(F.concat(tags[F.lower(s)], s, F.lit("</span>")), s),
        )

    highlighted = attributions.withColumn(
        "html", F.array_join(bind(tags_by_word, highlight_segments), "")
    )
    return highlighted.withColumn(
        "spans", F.regexp_count("html", F.lit("</span>")).cast("bigint")
    )
