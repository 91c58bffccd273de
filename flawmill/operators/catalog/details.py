"""Explode a weakness's JSON arrays into rows. Invalid JSON produces no rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.functions.arrays import bind, evaluate_once
from flawmill.functions.json import (
    ANY_LIST,
    items_schema,
    parse_json_array,
    parse_mixed_array,
    parse_strict_json,
)
from flawmill.operators.catalog.silver import WEAKNESS_KEY


def explode_alternate_terms(weaknesses: DataFrame) -> DataFrame:
    return _explode_json_array(weaknesses, "alternative_terms", "term", "description")


def explode_mitigations(weaknesses: DataFrame) -> DataFrame:
    return _explode_json_array(
        weaknesses,
        "potential_mitigations",
        "mitigation_id",
        "phase",
        "strategy",
        "description",
    )


def demonstrative_examples(weaknesses: DataFrame) -> DataFrame:
    return _explode_json_array(
        weaknesses,
        "demonstrative_examples",
        "example_id",
        "intro_text",
        "body_text",
        "example_code",
    )


def explode_observed_examples(weaknesses: DataFrame) -> DataFrame:
    return _explode_json_array(
        weaknesses, "selected_observed_examples", "reference", "description", "link"
    )


def explode_mapping_notes(weaknesses: DataFrame) -> DataFrame:
    """Return one row per mapping reason, numbered from 1.

    Notes without reasons produce a single row numbered 0. Empty notes produce no rows.
    """
    column = "vulnerability_mapping_notes"
    text_fields = ["usage", "rationale", "comments"]
    reason_fields = ["type", "value"]
    notes_schema = (
        "struct<usage: string, rationale: string, comments: string, reasons: {}>".format
    )

    def with_reasons(notes: Column, reasons: Column) -> Column:
        parts = [
            *(notes[name].alias(name) for name in text_fields),
            notes["reasons"].isNotNull().alias("listed"),
        ]
        return F.when(notes.isNotNull(), F.struct(*parts, reasons.alias("reasons")))

    strict_notes = bind(
        parse_strict_json(column, notes_schema(items_schema(reason_fields))),
        lambda notes: with_reasons(notes, notes["reasons"]),
    )
    mixed_reasons = parse_mixed_array(
        column,
        "$.reasons",
        F.from_json(column, notes_schema(ANY_LIST))["reasons"],
        reason_fields,
    )
    fallback_notes = bind(
        parse_strict_json(column, notes_schema("string")),
        lambda notes: with_reasons(notes, mixed_reasons),
    )
    return (
        weaknesses.withColumn(
            "notes", evaluate_once(F.coalesce(strict_notes, fallback_notes))
        )
        .select(*WEAKNESS_KEY, "notes.*")
        .where(F.coalesce(*text_fields).isNotNull() | F.col("listed"))
        .select("*", F.posexplode_outer("reasons").alias("pos", "reason"))
        .select(
            *WEAKNESS_KEY,
            F.coalesce(F.col("pos") + 1, F.lit(0)).alias("reason_no"),
            *text_fields,
            *(F.col("reason")[name].alias(f"reason_{name}") for name in reason_fields),
        )
    )


def _explode_json_array(weaknesses: DataFrame, column: str, *fields: str) -> DataFrame:
    """Return one row per JSON array element, with its zero-based index ``pos`` and the given fields."""
    items = weaknesses.select(
        *WEAKNESS_KEY,
        F.posexplode(parse_json_array(column, fields)).alias("pos", "item"),
    )
    return items.select(*WEAKNESS_KEY, "pos", "item.*")
