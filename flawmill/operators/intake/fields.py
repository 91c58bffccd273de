"""Schema inference and field profiling for JSON Lines data."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from flawmill.operators.relational import salted_join
from flawmill.sources.scratch import checkpoint

DECIMAL_DIGITS = 38
_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    dict: "struct",
    list: "array",
}
_SCALAR_TYPES = {
    "string": StringType(),
    "boolean": BooleanType(),
    "bigint": LongType(),
    "decimal": DecimalType(DECIMAL_DIGITS),
    "double": DoubleType(),
}

# Path segment for array elements. It cannot collide with an escaped field name.
_ARRAY_ITEM_SEGMENT = "~2"


class _InferredNumber(NamedTuple):
    """Placeholder for a JSON number that records only the narrowest type that can hold it."""

    kind: str


def infer_fields(lines: DataFrame) -> DataFrame:
    """Infer the fields of the ``json_line`` values, for :func:`build_schema` and reports.

    Only lines that hold exactly one complete JSON object are used. ``field`` is a JSON Pointer, empty for the root
    object. ``data_type`` is the narrowest type that fits all its values, ignoring nulls and empty strings, and
    ``filled_lines`` counts its non-null values.
    """
    observed_types = F.array_except(F.collect_set("kind"), F.lit(["null", "empty"]))

    def has_only_types(*allowed: str) -> Column:
        return (F.size(observed_types) > 0) & (
            F.size(F.array_except(observed_types, F.lit(list(allowed)))) == 0
        )

    data_type = F.when(has_only_types("bigint"), "bigint").when(
        has_only_types("bigint", "decimal"), "decimal"
    )
    data_type = data_type.when(
        has_only_types("bigint", "decimal", "double"), "double"
    ).when(F.size(observed_types) == 1, observed_types[0])
    non_null_count = F.coalesce(
        F.sum(F.when(F.col("kind") != "null", F.col("lines"))), F.lit(0)
    )
    counts = (
        lines.select("json_line")
        .dropna()
        .mapInArrow(_count_field_types, "field string, kind string, lines long")
    )
    return checkpoint(
        counts.groupBy("field").agg(
            data_type.otherwise("string").alias("data_type"),
            non_null_count.alias("filled_lines"),
        )
    )


def build_schema(fields: DataFrame) -> StructType:
    """Build the schema for reading the JSON lines. An object that is always empty is typed as a string."""
    children = defaultdict(dict)
    for pointer, type_name in (
        fields.where(F.col("field") != "")
        .orderBy("field")
        .select("field", "data_type")
        .collect()
    ):
        parent, _, segment = pointer.rpartition("/")
        children[parent][segment] = type_name

    def build_struct(pointer: str) -> StructType:
        names = {
            segment: segment.replace("~1", "/").replace("~0", "~")
            for segment in children[pointer]
            if segment != _ARRAY_ITEM_SEGMENT
        }
        return StructType(
            [
                StructField(name, resolve_type(pointer, segment))
                for segment, name in names.items()
            ]
        )

    def resolve_type(parent: str, segment: str) -> DataType:
        type_name = children[parent].get(segment, "string")
        pointer = f"{parent}/{segment}"
        if type_name == "array":
            return ArrayType(resolve_type(pointer, _ARRAY_ITEM_SEGMENT))
        return (
            (build_struct(pointer) or StringType())
            if type_name == "struct"
            else _SCALAR_TYPES[type_name]
        )

    return build_struct("")


def build_field_report(fields: DataFrame) -> DataFrame:
    """List top-level and nested struct fields, with ``missing_lines`` counting lines where each is null or absent."""
    object_count = (
        fields.where(F.col("field") == "").agg(F.sum("filled_lines")).first()[0]
    )
    depths = F.sequence(F.lit(1), F.size(F.split("field", "/")) - 1)
    ancestors = F.transform(
        depths,
        lambda n: F.call_function("substring_index", F.col("field"), F.lit("/"), n),
    )
    candidate_fields = fields.where(
        (F.col("field") != "") & ~F.col("field").contains(_ARRAY_ITEM_SEGMENT)
    )
    non_struct_fields = fields.where(F.col("data_type") != "struct").select(
        F.col("field").alias("holder")
    )
    field_ancestors = candidate_fields.select(
        "field", F.explode(ancestors).alias("holder")
    )
    non_struct_descendants = salted_join(
        field_ancestors, non_struct_fields, ["holder"], "left_semi"
    )
    missing_count = F.lit(object_count).cast("long") - F.col("filled_lines")
    return candidate_fields.join(
        non_struct_descendants, "field", "left_anti"
    ).withColumn("missing_lines", missing_count)


def _count_field_types(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = json.JSONDecoder(
        parse_int=_infer_integer_type,
        parse_float=lambda _: _InferredNumber("double"),
        parse_constant=int,
    )
    for batch in batches:
        type_counts = Counter()
        for line in batch["json_line"].to_pylist():
            try:
                value = decoder.decode(line)
                type_counts.update(
                    list(_iter_field_types("", value))
                    if isinstance(value, dict)
                    else ()
                )
            except (ValueError, RecursionError):
                continue
        if type_counts:
            fields, type_names = zip(*type_counts)
            yield pa.record_batch(
                {
                    "field": fields,
                    "kind": type_names,
                    "lines": list(type_counts.values()),
                }
            )


def _infer_integer_type(text: str) -> _InferredNumber:
    if len(text.lstrip("-")) > DECIMAL_DIGITS:
        return _InferredNumber("double")
    return _InferredNumber("bigint" if -(2**63) <= int(text) < 2**63 else "decimal")


def _iter_field_types(pointer: str, value: object) -> Iterator[tuple[str, str]]:
    yield pointer, (
        "empty" if value == "" else _TYPE_NAMES.get(type(value)) or value.kind
    )
    for name, child in value.items() if isinstance(value, dict) else ():
        segment = (
            name.replace("~", "~0").replace("/", "~1").encode(errors="replace").decode()
        )
        yield from _iter_field_types(f"{pointer}/{segment}", child)
    for item in value if isinstance(value, list) else ():
        yield from _iter_field_types(f"{pointer}/{_ARRAY_ITEM_SEGMENT}", item)
