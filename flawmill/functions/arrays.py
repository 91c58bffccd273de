"""Row-wise array expressions that do not require a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it for every array element."""
    return F.transform(F.array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result instead of recomputing it."""
    return F.explode(F.array(value))


def array_mean(values: Column) -> Column:
    return bind(
        values,
        lambda xs: F.try_divide(
            F.aggregate(xs, F.lit(0.0), lambda acc, x: acc + x), F.size(xs)
        ),
    )


def min_max_scale(values: Column) -> Column:
    """Scale values to the range [0, 1]. If all values are equal, they all become 1."""
    value_range = F.struct(
        F.array_min(values).alias("low"),
        (F.array_max(values) - F.array_min(values)).alias("span"),
    )
    return bind(
        value_range,
        lambda r: F.transform(
            values,
            lambda v: F.when(r["span"] > 0, (v - r["low"]) / r["span"]).otherwise(1.0),
        ),
    )


def top_positions(values: Column, k: int) -> Column:
    """Return the 0-based indices of the top ``k`` values, largest first, breaking ties by lowest index."""
    sorted_pairs = F.sort_array(
        F.transform(
            values, lambda v, pos: F.struct((-v).alias("lack"), pos.alias("pos"))
        )
    )
    return F.slice(sorted_pairs, 1, k)["pos"]


def run_lengths(sorted_values: Column) -> Column:
    """Count the occurrences of each distinct value in a sorted array, in ``array_distinct`` order."""

    def find_run_ends(values: Column) -> Column:
        return F.array_compact(
            F.transform(
                values, lambda v, i: F.when(~v.eqNullSafe(F.get(values, i + 1)), i + 1)
            )
        )

    return bind(
        bind(sorted_values, find_run_ends),
        lambda ends: F.transform(
            ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1), F.lit(0))
        ),
    )
