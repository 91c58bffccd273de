"""Line-level findings for code editors: flagged lines, enriched with details from the weakness catalog."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.functions.arrays import bind
from flawmill.functions.json import parse_json_array
from flawmill.functions.text import ASCII_WHITESPACE, strip
from flawmill.models.detector import Detector
from flawmill.models.encoder import TextEncoder
from flawmill.models.subwords import TokenBatch
from flawmill.operators.analysis.attribution import ATTENTION, integrated_gradients
from flawmill.operators.analysis.scoring import (
    WINDOW_OVERLAP,
    group_by_script,
    riskiest_window,
    vulnerability_prob,
    batch_windows,
    with_verdict,
)
from flawmill.operators.batches import map_chunks
from flawmill.operators.catalog.silver import WEAKNESS_KEY
from flawmill.operators.search.ranking import (
    find_nearest_entries,
    compute_per_distinct_query,
    with_columns,
)
from flawmill.operators.search.tiles import SCORE_PLACES
from flawmill.sources.scratch import materialize


def flag_vulnerable_lines(
    scripts: DataFrame, detector: Detector, record_failures: bool = False
) -> DataFrame:
    """Add the verdict for the full ``code``, and its ``flagged`` lines sorted by 1-based ``line_no``.

    Each vulnerable window flags the line of the token with the highest blend of integrated gradients and
    attention. A line's ``vulnerability_prob`` is the maximum over the windows that flag it.
    """

    def score_windows(codes: list[str]) -> list[pa.Array]:
        windows = detector.windows(codes, WINDOW_OVERLAP)
        line_batches = batch_windows(detector.window_lines(codes, WINDOW_OVERLAP))
        logits, flagged = zip(
            *map(
                lambda *batches: _flag_lines(detector, *batches),
                batch_windows(windows),
                line_batches,
            )
        )
        return [
            group_by_script(pa.array(list(chain(*values))), windows)
            for values in (logits, flagged)
        ]

    def build_finding(line_no: Column, logits: Column) -> Column:
        return F.struct(
            line_no.cast("int").alias("line_no"),
            vulnerability_prob(logits).alias("vulnerability_prob"),
        )

    def keep_max_per_line(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: ~item["line_no"].eqNullSafe(
                F.get(sorted_items, i + 1)["line_no"]
            ),
        )

    schema = "by_window array<array<double>>, lines array<long>"
    scored = map_chunks(
        scripts,
        "code",
        score_windows,
        schema,
        detector.load,
        keep=True,
        record_failures=record_failures,
    )
    findings = F.filter(
        F.zip_with("lines", "by_window", build_finding),
        lambda item: item["line_no"] > 0,
    )
    result_columns = {
        "flagged": bind(F.sort_array(findings), keep_max_per_line),
        "logits": F.element_at("by_window", riskiest_window(F.col("by_window"))),
    }
    return with_verdict(scored.withColumns(result_columns).drop("by_window", "lines"))


def build_line_findings(
    scripts: DataFrame,
    detector: Detector,
    index: DataFrame,
    silver: DataFrame,
    encoder: TextEncoder,
) -> DataFrame:
    """Return one row per flagged line with the nearest weakness in its catalog, plus advisories and mitigations."""

    def with_line_text(lines: Column) -> Column:
        return F.transform(
            "flagged",
            lambda f: f.withField(
                "line_text", strip(lines[f["line_no"] - 1], ASCII_WHITESPACE)
            ),
        )

    def extract_non_empty(column: str, field: str) -> Column:
        return F.filter(
            parse_json_array(column, [field])[field], lambda value: value != ""
        )

    def look_up_weaknesses(distinct_queries: DataFrame) -> DataFrame:
        catalog_columns = [
            "title",
            "selected_observed_examples",
            "potential_mitigations",
        ]
        return with_columns(
            find_nearest_entries(distinct_queries, queries, index, encoder, 1),
            silver,
            catalog_columns,
        ).select(
            "request_id",
            *WEAKNESS_KEY[1:],
            "title",
            extract_non_empty("selected_observed_examples", "reference").alias(
                "advisories"
            ),
            extract_non_empty("potential_mitigations", "description").alias(
                "suggestions"
            ),
        )

    flagged = F.inline(bind(F.split("code", "\n"), with_line_text))
    lines = materialize(
        flag_vulnerable_lines(scripts, detector).select(
            "request_id", "catalog_id", flagged
        )
    )
    queries = lines.withColumn("query_text", F.col("line_text"))
    return compute_per_distinct_query(queries, look_up_weaknesses, "left").select(
        "request_id",
        "line_no",
        "line_text",
        "vulnerability_prob",
        "weakness_id",
        "title",
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in ("advisories", "suggestions")
        ),
    )


def _flag_lines(
    detector: Detector, windows: TokenBatch, lines: TokenBatch
) -> tuple[list, list]:
    """Return each window's logits and flagged line number (0 if no line is flagged)."""
    logits = detector.logits(windows)
    flagged = np.zeros(len(windows.sizes), np.int64)
    if (is_vulnerable := logits.argmax(axis=1) == 1).any():
        batch = windows.where(is_vulnerable)
        line_numbers = lines.where(is_vulnerable).ids
        scores = [
            output.compute(detector, batch).flatten().to_numpy()
            for output in (integrated_gradients(), ATTENTION)
        ]
        blended = np.where(
            line_numbers > 0,
            (sum(_min_max_scale(batch, s) for s in scores) / 2).round(SCORE_PLACES),
            -1,
        )
        is_max = blended == batch.repeat(batch.reduce(blended, np.maximum))
        flagged[is_vulnerable] = line_numbers[
            batch.reduce(
                np.where(is_max, np.arange(len(blended)), len(blended)), np.minimum
            )
        ]
    return logits.tolist(), flagged.tolist()


def _min_max_scale(batch: TokenBatch, scores: np.ndarray) -> np.ndarray:
    """Scale each window's scores to [0, 1]. If they are all equal, they all become 1."""
    low, high = (
        batch.repeat(batch.reduce(scores, operation))
        for operation in (np.minimum, np.maximum)
    )
    return np.divide(
        scores - low, high - low, out=np.ones(len(scores)), where=high > low
    )
