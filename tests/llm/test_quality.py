"""Tests for the quality filters. The low-quality and toxic texts are synthetic."""

from statistics import mean

import pytest

from flawmill.llm import quality
from flawmill.llm.queries import quality_verdicts
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text, read_docs
from tests.support import (
    assert_same_rows,
    make_df,
    only,
    read_rows,
    collect_rows,
    collect_sorted_tuples,
)

CLEAN_TEXT = generate_text(1, 60)
FAILING_TEXT_BY_RULE = {
    "too_short": generate_text(1, 9),
    "repeated_passages": f"{CLEAN_TEXT} {generate_text(1, 8)}",
    "symbols": f"{CLEAN_TEXT} a#######",
    "repeated_lines": CLEAN_TEXT
    + "".join(
        f"\nhome\n{word}\nhome" for word in ("one", "two", "three", "one", "three")
    ),
    "short_words": " ".join("abcdefghijkl"),
    "long_words": " ".join(word * 4 for word in CLEAN_TEXT.split()),
    "few_letters": " ".join(map(str, range(100, 120))),
    "shouting": CLEAN_TEXT.upper(),
    "echoes": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "insults": f"{CLEAN_TEXT} you Idiot!",
}


def expected_metrics(docs: list[tuple]) -> list[dict]:
    return [
        {"doc_id": doc_id, **brute_force.compute_quality_metrics(text)}
        for doc_id, text in docs
    ]


def test_query_matches_reference_metrics_and_labels(spark, data_dir):
    rows = collect_rows(quality_verdicts(spark, data_dir))
    expected = expected_metrics(read_docs(data_dir))
    for row in expected:
        row["base_failed"] = (
            row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"]
        )
    assert_same_rows(only(rows, *expected[0]), expected)
    assert not any(row["kept"] and row["base_failed"] for row in rows)
    kept_by_id = {row["doc_id"]: row["kept"] for row in rows}
    labels = read_rows(data_dir, "labels")
    assert (
        mean(
            kept_by_id[row["doc_id"]]
            for row in labels
            if row["quality"] and not row["toxic"]
        )
        > 0.95
    )
    assert (
        mean(kept_by_id[row["doc_id"]] for row in labels if not row["quality"]) < 0.05
    )
    # The insult list is English-only, so it misses toxic text in other languages.
    assert mean(kept_by_id[row["doc_id"]] for row in labels if row["toxic"]) < 0.4


@pytest.mark.parametrize(
    "docs",
    [EDGE_CASE_DOCS + [(i, generate_text(i, i, 2)) for i in range(40)], []],
    ids=["odd rows", "no rows"],
)
def test_handles_edge_cases_and_empty_input(spark, docs):
    results_df = quality.evaluate_quality_rules(documents(spark, docs, clashing=True))
    assert_same_rows(
        results_df.select("doc_id", *brute_force.compute_quality_metrics("")),
        expected_metrics(docs),
    )


def test_each_rule_sets_its_own_bit(spark):
    docs = list(
        enumerate(
            [*(FAILING_TEXT_BY_RULE[rule.name] for rule in quality.RULES), CLEAN_TEXT]
        )
    )
    failures = collect_sorted_tuples(
        quality.evaluate_quality_rules(documents(spark, docs)), "doc_id", "failures"
    )
    assert [bitmask for _, bitmask in failures] == [
        *(1 << bit for bit in range(len(quality.RULES))),
        0,
    ]


def test_policies_and_ablations_require_only_failure_bitmask(spark):
    failures_df = make_df(
        spark,
        "failures long",
        [{"failures": bitmask} for bitmask in (0, 0, 1, 3, 4, 5, 512)],
    )
    kept_counts = [
        quality.apply_policy(failures_df, p).where("kept").count()
        for p in (quality.MINIMAL_POLICY, quality.WELL_FORMED_POLICY)
    ]
    assert kept_counts == [4, 3]
    ablations = {
        rule: stats
        for rule, *stats in collect_sorted_tuples(
            quality.compute_rule_ablations(failures_df, quality.MINIMAL_POLICY)
        )
    }
    assert (ablations["too_short"], ablations["symbols"]) == (
        [True, 3, 2, 4, 6],
        [False, 2, 1, 3, 4],
    )
    assert {
        row[2:]
        for row in collect_sorted_tuples(
            quality.compute_rule_ablations(failures_df.limit(0))
        )
    } == {(0, 0, 0, 0)}
    with pytest.raises(ValueError, match="unknown rules"):
        quality.apply_policy(failures_df, quality.QualityPolicy("draft", ("absent",)))


def test_filter_returns_passing_rows_unchanged(spark):
    docs_df = documents(
        spark,
        [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (None, CLEAN_TEXT), (2, None)],
        clashing=True,
    )
    assert collect_rows(quality.filter_by_quality(docs_df)) == collect_rows(docs_df)[:3]
