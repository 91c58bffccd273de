import random
import re

import pytest

from flawmill.llm.license_templates import PHRASES
from flawmill.llm.licenses import WORD_PATTERN, LicenseScan
from flawmill.llm.queries import license_scan
from tests.llm.brute_force import ascii_lower
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text, read_docs
from tests.support import assert_same_rows, collect_sorted_tuples


def expected_phrase_summary(doc_id, text):
    words = re.findall(WORD_PATTERN, ascii_lower(text))
    matches = [
        (start, label)
        for label, phrase in PHRASES
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches, default=[None])[0],
        "last_word": max(matches, default=[None])[0],
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def test_query_finds_all_phrases_without_python_udfs(spark, data_dir):
    result_df = license_scan(spark, data_dir)
    assert_same_rows(
        result_df.drop("labels", "score"),
        [expected_phrase_summary(*doc) for doc in read_docs(data_dir)],
    )
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    "docs",
    [[*EDGE_CASE_DOCS, (20, "CC-BY cc cc\nby, cc"), (21, "cc éby")], []],
    ids=["odd", "empty"],
)
def test_summary_handles_edge_cases_and_empty_input(spark, docs):
    summary_df = LicenseScan(documents(spark, docs, clashing=True)).summary()
    assert_same_rows(
        summary_df.drop("labels", "score"),
        [expected_phrase_summary(*doc) for doc in docs],
    )
    assert (
        summary_df.where(
            "labels != base_labels OR score != IF(n_base > 0, 1, 0)"
        ).count()
        == 0
    )


def test_templates_match_wrapped_or_reworded_notices(spark):
    notices = [
        "Permission is hereby given, free of\n * charge, to any person obtaining a\n * copy of this software",
        "Released under the Apache License",
        "Licensed under CC BY-NC 4.0.",
    ]
    docs = [
        (i, f"{generate_text(i, 37)} {notice} {generate_text(9, 100)}")
        for i, notice in enumerate(notices)
    ]
    assert collect_sorted_tuples(
        LicenseScan(documents(spark, docs)).summary(),
        "doc_id",
        "base_labels",
        "labels",
        "score",
    ) == [
        (0, "", "mit", 14 / 15),
        (1, "", "", 0),
        (2, "cc-by", "cc-by,cc-by-nc", 1),
    ]


@pytest.mark.parametrize("percent", [60, 100])
def test_candidate_filters_preserve_all_matches(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{word_id}" for word_id in range(14)]
    templates = [
        (f"t{i}", " ".join(rng.sample(vocabulary, 1 + i % 8))) for i in range(12)
    ]
    docs = [
        (i, " ".join(rng.choices([*vocabulary, "x"], [*range(1, 15), 90], k=i)))
        for i in range(70)
    ]
    scan = LicenseScan(documents(spark, docs), templates, (), percent / 100)
    expected = [
        {
            "doc_id": doc_id,
            "first_word": start,
            "template": idx,
            "label": label,
            "containment": overlap / len(template_words),
        }
        for doc_id, text in docs
        for start in range(0, len(text.split()), scan.stride)
        for idx, (label, template_text) in enumerate(templates)
        for template_words in [set(template_text.split())]
        if 100
        * (
            overlap := len(
                template_words & set(text.split()[start : start + 2 * scan.stride])
            )
        )
        >= percent * len(template_words)
    ]
    assert_same_rows(scan.matches(), expected)
