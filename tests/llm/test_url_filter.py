"""Tests for the URL filter. All URLs and rules are synthetic."""

import pytest

from flawmill.llm.queries import url_verdicts
from flawmill.llm.queries_sql import URL_VERDICTS
from flawmill.llm.url_filter import build_rule_index, apply_url_rules
from tests.support import assert_same_rows, make_df, run_sql, collect_sorted_tuples


def make_rules_df(spark, *rules: tuple):
    rows = [dict(zip(("verdict", "host", "path"), rule)) for rule in rules]
    return make_df(spark, "verdict string, host string, path string", rows).coalesce(1)


def collect_url_verdicts(spark, index, urls, **options) -> list[tuple]:
    rows = [
        {"n": n, "url": url, "host": 1, "rule": 2, "verdict": 3}
        for n, url in enumerate(urls)
    ]
    pages_df = make_df(
        spark, "n int, url string, host int, rule int, verdict int", rows
    ).coalesce(2)
    return [
        row[1:]
        for row in collect_sorted_tuples(
            apply_url_rules(pages_df, index, **options),
            "n",
            "host",
            "path",
            "rule",
            "verdict",
        )
    ]


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(url_verdicts(spark, data_dir), run_sql(data_dir, URL_VERDICTS))


@pytest.mark.parametrize(
    "digest_bits", [64, 1], ids=["whole digests", "colliding digests"]
)
def test_longest_matching_rule_takes_precedence(spark, digest_bits):
    rules_df = make_rules_df(
        spark,
        ("allow", "test", "/"),
        ("block", "A.test", "/en"),
        ("allow", "a.test", "/en"),
        ("allow", "w.a.test", "/"),
        ("block", "é.example", None),
        ("block", None, "/"),
    )
    long_path = "/" + "x" * 1_000_000
    cases = [
        ("http://A.TEST/english?/x#y", ("a.test", "/english", "a.test/en", "block")),
        ("http://x.y.a.test/en", ("x.y.a.test", "/en", "a.test/en", "block")),
        ("http://x.y.a.test/en", ("x.y.a.test", "/en", "a.test/en", "block")),
        ("http://w.a.test/en", ("w.a.test", "/en", "w.a.test/", "allow")),
        ("http://ba.test/en", ("ba.test", "/en", "test/", "allow")),
        ("http://a.test/EN", ("a.test", "/EN", "test/", "allow")),
        ("http://a.test?u=http://b.test/", ("a.test", "", None, "allow")),
        ("://É.example", ("É.example", "", None, "allow")),
        ("x://é.example#/", ("é.example", "", "é.example", "block")),
        ("x://test" + long_path, ("test", long_path, "test/", "allow")),
        ("a.test/en", ("", "", None, "allow")),
        ("", ("", "", None, "allow")),
        (None, ("", "", None, "allow")),
    ]
    index = build_rule_index(rules_df, digest_bits, rules_per_file=2)
    assert collect_url_verdicts(spark, index, [url for url, _ in cases]) == [
        expected for _, expected in cases
    ]


def test_handles_empty_rules_and_pages(spark):
    index = build_rule_index(make_rules_df(spark))
    assert collect_url_verdicts(spark, index, ["http://a.test/"], default="block") == [
        ("a.test", "/", None, "block")
    ]
    assert collect_url_verdicts(spark, index, []) == []


def test_rejects_invalid_rules(spark):
    with pytest.raises(ValueError, match="3 rules"):
        build_rule_index(
            make_rules_df(
                spark,
                ("deny", "a.test", "/"),
                (None, "a.test", "/"),
                ("block", "a.test", "en"),
            )
        )
