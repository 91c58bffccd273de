"""Tests for line findings and the end-to-end submission job. Language models and their responses are stubbed."""

import base64
import hashlib
import json

import numpy as np
import pytest

from flawmill.jobs import analysis as jobs
from flawmill.models.detector import AttentionPoolingDetector
from flawmill.models.encoder import WordVectorEncoder
from flawmill.models.language import ChatFunctionAdapter
from flawmill.models.subwords import TokenBatch
from flawmill.operators.catalog.silver import SILVER_SCHEMA
from flawmill.operators.search.entries import build_index_entries
from flawmill.operators.search.ranking import vector_search
from flawmill.plans import analysis, inputs
from flawmill.sources.store import StoredTable
from tests import by_hand
from tests.samples import make_detector_weights, make_word_weights
from tests.support import (
    assert_same_rows,
    make_df,
    only,
    read_rows,
    collect_rows,
    collect_sorted_tuples,
)


def flagged_lines(detector, code: str) -> dict[int, float]:
    """Map flagged lines to probabilities, scoring one window at a time and tokenizing per line to track line numbers."""
    windows_by_line = detector.windows(code.split("\n"), overlap=0)
    tokens = [
        (token_id, line_no)
        for line_no, line in enumerate(windows_by_line, 1)
        for chunk in line
        for token_id in chunk[1:-1]
    ]
    prob_by_line = {}
    for start in range(0, max(len(tokens) - 64, 1), 446):
        window, vocab = tokens[start : start + 510], detector.tokenizer.ids
        batch = TokenBatch.of(
            [[vocab["<s>"], *(token_id for token_id, _ in window), vocab["</s>"]]]
        )
        safe_logit, vulnerable_logit = detector.logits(batch)[0]
        if vulnerable_logit > safe_logit and window:
            gradient = detector.loss_gradient(batch, np.zeros(16), np.arange(20) / 20)
            attributions = np.linalg.norm(
                gradient * detector.token_vectors[batch.ids], axis=1
            ), detector.attention(batch)
            combined_scores = (
                sum((scores - scores.min()) / np.ptp(scores) for scores in attributions)
                / 2
            ).round(9)
            line_no = window[combined_scores[1:-1].argmax()][1]
            prob_by_line[line_no] = max(
                prob_by_line.get(line_no, 0),
                float(1 / (1 + np.exp(safe_logit - vulnerable_logit))),
            )
    return prob_by_line


def trimmed_line(code: str, line_no: int) -> str:
    return code.encode().split(b"\n")[line_no - 1].strip().decode()


@pytest.fixture(scope="module")
def findings(spark, data_dir):
    return collect_rows(analysis.line_findings(spark, data_dir))


def test_findings_report_highest_risk_lines_and_nearest_weakness(
    spark, data_dir, findings
):
    detector = inputs.detector(spark, data_dir)
    silver = by_hand.silver(read_rows(data_dir, "weakness_bronze"))
    expected = [
        {
            **script,
            "line_no": line_no,
            "line_text": trimmed_line(script["code"], line_no),
            "vulnerability_prob": prob,
        }
        for script in collect_rows(inputs.scripts(spark, data_dir, "catalog_id"))
        for line_no, prob in flagged_lines(detector, script["code"]).items()
    ]
    query_rows = [
        {**row, "request_id": query_id, "query_text": row["line_text"]}
        for query_id, row in enumerate(expected)
    ]
    queries_df = make_df(
        spark, "request_id long, catalog_id long, query_text string", query_rows
    )
    nearest_df = vector_search(
        queries_df, *inputs.build_index_and_encoder(spark, data_dir), k=1
    )
    hits = {
        query_id: silver[*key]
        for query_id, *key in collect_sorted_tuples(
            nearest_df, "request_id", "catalog_id", "weakness_id"
        )
    }

    def extract_field_values(json_text: str | None, field: str) -> list[str]:
        return [
            item[field] for item in json.loads(json_text or "[]") if item.get(field)
        ]

    for query_id, row in enumerate(expected):
        hit = hits.get(query_id, {})
        row |= {
            "weakness_id": hit.get("weakness_id"),
            "title": hit.get("title"),
            "advisories": extract_field_values(
                hit.get("selected_observed_examples"), "reference"
            ),
            "suggestions": extract_field_values(
                hit.get("potential_mitigations"), "description"
            ),
        }
    assert_same_rows(findings, only(expected, *findings[0]))


def test_submission_results_match_individual_steps(spark, data_dir, findings):
    results = {
        row["request_id"]: row
        for row in collect_rows(analysis.analyze_submissions(spark, data_dir))
    }
    verdicts = {
        row["request_id"]: row
        for row in collect_rows(analysis.score_whole_scripts(spark, data_dir))
    }
    prompts = {
        row["request_id"]: row
        for row in collect_rows(analysis.explanation_prompts(spark, data_dir))
    }
    submissions = {
        row["request_id"]: row
        for row in read_rows(data_dir, "editor_requests")
        if row["route"] == "scripts"
    }
    assert results.keys() == submissions.keys()
    for request_id, row in results.items():
        if row["reject_reason"]:
            assert request_id not in verdicts and set(list(row.values())[3:]) == {None}
            continue
        assert (
            row["code_sha256"]
            == hashlib.sha256(submissions[request_id]["body"] or b"").hexdigest()
        )
        assert all(
            row[column] == verdicts[request_id][column]
            for column in ("prediction", "vulnerability_prob")
        )
        assert row["flagged_lines"] == sorted(
            finding["line_no"]
            for finding in findings
            if finding["request_id"] == request_id
        )
        if row["prediction"] == prompts[request_id]["prediction"]:
            assert only([row], "weakness_ids", "user_message") == only(
                [prompts[request_id]], "weakness_ids", "user_message"
            )


def test_rerun_after_failure_preserves_committed_answers(spark, tmp_path, monkeypatch):
    encoder = WordVectorEncoder(
        make_df(spark, "model_weights", make_word_weights(eval=[1, 0]))
    )
    silver = make_df(
        spark,
        SILVER_SCHEMA,
        [{"catalog_id": 1, "weakness_id": "95", "search_text": "eval"}],
    )
    detector = AttentionPoolingDetector.from_weights(
        make_df(spark, "model_weights", make_detector_weights(classes=3))
    )
    payloads = [
        "no base64!",
        "/w==",
        *(base64.b64encode(b"eval(a)\n" * count).decode() for count in range(10)),
    ]
    rows = [
        dict(request_id=i, ticket_id=f"t{i}", catalog_id=1, code_base64=p)
        for i, p in enumerate(payloads)
    ]
    schema = "request_id long, ticket_id string, catalog_id long, reject_reason string, code_base64 string"
    runs = make_df(spark, schema, rows)
    job_args = (runs, detector, build_index_entries(silver, encoder), silver, encoder)
    target = str(tmp_path)

    def fail_merge(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(jobs, "ANSWERS_PER_COMMIT", 10)
        patch.setattr(StoredTable, "_merge", fail_merge)
        jobs.analyze_submissions(
            *job_args, ChatFunctionAdapter(lambda *_: "first"), target
        )
    committed_answers = dict(
        collect_sorted_tuples(
            jobs.submission_table(spark, target).read(), "request_id", "answer"
        )
    )
    results = jobs.analyze_submissions(
        *job_args, ChatFunctionAdapter(lambda *_: "second"), target
    )
    assert "first" in committed_answers.values() and len(committed_answers) < len(rows)
    assert collect_sorted_tuples(results, "request_id", "reject_reason", "answer") == [
        *[(i, "bad_parameter", None) for i in (0, 1)],
        *[(i, None, committed_answers.get(i, "second")) for i in range(2, len(rows))],
    ]
    assert collect_sorted_tuples(
        jobs.ticket_results(spark, target, "t3"), "request_id"
    ) == [(3,)]
