"""Tests for the detector's numerical correctness and the analyses derived from its token attributions."""

import html
import math
import re
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flawmill.functions.statistics import correlation_p_value
from flawmill.jobs import analysis as jobs
from flawmill.models.detector import AttentionPoolingDetector
from flawmill.models.encoder import WordVectorEncoder
from flawmill.models.language import ChatFunctionAdapter
from flawmill.models.saved import load_detector
from flawmill.models.subwords import SubwordTokenizer, pretokenize
from flawmill.operators.analysis import (
    agreement,
    attribution,
    findings,
    importance,
    scoring,
)
from flawmill.operators.catalog.silver import SILVER_SCHEMA
from flawmill.operators.search.entries import build_index_entries
from flawmill.plans import analysis, inputs
from flawmill.sources.store import StoredTable
from tests import by_hand
from tests.samples import make_detector_weights, make_word_weights
from tests.support import assert_same_rows, make_df, collect_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def detector(spark):
    return AttentionPoolingDetector.from_weights(
        make_df(spark, "model_weights", make_detector_weights())
    )


def make_scripts_df(spark, *sources):
    rows = [
        {"request_id": i, "catalog_id": 1, "code": code}
        for i, code in enumerate(sources)
    ]
    return make_df(spark, "request_id bigint, catalog_id bigint, code string", rows)


def make_attributions_df(spark, *scripts: dict):
    """Build an attributions DataFrame from tokens and scores. Omitted methods default to ``scores``."""
    schema = """request_id bigint, code string, code_chars bigint, prediction string, vulnerability_prob double,
                tokens array<string>, saliency array<double>, ig array<double>, attention array<double>"""
    rows = [
        {"request_id": i, **dict.fromkeys(attribution.METHODS, s.get("scores")), **s}
        for i, s in enumerate(scripts)
    ]
    return make_df(spark, schema, rows)


def decode_inputs(tokenizer: SubwordTokenizer, sequences) -> list[str]:
    return [
        " ".join(tokenizer.vocabulary[token_id] for token_id in ids)
        for ids in sequences
    ]


@settings(database=None, derandomize=True, deadline=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("aZ9_ \t\r\x0b\x1c(é😀") | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_pretokenize_splits_into_words_and_single_characters(sources):
    pretokens, end_offsets = pretokenize(sources)
    assert [
        pretokens[start:end].to_pylist() for start, end in pairwise([0, *end_offsets])
    ] == [re.findall(r"(?a)\w+|\S", code) for code in sources]


def test_subword_tokenization_is_greedy_without_backtracking():
    tokenizer = SubwordTokenizer(["a", "ab", "##bd", "##c", "(", "#"], max_tokens=8)
    expected = {
        "": "<s> </s>",
        "abc(\x0babd\N{NO-BREAK SPACE}#": "<s> ab ##c ( <unk> <unk> # </s>",
        "a a a a a abcc": "<s> a a a a a ab </s>",
        "a a a a a abccx": "<s> a a a a a <unk> </s>",
    }
    assert decode_inputs(tokenizer, tokenizer(list(expected)).scripts()) == list(
        expected.values()
    )


def test_windows_cover_all_tokens():
    tokenizer = SubwordTokenizer("abcdefgh", max_tokens=6)
    assert [
        decode_inputs(tokenizer, windows)
        for windows in tokenizer.windows(["a b c d e f g h", "a b c d", ""], 1)
    ] == [
        ["<s> a b c d </s>", "<s> d e f g </s>", "<s> g h </s>"],
        ["<s> a b c d </s>"],
        ["<s> </s>"],
    ]


@pytest.mark.parametrize("classes", [1, 2, 3])
def test_gradient_matches_numerical_differentiation(spark, classes):
    detector = AttentionPoolingDetector.from_weights(
        make_df(spark, "model_weights", make_detector_weights(classes=classes))
    )
    vectors = by_hand.token_vectors(detector, "evalInput(abc)")
    expected = [
        by_hand.loss_derivative(detector, vectors, axis.reshape(vectors.shape))
        for axis in np.eye(vectors.size)
    ]
    gradient = detector.loss_gradient(
        detector.tokenize(["evalInput(abc)"]), np.ones(4), [1.0]
    )
    assert gradient.ravel() == pytest.approx(expected, rel=1e-9)


def test_verdict_applies_softmax_over_any_number_of_classes(spark):
    cases = [[5.0], [0.0, 1.0, 9.0], [0.0, 1.0, 1.0]]
    logits_df = make_df(
        spark,
        "n int, logits array<double>",
        [{"n": n, "logits": case} for n, case in enumerate(cases)],
    )
    assert collect_sorted_tuples(
        scoring.with_verdict(logits_df),
        "n",
        "prediction",
        "vulnerability_prob",
        "confidence",
    ) == [
        (0, "SAFE", 1.0, 1.0),
        (1, "SAFE", pytest.approx(0.00033531, rel=1e-4), pytest.approx(0.99954134)),
        (2, "VULNERABLE", pytest.approx(0.4223188), pytest.approx(0.4223188)),
    ]


def test_detector_above_broadcast_threshold_is_loaded_on_executors(spark, detector):
    weights_df = make_df(spark, "model_weights", make_detector_weights())
    large_detector = AttentionPoolingDetector.from_weights(
        weights_df, broadcast_numbers=9
    )
    scripts_df = make_scripts_df(spark, "eval(a)", "")
    assert collect_sorted_tuples(
        attribution.compute_attributions(scripts_df, large_detector)
    ) == collect_sorted_tuples(attribution.compute_attributions(scripts_df, detector))
    assert not hasattr(large_detector, "token_vectors")


def test_tied_logits_predict_safe_and_extreme_logits_do_not_overflow(spark):
    logits_df = make_df(
        spark,
        "logits array<double>",
        [{"logits": pair} for pair in ([1.0, 1.0], [-900.0, 900.0], [900.0, -900.0])],
    )
    assert collect_sorted_tuples(
        scoring.with_verdict(logits_df),
        "vulnerability_prob",
        "confidence",
        "prediction",
    ) == [
        (0.0, 1.0, "SAFE"),
        (0.5, 0.5, "SAFE"),
        (1.0, 1.0, "VULNERABLE"),
    ]


def test_missing_or_incomplete_model_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="head"):
        AttentionPoolingDetector.from_weights(
            make_df(spark, "model_weights", make_detector_weights()).where(
                "weight_kind <> 'head'"
            )
        )
    with pytest.raises(ValueError, match="<unk>"):
        AttentionPoolingDetector.from_weights(
            make_df(spark, "model_weights", make_detector_weights()).where(
                "weight_name <> '<unk>'"
            )
        )
    with pytest.raises(ValueError, match="detector"):
        scoring.score(make_scripts_df(spark, "a"), None)
    with pytest.raises(FileNotFoundError):
        load_detector(spark, str(tmp_path))


@pytest.fixture
def picky(spark):
    class FailingDetector(AttentionPoolingDetector):
        def tokenize(self, sources):
            if "?" in sources:
                raise ValueError("cannot read")
            return self.tokenizer(sources)

    return FailingDetector.from_weights(
        make_df(spark, "model_weights", make_detector_weights())
    )


def test_job_fails_when_error_cannot_be_recorded_or_all_scripts_fail(
    spark, picky, tmp_path
):
    samples_df = make_scripts_df(spark, "a", "?").withColumns(
        {"label": F.lit(1), "split": F.lit("test")}
    )
    with pytest.raises(PySparkException, match="cannot read"):
        scoring.evaluate_detector(samples_df, picky).collect()
    with pytest.raises(ValueError, match="failed on all 2 scripts"):
        jobs.score_scripts(make_scripts_df(spark, "?", "?"), picky, str(tmp_path))
    assert StoredTable(spark, str(tmp_path)).version() == 0


def test_scoring_errors_are_isolated_per_script(spark, picky, tmp_path):
    summary_df = jobs.analyze_scripts(
        make_scripts_df(spark, "eval(a)", "?", "").coalesce(1), picky, str(tmp_path)
    )
    assert [
        (row["token_count"], row["consistency"] is None)
        for row in collect_rows(summary_df.orderBy("request_id"))
    ] == [
        (6, False),
        (None, True),
        (2, True),
    ]
    scored, failed, empty = collect_rows(
        StoredTable(spark, str(tmp_path)).read().orderBy("request_id")
    )
    assert ">eval</span>(a)" in scored["html"] and [
        len(scored[m]) for m in attribution.METHODS
    ] == [6, 6, 6]
    assert (failed["prediction"], failed["error"], empty["html"]) == (
        None,
        "ValueError: cannot read",
        "",
    )


def test_attributions_are_independent_of_other_rows_in_batch(spark, detector):
    sources = ["evalInput(a)", "a " * 30, "", "evalInput(a)"]
    batch_rows = collect_sorted_tuples(
        attribution.compute_attributions(
            make_scripts_df(spark, *sources).coalesce(1), detector
        )
    )
    [single_row] = collect_sorted_tuples(
        attribution.compute_attributions(make_scripts_df(spark, sources[0]), detector)
    )
    assert batch_rows[0][1:] == batch_rows[3][1:] == single_row[1:]


def test_attributions_are_identical_after_repartitioning(spark, data_dir):
    scripts_df = inputs.scripts(spark, data_dir)
    detector = inputs.detector(spark, data_dir)
    assert collect_sorted_tuples(
        attribution.compute_attributions(scripts_df, detector)
    ) == collect_sorted_tuples(
        attribution.compute_attributions(scripts_df.repartition(3), detector)
    )


def test_windowed_scoring_detects_vulnerabilities_beyond_token_limit(spark, detector):
    safest, *_, riskiest = sorted(
        (f"{word} " * 10 for word in ("eval", "ev", "span", "amp", "a", "ab")),
        key=lambda code: by_hand.probability(detector, code),
    )
    scores_df = scoring.score_in_windows(
        make_scripts_df(spark, safest * 2 + riskiest, riskiest, safest),
        detector,
        overlap=0,
    )
    assert collect_sorted_tuples(
        scores_df,
        "request_id",
        "windows",
        "riskiest_window",
        "missed_by_opening",
        "vulnerability_prob",
    ) == [
        (0, 3, 3, True, pytest.approx(by_hand.probability(detector, riskiest))),
        (1, 1, 1, False, pytest.approx(by_hand.probability(detector, riskiest))),
        (2, 1, 1, False, pytest.approx(by_hand.probability(detector, safest))),
    ]
    scripts_df = make_scripts_df(spark, safest + riskiest, safest, riskiest)
    combined_row, safe_row, risky_row = collect_rows(
        attribution.compute_attributions(scripts_df, detector, whole=True).orderBy(
            "request_id"
        )
    )
    assert combined_row["vulnerability_prob"] == risky_row["vulnerability_prob"]
    assert all(
        combined_row[name] == safe_row[name] + risky_row[name]
        for name in ("tokens", *attribution.METHODS)
    )


def test_full_script_score_is_at_least_first_window_score(spark, data_dir):
    first_window_scores = dict(
        collect_sorted_tuples(
            analysis.score_scripts(spark, data_dir), "request_id", "vulnerability_prob"
        )
    )
    full_scores = collect_sorted_tuples(
        analysis.score_whole_scripts(spark, data_dir),
        "request_id",
        "riskiest_window",
        "vulnerability_prob",
    )
    assert len(full_scores) == len(first_window_scores)
    assert all(
        (
            score == first_window_scores[key]
            if window == 1
            else score > first_window_scores[key]
        )
        for key, window, score in full_scores
    )


def test_convergence_matches_full_recomputation_at_each_step_count(spark, data_dir):
    detector = inputs.detector(spark, data_dir)
    expected = []
    for request_id, code in collect_sorted_tuples(inputs.scripts(spark, data_dir)):
        vectors = by_hand.token_vectors(detector, code)
        loss_gap = float(
            by_hand.loss(detector, vectors) - by_hand.loss(detector, 0 * vectors)
        )
        for steps in (20, 40, 80, 160, 320):
            total = (
                sum(
                    by_hand.loss_derivative(detector, vectors * k / steps, vectors)
                    for k in range(steps)
                )
                / steps
            )
            if converged := abs(total - loss_gap) <= 0.001 + 0.05 * abs(loss_gap):
                break
        expected.append(
            {
                "request_id": request_id,
                "steps": steps,
                "converged": converged,
                "attribution_total": total,
                "loss_gap": loss_gap,
            }
        )
    assert_same_rows(
        analysis.integrated_gradients_convergence(spark, data_dir), expected
    )


def test_importance_bands_and_token_normalization(spark):
    tokens = ["<s>", "Eval", "##EVAL", "edge", "##low", "<unk>", "x", "##y", "</s>"]
    script = {
        "tokens": tokens,
        "scores": [1.0, 0.1, 0.41, 0.4, 0.25, 0.3, 0.9, 0.9, 0.0],
    }
    constant = {"tokens": ["<s>", "flat", "</s>"], "scores": [0.2] * 3}
    assert collect_sorted_tuples(
        importance.compute_token_importance(
            make_attributions_df(spark, script, constant)
        )
    ) == [
        (0, "<unk>", 0.3, "medium"),
        (0, "edge", 0.4, "medium"),
        (0, "eval", 0.41, "critical"),
        (0, "low", 0.25, "low"),
        (1, "flat", 1.0, "critical"),
    ]


def test_highlighting_never_matches_its_own_markup(spark):
    code = "<SPAN a='x'> & \"span_1\" éspan &amp; color <unk>\r\nspan"
    script = {
        "code": code,
        "tokens": ["span", "amp", "color", "x27", "<unk>"],
        "scores": [1.0, 0.3, 0.0, 1.0, 1.0],
    }
    [row] = collect_rows(
        importance.with_highlighting(make_attributions_df(spark, script))
    )
    assert re.findall(
        r"background-color: #(\w+);[^>]*>([^<]*)</span>", row["html"]
    ) == [
        ("ff6b6b", "SPAN"),
        ("ffa94d", "amp"),
        ("51cf66", "color"),
        ("ff6b6b", "span"),
    ]
    assert (re.sub("<[^>]*>", "", row["html"]), row["spans"]) == (html.escape(code), 4)


def test_top_k_tokens_and_overlap(spark):
    attributions_df = make_attributions_df(
        spark,
        {
            "tokens": list("aabc"),
            "scores": [2.0, 2.0, 1.0, 0.0],
            "attention": [0.0, 1.0, 1.0, 1.0],
        },
    )
    assert collect_sorted_tuples(
        agreement.top_tokens(attributions_df, k=2).where("method = 'attention'"),
        "rank",
        "pos",
        "token",
    ) == [
        (1, 1, "a"),
        (2, 2, "b"),
    ]
    assert collect_sorted_tuples(agreement.top_token_overlap(attributions_df, k=2)) == [
        (0, 1, 1, 1, 1, 2)
    ]


def test_histogram_bins_include_lower_bound(spark):
    histogram_df = agreement.score_histogram(
        make_attributions_df(
            spark, {"scores": [0.0, 0.049, 0.25, 0.96, 1.0]}, {"scores": [3.0, 3.0]}
        )
    )
    assert collect_sorted_tuples(
        histogram_df.where("method = 'ig'"), "request_id", "bin", "tokens"
    ) == [
        (0, 1, 2),
        (0, 6, 1),
        (0, 20, 2),
        (1, 20, 2),
    ]


def test_undefined_correlations_yield_low_consistency(spark):
    constant = {
        "tokens": list("abc"),
        "scores": [1.0, 2.0, 4.0],
        "attention": [0.1] * 3,
    }
    tied = {
        "tokens": list("abcd"),
        "scores": [1.0, 2.0, 3.0, 4.0],
        "attention": [1.0, 5.0, 5.0, 6.0],
    }
    attributions_df = make_attributions_df(
        spark, constant, tied, {"tokens": list("ab"), "scores": [1.0, 2.0]}
    )
    correlations = collect_sorted_tuples(
        agreement.method_correlation(attributions_df),
        "request_id",
        "pair",
        "spearman",
        "spearman_p",
    )
    assert correlations[:4] == [
        (0, "ig_attention", None, None),
        (0, "saliency_attention", None, None),
        (0, "saliency_ig", pytest.approx(1), 0.0),
        (
            1,
            "ig_attention",
            pytest.approx(math.sqrt(0.9)),
            pytest.approx(1 - math.sqrt(0.9)),
        ),
    ]
    assert len(correlations) == 6
    assert collect_sorted_tuples(
        agreement.attribution_summary(attributions_df), "request_id", "consistency"
    ) == [
        (0, "low"),
        (1, "high"),
        (2, None),
    ]


def t_tail(r: float, n: int) -> float:
    """Compute the two-sided p-value by integrating the density of the angle between two random unit vectors."""
    nodes, weights = np.polynomial.legendre.leggauss(100)
    angle = math.acos(abs(r))
    integral = angle / 2 * weights @ np.sin(angle / 2 * (nodes + 1)) ** (n - 3)
    return (
        2
        * integral
        * math.exp(math.lgamma((n - 1) / 2) - math.lgamma((n - 2) / 2))
        / math.sqrt(math.pi)
    )


def test_p_values_are_accurate_in_extreme_tails():
    cases = [
        (r, n)
        for r in (0.0, 1e-4, -0.05, 0.08, 0.3, -0.7, 0.95)
        for n in (3, 4, 11, 120, 512)
    ]
    assert correlation_p_value(*map(np.array, zip(*cases))) == pytest.approx(
        [t_tail(*case) for case in cases], rel=1e-9, abs=0
    )
    assert list(
        correlation_p_value(np.array([1.0, -1 + 1e-13, 0.99]), np.array([3, 3, 512]))
    ) == [0, 0, 0]


def test_correlations_match_pandas(spark, tiny_dir):
    expected = []
    for script in collect_rows(
        attribution.compute_attributions(
            inputs.scripts(spark, tiny_dir), inputs.detector(spark, tiny_dir)
        )
    ):
        scores, n = pd.DataFrame(
            {method: script[method] for method in attribution.METHODS}
        ), len(script["tokens"])
        for pair, methods in agreement.METHOD_PAIRS.items() if n > 2 else ():
            correlations = {
                kind: float(scores.corr(kind).loc[methods])
                for kind in ("pearson", "spearman")
            }
            p_values = {
                f"{kind}_p": float(t_tail(r, n)) for kind, r in correlations.items()
            }
            expected.append(
                {
                    "request_id": script["request_id"],
                    "pair": pair,
                    "n": n,
                    **correlations,
                    **p_values,
                }
            )
    assert_same_rows(analysis.method_correlation(spark, tiny_dir), expected)


def test_files_are_ranked_within_their_folder(spark, detector, many_partitions):
    riskiest = max(
        (f"{word} " * 10 for word in ("eval", "ev", "span", "amp", "a", "ab")),
        key=lambda code: by_hand.probability(detector, code),
    )
    files = [
        {
            "path": f"{i:02}.JS",
            "folder": "big" if i < 40 else "",
            "content": riskiest.encode(),
        }
        for i in range(42)
    ]
    files += [
        {"path": "binary.js", "folder": "", "content": b"\xff"},
        {"path": "notes.json", "folder": "", "content": b""},
    ]
    findings_df = findings.scan_files(
        make_df(spark, "path string, folder string, content binary", files), detector
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(findings_df, "path", "prediction", "priority")
    ] == [
        *[("VULNERABLE", rank) for rank in [*range(1, 41), 1, 2]],
        ("UNREADABLE", None),
    ]


def test_rerun_retries_only_failed_explanations(spark, detector, tmp_path):
    encoder = WordVectorEncoder(
        make_df(spark, "model_weights", make_word_weights(eval=[1, 0]))
    )
    silver_df = make_df(
        spark,
        SILVER_SCHEMA,
        [{"catalog_id": 1, "weakness_id": "95", "search_text": "eval"}],
    )
    job_args = (
        make_scripts_df(spark, "eval(a)", "ab"),
        detector,
        build_index_entries(silver_df, encoder),
        silver_df,
        encoder,
    )

    # Both language models are test stubs.
    def flaky_chat(messages, max_tokens, temperature):
        if "- Weakness Id: 95" not in messages[1]["content"]:
            raise TimeoutError("busy")
        return f"{messages[0]['role']} {messages[1]['role']} {max_tokens} {temperature}"

    successful_row = (0, ["95"], "system user 1024 0.7", None)
    columns = ["request_id", "weakness_ids", "answer", "error"]
    assert collect_sorted_tuples(
        jobs.explain_scripts(*job_args, ChatFunctionAdapter(flaky_chat), str(tmp_path)),
        *columns,
    ) == [
        successful_row,
        (1, [], None, "TimeoutError: busy"),
    ]
    retry_model = ChatFunctionAdapter(lambda *_: "later")
    assert collect_sorted_tuples(
        jobs.explain_scripts(*job_args, retry_model, str(tmp_path)), *columns
    ) == [
        successful_row,
        (1, [], "later", None),
    ]


def test_fallback_explanation_cites_most_similar_weaknesses(spark, tiny_dir):
    answers = collect_rows(analysis.explain_findings(spark, tiny_dir))
    assert len(answers) == inputs.scripts(spark, tiny_dir).count()
    for row in answers:
        assert f"rates this code as {row['prediction'].lower()}" in row["answer"]
        assert re.findall(r"(?m)^- Weakness Id: (.*)", row["answer"]) == list(
            filter(None, row["weakness_ids"])
        )


def test_computes_attributions_with_saved_torch_classifier(spark, tmp_path):
    pytest.importorskip("torch")
    transformers = pytest.importorskip("transformers")
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = {
        token: i for i, token in enumerate(["<unk>", "<pad>", "<mask>", "eval", "a"])
    }
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "<unk>"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    transformers.PreTrainedTokenizerFast(
        tokenizer_object=tokenizer, mask_token="<mask>", pad_token="<pad>"
    ).save_pretrained(tmp_path)
    config = transformers.RobertaConfig(
        vocab_size=5,
        hidden_size=8,
        num_hidden_layers=2,
        num_attention_heads=2,
        intermediate_size=8,
    )
    transformers.RobertaForSequenceClassification(config).save_pretrained(tmp_path)
    [row] = collect_rows(
        attribution.compute_attributions(
            make_scripts_df(spark, "eval a a"), load_detector(spark, str(tmp_path))
        )
    )
    assert (
        row["error"] is None
        and sum(row["attention"]) == pytest.approx(1)
        and min(row["saliency"]) > 0
    )
