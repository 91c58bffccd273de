"""Tests for the trained models: held-out accuracy and data leakage."""

import numpy as np
import pytest

from flawmill.jobs import training
from flawmill.plans import analysis
from tests.support import make_df, collect_rows, collect_sorted_tuples


def make_samples_df(spark, *rows: tuple):
    columns = ["split", "code", "label", "weakness_id"]
    schema = (
        "line_id bigint, split string, code string, label bigint, weakness_id string"
    )
    return make_df(
        spark,
        schema,
        [{"line_id": i, **dict(zip(columns, row))} for i, row in enumerate(rows)],
    )


@pytest.mark.parametrize("scale, accuracy", [("sf0.01", 0.8), ("sf0.1", 0.9)])
def test_vulnerability_accuracy(spark, data_root, scale, accuracy):
    rows = collect_rows(
        analysis.train_vulnerability_detector(spark, str(data_root / scale))
    )
    assert all(
        (0.5 < row["vulnerability_prob"] <= 1) == (row["prediction"] == "VULNERABLE")
        for row in rows
    )
    assert (
        np.mean(
            [
                (row["prediction"] == "VULNERABLE") == row["label"]
                for row in rows
                if row["label"] in (0, 1)
            ]
        )
        >= accuracy
    )


@pytest.mark.parametrize("scale, accuracy", [("sf0.01", 0.7), ("sf0.1", 0.85)])
def test_weakness_accuracy(spark, data_root, scale, accuracy):
    rows = collect_rows(
        analysis.train_weakness_classifier(spark, str(data_root / scale))
    )
    assert all(0 <= row["confidence"] <= 1 for row in rows)
    assert (
        np.mean([row["predicted_weakness_id"] == row["weakness_id"] for row in rows])
        >= accuracy
    )


def test_training_excludes_held_out_rows(spark, tmp_path):
    train_rows = [
        ("train", "run(eval)", 1, "95"),
        ("train", "run(parse)", 0, "20"),
    ] * 10 + [
        ("train", "x", -1, "20"),
        ("train", None, 1, "1"),
    ]
    samples_df = make_samples_df(
        spark, *train_rows, *[("test", "run(eval)", 0, "7")] * 50
    )
    inference_df = make_samples_df(
        spark, (None, "eval"), (None, "parse"), (None, "")
    ).select("line_id", "code")
    training.train_vulnerability_model(samples_df, str(tmp_path / "detector"))
    training.train_weakness_model(samples_df, str(tmp_path / "weakness"))
    vulnerability_predictions = training.predict_vulnerability(
        inference_df, str(tmp_path / "detector")
    )
    assert collect_sorted_tuples(vulnerability_predictions, "line_id", "prediction")[
        :2
    ] == [(0, "VULNERABLE"), (1, "SAFE")]
    weakness_predictions = training.predict_weakness(
        inference_df, str(tmp_path / "weakness")
    )
    assert collect_sorted_tuples(
        weakness_predictions, "line_id", "predicted_weakness_id"
    ) == [(0, "95"), (1, "20"), (2, "20")]


def test_empty_training_set_yields_default_predictions(spark, tmp_path):
    samples_df = make_samples_df(spark, ("test", "eval", 1, "95"))
    training.train_vulnerability_model(samples_df, str(tmp_path / "detector"))
    training.train_weakness_model(samples_df, str(tmp_path / "weakness"))
    assert collect_sorted_tuples(
        training.predict_vulnerability(samples_df, str(tmp_path / "detector")),
        "vulnerability_prob",
        "prediction",
    ) == [(0.5, "SAFE")]
    assert collect_sorted_tuples(
        training.predict_weakness(samples_df, str(tmp_path / "weakness")),
        "predicted_weakness_id",
        "confidence",
    ) == [(None, None)]


def test_learns_predictive_token_despite_many_more_frequent_identifiers(
    spark, tmp_path
):
    frequent_identifiers = " ".join(f"name{i}" for i in range(70_000))
    train_rows = [
        ("train", frequent_identifiers, 0),
        ("train", frequent_identifiers, 1),
    ] * 4 + [("train", "eval", 1), ("train", "parse", 0)] * 6
    training.train_vulnerability_model(
        make_samples_df(spark, *train_rows).coalesce(1), str(tmp_path / "detector")
    )
    predictions = training.predict_vulnerability(
        make_samples_df(spark, *train_rows[-2:]), str(tmp_path / "detector")
    )
    assert collect_sorted_tuples(predictions, "code", "prediction") == [
        ("eval", "VULNERABLE"),
        ("parse", "SAFE"),
    ]
