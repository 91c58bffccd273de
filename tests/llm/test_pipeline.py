"""End-to-end tests for the corpus pipeline. All documents are synthetic."""

from collections import defaultdict

import corpus_pipeline
from tests.llm.corpus import edited, generate_text
from tests.llm.test_packing import reference_token_ids
from tests.support import make_df, collect_rows, collect_sorted_tuples, write_rows

SCHEMA = "doc_id long, text string, lang string, n_chars long, kept string, row string, others string"


def test_pipeline_applies_all_stages(spark, tmp_path):
    original = generate_text(1, 300)
    passage = generate_text(2, 60)
    long_text = generate_text(3, 30_000)
    docs = [
        (1, original),
        (1, original),
        (2, edited(original, 0, 2)),
        (3, f"{generate_text(4, 100)} [{passage}]"),
        (4, f"{generate_text(5, 100)} ({passage})"),
        (5, passage),
        (6, "too short"),
        (7, None),
        (8, ""),
        (None, long_text),
    ]
    write_rows(
        tmp_path / "documents.parquet",
        SCHEMA,
        [{"doc_id": doc_id, "text": text} for doc_id, text in docs],
    )
    packed = defaultdict(bytes)
    for doc_id, _, ids in collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "start", "ids"
    ):
        packed[doc_id] += ids
    expected = {
        1: original,
        3: docs[3][1],
        4: f"{generate_text(5, 100)} ()",
        None: long_text,
    }
    assert packed == {
        doc_id: ids.tobytes()
        for doc_id, ids in zip(expected, reference_token_ids(list(expected.values())))
    }


def test_removing_repeated_passages_updates_n_chars(spark):
    passage = generate_text(1, 20)
    rows = [
        {"doc_id": 1, "text": passage},
        {"doc_id": 2, "text": f"é{passage}!", "n_chars": 999, "kept": "yes"},
    ]
    deduplicated_df = corpus_pipeline.cut_repeated_passages(
        spark, make_df(spark, SCHEMA, rows), ""
    ).where("doc_id = 2")
    assert collect_rows(deduplicated_df) == collect_rows(
        make_df(spark, SCHEMA, [rows[1] | {"text": "é!", "n_chars": 2}])
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    write_rows(tmp_path / "documents.parquet", SCHEMA, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
