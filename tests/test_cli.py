"""End-to-end CLI tests, from the initial catalog load to script explanation."""

import json

import pytest

from flawmill.cli import main
from tests.samples import (
    catalog,
    make_detector_weights,
    make_request,
    weakness,
    make_word_weights,
)
from tests.support import collect_sorted_tuples, write_rows


def test_end_to_end_from_xml_to_ticket_explanation(spark, tmp_path, capsys):
    (tmp_path / "catalog.xml").write_text(
        catalog(weakness("89", text="sql"), weakness("78", text="shell"))
    )
    weight_rows = make_word_weights(sql=[1, 0], shell=[0, 1]) + make_detector_weights()
    weights_path = write_rows(
        tmp_path / "weights.parquet", "model_weights", weight_rows
    )
    index_args = f"--index {tmp_path}/index --weights {weights_path}"
    main(
        f"merge-xml --xml-path {tmp_path}/catalog.xml --version-id v1 --bronze {tmp_path}/cwe".split()
    )
    assert json.loads(capsys.readouterr().out) == {
        "parsed_records": 2,
        "bronze_count": 2,
    }
    main(f"transform-silver --bronze {tmp_path}/cwe".split())
    main(f"sync-index --silver {tmp_path}/cwe_silver {index_args}".split())
    main(f"search --text shell {index_args} --output {tmp_path}/hits".split())
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/hits"), "rank", "weakness_id"
    ) == [(1, "78"), (2, "89")]

    script_requests = [make_request(1, "scripts", body=b"sql", ticket_id="t")]
    scripts_path = write_rows(
        tmp_path / "scripts.parquet", "editor_requests", script_requests
    )
    rag_args = f"--silver {tmp_path}/cwe_silver {index_args} --language-model tests.samples:count_messages"
    main(
        f"explain --source {scripts_path} {rag_args} --target {tmp_path}/results".split()
    )
    main(
        f"ticket-results --target {tmp_path}/results --ticket-id t --output {tmp_path}/ticket".split()
    )
    ticket_results = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/ticket"), "weakness_ids", "answer"
    )
    assert ticket_results == [(["89", "78"], "2 messages")]
    main(
        f"catalog-dashboard --bronze {tmp_path}/cwe --as-of now --output {tmp_path}/days".split()
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/days"), "ingested_rows", "silver_count"
    ) == [(2, 2)]


def test_stream_stops_after_processing_available_data(spark, tiny_dir, tmp_path):
    source_args = f"--source {tiny_dir}/job_run_periods.parquet"
    main(
        f"follow-job-runs {source_args} --target {tmp_path}/runs --checkpoint {tmp_path}/c --output {tmp_path}/o".split()
    )
    period_count = spark.read.parquet(f"{tiny_dir}/job_run_periods.parquet").count()
    assert (
        spark.read.parquet(f"{tmp_path}/o").groupBy().sum("periods").first()[0]
        == period_count
    )


def test_report_respects_as_of_option(spark, tiny_dir, tmp_path):
    main(
        f"query --name compute_status --data {tiny_dir} --as-of 2030-01-01 --output {tmp_path}/status".split()
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/status"), "telemetry_freshness"
    ) == [("NO_DATA",)]


def test_lists_queries_and_rejects_unknown_names(spark, capsys):
    main(["list"])
    assert "hybrid_search" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main("query --name absent --data anywhere".split())
    assert "no query 'absent'" in capsys.readouterr().err
