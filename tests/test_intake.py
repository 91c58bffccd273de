"""Tests for upload, script, ticket and dataset ingestion. Corrupt archives, bodies and lines are synthetic."""

import base64
import gzip
import random

import pytest

from flawmill.jobs import intake as jobs
from flawmill.operators.intake import requests, workspaces
from tests.samples import START, make_request, upload
from tests.support import (
    make_df,
    collect_rows,
    make_tarball,
    collect_sorted_tuples,
    write_rows,
)


def make_requests_df(spark, *rows):
    return make_df(spark, "editor_requests", list(rows))


@pytest.fixture
def store(spark, tmp_path):
    return jobs.WorkspaceStore(spark, str(tmp_path / "store"))


def test_rejected_uploads_record_reason_and_write_no_files(spark, store):
    tarball = make_tarball(
        ("first.js", b"complete"), ("second.js", random.Random(1).randbytes(60_000))
    )
    uploads_df = make_requests_df(
        spark,
        upload(1, machine_id=None, workspace_id=None),
        upload(2, workspace_id=None, body=None),
        upload(3, body=None),
        upload(4, body=b"\x1f"),
        upload(5, body=gzip.compress(b"no tar" * 200)),
        upload(6, body=tarball[:30_000]),
        upload(7, body=gzip.compress(gzip.decompress(tarball)[:30_000])),
        upload(8, ("src", None), ("link", "src"), machine_id=""),
    )
    reasons = [
        "missing_machine_id",
        "missing_workspace_id",
        "not_gzip",
        "not_gzip",
        *["bad_archive"] * 3,
    ]
    validated = collect_sorted_tuples(
        workspaces.validate_uploads(uploads_df),
        "request_id",
        "reject_reason",
        "regular_files",
    )
    assert validated == [
        *[(i, reason, None) for i, reason in enumerate(reasons, 1)],
        (8, None, 0),
    ]
    store.add_uploads(uploads_df)
    assert collect_sorted_tuples(store.rejected.read()) == list(enumerate(reasons, 1))
    assert store.files.read().isEmpty()


def test_corruption_after_first_member_rejects_entire_upload(spark):
    tar_bytes = gzip.decompress(
        make_tarball(("a.js", b"AAAA"), ("b.js", b"BBBB"), ("c.js", b"CCCC"))
    )
    bodies = [
        gzip.compress(tar_bytes[:1024] + b"X" + tar_bytes[1025:]),
        gzip.compress(tar_bytes[:1100]),
        gzip.compress(tar_bytes, compresslevel=0).replace(b"AAAA", b"ZAAA"),
        gzip.compress(tar_bytes)[:-4],
        gzip.compress(tar_bytes),
    ]
    uploads_df = make_requests_df(
        spark,
        *(upload(request_id, body=body) for request_id, body in enumerate(bodies)),
    )
    expected_rejections = [(request_id, "bad_archive", None) for request_id in range(4)]
    assert collect_sorted_tuples(
        workspaces.validate_uploads(uploads_df),
        "request_id",
        "reject_reason",
        "regular_files",
    ) == [
        *expected_rejections,
        (4, None, 3),
    ]
    assert (
        collect_sorted_tuples(
            workspaces.unpack_uploads(uploads_df),
            "request_id",
            "reject_reason",
            "content",
        )[:-3]
        == expected_rejections
    )


def test_archive_member_names_map_to_workspace_paths(spark):
    names = [".env", " ./a//b.js ", "../../etc/x", "/a/../A", "..", "한.js"]
    unpacked_df = workspaces.unpack_uploads(
        make_requests_df(
            spark,
            upload(1, *[(n, b"") for n in names], workspace_id=" /w/ "),
            upload(2, ("x", b""), workspace_id="/"),
        )
    )
    assert [
        path
        for *_, path in collect_sorted_tuples(
            unpacked_df, "request_id", "member_no", "path"
        )
    ] == [
        "workspaces/w/env",
        "workspaces/w/a//b.js",
        "workspaces/w/etc/x",
        "workspaces/w/a/../A",
        "workspaces/w/한.js",
        "workspaces/x",
    ]


def test_last_write_wins_regardless_of_load_order(spark, store):
    latest_upload = upload(
        3, ("a", b"first member"), ("./a", b"second member"), received_at=START
    )
    batches = [
        [latest_upload],
        [upload(2, ("a", b"tied time"), ("b", b"kept"), received_at=START)],
        [latest_upload],
    ]
    for batch in batches:
        store.add_uploads(make_requests_df(spark, *batch))
    assert collect_sorted_tuples(store.files.read(), "path", "content") == [
        ("workspaces/w/a", b"second member"),
        ("workspaces/w/b", b"kept"),
    ]
    assert collect_sorted_tuples(store.written.read(), "request_id", "member_no") == [
        (2, 0),
        (2, 1),
        (3, 0),
        (3, 1),
    ]


def test_single_directory_listing_matches_full_listing(spark, tmp_path):
    members = [
        (name, b"1")
        for name in ["a", "a/b", "a/c/d", "a/c/e", "a//f", "A/g", "ab/h", "a%/i"]
    ]
    source = write_rows(
        tmp_path / "requests.parquet", "editor_requests", [upload(1, *members)]
    )
    full_listing = collect_sorted_tuples(
        workspaces.list_directories(
            jobs.load_uploads(spark, source, str(tmp_path / "store"))
        )
    )
    assert [
        (name, kind, count)
        for _, parent, name, kind, *_, count in full_listing
        if parent == "workspaces/w/a/"
    ] == [
        ("", "directory", 3),
        ("b", "file", 3),
        ("c", "directory", 3),
    ]
    for raw_path, directory in {
        " //workspaces/w/a ": "workspaces/w/a/",
        "workspaces/w/": "workspaces/w/",
        "/": "",
        "x": "x/",
    }.items():
        listing = collect_sorted_tuples(
            jobs.list_workspace(spark, str(tmp_path / "store"), raw_path)
        )
        assert listing == [entry for entry in full_listing if entry[1] == directory]


def test_scripts_are_decoded_strictly_and_loaded_idempotently(spark, tmp_path):
    code = "\ufeff// 안녕 こんにちは 😀\r\n" * 9
    bodies = [code.encode(), None, b"\xc0\xaf", b"\xed\xa0\x80", "é".encode()[:1]]
    scripts = [make_request(i, "scripts", body=body) for i, body in enumerate(bodies)]
    scripts.append(
        make_request(5, "scripts", body=b"\xff", workspace_id="", file_name=None)
    )
    source = write_rows(tmp_path / "requests.parquet", "editor_requests", scripts)
    jobs.load_scripts(spark, source, str(tmp_path / "store"))
    stored_df = jobs.load_scripts(spark, source, str(tmp_path / "store")).withColumn(
        "decoded", requests.decode_parameter("code_base64")
    )
    assert collect_sorted_tuples(
        stored_df,
        "request_id",
        "reject_reason",
        "code",
        "code_chars",
        "code_base64",
        "decoded",
    ) == [
        (0, None, code, len(code), base64.b64encode(code.encode()).decode(), code),
        (1, None, "", 0, "", ""),
        *[(i, "bad_utf8", None, None, None, None) for i in (2, 3, 4)],
        (5, "missing_file_name", None, None, None, None),
    ]


def test_ticket_status_responses(spark):
    successful_run = {
        "life_cycle_state": "TERMINATED",
        "result_state": "SUCCESS",
        "output": "of run",
        "state_message": "why",
    }
    runs = {
        "tasks": {
            **successful_run,
            "tasks": [
                {"task_run_id": "1", "output": "of task"},
                {"task_run_id": "", "output": "x"},
                None,
            ],
        },
        "plain": {**successful_run, "tasks": []},
        "failed": {
            **successful_run,
            "life_cycle_state": "INTERNAL_ERROR",
            "result_state": "FAILED",
        },
        "odd": {**successful_run, "result_state": "success"},
        "running": {**successful_run, "life_cycle_state": None},
        None: successful_run,
    }
    rows = [
        make_request(1, "scripts", ticket_id="plain", job_run=runs["failed"]),
        make_request(99, "scripts", ticket_id="plain"),
    ]
    for i, (ticket_id, run) in enumerate(runs.items()):
        rows += [
            make_request(10 + i, "scripts", ticket_id=ticket_id, job_run=run),
            make_request(20 + i, "ticket", ticket_id=ticket_id),
        ]
    status_df = requests.ticket_status(make_requests_df(spark, *rows))
    assert collect_sorted_tuples(
        status_df, "request_id", "task_no", "status", "reason", "output", "error"
    ) == [
        (20, 1, "SUCCESS", None, "of task", None),
        (20, 2, "SUCCESS", None, None, "Missing task run_id"),
        (20, 3, "SUCCESS", None, None, "Missing task run_id"),
        (21, 0, "SUCCESS", None, "of run", None),
        (22, 0, "FAILED", "why", None, None),
        (23, 0, "UNKNOWN", None, None, None),
        (24, 0, "RUNNING", None, None, None),
        (25, 0, "NOT_FOUND", None, None, None),
    ]


def test_dataset_fields_are_parsed_independently(spark, tmp_path):
    valid_lines = [
        '{"meta": {"stars": 3, "path": "p"}, "sample_id": "\\u0061", "label": -1, "reviewed": false, "new": [1]}\r',
        '{"sample_id": "b", "label": "1", "reviewed": "true", "meta": {"stars": 1.0, "path": "p"}}',
        '{"sample_id": "c", "label": {"x": 1}, "Reviewed": true, "meta": "none"}',
        "{}",
        '{"sample_id": "e", "label": {"k": 1, "k": 2}, "meta": {"k": 1, "k": 2, "stars": 5}, "reviewed": true}',
    ]
    corrupt_lines = [
        '{"sample_id": "d"',
        '{"sample_id": "d"} x',
        '{"sample_id": "d"}, {}',
        '[{"sample_id": "d"}]',
        '{"code":"x","label":1}],"z":[1',
        '{"code":"x","label":1}],"z":[{}',
        "42",
        "null",
        "\u00a0",
    ]
    (tmp_path / "lines" / "part").mkdir(parents=True)
    (tmp_path / "lines" / "part" / "a.jsonl").write_text(
        "\n".join([*valid_lines, "", " \t", *corrupt_lines]), encoding="utf-8"
    )
    dataset_df = jobs.load_dataset(
        spark, str(tmp_path / "lines"), str(tmp_path / "table")
    )
    assert collect_sorted_tuples(
        dataset_df.where("NOT is_corrupt"),
        "sample_id",
        "label",
        "reviewed",
        "path",
        "stars",
    ) == [
        (None, None, None, None, None),
        ("a", -1, False, "p", 3),
        ("b", None, None, "p", None),
        ("c", None, None, None, None),
        ("e", None, True, None, 5),
    ]
    assert collect_sorted_tuples(
        dataset_df.where("is_corrupt"), "corrupt_line", "sample_id"
    ) == [(line, None) for line in sorted(corrupt_lines)]


def test_json_lines_schema_is_inferred_unless_declared(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text('{"n": 1, "tags": ["x"]}\n{"n": \n')
    inferred_df = jobs.load_json_lines(
        spark, str(tmp_path / "a.jsonl"), str(tmp_path / "inferred")
    )
    assert collect_rows(inferred_df.orderBy("n")) == [
        {"corrupt_line": '{"n": ', "n": None, "tags": None},
        {"corrupt_line": None, "n": 1, "tags": ["x"]},
    ]
    declared_df = jobs.load_json_lines(
        spark, str(tmp_path / "a.jsonl"), str(tmp_path / "declared"), "n double"
    )
    assert declared_df.dtypes == [("n", "double"), ("corrupt_line", "string")]
    with pytest.raises(ValueError, match="blank"):
        jobs.load_dataset(spark, " ", str(tmp_path / "table"))


def test_fields_are_profiled_at_any_depth(spark, tmp_path):
    lines = [
        '{"n": 1, "N": "1", "big": 1, "real": 1, "a/b": {"c": {"d": true}}, "mixed": {"x": 1}, "blank": ""}',
        '{"n": "x", "n": "", "big": 9223372036854775808, "real": 1e0, "a/b": null, "mixed": [], "list": [{"y": 1}]}',
        "{}",
        '[{"skipped": 1}]',
        '{"skipped": NaN}',
        '{"skipped": 1} x',
    ]
    (tmp_path / "a.jsonl").write_text("\n".join(lines))
    assert collect_sorted_tuples(
        jobs.describe_json_lines(
            spark, str(tmp_path / "a.jsonl"), str(tmp_path / "table")
        )
    ) == [
        ("/N", "string", 1, 2),
        ("/a~1b", "struct", 1, 2),
        ("/a~1b/c", "struct", 1, 2),
        ("/a~1b/c/d", "boolean", 1, 2),
        ("/big", "decimal", 2, 1),
        ("/blank", "string", 1, 2),
        ("/list", "array", 1, 2),
        ("/mixed", "string", 2, 1),
        ("/n", "bigint", 2, 1),
        ("/real", "double", 2, 1),
    ]


def test_latest_accepted_script_becomes_working_copy(spark, store):
    store.add_uploads(make_requests_df(spark, upload(2, ("work.js", b"uploaded"))))
    store.add_drafts(make_requests_df(spark, make_request(1, "scripts", body=b"older")))
    assert collect_sorted_tuples(store.files.read(), "content") == [(b"uploaded",)]
    store.add_drafts(
        make_requests_df(
            spark,
            make_request(3, "scripts", body=b"newer"),
            make_request(4, "scripts", body=b"\xff"),
        )
    )
    assert collect_sorted_tuples(store.files.read(), "path", "content") == [
        ("workspaces/w/work.js", b"newer")
    ]
