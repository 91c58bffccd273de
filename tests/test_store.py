"""Tests for stored tables, merges and the shared scratch directory."""

from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flawmill.operators.merge import apply_changes, diff_by_content, diff_by_marker
from flawmill.sources import store
from flawmill.sources.files import scan_payloads
from flawmill.sources.scratch import scratch_database, scratch_folder, shared_folder
from flawmill.sources.store import StoredTable
from flawmill.sources.tables import scan_table
from tests.support import make_df, collect_sorted_tuples

SCHEMA = "k int, v string"
TABLE_CONTENTS = st.dictionaries(
    st.integers(0, 5), st.sampled_from([None, "", "a", "b"])
)


def pairs(spark, records: dict):
    return make_df(spark, SCHEMA, [{"k": k, "v": v} for k, v in records.items()])


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), SCHEMA, ["k"])


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(before=TABLE_CONTENTS, after=TABLE_CONTENTS)
def test_applying_diff_reproduces_new_snapshot(spark, before, after):
    old_df = pairs(spark, before)
    new_df = pairs(spark, after)
    expected = {
        k: before[k] if k in before and (before[k] or "") == (v or "") else v
        for k, v in after.items()
    }
    for changes in (
        diff_by_content(old_df, new_df, ["k"]),
        diff_by_marker(old_df, new_df, ["k"], "v"),
    ):
        assert collect_sorted_tuples(apply_changes(old_df, changes, ["k"])) == sorted(
            expected.items()
        )


def test_merges_update_table_and_change_feed(spark, table):
    assert collect_sorted_tuples(table.read()) == []
    for snapshot in [
        {1: "a", 2: "b"},
        {2: "c", 3: "d"},
        {1: "e", 2: "c"},
        {1: "e", 4: "f"},
    ]:
        table.apply(diff_by_content(table.read(), pairs(spark, snapshot), ["k"]))
        assert collect_sorted_tuples(table.read()) == sorted(snapshot.items())
    assert collect_sorted_tuples(
        table.changes(since=2).where("k = 2"), "commit_version", "v", "change_type"
    ) == [
        (2, "b", "update_preimage"),
        (2, "c", "update_postimage"),
        (4, "c", "delete"),
    ]


def test_failed_write_leaves_table_unchanged(spark, table, tmp_path):
    table.replace(pairs(spark, {1: "a"}))
    snapshot_df = table.read()
    failing_df = (
        pairs(spark, {2: "b", 3: "c"})
        .repartition(2)
        .withColumn("v", F.when(F.col("k") == 3, F.raise_error("lost")).otherwise("x"))
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df)
    assert collect_sorted_tuples(table.read()) == [(1, "a")]
    table.replace(pairs(spark, {4: "d"}))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([(1, "a")], [(4, "d")])


def test_insert_new_skips_existing_keys(spark, table):
    for records in [{1: "a"}, {1: "other", 2: "b"}, {2: "other"}]:
        table.insert_new(pairs(spark, records))
    assert table.version() == 2
    table.apply(pairs(spark, {1: None}).withColumn("change_type", F.lit("delete")))
    table.insert_new(pairs(spark, {1: "again", 2: "other"}))
    assert collect_sorted_tuples(table.read()) == [(1, "again"), (2, "b")]


def test_small_writes_to_named_table_rewrite_only_affected_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(store, "PARTITION_BYTES", 100_000)
    table = StoredTable(spark, f"{scratch_database(spark)}.pairs", SCHEMA, ["k"])
    table.replace(
        spark.range(20_000).select(
            F.col("id").cast("int").alias("k"), F.md5(F.hex("id")).alias("v")
        )
    )
    table.upsert(pairs(spark, {1: "a"}))
    folders_before = set(table.folders())
    table.upsert(pairs(spark, {1: "b"}))
    table.insert_new(pairs(spark, {1: "c", -1: "d"}))
    assert (
        len(folders_before),
        len(folders_before & set(table.folders())),
        len(table.folders()),
    ) == (4, 3, 5)
    assert table.read(around=pairs(spark, {1: None})).count() < 6_000
    summary_sql = f"SELECT count(*), max(v) FILTER (WHERE k = 1), max(v) FILTER (WHERE k = -1) FROM {table.name}"
    assert collect_sorted_tuples(spark.sql(summary_sql).toDF("a", "b", "c")) == [
        (20_001, "b", "d")
    ]
    table.apply(table.read().where("k <> 1").withColumn("change_type", F.lit("delete")))
    assert collect_sorted_tuples(spark.newSession().table(table.name)) == [(1, "b")]


def test_read_rejects_plain_parquet_directory(spark, table):
    pairs(spark, {1: "a"}).write.parquet(table.path)
    with pytest.raises(ValueError, match="not a stored table"):
        table.read()


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_folder(spark, "rows")
    assert scratch_folder(spark, "rows") != scratch_folder(spark, "rows")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))


def test_scan_payloads_reads_one_row_per_file(spark, tmp_path):
    (tmp_path / "a.xml").write_text("첫\n둘", encoding="utf-8")
    (tmp_path / "b.xml").write_bytes(b"\xff")
    assert collect_sorted_tuples(
        scan_payloads(spark, f'"{tmp_path}"'), "content", "text"
    ) == [
        ("첫\n둘".encode(), "첫\n둘"),
        (b"\xff", None),
    ]


def test_scan_table_supports_column_exclusion_and_row_limit(spark):
    pairs(spark, {1: "a", 2: "b"}).createOrReplaceTempView("pairs")
    assert collect_sorted_tuples(scan_table(spark, "pairs", exclude=["v"])) == [
        (1,),
        (2,),
    ]
    assert scan_table(spark, "pairs", limit=1).count() == 1
