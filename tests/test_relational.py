"""Tests that relational operators match their plain Spark equivalents when a key spans many partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flawmill.operators import batches
from flawmill.operators.relational import (
    LookupTable,
    balanced_join,
    has_tiny_inputs,
    summarize_distinct_values,
    compute_per_distinct_value,
    salted_join,
    full_outer_join_all,
)
from flawmill.operators.sequences import RangePartitions, with_position
from flawmill.session import setting
from tests.support import make_df, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame skewed towards key 0, with long runs of null values."""
    key = F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id") % 28)
    return spark.range(600).select(
        key.alias("key"),
        "id",
        F.when(F.col("id") % 290 < 9, F.col("id")).alias("value"),
    )


def test_with_previous_matches_window_across_range_partitions(skewed, many_partitions):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.withColumn(
        "previous", F.last("value", ignorenulls=True).over(preceding_window)
    )
    partitions = RangePartitions(skewed, ["key"], ["id"])
    assert collect_sorted_tuples(
        partitions.with_previous(partitions.rows, F.col("value"), "previous")
    ) == collect_sorted_tuples(expected)


def test_with_position_matches_window_across_range_partitions(skewed, many_partitions):
    order_by = [F.desc("value"), "id"]
    key_window = Window.partitionBy("key")
    expected = skewed.withColumns(
        {
            "place": F.row_number().over(key_window.orderBy(*order_by)),
            "n": F.count("*").over(key_window),
        }
    )
    assert collect_sorted_tuples(
        with_position(skewed, ["key"], order_by)
    ) == collect_sorted_tuples(expected)


@pytest.mark.parametrize("size, broadcast_rows", [(0, 5), (5, 5), (6, 5)])
def test_lookup_table_is_broadcast_only_within_row_threshold(
    spark, skewed, many_partitions, size, broadcast_rows
):
    lookup_df = spark.range(size).select(
        (F.col("id") % 5).alias("key"), (F.col("id") * 50).alias("floor")
    )
    joined_df = LookupTable(lookup_df, ["key"], broadcast_rows).attach(
        skewed, F.col("id") > F.col("floor")
    )
    expected = skewed.join(
        lookup_df,
        (skewed["key"] == lookup_df["key"]) & (F.col("id") > F.col("floor")),
        "left",
    ).drop(lookup_df["key"])
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(expected)
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin [key" in plan) == (0 < size <= broadcast_rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_without_partition_skew(
    spark, many_partitions, how
):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    fact_df = spark.range(60_000).select(key.alias("key"), "id")
    lookup_df = spark.range(0, 60_000, 2).groupBy(F.col("id").alias("key")).count()
    joined_df = salted_join(fact_df, lookup_df, ["key"], how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        fact_df.join(lookup_df, "key", how)
    )
    partition_sizes = [
        row_count
        for _, row_count in collect_sorted_tuples(
            joined_df.groupBy(F.spark_partition_id().alias("task")).count()
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("stored", [True, False], ids=["one file", "computed rows"])
def test_duplicate_rows_get_different_salts(spark, many_partitions, tmp_path, stored):
    fact_df = spark.range(0, 60_000, 1, 32).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    if stored:
        fact_df.coalesce(1).write.parquet(str(tmp_path / "facts"))
        fact_df = (
            spark.read.parquet(str(tmp_path / "facts")).where("key >= 0").select("key")
        )
    joined_df = salted_join(
        fact_df,
        spark.range(60_000).withColumnRenamed("id", "key"),
        ["key"],
        "left_semi",
    )
    partition_sizes = [
        row_count
        for _, row_count in collect_sorted_tuples(
            joined_df.groupBy(F.spark_partition_id().alias("task")).count()
        )
    ]
    assert (
        sum(partition_sizes) == 60_000
        and max(partition_sizes) < sum(partition_sizes) / 5
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_plain_join_and_skips_salting_only_for_tiny_inputs(
    spark, skewed, how
):
    lookup_df = spark.range(0, 28, 8).select(
        F.col("id").alias("key"), F.lit("found").alias("mark")
    )
    unsalted_df = balanced_join(skewed, lookup_df, ["key"], how, costly=True)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1000"):
        salted_df = balanced_join(skewed, lookup_df, ["key"], how, costly=True)
    assert [
        "_salt" in df._jdf.queryExecution().analyzed().toString()
        for df in (unsalted_df, salted_df)
    ] == [False, True]
    assert (
        collect_sorted_tuples(unsalted_df)
        == collect_sorted_tuples(salted_df)
        == collect_sorted_tuples(skewed.join(lookup_df, "key", how))
    )


def test_has_tiny_inputs_is_false_for_any_large_unknown_size_or_streaming_source(spark):
    small_df = spark.range(10)
    assert has_tiny_inputs(small_df.union(small_df))
    assert not has_tiny_inputs(small_df.union(spark.range(10**9).limit(1)))
    assert not has_tiny_inputs(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long")
    )
    assert not has_tiny_inputs(spark.readStream.format("rate").load())


def test_with_position_matches_window_in_single_range_partition(skewed):
    key_window = Window.partitionBy("key")
    expected = skewed.withColumns(
        {
            "place": F.row_number().over(key_window.orderBy("id")),
            "n": F.count("*").over(key_window),
        }
    )
    assert collect_sorted_tuples(
        with_position(skewed, ["key"], ["id"])
    ) == collect_sorted_tuples(expected)


def test_duplicate_values_are_computed_once(spark):
    values = [("a", "b"), ("a", "b"), ("ab", ""), ("ab", None), (None, "ab")]
    df = make_df(
        spark,
        "id int, x string, y string",
        [{"id": i, "x": x, "y": y} for i, (x, y) in enumerate(values)],
    )
    result = compute_per_distinct_value(
        df,
        ["x", "y"],
        lambda distinct_df: distinct_df.withColumn("n", F.lit(distinct_df.count())),
    )
    assert collect_sorted_tuples(result) == [
        (i, x, y, 4) for i, (x, y) in enumerate(values)
    ]


def test_full_outer_join_all_returns_one_row_when_an_input_is_empty(spark):
    assert collect_sorted_tuples(
        full_outer_join_all(
            make_df(spark, "a int", []), make_df(spark, "b int", [{"b": 2}])
        )
    ) == [(None, 2)]


def test_summarize_distinct_values_keeps_first_n_in_sort_order(spark):
    df = make_df(
        spark,
        "run int, name string",
        [{"run": i % 2, "name": name} for i, name in enumerate("éabZbac")],
    )
    assert collect_sorted_tuples(summarize_distinct_values(df, "name", n=3)) == [
        ("Z, a, b",)
    ]
    assert collect_sorted_tuples(
        summarize_distinct_values(df, "name", by=["run"], n=2)
    ) == [(0, "b, c"), (1, "Z, a")]
    assert collect_sorted_tuples(summarize_distinct_values(df.limit(0), "name")) == [
        ("",)
    ]


def test_flat_map_keeps_rows_aligned_across_batch_flushes(spark, monkeypatch):
    monkeypatch.setattr(batches, "FLUSH_SIZE", 7)
    df = spark.range(0, 6, numPartitions=1).select("id", F.col("id").alias("copies"))
    result = batches.flat_map(
        df, "copies", lambda copies: [("x" * i,) for i in range(copies)], "text string"
    )
    assert collect_sorted_tuples(result) == [
        (n, "x" * i) for n in range(6) for i in range(n)
    ]
