from collections import Counter

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from quayside.operators.columns import union_by_name, suffix_shared_columns
from quayside.operators.dedup import first_per_key
from quayside.operators.joins import (
    fanout_join,
    find_hot_keys,
    group_lookup_join,
    lookup_join,
    with_file_row_index,
)
from quayside.operators.sizing import is_small
from quayside.session import create_local_dataframe
from tests.compare import plan_of


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a third have a null key."""
    rows = [((0, None, number)[number % 3], number) for number in range(1200)]
    return create_local_dataframe(spark, rows, "key int, number int")


def test_small_lookups_are_broadcast(spark, skewed):
    lookup = create_local_dataframe(spark, [(0, "zero")], "key int, name string")
    assert "BroadcastHashJoin" in plan_of(lookup_join(skewed, lookup, ["key"]))


def test_is_small_rejects_large_and_unknown_size_sources(spark):
    assert not is_small(spark.range(10**9).filter("id < 5"))
    assert not is_small(spark.createDataFrame(spark.sparkContext.emptyRDD(), "key int"))


def test_small_file_with_many_rows_uses_salted_join(spark, skewed, tmp_path):
    spark.range(3_000_000).selectExpr(
        "2 AS key", "repeat('x', 20) AS name"
    ).write.parquet(f"{tmp_path}/lines")
    lines = spark.read.parquet(f"{tmp_path}/lines")
    joined = fanout_join(skewed, lines, ["key"], "inner")
    assert (
        is_small(lines)
        and "SortMergeJoin" in plan_of(joined)
        and "_right_salt" in plan_of(joined)
    )


def test_hot_keys_include_null(skewed, as_if_large):
    assert {
        row._key.key: row._slices for row in find_hot_keys(skewed, ["key"]).collect()
    } == {0: 32, None: 32}
    assert find_hot_keys(skewed, ["number"]) is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how):
    lookup = create_local_dataframe(
        spark,
        [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (7, "e")],
        "key int, name string",
    )
    joined = lookup_join(skewed, lookup, ["key"], how)
    assert "_left_salt" in plan_of(joined)
    assert Counter(joined.collect()) == Counter(
        skewed.join(lookup, "key", how).collect()
    )


def assert_hot_key_distributed(joined):
    """Assert that rows with key 0 span more than two partitions, with at most 60% in any one."""
    joined.sparkSession.conf.set("spark.sql.adaptive.enabled", False)
    try:
        counts = Counter(
            pid
            for key, pid in joined.select("key", spark_partition_id()).collect()
            if key == 0
        )
    finally:
        joined.sparkSession.conf.unset("spark.sql.adaptive.enabled")
    assert len(counts) > 2 and max(counts.values()) <= 0.6 * counts.total()


def test_hot_key_is_distributed_across_partitions(skewed, as_if_large):
    assert_hot_key_distributed(
        lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    )


def test_duplicate_rows_are_distributed_across_partitions(spark, as_if_large, tmp_path):
    create_local_dataframe(
        spark, [(0, "same")] * 1000, "key int, name string"
    ).coalesce(1).write.parquet(f"{tmp_path}/copies")
    duplicates = spark.read.parquet(f"{tmp_path}/copies")
    single_row = create_local_dataframe(spark, [(0,)], "key int")
    assert with_file_row_index(single_row, "place") is single_row
    assert_hot_key_distributed(
        fanout_join(
            single_row, with_file_row_index(duplicates, "place"), ["key"], "left"
        )
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fanout_with_hot_keys_on_both_sides_matches_plain_join(
    spark, skewed, as_if_large, how
):
    hot_key_rows = [(0, number) for number in range(50)]
    duplicates = [(2, -1)] * 200
    right = create_local_dataframe(
        spark,
        [*hot_key_rows, *duplicates, (5, 1), *[(None, 3)] * 100],
        "key int, other int",
    )
    joined = fanout_join(skewed, right, ["key"], how)
    assert Counter(joined.collect()) == Counter(
        skewed.join(right, "key", how).collect()
    )


def test_group_lookup_matches_null_keys(skewed, as_if_large):
    sizes = group_lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert Counter(row["count"] for row in sizes.collect()) == {400: 800, 1: 400}


def test_first_per_key_deduplicates_before_shuffle(skewed):
    deduplicated = first_per_key(skewed, ["key"], [desc("number")])
    assert "Partial" in plan_of(deduplicated)
    assert {(0, 1197), (None, 1198), (2, 2)} <= set(
        deduplicated.collect()
    ) and deduplicated.count() == 402


def test_shared_columns_get_suffixes(spark):
    left, right = (
        create_local_dataframe(spark, [], f"key int, note string, {name} int")
        for name in "ab"
    )
    left, right = suffix_shared_columns(left, right, ["key"], ("_l", "_r"))
    assert (left.columns, right.columns) == (
        ["key", "note_l", "a"],
        ["key", "note_r", "b"],
    )


def test_union_matches_columns_by_name(spark):
    tables = create_local_dataframe(
        spark, [(1, 2)], "a int, b int"
    ), create_local_dataframe(spark, [(3, 4)] * 2, "c int, a int")
    assert union_by_name(tables).collect() == [(1, 2, None), (4, None, 3), (4, None, 3)]
