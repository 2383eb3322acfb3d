import pytest

from quayside.operators.joins import separate_hot_keys, store_hot_keys_apart
from tests.compare import plan_of


@pytest.mark.parametrize("hot_key", ["-1", "null"])
def test_hot_keys_are_separated_by_partition_pruning(spark, as_if_large, hot_key):
    df = spark.range(300).selectExpr(f"if(id < 100, {hot_key}, id % 50) AS key", "id")
    non_hot_df, hot_df = separate_hot_keys(
        store_hot_keys_apart(df, ["key"], df), ["key"]
    )
    assert hot_df.orderBy("id").collect() == df.filter("id < 100").collect()
    assert non_hot_df.orderBy("id").collect() == df.filter("id >= 100").collect()
    assert all(
        "Join" not in plan and "PartitionFilters" in plan
        for plan in map(plan_of, (non_hot_df, hot_df))
    )


def test_table_without_hot_keys_is_not_split(spark, as_if_large):
    df = spark.range(300).selectExpr("id % 50 AS key", "id")
    non_hot_df, hot_df = separate_hot_keys(
        store_hot_keys_apart(df, ["key"], df), ["key"]
    )
    assert hot_df is None and non_hot_df.orderBy("id").collect() == df.collect()
