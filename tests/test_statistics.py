import statistics
from collections import defaultdict
from random import Random

import pytest
from quayside.operators.statistics import group_and_overall_medians, medians, modes
from quayside.session import create_local_dataframe


def make_weighted_samples():
    rng = Random(3)
    return [
        *(("hot", rng.lognormvariate(0, 3), rng.randint(1, 3)) for _ in range(9000)),
        *(("clustered", 1e9 + rng.random() * 1e-3, 1) for _ in range(500)),
        *(("two clumps", rng.random() + 1000 * (i % 2), 1) for i in range(400)),
        *(("one heavy value", float(i), 10_000 if i == 3 else 1) for i in range(300)),
        *((None, -rng.random(), 1) for _ in range(301)),
        *(("pair", value, 1) for value in (1.0, 2.0, 3.0, 10.0)),
        *(("repeats", 5.0, 1) for _ in range(4)),
    ]


def check_medians(spark):
    samples = make_weighted_samples()
    values_by_group = defaultdict(list)
    for group, value, n in samples:
        values_by_group[group] += [value] * n
    actual = medians(
        create_local_dataframe(spark, samples, "port string, value double, n int"),
        ["port"],
    )
    assert dict(actual.collect()) == {
        group: statistics.median(values) for group, values in values_by_group.items()
    }
    return actual


def test_medians_match_brute_force(spark):
    check_medians(spark)


def test_oversized_groups_are_pruned_without_changing_medians(spark, as_if_large):
    sort_input = spark.read.parquet(*check_medians(spark).inputFiles())
    assert (
        max(row["count"] for row in sort_input.groupBy("port").count().collect()) <= 64
    )


def test_overall_median_counts_null_group_rows_once(spark):
    value_counts = create_local_dataframe(
        spark,
        [("a", 1.0, 1), ("a", 3.0, 1), (None, 10.0, 1)],
        "port string, value double, n int",
    )
    assert dict(group_and_overall_medians(value_counts, "port").collect()) == {
        "a": 2.0,
        None: 3.0,
    }


def test_modes_break_ties_in_code_point_order(spark):
    value_counts = [
        ("a", "\U0001d539", 2),
        ("a", "～", 1),
        ("a", "～", 1),
        ("b", "z", 3),
        ("b", "-", 2),
    ]
    actual = modes(
        create_local_dataframe(spark, value_counts, "port string, value string, n int"),
        ["port"],
    )
    assert dict(actual.collect()) == {"a": "～", "b": "z"}
