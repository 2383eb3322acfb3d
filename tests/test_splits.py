import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from quayside.operators.numbering import cut_into_chunks, rank_rows, shuffle_rows
from quayside.plans.splits import assign_exact_split, assign_hash_split
from quayside.session import create_local_dataframe


def calls(spark, n, year=2020):
    return spark.range(n).select(
        lit(year).alias("file_year"), col("id").alias("id_atracacao")
    )


def test_shuffle_orders_by_hash_regardless_of_partitioning(spark):
    for seed, n_partitions in [(42, 1), (42, 7), (1, 3)]:
        shuffled = shuffle_rows(
            spark.range(500).repartition(n_partitions), ["id"], seed
        )
        expected_ids = sorted(
            range(500),
            key=lambda key: hashlib.md5(f"{seed}:{key}".encode()).hexdigest(),
        )
        assert {row.row_no: row.id for row in shuffled.collect()} == dict(
            enumerate(expected_ids, start=1)
        )


def test_rank_rows_distinguishes_ids_that_are_equal_as_doubles(spark):
    ids = [-(2**63), -5, 0, 7, *range(2**62, 2**62 + 300), 2**63 - 1]
    ranked = rank_rows(
        create_local_dataframe(spark, [(key,) for key in reversed(ids)], "id bigint"),
        "id",
    )
    assert {row.row_no: row.id for row in ranked.collect()} == dict(
        enumerate(ids, start=1)
    )


@pytest.mark.parametrize(
    "n_rows, sizes", [(11, [4, 4, 3]), (9, [3, 3, 3]), (2, [1, 1]), (0, [])]
)
def test_chunks_are_contiguous_with_larger_ones_first(spark, n_rows, sizes):
    chunks = (
        cut_into_chunks(rank_rows(spark.range(n_rows), "id"), 3)
        .orderBy("id")
        .select("chunk_no", "chunk_size")
    )
    assert chunks.collect() == [
        (chunk_no, size)
        for chunk_no, size in enumerate(sizes, start=1)
        for _ in range(size)
    ]


@pytest.mark.parametrize("n, sizes", [(19, (15, 1, 3)), (9, (7, 0, 2)), (1, (0, 0, 1))])
def test_exact_split_rounds_down(spark, n, sizes):
    split_counts = Counter(
        row.split for row in assign_exact_split(calls(spark, n)).collect()
    )
    assert (
        split_counts["train"],
        split_counts["validation"],
        split_counts["test"],
    ) == sizes


def test_hash_split_has_expected_proportions_and_is_independent_of_other_rows(spark):
    def collect_splits(df):
        return {row.id_atracacao: row.split for row in assign_hash_split(df).collect()}

    all_splits = collect_splits(calls(spark, 10_000))
    assert collect_splits(calls(spark, 100, year=2021)).items() <= all_splits.items()
    assert Counter(all_splits.values()) == pytest.approx(
        {"train": 8000, "validation": 1000, "test": 1000}, abs=200
    )
