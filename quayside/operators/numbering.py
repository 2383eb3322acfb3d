"""Consecutive row numbers without a global sort, and the shuffles, splits and chunks built on them."""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    lit,
    md5,
    shiftright,
    substring,
    when,
)

from quayside.functions.numbers import integer_divide
from quayside.session import get_shuffle_partitions

MAX_BUCKETS = 1 << 18


def running_total(
    df: DataFrame,
    amount: Column,
    bucket: Column,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add `running`, the cumulative sum of `amount` ordered by `bucket` then `order_by`, and its `total`.

    Each bucket is sorted and summed independently, then offset by the sums of the preceding buckets.
    Only those sums, one row per bucket, go to a single task. Buckets are numbered from 0. The sum
    restarts for each value of the `partition_by` columns, which must not be null.
    """
    bucket_keys = [*partition_by, "_bucket"]
    # If the bucket were nullable, the join would recompute it for a not-null filter.
    bucketed = df.withColumn("_bucket", coalesce(bucket, lit(-1)))
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum(amount).alias("_sum"))
        .select(
            *bucket_keys,
            (
                F.sum("_sum").over(Window.partitionBy(*partition_by).orderBy("_bucket"))
                - col("_sum")
            ).alias("_offset"),
            F.sum("_sum").over(Window.partitionBy(*partition_by)).alias("total"),
        )
    )
    window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.withColumn("running", F.sum(amount).over(window))
        .join(offsets, bucket_keys)
        .withColumn("running", col("_offset") + col("running"))
        .drop("_bucket", "_offset")
    )


def number_rows(
    df: DataFrame,
    bucket: Column,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based `row_no`, ordered by `bucket` then `order_by`, and the row count `n_rows`."""
    counted = running_total(df, lit(1), bucket, order_by, partition_by)
    return counted.withColumnsRenamed({"running": "row_no", "total": "n_rows"})


def shuffle_rows(df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Number rows in a pseudo-random order that depends only on their keys and the seed.

    Rows are ordered by the MD5 hash of the seed and the keys, joined by colons.
    """
    digest = md5(
        concat_ws(":", lit(str(seed)), *(col(key).cast("string") for key in keys))
    )
    leading_bits = conv(substring("_digest", 1, 8), 16, 10).cast("bigint")
    bucket = shiftright(leading_bits * _bucket_count(df), 32)
    return number_rows(
        df.withColumn("_digest", digest), bucket, ["_digest", *keys]
    ).drop("_digest")


def rank_rows(
    df: DataFrame, id_column: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Number rows by a numeric id. Buckets are split at quantiles, so gaps in the ids don't cause skew."""
    n_buckets = _bucket_count(df)
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    quantiles = df.approxQuantile(id_column, probabilities, 0.25 / n_buckets)
    splits = sorted({float("-inf"), 0.0, *quantiles, float("inf")})
    bucketed = Bucketizer(
        splits=splits, inputCol=id_column, outputCol="_range"
    ).transform(df)
    return number_rows(
        bucketed, col("_range").cast("int"), [id_column], partition_by
    ).drop("_range")


def cut_into_chunks(numbered: DataFrame, n_chunks: int) -> DataFrame:
    """Add `chunk_no` and `chunk_size` for contiguous chunks whose sizes differ by at most one, larger first."""
    if n_chunks < 1:
        raise ValueError(f"there must be at least one chunk, not {n_chunks}")
    row_index = col("row_no") - 1
    base_size = integer_divide(col("n_rows"), n_chunks)
    n_large_chunks = col("n_rows") % n_chunks
    in_large_chunk = row_index < n_large_chunks * (base_size + 1)
    size = when(in_large_chunk, base_size + 1).otherwise(base_size)
    chunk_index = integer_divide(
        when(in_large_chunk, row_index).otherwise(row_index - n_large_chunks), size
    )
    return numbered.withColumns(
        {"chunk_no": (chunk_index + 1).cast("int"), "chunk_size": size}
    )


def _bucket_count(df: DataFrame) -> int:
    """Return the number of buckets: several per shuffle partition, so that hash partitioning is balanced."""
    return min(16 * get_shuffle_partitions(df.sparkSession), MAX_BUCKETS)
