"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first row per key by `order_by`. If omitted, an arbitrary row is kept, which suits exact duplicates.

    Spark also applies the per-key limit on the map side, so large numbers of duplicates aren't shuffled.
    Rows pass through intact and come out sorted by key, which is much cheaper than `dropDuplicates`
    for string columns and lets a downstream join skip its sort.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*(order_by or keys[:1]))
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
