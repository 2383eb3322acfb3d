"""Exact medians and modes for groups of any size.

Both take value counts: tables with the grouping keys, a non-null `value` and its frequency `n`.
Both return the grouping keys and the statistic as `value`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
    size,
    struct,
)

from quayside.operators.joins import group_lookup_join
from quayside.operators.sizing import is_small
from quayside.session import get_hot_key_threshold
from quayside.sources.scratch import materialize

# Number of quantile ranges that an oversized group is split into on each pass.
_RANGES = 64


def to_value_counts(df: DataFrame, group: Sequence[str], column: str) -> DataFrame:
    """Convert a column's non-null values to value counts, with a count of 1 per row."""
    values = df.select(*group, col(column).alias("value"), lit(1).alias("n"))
    return values.filter(col("value").isNotNull())


def modes(value_counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the most frequent value of each group, breaking ties by the smallest value."""
    most_frequent = F.min(struct(-col("n"), "value"))
    return (
        _merge_value_counts(value_counts, group)
        .groupBy(*group)
        .agg(most_frequent["value"].alias("value"))
    )


def medians(value_counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the exact median of each group: its middle value, or the mean of the middle two.

    Spark's built-in median holds all distinct values of a group in one task's memory. Here,
    high-cardinality groups are first reduced in distributed passes: clamping values to a range around
    the median preserves the median and makes the clamped values equal, so their counts can be merged.
    """
    while not is_small(value_counts):
        value_counts = materialize(_merge_value_counts(value_counts, group))
        oversized = _oversized_groups(value_counts, group)
        if oversized.isEmpty():
            break
        value_counts = _clamp_to_median_range(value_counts, oversized, group)
    median_range = _find_median_range(
        value_counts.withColumns({"low": col("value"), "high": col("value")}), group
    )
    return median_range.select(
        *group, (col("low") / 2 + col("high") / 2).alias("value")
    )


def group_and_overall_medians(
    value_counts: DataFrame, group: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize the median of each non-null group, plus the overall median under a null group key.

    Both are computed in the same passes, separately for each value of the `partition_by` columns.
    """
    rollup_keys = array_distinct(array(group, lit(None)))
    rollup_counts = _merge_value_counts(
        value_counts.withColumn(group, explode(rollup_keys)), [*partition_by, group]
    )
    return materialize(medians(rollup_counts, [*partition_by, group]))


def _merge_value_counts(value_counts: DataFrame, group: Sequence[str]) -> DataFrame:
    return value_counts.groupBy(*group, "value").agg(F.sum("n").alias("n"))


def _oversized_groups(value_counts: DataFrame, group: Sequence[str]) -> DataFrame:
    limit = max(get_hot_key_threshold(value_counts.sparkSession), _RANGES)
    return materialize(
        value_counts.groupBy(*group).count().filter(col("count") > limit).drop("count")
    )


def _find_median_range(ranges: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the bounds containing each group's median, given disjoint ranges (`low`, `high`) of `n` values each."""
    window = Window.partitionBy(*group).orderBy("low")
    cumulative = ranges.withColumns(
        {
            "up_to": F.sum("n").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "total": F.sum("n").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    has_median = col("total").between(2 * (col("up_to") - col("n")), 2 * col("up_to"))
    return (
        cumulative.filter(has_median)
        .groupBy(*group)
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )


def _clamp_to_median_range(
    value_counts: DataFrame, oversized: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Clamp the values of each oversized group to the one or two ranges around its median."""
    value = col("value")
    oversized_df = group_lookup_join(value_counts, oversized, group, "inner")
    probabilities = [i / _RANGES for i in range(1, _RANGES)]
    quantiles = oversized_df.groupBy(*group).agg(
        percentile_approx(value, probabilities, 10 * _RANGES).alias("cuts")
    )
    ranges = (
        group_lookup_join(value_counts, materialize(quantiles), group, "inner")
        .groupBy(*group, size(F.filter("cuts", lambda quantile: quantile < value)))
        .agg(
            F.min(value).alias("low"), F.max(value).alias("high"), F.sum("n").alias("n")
        )
    )
    with_bounds = group_lookup_join(
        value_counts, materialize(_find_median_range(ranges, group)), group
    )
    return with_bounds.select(
        *group, least(greatest(value, "low"), "high").alias("value"), "n"
    )
