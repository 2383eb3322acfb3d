"""Single-pass approximate statistics with bounded memory per group, for job sizing and data exploration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from quayside.plans.code_lists import fill_missing_labels
from quayside.schema import DURATIONS, PORT, WEIGHT, YEAR

# Base-2 logarithm of the HyperLogLog register count, giving a standard error of about 0.8%.
_SKETCH_BITS = 14


def estimate_port_duration_medians(
    fact: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the median of each duration over cargo rows, per year and port."""
    accuracy = round(1 / rank_error)
    duration_stats = (
        struct(
            lit(name).alias("target"),
            count(name).alias("n_values"),
            percentile_approx(name, 0.5, accuracy).alias("approx_median"),
        )
        for name in DURATIONS
    )
    return (
        fact.filter(col(PORT).isNotNull())
        .groupBy(YEAR, PORT)
        .agg(array(*duration_stats).alias("durations"))
        .select(YEAR, PORT, inline("durations"))
        .filter(col("n_values") > 0)
    )


def estimate_weight_quantiles(
    items: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate item weight quantiles per commodity group, as columns such as `q50`."""
    probabilities = [p / 100 for p in percentiles]
    quantiles = percentile_approx("weight", probabilities, round(1 / rank_error))
    return (
        fill_missing_labels(items)
        .withColumn("weight", col(WEIGHT).cast("double"))
        .groupBy("grupo_mercadoria")
        .agg(
            count("weight").alias("n_values"),
            *(quantiles[i].alias(f"q{p}") for i, p in enumerate(percentiles)),
        )
        .filter(col("n_values") > 0)
    )


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's distinct count per year and overall. The overall rows have a null year.

    Overall counts merge the yearly sketches, so the table is scanned once.
    """

    def summarize_column(name: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        sketch = hll_sketch_agg(hashed, _SKETCH_BITS)
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            sketch.alias("sketch"),
        )

    yearly = (
        df.groupBy(YEAR)
        .agg(array(*map(summarize_column, columns)).alias("all"))
        .select(YEAR, inline("all"))
    )
    return yearly.groupingSets(
        [["column_name", YEAR], ["column_name"]], "column_name", YEAR
    ).agg(
        F.sum("n_values").alias("n_values"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
    )
