"""Operators on columns of fixed-length float arrays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, expr, monotonically_increasing_id

from quayside.sources.scratch import materialize


def mean_vector(vector: str, weight: str, width: int) -> Column:
    """Return an aggregate expression for the element-wise weighted mean of a group's non-null vectors.

    It uses one built-in sum per element, so Spark can apply map-side aggregation.
    """
    total_weight = f"sum(if(`{vector}` is null, null, `{weight}`))"
    elements = ", ".join(
        f"float(sum(`{vector}`[{i}] * double(`{weight}`)) / {total_weight})"
        for i in range(width)
    )
    return expr(
        f"if({total_weight} > 0, cast(array({elements}) as array<float>), null)"
    )


def index_distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Materialize the distinct rows without nulls, adding an `entry` id that increases in sort order."""
    distinct = vectors.dropna().distinct().orderBy(*vectors.columns)
    return materialize(distinct.withColumn("entry", monotonically_increasing_id()))


def vector_widths(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return each column's vector length, or 0 if it has no vectors. Raises ValueError on mixed lengths."""
    if not columns:
        return {}
    size_bounds = df.agg(
        *(array(F.min(array_size(name)), F.max(array_size(name))) for name in columns)
    )
    widths = {}
    for name, (min_size, max_size) in zip(columns, size_bounds.first()):
        if min_size != max_size:
            raise ValueError(
                f"{name} mixes vectors of {min_size} to {max_size} elements"
            )
        widths[name] = max_size or 0
    return widths


def element_names(column: str, width: int) -> list[str]:
    return [f"{column}_{i}" for i in range(width)]


def expand_vectors(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each vector column with one column per element, for tools that can't read arrays.

    Columns missing from `df` are ignored.
    """
    widths = vector_widths(df, [name for name in columns if name in df.columns])
    elements = [
        f"`{column}`[{i}] AS `{name}`"
        for column, width in widths.items()
        for i, name in enumerate(element_names(column, width))
    ]
    return df.selectExpr("*", *elements).drop(*widths)
