"""Finding the types of text columns from all of their values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, posexplode, when

from quayside.functions.arrays import constant_array
from quayside.functions.numbers import parse_number
from quayside.operators.columns import quoted

# From narrowest to widest. A column has the widest type among its values.
TYPES = ("empty", "integer", "double", "string")

_INTEGER = r"\A *+[+-]?+\d++ *+\z"


def infer_types(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per `by` group and `column_name` of text: `n_values` that aren't empty, and the `inferred_type`.

    Numbers with a decimal comma are 'string', since no standard reader loads them as numbers.
    """
    names = [name for name, kind in rows.dtypes if kind == "string" and name not in by]
    cells = rows.select(
        *by, posexplode(array(*map(quoted, names))).alias("place", "text")
    )
    return (
        cells.groupBy(*by, "place")
        .agg(
            count_if(col("text") != "").alias("n_values"),
            F.max(_infer_type_index(col("text"))).alias("type_no"),
        )
        .select(
            *by,
            constant_array(names, "string")[col("place")].alias("column_name"),
            "n_values",
            constant_array(TYPES, "string")[col("type_no")].alias("inferred_type"),
        )
    )


def with_inferred_types(rows: DataFrame) -> DataFrame:
    """Turn the text columns that hold nothing but numbers into bigint or double."""
    casts = {"integer": "bigint", "double": "double"}
    found = infer_types(rows).filter(col("inferred_type").isin(*casts)).collect()
    return rows.withColumns(
        {
            each.column_name: col(quoted(each.column_name)).try_cast(
                casts[each.inferred_type]
            )
            for each in found
        }
    )


def _infer_type_index(text: Column) -> Column:
    return (
        when(text.isNull() | (text == ""), TYPES.index("empty"))
        .when(text.contains(","), TYPES.index("string"))
        .when(
            text.rlike(_INTEGER) & text.try_cast("bigint").isNotNull(),
            TYPES.index("integer"),
        )
        .when(parse_number(text).isNotNull(), TYPES.index("double"))
        .otherwise(TYPES.index("string"))
    )
