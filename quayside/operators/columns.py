"""Helpers for selecting, renaming and aligning DataFrame columns by name."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def quoted(name: str) -> str:
    """Quote a column name for Spark, since source file headers may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def select_in_order(table: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in order, keeping only the first occurrence of each name."""
    return table.selectExpr(*map(quoted, dict.fromkeys(names)))


def existing_columns(table: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the names that exist as columns of `table`, in the order given."""
    columns = set(table.columns)
    return [name for name in names if name in columns]


def add_missing_columns(table: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add any columns missing from `table` as nulls of the given types."""
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in column_types.items()
        if name not in table.columns
    }
    return table.withColumns(missing_columns) if missing_columns else table


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, table: acc.unionByName(table, allowMissingColumns=True), tables
    )


def suffix_shared_columns(
    left: DataFrame, right: DataFrame, keys: Iterable[str], suffixes: tuple[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Add suffixes to non-key columns present in both tables, so their names don't collide in a join."""
    shared_columns = set(existing_columns(left, right.columns)).difference(keys)
    return (
        left.withColumnsRenamed({name: name + suffixes[0] for name in shared_columns}),
        right.withColumnsRenamed({name: name + suffixes[1] for name in shared_columns}),
    )
