"""Table size estimates for broadcast and partitioning decisions."""

from collections.abc import Iterable
from contextlib import AbstractContextManager
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, octet_length, zeroifnull
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from quayside.operators.columns import quoted
from quayside.session import (
    INITIAL_PARTITIONS,
    default_settings,
    get_shuffle_partitions,
    get_broadcast_threshold,
)

# Broadcast threshold multiplier for in-memory sizes, and therefore also for the on-disk size of dense data.
_DENSE_ALLOWANCE = 8

_FIELD_BYTES = 8

# Target on-disk bytes per sort or aggregation task, which needs about thirty times as much memory.
_STORED_BYTES_PER_TASK = 16 << 20

# Target for a task that joins several aggregations, and so holds all their sort buffers and hash tables at once.
_STORED_BYTES_PER_JOINING_TASK = 6 << 20

# The size Spark reports for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def is_small(table: DataFrame, is_dense: bool = False) -> bool:
    """Return whether the total size of a table's sources is within the broadcast threshold.

    Sizes come from Spark's file listing, so no job runs; a source of unknown size counts as large.
    The result is valid for tables that are no larger than their sources. Materialize others first.

    The threshold allows for text that expands many times over in memory. Dense data, such as vectors,
    barely expands and may be several times larger on disk.
    """
    return _source_bytes(table) <= get_broadcast_threshold(table.sparkSession) * (
        _DENSE_ALLOWANCE if is_dense else 1
    )


def estimate_grouping_partitions(table: DataFrame) -> int:
    """Estimate the number of partitions needed to aggregate a materialized table without spilling."""
    n_bytes = _source_bytes(table)
    n_partitions = n_bytes // _STORED_BYTES_PER_TASK if n_bytes < _UNKNOWN_BYTES else 0
    return max(get_shuffle_partitions(table.sparkSession), n_partitions)


def shuffle_partitions_sized_for(
    spark: SparkSession, tables: Iterable[DataFrame]
) -> AbstractContextManager[None]:
    """Return a context manager that bounds partition sizes while aggregating and joining materialized tables.

    With a fixed partition count, partitions grow with the tables until every sort spills. All shuffles
    in the block use the same count, so their outputs can be joined without another shuffle.
    """
    n_bytes = sum(size for size in map(_source_bytes, tables) if size < _UNKNOWN_BYTES)
    n_partitions = max(
        get_shuffle_partitions(spark), n_bytes // _STORED_BYTES_PER_JOINING_TASK
    )
    settings = {
        INITIAL_PARTITIONS: str(n_partitions),
        "spark.sql.files.maxPartitionBytes": str(_STORED_BYTES_PER_TASK),
    }
    return default_settings(spark, settings)


def _source_bytes(table: DataFrame) -> int:
    sources = table._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).computeStats().sizeInBytes())
        for index in range(sources.size())
    )


def is_small_when_loaded(table: DataFrame) -> bool:
    """Like `is_small`, for a table whose repeated rows or values may make it far larger in memory than on disk.

    A table that passes the on-disk check is measured with one Spark job, and the result is cached.
    """
    return (
        is_small(table)
        and _measure_table_bytes(table)
        <= get_broadcast_threshold(table.sparkSession) * _DENSE_ALLOWANCE
    )


@lru_cache(maxsize=8)
def _measure_table_bytes(table: DataFrame) -> int:
    row_bytes = sum(
        _in_memory_bytes(col(quoted(field.name)), field.dataType)
        for field in table.schema
    )
    return table.agg(F.sum(lit(0).cast("bigint") + row_bytes)).first()[0] or 0


def _in_memory_bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, StructType):
        return sum(
            (_in_memory_bytes(value[field.name], field.dataType) for field in kind),
            _FIELD_BYTES,
        )
    if isinstance(kind, StringType | BinaryType):
        return zeroifnull(octet_length(value).cast("bigint")) + _FIELD_BYTES
    if isinstance(kind, ArrayType):
        initial = lit(_FIELD_BYTES).cast("bigint")
        return zeroifnull(
            aggregate(
                value,
                initial,
                lambda acc, x: acc + _in_memory_bytes(x, kind.elementType),
            )
        )
    return _FIELD_BYTES


def repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition a small table across all cores, since its few input splits would limit parallelism for heavy work."""
    return (
        table.repartition(table.sparkSession.sparkContext.defaultParallelism)
        if is_small(table)
        else table
    )
