"""Helpers for running vectorized code on executors, in text slices small enough to bound worker memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from quayside.llm.arrays import counts_to_offsets, is_run_start
from quayside.llm.corpus import TEXT
from quayside.sources.shipping import distribute_package

SLICE_BYTES = 1 << 20

# By default Spark sends a worker batches of up to 64 MB. The executor holds two off-heap copies of a batch
# and the worker holds a third, so large batches use more memory than processing their slices does.
BATCH_BYTES = 4 << 20
_BATCH_LIMIT_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_slices(
    batch: pa.RecordBatch, n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of the batch with about `n_bytes` of text each. A text is never split, regardless of its size."""
    offsets = counts_to_offsets(pc.binary_length(batch[TEXT]).fill_null(0).to_numpy())[
        :-1
    ]
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(offsets // n_bytes)), len(batch)]
    ):
        yield batch.slice(start, end - start)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    n_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each Arrow batch slice of a DataFrame that has a `text` column."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(func, _iter_task_slices(batches, n_bytes)), schema
    )


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_cols: Column,
    n_bytes: int = SLICE_BYTES
) -> Column:
    """Apply `func` as an Arrow UDF. It receives an array of texts, plus one array per column in `extra_cols`."""
    _prepare_workers(SparkSession.active())

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch_slice in _iter_task_slices(
            map(pa.RecordBatch.from_struct_array, batches), n_bytes
        ):
            yield func(*batch_slice.columns)

    # Mark as nondeterministic, or Spark may inline the UDF into a filter or each field access and re-evaluate it.
    return apply.asNondeterministic()(struct(text.alias(TEXT), *extra_cols))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to executors and cap the Arrow batch size, unless the user has configured it.

    The limit stays set on the session because Spark only reads it when the caller runs an action.
    """
    distribute_package()
    if spark.conf.get(_BATCH_LIMIT_CONF, None) is None:
        spark.conf.set(_BATCH_LIMIT_CONF, str(BATCH_BYTES))


def _iter_task_slices(
    batches: Iterator[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the slices of all batches, then release unused Arrow memory, since workers are reused across tasks."""
    for batch in batches:
        yield from iter_slices(batch, n_bytes)
    pa.default_memory_pool().release_unused()
