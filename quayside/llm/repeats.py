"""Find each document's hashed windows that occur more than once in the corpus.

Occurrences are shuffled by hash and counted, then the repeated ones are shuffled back by document.
Counts saturate at a cap. Once a key reaches the cap within a task, the count of all its occurrences is
final, so only one of them goes to the key's bucket and the rest are partitioned by document. This
prevents skew: however common a window is, each bucket gets only a few records for it from each map task.

A record's bucket therefore depends on the records processed with it. A map task retried after executor loss must
partition identically, as some buckets may already have its original output, so it reads and sorts deterministically.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.recfunctions import repack_fields
from pyspark.sql import DataFrame

from quayside.llm.arrays import argsort_hashes, mix64, is_run_start
from quayside.llm.corpus import DOC_ID, ensure_deterministic_order
from quayside.llm.exchange import (
    Exchange,
    Chunks,
    bucket_bits,
    materialize_and_clean_shuffles,
)

# Fields common to all occurrence records. Producers populate every field except `count`.
OCCURRENCE_FIELDS = [("key", "<u8"), (DOC_ID, "<i8"), ("count", "u1")]

# Above this many buffered records, a bucket flushes those with a final count before reading more.
_MAX_BUFFERED_RECORDS = 2_000_000


def repeats_by_document(
    texts: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    dtype: np.dtype,
    count_up_to: int,
    wanted: Sequence[str],
    summarize: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `summarize` to the occurrences whose key appears more than once, and materialize the result.

    `extract_occurrences` returns the records for a slice of texts and a partition hash for each, equal for equal
    keys. `summarize` receives whole documents: `doc_id` and the `wanted` fields, sorted by those fields in order.
    """
    fields = [DOC_ID, *wanted]
    key_exchange = Exchange(dtype, bucket_bits(texts))
    doc_exchange = Exchange(repack_fields(dtype[fields]), key_exchange.bits)

    def count_bucket(chunks: Chunks) -> Chunks:
        return (
            repack_fields(records[fields])
            for records in count_repeats(chunks, dtype, count_up_to)
        )

    def summarize_bucket(_: int, chunks: Chunks) -> pa.RecordBatch:
        records = np.concatenate(list(chunks))
        return summarize(
            records.take(np.lexsort([records[name] for name in reversed(fields)]))
        )

    def partition_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return spread_hot_keys(*extract_occurrences(batch), count_up_to)

    map_output = key_exchange.send(ensure_deterministic_order(texts), partition_batch)
    return materialize_and_clean_shuffles(
        doc_exchange.receive(
            key_exchange.forward(map_output, count_bucket, doc_exchange),
            summarize_bucket,
            schema,
        )
    )


def spread_hot_keys(
    records: np.ndarray, partition_hashes: np.ndarray, count_up_to: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return key-sorted records with counts and their partition hashes, routing surplus hot-key records by document."""
    order = argsort_hashes(records["key"])
    records = records.take(order)
    records["count"] = 1
    is_surplus = _saturate_counts(records, count_up_to)
    return records, np.where(
        is_surplus, mix64(records[DOC_ID]), partition_hashes[order]
    )


def count_repeats(
    chunks: Chunks,
    dtype: np.dtype,
    count_up_to: int,
    held_records: int = _MAX_BUFFERED_RECORDS,
) -> Chunks:
    """Yield the records whose key has a total count above 1, with `count` set to that total, capped at `count_up_to`."""
    buffer = np.empty(0, dtype)
    for chunk in chunks:
        buffer = np.concatenate((buffer, chunk)) if len(buffer) else chunk
        if len(buffer) > held_records:
            buffer = buffer.take(np.argsort(buffer["key"]))
            is_surplus = _saturate_counts(buffer, count_up_to)
            yield buffer.compress(is_surplus)
            buffer = buffer.compress(~is_surplus)
            held_records = max(held_records, 2 * len(buffer))
    buffer = buffer.take(np.argsort(buffer["key"]))
    buffer["count"] = _totals(buffer, count_up_to)
    yield buffer.compress(buffer["count"] > 1)


def _totals(records: np.ndarray, count_up_to: int) -> np.ndarray:
    group_ids = np.cumsum(is_run_start(records["key"])) - 1
    return np.minimum(np.bincount(group_ids, records["count"]), count_up_to)[group_ids]


def _saturate_counts(records: np.ndarray, count_up_to: int) -> np.ndarray:
    """Set `count` to the cap for sorted records whose key has reached it, and return a mask of all but one per such key."""
    is_saturated = _totals(records, count_up_to) == count_up_to
    records["count"][is_saturated] = count_up_to
    return is_saturated & ~is_run_start(records["key"])
