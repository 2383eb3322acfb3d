"""Packed shuffle for per-word records, at a fraction of the cost of shuffling one row per word.

Each task hash-partitions its records into buckets and serializes each bucket's records as one binary row.
Spark shuffles those rows and groups them by bucket as usual. The bucket count scales with the corpus
size so that a single bucket always fits in worker memory.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, shiftright

from quayside.llm.arrays import (
    distinct_rows,
    mix64,
    counts_to_parent_indices,
    is_run_start,
)
from quayside.llm.corpus import TEXT
from quayside.llm.words import text_bytes
from quayside.llm.workers import map_slices
from quayside.session import eager_shuffle_cleanup, get_shuffle_partitions
from quayside.sources.scratch import materialize

# Integer fields are split into byte planes: the first byte of every record, then the second, and so on.
# Unused high bytes then form runs that shuffle compression removes. Non-integer fields must come last.
# They are dictionary-encoded: each distinct combination is stored once per row and referenced by index.
PACKED_SCHEMA = "bucket int, integers binary, others binary"
_INDEX_DTYPE = np.dtype("<u4")

# A bucket's records are streamed in chunks so they can be reduced incrementally.
Chunks = Iterator[np.ndarray]

_SEND_BATCH_BYTES = 4 << 20
_FORWARD_BATCH_RECORDS = 500_000
_MAX_BYTES_PER_BUCKET = 4 << 20
_MIN_BYTES_PER_BUCKET = 64 << 10
_BUCKETS_PER_TASK = 2


def bucket_bits(texts: DataFrame) -> int:
    """Return the number of leading hash bits to use for bucketing records derived from these texts."""
    n_bytes = texts.agg(F.sum(octet_length(TEXT))).first()[0] or 0
    min_buckets = min(
        _BUCKETS_PER_TASK * get_shuffle_partitions(texts.sparkSession),
        n_bytes // _MIN_BYTES_PER_BUCKET,
    )
    return max(min_buckets, n_bytes // _MAX_BYTES_PER_BUCKET).bit_length()


@dataclass(frozen=True)
class Exchange:
    """Shuffles NumPy records of one dtype into `2 ** bits` buckets. The first field must be a 64-bit integer."""

    dtype: np.dtype
    bits: int

    def send(
        self,
        texts: DataFrame,
        map_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Map each slice of texts to records and their partition hashes with `map_fn`, and pack the records."""
        return map_slices(
            texts,
            lambda batch: self.pack(*map_fn(batch)),
            PACKED_SCHEMA,
            _SEND_BATCH_BYTES,
        )

    def receive(
        self,
        packed: DataFrame,
        reduce_fn: Callable[[int, Chunks], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle the packed rows and apply `reduce_fn` to each bucket's ID and records."""
        return _repartition_by_bucket(packed).mapInArrow(
            lambda batches: starmap(reduce_fn, self._buckets(batches)), schema
        )

    def receive_runs(
        self,
        packed: DataFrame,
        run_bits: int,
        reduce_fn: Callable[[int, Iterator[Chunks]], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Like `receive`, but pass `reduce_fn` an iterator over each run of `2 ** run_bits` consecutive buckets."""

        def reduce_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for run_id, buckets in groupby(
                self._buckets(batches), lambda bucket: bucket[0] >> run_bits
            ):
                yield reduce_fn(run_id, (chunks for _, chunks in buckets))

        return _repartition_by_bucket(packed, run_bits).mapInArrow(reduce_runs, schema)

    def forward(
        self,
        packed: DataFrame,
        transform_fn: Callable[[Chunks], Chunks],
        downstream: "Exchange",
    ) -> DataFrame:
        """Apply `transform_fn` to each bucket and pack the output for `downstream`, partitioned by its first field.

        Each task buffers output across its buckets to avoid emitting a tiny row per source/target bucket pair.
        """

        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for records in _coalesce_chunks(
                output
                for _, chunks in self._buckets(batches)
                for output in transform_fn(chunks)
            ):
                keys = records[downstream.dtype.names[0]]
                order = np.argsort(keys)
                yield downstream.pack(records.take(order), mix64(keys[order]))

        return _repartition_by_bucket(packed).mapInArrow(repack, PACKED_SCHEMA)

    def empty_buckets(self, spark: SparkSession) -> DataFrame:
        """Return an empty packed row per bucket, for operations that must run on every bucket."""
        return spark.range(1 << self.bits).selectExpr(
            "int(id) AS bucket", "x'' AS integers", "x'' AS others"
        )

    def pack(self, records: np.ndarray, partition_hashes: np.ndarray) -> pa.RecordBatch:
        """Serialize records into one row per bucket. The first field is delta-encoded, which works best if it is sorted."""
        buckets = (partition_hashes >> (64 - self.bits)).astype(
            np.min_scalar_type(1 << self.bits)
        )
        order = np.argsort(buckets, kind="stable")
        records = records.take(order)
        buckets = buckets[order]
        is_bucket_start = is_run_start(buckets)
        offsets = np.append(np.flatnonzero(is_bucket_start), len(records))
        first_field = records[self.dtype.names[0]]
        first_field[1:] -= first_field[:-1] * ~is_bucket_start[1:]

        integers, payload = self._bytes_of(records)
        payload, payload_offsets, codes = _dictionary_encode_rows(payload, offsets)
        columns = [*integers.T, *codes.T]
        planes = np.empty(len(columns) * len(records), np.uint8)
        for column, indices in zip(columns, _places(offsets, len(columns))):
            planes[indices] = column
        return pa.record_batch(
            {
                "bucket": buckets[is_bucket_start].astype(np.int32),
                "integers": _to_binary_array(planes, offsets * len(columns)),
                "others": _to_binary_array(
                    payload.ravel(), payload_offsets * payload.shape[1]
                ),
            }
        )

    def unpack(self, batch: pa.RecordBatch) -> np.ndarray:
        n_payload_bytes = self.dtype.itemsize - self._integer_bytes
        n_code_bytes = _INDEX_DTYPE.itemsize if n_payload_bytes else 0
        planes, offsets = text_bytes(batch["integers"])
        planes = np.frombuffer(planes, np.uint8)
        offsets = offsets // (self._integer_bytes + n_code_bytes)
        records = np.empty(offsets[-1], self.dtype)
        codes = np.empty((offsets[-1], n_code_bytes), np.uint8)
        integers, payload = self._bytes_of(records)
        columns = [*integers.T, *codes.T]
        for column, indices in zip(columns, _places(offsets, len(columns))):
            column[:] = planes[indices]
        if n_payload_bytes:
            dictionary, payload_offsets = text_bytes(batch["others"])
            indices = codes.view(_INDEX_DTYPE)[:, 0] + np.repeat(
                payload_offsets[:-1] // n_payload_bytes, np.diff(offsets)
            )
            payload[:] = (
                np.frombuffer(dictionary, np.uint8)
                .reshape(-1, n_payload_bytes)
                .take(indices, axis=0)
            )

        first_field = records[self.dtype.names[0]]
        prefix_sums = np.insert(np.cumsum(first_field), 0, 0)
        first_field[:] = prefix_sums[1:] - np.repeat(
            prefix_sums[offsets[:-1]], np.diff(offsets)
        )
        return records

    def _buckets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, Chunks]]:
        runs = (
            batch.slice(start, end - start)
            for batch in batches
            for start, end in pairwise(
                [*np.flatnonzero(is_run_start(batch["bucket"].to_numpy())), len(batch)]
            )
        )
        for bucket, bucket_runs in groupby(runs, lambda run: run["bucket"][0].as_py()):
            yield bucket, map(self.unpack, bucket_runs)

    @property
    def _integer_bytes(self) -> int:
        return sum(
            self.dtype[name].itemsize
            for name in self.dtype.names
            if self.dtype[name].kind in "iu"
        )

    def _bytes_of(self, records: np.ndarray) -> list[np.ndarray]:
        return np.hsplit(
            records.view(np.uint8).reshape(-1, self.dtype.itemsize),
            [self._integer_bytes],
        )


def _repartition_by_bucket(packed: DataFrame, run_bits: int = 0) -> DataFrame:
    return packed.repartition(shiftright("bucket", run_bits)).sortWithinPartitions(
        "bucket"
    )


def _coalesce_chunks(chunks: Chunks) -> Chunks:
    buffer, n_records = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_records += len(chunk)
        if n_records >= _FORWARD_BATCH_RECORDS:
            yield np.concatenate(buffer)
            buffer, n_records = [], 0
    if n_records:
        yield np.concatenate(buffer)


def _places(offsets: np.ndarray, n_bytes: int) -> Iterator[np.ndarray]:
    """For each byte plane, yield every record's index into the packed buffer."""
    counts = np.diff(offsets)
    indices = np.repeat(offsets[:-1] * (n_bytes - 1), counts) + np.arange(offsets[-1])
    strides = np.repeat(counts, counts)
    for _ in range(n_bytes):
        yield indices
        indices += strides


def _dictionary_encode_rows(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode byte rows per segment. Return the distinct rows, their offsets, and each row's code as bytes."""
    if not values.size:
        return values, offsets, values[:, :0]
    segment_ids = counts_to_parent_indices(np.diff(offsets))
    keyed_rows = np.hstack(
        (segment_ids.astype(_INDEX_DTYPE)[:, None].view(np.uint8), values)
    )
    dictionary, codes = distinct_rows(keyed_rows)
    starts = np.append(codes[offsets[:-1]], len(dictionary))
    return (
        dictionary[:, _INDEX_DTYPE.itemsize :],
        starts,
        (codes - starts[segment_ids]).astype(_INDEX_DTYPE)[:, None].view(np.uint8),
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def materialize_and_clean_shuffles(table: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark delete its shuffle files right afterwards to free disk space."""
    with eager_shuffle_cleanup(table.sparkSession):
        return materialize(table)
