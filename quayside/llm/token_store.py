"""ORC-backed token store, sorted by document id, for streaming reads or point lookups during training.

`{path}/tokens` has one file (shard) per document id range. ORC stores all integers with run-length encoding
and bit packing, in stripes that tasks read in parallel. Each stripe has a row index and a Bloom filter on
`doc_id`, so filters on that column skip data that cannot match. `{path}/shards` holds each shard's offset
in the global token stream, so document offsets can be computed without a shuffle.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from quayside.errors import MissingInputError
from quayside.llm.arrays import to_list_array, counts_to_offsets, concat_ranges
from quayside.llm.corpus import DOC_ID, TEXT, valid_utf8_text
from quayside.llm.tokenizer import (
    PretokenTable,
    read_tokenizer_definition,
    worker_tokenizer,
)
from quayside.llm.workers import iter_slices
from quayside.operators.joins import lookup_join
from quayside.sources import files
from quayside.sources.shipping import distribute_package

STRIPE_BYTES = 16 << 20
ROWS_PER_INDEX_ENTRY = 1000

_TOKENS_SCHEMA = f"{DOC_ID} bigint, shard int, start_in_shard bigint, n_tokens bigint, token_ids array<int>"
_SHARDS_SCHEMA = "shard int, shard_start bigint"

# Per-worker cache limits for pre-tokens and token ids (about 60 MB). The cache is reset when it is full.
_CACHE_BITS = 21
_CACHED_IDS = 8_000_000


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Encode each text with a byte-level tokenizer, append `end_id`, and write the token ids to a new directory.

    A null or empty text encodes to just `end_id`. No rows are dropped: null document ids sort first, and
    duplicate ids are ordered deterministically by text hash. Fails if a token store already exists
    at `path`.
    """
    spark = docs.sparkSession
    definition = read_tokenizer_definition(tokenizer_file)
    distribute_package()
    sort_keys = (DOC_ID, xxhash64(TEXT))
    (
        docs.select(col(DOC_ID).cast("bigint"), TEXT)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            DOC_ID, spark_partition_id().alias("shard"), valid_utf8_text().alias(TEXT)
        )
        .mapInArrow(
            partial(_encode_shard, definition=definition, end_id=end_id), _TOKENS_SCHEMA
        )
        .write.option("orc.stripe.size", stripe_bytes)
        .option("orc.row.index.stride", ROWS_PER_INDEX_ENTRY)
        .option("orc.bloom.filter.columns", DOC_ID)
        .option("orc.bloom.filter.fpp", 0.01)
        .orc(f"{path}/tokens", compression="zstd")
    )
    # The unpartitioned window is safe because it only processes one row per shard.
    shard_sizes = (
        spark.read.schema(_TOKENS_SCHEMA)
        .orc(f"{path}/tokens")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{path}/shards"
    )
    files.write_completion_marker(spark, path, end_id=end_id)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (offset in the global token stream), `n_tokens` and `token_ids`."""
    if files.read_completion_marker(spark, path) is None:
        raise MissingInputError(f"no finished token store at {path}")
    tokens = spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
    shards = spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards")
    joined = lookup_join(tokens, shards, ["shard"], spread_by=["start_in_shard"])
    return joined.selectExpr(
        DOC_ID, "shard_start + start_in_shard AS start", "n_tokens", "token_ids"
    )


class CachingEncoder:
    """Batch text encoder that caches each pre-token's token ids as a length-prefixed entry in a flat array."""

    def __init__(self, definition: str, capacity: int = _CACHED_IDS):
        self._tokenizer = worker_tokenizer(definition)
        self._capacity = capacity
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        if self._n_used > self._capacity:
            self._forget()
        pretokens = self._tokenizer.split(texts)
        hashes = pretokens.hashes()
        cache_offsets = self._places.get(hashes)
        miss_indices = np.flatnonzero(cache_offsets == 0)
        new_hashes, first_indices, inverse = np.unique(
            hashes[miss_indices], return_index=True, return_inverse=True
        )
        new_offsets = self._remember(
            *self._tokenizer.encode(pretokens, miss_indices[first_indices])
        )
        self._places.put(new_hashes, new_offsets)
        cache_offsets[miss_indices] = new_offsets[inverse]
        lengths = self._runs[cache_offsets - 1]
        return (
            self._runs[concat_ranges(cache_offsets, lengths)],
            counts_to_offsets(lengths)[pretokens.bounds],
        )

    def _forget(self) -> None:
        self._places, self._runs, self._n_used = (
            PretokenTable(_CACHE_BITS),
            np.empty(self._capacity, np.int32),
            0,
        )

    def _remember(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        entries = np.insert(token_ids, counts_to_offsets(lengths)[:-1], lengths)
        start, self._n_used = self._n_used, self._n_used + len(entries)
        if self._n_used > len(self._runs):
            self._runs = np.append(self._runs[:start], entries)
        else:
            self._runs[start : self._n_used] = entries
        return start + 1 + counts_to_offsets(lengths + 1)[:-1]


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> CachingEncoder:
    return CachingEncoder(definition)


def _encode_shard(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    offset_in_shard = 0
    for batch in batches:
        for batch_slice in iter_slices(batch):
            token_ids, offsets = _get_worker_encoder(definition).encode(
                batch_slice[TEXT]
            )
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    DOC_ID: batch_slice[DOC_ID],
                    "shard": batch_slice["shard"],
                    "start_in_shard": offset_in_shard + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": to_list_array(token_ids, offsets),
                }
            )
            offset_in_shard += len(token_ids)
