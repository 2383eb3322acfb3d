"""Compute exact token counts by summing encoded pre-token lengths, using a two-tier lookup in each task.

The first tier is a small broadcast table of the corpus's frequent pre-tokens. Misses fall back to a
per-worker cache, and cache misses are encoded and cached. Finding the frequent pre-tokens shuffles only
a bounded list of hashes per partition. Both tiers only affect speed.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftrightunsigned, struct

from quayside.llm.arrays import counts_to_offsets, distinct_hashes
from quayside.llm.corpus import TEXT, valid_utf8_text
from quayside.llm.tokenizer import (
    PretokenTable,
    read_tokenizer_definition,
    worker_tokenizer,
)
from quayside.llm.words import Words
from quayside.llm.workers import apply_text_udf, iter_slices
from quayside.sources.shipping import distribute_package

# At 12 bytes per slot, the broadcast table takes 3 MB and each worker's cache 50 MB.
_TABLE_BITS = 18
_CACHE_BITS = 22


def count_tokens(
    docs: DataFrame, tokenizer_file: str, n_candidates: int = 1 << _TABLE_BITS
) -> DataFrame:
    """Add `n_tokens`, the full text's token count under a byte-level tokenizer from the `tokenizers` library.

    BOS and EOS tokens are not counted, so null and empty texts have zero tokens. Each row is counted
    independently, regardless of its id. An initial pass over all rows collects each partition's `n_candidates`
    most frequent pre-tokens as candidates for the broadcast table.
    """
    definition = read_tokenizer_definition(tokenizer_file)
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        build_frequent_length_table(docs, definition, n_candidates)
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        pretokens = worker_tokenizer(definition).split(texts)
        hashes = pretokens.hashes()
        lengths = broadcast_table.value.get(hashes)
        miss_indices = np.flatnonzero(lengths == 0)
        lengths[miss_indices] = _cached_lengths(
            definition, pretokens, miss_indices, hashes[miss_indices]
        )
        return pa.array(np.diff(counts_to_offsets(lengths)[pretokens.bounds]))

    return docs.withColumn(
        "n_tokens", apply_text_udf(count_batch_tokens, "bigint", valid_utf8_text())
    )


def build_frequent_length_table(
    docs: DataFrame, definition: str, n_candidates: int
) -> PretokenTable:
    """Build the first-tier lookup table. On a slot collision, keep the most frequent candidate across all partitions."""
    distribute_package()
    rank_partition = partial(
        _rank_pretokens, definition=definition, n_candidates=n_candidates
    )
    entries = (
        docs.select(valid_utf8_text().alias(TEXT))
        .mapInArrow(rank_partition, "hash bigint, length int, count bigint")
        .groupBy("hash", "length")
        .agg(F.sum("count").alias("count"))
        .groupBy(shiftrightunsigned("hash", 64 - _TABLE_BITS))
        .agg(F.max(struct("count", "hash", "length")).alias("best"))
        .select("best.hash", "best.length")
        .toArrow()
    )
    table = PretokenTable(_TABLE_BITS)
    table.put(entries["hash"].to_numpy().view(np.uint64), entries["length"].to_numpy())
    return table


def _rank_pretokens(
    batches: Iterator[pa.RecordBatch], definition: str, n_candidates: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's most frequent pre-tokens. Pruning to `n_candidates` after each slice makes counts lower bounds."""
    hashes = np.empty(0, np.uint64)
    lengths = np.empty(0, np.int32)
    counts = np.empty(0)
    for batch in batches:
        for batch_slice in iter_slices(batch):
            pretokens = worker_tokenizer(definition).split(batch_slice[TEXT])
            new_hashes = pretokens.hashes()
            all_lengths = np.append(
                lengths,
                _cached_lengths(
                    definition, pretokens, np.arange(len(pretokens)), new_hashes
                ),
            )
            hashes, inverse = distinct_hashes(np.append(hashes, new_hashes))
            lengths = np.empty(len(hashes), np.int32)
            lengths[inverse] = all_lengths
            counts = np.bincount(inverse, np.append(counts, np.ones(len(pretokens))))
            if len(hashes) > n_candidates:
                top_indices = np.argpartition(-counts, n_candidates)[:n_candidates]
                hashes = hashes[top_indices]
                lengths = lengths[top_indices]
                counts = counts[top_indices]
    yield pa.record_batch(
        {
            "hash": hashes.view(np.int64),
            "length": lengths,
            "count": counts.astype(np.int64),
        }
    )


@lru_cache(maxsize=1)
def _get_worker_cache(definition: str) -> PretokenTable:
    """Return the second-tier cache, which is reused across tasks and replaced when the tokenizer changes."""
    return PretokenTable(_CACHE_BITS)


def _cached_lengths(
    definition: str, pretokens: Words, indices: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    cache = _get_worker_cache(definition)
    lengths = cache.get(hashes)
    miss_indices = np.flatnonzero(lengths == 0)
    uncached_hashes, first_indices, inverse = np.unique(
        hashes[miss_indices], return_index=True, return_inverse=True
    )
    _, new_lengths = worker_tokenizer(definition).encode(
        pretokens, indices[miss_indices[first_indices]]
    )
    cache.put(uncached_hashes, new_lengths)
    lengths[miss_indices] = new_lengths[inverse]
    return lengths
