"""Generate candidate document pairs that share a prefix shingle and pass the size, positional and bitmap filters.

Each shingle's documents are hash-partitioned into blocks, and tasks compare two blocks at a time as arrays.
This spreads skewed shingles across the cluster, and only pairs that pass the filters are emitted as rows.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, pmod, struct, when, xxhash64

from quayside.llm.arrays import counts_to_offsets, concat_ranges, is_run_start
from quayside.llm.corpus import DOC_ID
from quayside.llm.shingle_sets import BITMAP_BITS
from quayside.llm.words import text_bytes
from quayside.operators.joins import lookup_join
from quayside.sources.scratch import materialize

BLOCK_DOCUMENTS = 256

_PAIRS_PER_BATCH = 1 << 16


def candidate_pairs(
    postings: DataFrame,
    shingle_sets: DataFrame,
    percent: int,
    block_size: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return distinct pairs `left_id` < `right_id`, including all near-duplicates not yet in the same `component`.

    `postings` has one row per `shingle` in a document's prefix, with its `position` in the full set.
    A shingle's largest component is never compared with itself, so the cost of a large connected
    cluster of near-duplicates is linear in its size.
    """
    blocks = _build_blocks(postings, shingle_sets, block_size)
    left = blocks.filter("block < n_side_blocks").selectExpr(
        "shingle",
        "block AS left_block",
        "explode(sequence(block, n_blocks - 1)) AS right_block",
        "members AS lefts",
    )
    right = blocks.selectExpr(
        "shingle",
        "explode(sequence(0, least(block, n_side_blocks - 1))) AS left_block",
        "block AS right_block",
        "members AS rights",
    )
    block_pairs = left.join(
        right.hint("merge"), ["shingle", "left_block", "right_block"]
    ).select("lefts", "rights")
    return block_pairs.mapInArrow(
        partial(_compare_blocks, percent=percent), "left_id bigint, right_id bigint"
    ).distinct()


def _build_blocks(
    postings: DataFrame, shingle_sets: DataFrame, block_size: int
) -> DataFrame:
    """Collect `members` per shingle and `block`. The first `n_side_blocks` hold all but the largest component."""
    block_counts = (
        postings.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(struct("count", "component")).alias("main"),
            F.sum("count").alias("n_all"),
        )
        .withColumn(
            "n_side_blocks", ceil((col("n_all") - col("main.count")) / block_size)
        )
        .filter("n_side_blocks > 0")
        .select(
            "shingle",
            col("main.component").alias("main"),
            "n_side_blocks",
            (col("n_side_blocks") + ceil(col("main.count") / block_size)).alias(
                "n_blocks"
            ),
        )
    )
    id_hash = xxhash64(DOC_ID)
    main_block = col("n_side_blocks") + pmod(
        id_hash, col("n_blocks") - col("n_side_blocks")
    )
    block = when(col("component") == col("main"), main_block).otherwise(
        pmod(id_hash, "n_side_blocks")
    )
    return (
        lookup_join(postings, materialize(block_counts), ["shingle"], "inner")
        .join(shingle_sets.select(DOC_ID, "size", "n_private", "bitmap"), DOC_ID)
        .groupBy("shingle", "n_side_blocks", "n_blocks", block.alias("block"))
        .agg(
            collect_list(
                struct(DOC_ID, "component", "position", "size", "n_private", "bitmap")
            ).alias("members")
        )
    )


def _compare_blocks(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_left, n_right = (
            side.value_lengths().to_numpy().astype(np.int64) for side in batch.columns
        )
        chunk_starts = np.flatnonzero(
            is_run_start(counts_to_offsets(n_left * n_right)[:-1] // _PAIRS_PER_BATCH)
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield _filter_pairs(*batch.slice(start, end - start).columns, percent)


def _filter_pairs(
    left_blocks: pa.ListArray, right_blocks: pa.ListArray, percent: int
) -> pa.RecordBatch:
    n_left = left_blocks.value_lengths().to_numpy()
    n_right = right_blocks.value_lengths().to_numpy()
    *numeric_columns, bitmaps = pa.concat_arrays(
        [left_blocks.flatten(), right_blocks.flatten()]
    ).flatten()
    doc_id, component, position, size, n_private = (
        column.to_numpy() for column in numeric_columns
    )
    bitmap = np.frombuffer(text_bytes(bitmaps)[0], np.uint64).reshape(
        -1, BITMAP_BITS // 64
    )

    pairs_per_left = np.repeat(n_right, n_left)
    left = np.repeat(np.arange(n_left.sum()), pairs_per_left)
    right = concat_ranges(
        n_left.sum() + np.repeat(counts_to_offsets(n_right)[:-1], n_left),
        pairs_per_left,
    )

    # Positional filter: two sets can only overlap from their first shared shingle onward.
    max_overlap = np.minimum((size - position)[left], (size - position)[right])
    is_candidate = (100 + percent) * max_overlap >= percent * (size[left] + size[right])
    is_candidate &= component[left] != component[right]
    left = left[is_candidate]
    right = right[is_candidate]

    # Bitmap filter: each private shingle and each differing parity bit implies a shingle in the symmetric difference.
    min_distance = (
        n_private[left]
        + n_private[right]
        + np.bitwise_count(bitmap[left] ^ bitmap[right]).sum(1, np.int64)
    )
    is_candidate = (100 + percent) * min_distance <= (100 - percent) * (
        size[left] + size[right]
    )
    left = doc_id[left[is_candidate]]
    right = doc_id[right[is_candidate]]
    return pa.record_batch(
        {"left_id": np.minimum(left, right), "right_id": np.maximum(left, right)}
    )
