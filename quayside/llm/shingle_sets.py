"""Represent documents as compact sets of word shingles for a similarity join.

A shingle that occurs in only one document is private: it counts towards the set size but never towards
an intersection, so each set is stored as its size and its shared shingles. Every global ordering used here puts
private shingles first. Most documents have an entirely private prefix and so cannot match any other document.
"""

from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, sort_array, transform, xxhash64

from quayside.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    rolling_hashes,
    is_run_start,
)
from quayside.llm.corpus import DOC_ID, TEXT
from quayside.llm.exchange import materialize_and_clean_shuffles
from quayside.llm.repeats import OCCURRENCE_FIELDS, repeats_by_document
from quayside.llm.words import WHITESPACE_SPLITTER
from quayside.llm.workers import apply_text_udf
from quayside.operators.joins import lookup_join
from quayside.sources.scratch import materialize

BITMAP_BITS = 1024

# Document frequency cap. Shingles that reach it come last in the frequency ordering, sorted by hash.
_COMMON = 255

_SHINGLE_DTYPE = np.dtype(OCCURRENCE_FIELDS)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings: documents match if their shingle sets have a Jaccard similarity of at least `percent`%.

    Shingles are runs of `shingle_words` words, split on ASCII whitespace, with A-Z lowercased. A shorter
    text is a single shingle; a text without words has none. `n_orders` only affects speed.
    """

    shingle_words: int = 5
    percent: int = 80
    n_orders: int = 3

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100 or self.n_orders < 2:
            raise ValueError(
                f"{self} needs a word or more, a percentage from 1 to 100, and two orders or more"
            )


@dataclass(frozen=True)
class ShingleSets:
    """Three materialized tables, each with at most one row per `doc_id`.

    `sizes` holds every document's set `size`. `copies` maps each document whose set duplicates that of a smaller
    id to the smallest such id, its `representative`. `linkable` holds the remaining join candidates: `size`,
    `n_private`, the `shared` shingles, their parity `bitmap`, and the shared part of the prefix under
    the frequency ordering (`prefix`) and under each additional ordering (`other_prefixes`).
    """

    sizes: DataFrame
    copies: DataFrame
    linkable: DataFrame

    @classmethod
    def of(cls, texts: DataFrame, config: SimilarityConfig) -> "ShingleSets":
        width = config.shingle_words
        size = apply_text_udf(partial(_set_sizes, width=width), "bigint", col(TEXT))
        sizes = materialize(texts.select(DOC_ID, size.alias("size")))
        shared_shingles = repeats_by_document(
            texts,
            partial(_extract_shingles, width=width),
            _SHINGLE_DTYPE,
            count_up_to=_COMMON,
            wanted=["count", "key"],
            summarize=_summarize_shared_shingles,
            schema=f"{DOC_ID} bigint, n_shared bigint, shared array<bigint>, digest binary, bitmap binary",
        )
        sets = shared_shingles.join(sizes, DOC_ID).withColumn(
            "n_private", col("size") - col("n_shared")
        )
        duplicates = _find_identical_sets(sets)
        candidates = _with_prefixes(sets.join(duplicates, DOC_ID, "left_anti"), config)
        return cls(sizes, duplicates, materialize_and_clean_shuffles(candidates))


def distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the text index of each hash."""
    words = WHITESPACE_SPLITTER.split(texts, lower=True)
    widths = np.clip(words.counts, 1, width)
    n_shingles = words.counts - widths + 1
    text_indices = counts_to_parent_indices(n_shingles)
    hashes = rolling_hashes(
        words.hashes(),
        concat_ranges(words.bounds[:-1], n_shingles),
        widths[text_indices],
    )
    for text_hashes in np.split(hashes, counts_to_offsets(n_shingles)[1:-1]):
        text_hashes.sort()
    is_first_occurrence = is_run_start(hashes) | is_run_start(text_indices)
    return hashes[is_first_occurrence], text_indices[is_first_occurrence]


def _set_sizes(texts: pa.Array, width: int) -> pa.Array:
    return pa.array(
        np.bincount(distinct_shingles(texts, width)[1], minlength=len(texts))
    )


def _extract_shingles(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, text_indices = distinct_shingles(batch[TEXT], width)
    shingles = np.empty(len(hashes), _SHINGLE_DTYPE)
    shingles["key"], shingles[DOC_ID] = hashes, batch[DOC_ID].to_numpy()[text_indices]
    return shingles, hashes


def _summarize_shared_shingles(shingles: np.ndarray) -> pa.RecordBatch:
    doc_starts = np.flatnonzero(is_run_start(shingles[DOC_ID]))
    keys = shingles["key"].astype(np.int64)
    offsets = np.append(doc_starts, len(keys))
    sets = np.split(keys, doc_starts[1:])
    parities = (
        np.bincount(shared % BITMAP_BITS, minlength=BITMAP_BITS) & 1 for shared in sets
    )
    return pa.record_batch(
        {
            DOC_ID: shingles[DOC_ID][doc_starts],
            "n_shared": np.diff(offsets),
            "shared": pa.ListArray.from_arrays(offsets, keys),
            "digest": [blake2b(shared, digest_size=16).digest() for shared in sets],
            "bitmap": [np.packbits(parity).tobytes() for parity in parities],
        }
    )


def _find_identical_sets(sets: DataFrame) -> DataFrame:
    fully_shared = materialize(sets.filter("n_private = 0").select(DOC_ID, "digest"))
    groups = fully_shared.groupBy("digest").agg(F.min(DOC_ID).alias("representative"))
    members = lookup_join(fully_shared, groups, ["digest"], "inner")
    return materialize(
        members.filter(col(DOC_ID) != col("representative")).drop("digest")
    )


def _with_prefixes(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add prefixes for prefix filtering. A prefix has one more shingle than a matching set can be missing."""
    prefix_length = expr(f"int(size * {100 - config.percent} div 100 + 1 - n_private)")

    def rehash_and_sort(seed: int) -> Column:
        return sort_array(
            transform("shared", lambda shingle: xxhash64(lit(seed), shingle))
        )

    other_prefixes = array(
        *(
            F.slice(rehash_and_sort(seed), 1, prefix_length)
            for seed in range(1, config.n_orders)
        )
    )
    prefixes = F.slice("shared", 1, prefix_length).alias(
        "prefix"
    ), other_prefixes.alias("other_prefixes")
    return sets.filter(prefix_length > 0).select(
        DOC_ID, "size", "n_private", "shared", "bitmap", *prefixes
    )
