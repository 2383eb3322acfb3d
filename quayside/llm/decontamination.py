"""Detect and remove benchmark contamination in training documents.

The hashes of all benchmark word windows (n-grams) are broadcast. Each task looks up every window of its
documents and verifies hits word by word, so there is no shuffle and hash collisions cause no false positives.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. An item shorter
than the window size forms a single window, and an item with no words is ignored. Items with the same `item_id`
are reported once. Items with a null id still produce hits but are not listed. Document rows are checked
independently, regardless of id.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, octet_length, pmod, xxhash64

from quayside.llm.arrays import (
    HashSet,
    to_list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    rolling_hashes,
    is_run_start,
)
from quayside.llm.corpus import TEXT, unused_column_name, text_or_empty
from quayside.llm.words import PUNCTUATION_SPLITTER, SPANS_TYPE, Words, interval_mask
from quayside.llm.workers import apply_text_udf, to_struct_array
from quayside.operators.numbering import running_total
from quayside.sources.scratch import materialize

WINDOW_WORDS = 10

# Bytes of benchmark text per broadcast; the index is about six times that size. Larger benchmarks need multiple passes.
BROADCAST_BYTES = 8 << 20

_ITEM_OVERHEAD_BYTES = 16
_ITEM_BUCKETS = 1024
_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of `item_id` and `text` rows.

    Adds `n_words`, `n_hit` (the number of words covered by a benchmark window), their `hit_spans`, the sorted
    matching `item_ids` as strings, and a `contaminated` flag.
    """
    result_col = unused_column_name(docs)
    columns = {
        field: col(result_col)[field]
        for field in ("n_words", "n_hit", "hit_spans", "item_ids")
    }
    scanned = _scan_documents(
        docs, result_col, benchmark, window_words, broadcast_bytes
    )
    return scanned.withColumns(columns | {"contaminated": columns["n_hit"] > 0}).drop(
        result_col
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop documents that contain any benchmark window, leaving the columns unchanged."""
    result_col = unused_column_name(docs)
    return (
        _scan_documents(docs, result_col, benchmark, window_words, broadcast_bytes)
        .filter(col(result_col)["n_hit"] == 0)
        .drop(result_col)
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove each contaminated span from `text`, up to the next word. All rows are kept; null text becomes empty."""
    result_col = unused_column_name(docs)
    cleaned_text = apply_text_udf(
        _remove_spans, "string", text_or_empty(), col(result_col)["hit_spans"]
    )
    return (
        _scan_documents(docs, result_col, benchmark, window_words, broadcast_bytes)
        .withColumn(TEXT, cleaned_text)
        .drop(result_col)
    )


class WindowIndex:
    """An inverted index from distinct word windows, keyed by hash, to the benchmark items that contain them."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_words: int):
        words = PUNCTUATION_SPLITTER.split(texts, lower=True)
        item_widths = np.clip(words.counts, 1, window_words)
        n_windows = words.counts - item_widths + 1
        item_idx = counts_to_parent_indices(n_windows)
        starts = concat_ranges(words.bounds[:-1], n_windows)
        hashes = rolling_hashes(words.hashes(), starts, item_widths[item_idx])
        order = np.argsort(hashes)
        item_idx = item_idx[order]
        starts = starts[order]
        hashes = hashes[order]

        self.item_ids = item_ids
        self.words = words.take(np.arange(len(words)))
        self.firsts = starts.astype(np.int32)
        self.widths = item_widths[item_idx].astype(np.int32)
        is_new = is_run_start(hashes)
        duplicate_idx = np.flatnonzero(~is_new)
        is_new[duplicate_idx] = ~self._equal(
            words, starts[duplicate_idx], self.widths[duplicate_idx], duplicate_idx - 1
        )
        self.firsts, self.widths, self.hashes = (
            self.firsts[is_new],
            self.widths[is_new],
            HashSet(hashes[is_new]),
        )
        self.items = to_list_array(
            item_idx.astype(np.int32), np.append(np.flatnonzero(is_new), len(item_idx))
        )
        self.all_widths = np.unique(self.widths).tolist()

    def scan(self, texts: pa.Array, prev_results: pa.StructArray) -> pa.StructArray:
        """Match the texts against the indexed items and merge the hits with the results of previous passes."""
        words = PUNCTUATION_SPLITTER.split(texts, lower=True)
        starts, windows = self._hits(words)
        _, prev_starts, prev_ends = words.locate(
            pc.struct_field(prev_results, "hit_spans")
        )
        is_hit = interval_mask(
            np.append(prev_starts, starts),
            np.append(prev_ends, starts + self.widths[windows]),
            len(words),
        )

        item_ids = [
            ids or [] for ids in pc.struct_field(prev_results, "item_ids").to_pylist()
        ]
        hit_offsets = np.searchsorted(starts, words.bounds)
        for text_idx in np.flatnonzero(np.diff(hit_offsets)):
            items = (
                self.items.take(
                    np.unique(
                        windows[hit_offsets[text_idx] : hit_offsets[text_idx + 1]]
                    )
                )
                .flatten()
                .unique()
            )
            item_ids[text_idx] = sorted(
                {
                    *item_ids[text_idx],
                    *self.item_ids.take(items).drop_null().to_pylist(),
                }
            )
        return to_struct_array(
            n_words=words.counts,
            n_hit=np.diff(counts_to_offsets(is_hit)[words.bounds]),
            hit_spans=words.spans_of(is_hit),
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
        )

    def _hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word offset and window index of every match, sorted by offset."""
        word_hashes = words.hashes()
        hits = [np.empty((2, 0), np.int64)]
        for width in self.all_widths:
            starts, _ = words.windows(width)
            candidates, windows = self.hashes.find(
                rolling_hashes(word_hashes, starts, width)
            )
            is_match = self._equal(
                words, starts[candidates], np.full(len(candidates), width), windows
            )
            hits.append(np.stack((starts[candidates], windows))[:, is_match])
        starts, windows = np.concatenate(hits, axis=1)
        order = np.argsort(starts)
        return starts[order], windows[order]

    def _equal(
        self, words: Words, starts: np.ndarray, widths: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Check whether each slice of `words` exactly matches the corresponding indexed window."""
        lengths = np.where(widths == self.widths[windows], widths, 0)
        is_equal = pc.equal(
            words.take(concat_ranges(starts, lengths)),
            self.words.take(concat_ranges(self.firsts[windows], lengths)),
        )
        return (
            np.bincount(
                counts_to_parent_indices(lengths),
                is_equal.to_numpy(zero_copy_only=False),
                len(starts),
            )
            == widths
        )


def _scan_documents(
    docs: DataFrame,
    result_col: str,
    benchmark: DataFrame,
    window_words: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Add the scan results as the struct column `result_col`, with one pass over the documents per benchmark chunk."""
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, not {window_words}")
    docs = docs.withColumn(result_col, lit(None).cast(f"struct<{_RESULT_SCHEMA}>"))
    for chunk_idx, items in enumerate(
        _iter_benchmark_chunks(benchmark, broadcast_bytes)
    ):
        index = WindowIndex(
            items["item_id"].combine_chunks(),
            items[TEXT].combine_chunks(),
            window_words,
        )
        # Materialize the previous pass so that a worker doesn't hold multiple indexes at once.
        docs = (materialize(docs) if chunk_idx else docs).withColumn(
            result_col, _build_scan_column(docs, index, col(result_col))
        )
    return docs


def _build_scan_column(
    docs: DataFrame, index: WindowIndex, prev_results: Column
) -> Column:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    return apply_text_udf(
        lambda *columns: broadcast_index.value.scan(*columns),
        _RESULT_SCHEMA,
        text_or_empty(),
        prev_results,
    )


def _iter_benchmark_chunks(
    benchmark: DataFrame, chunk_bytes: int
) -> Iterator[pa.Table]:
    """Yield the benchmark items in chunks that exceed `chunk_bytes` by at most one item."""
    items = benchmark.select(col("item_id").cast("string"), text_or_empty().alias(TEXT))
    item_bytes = octet_length(concat_ws("", "item_id", TEXT)) + _ITEM_OVERHEAD_BYTES
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= chunk_bytes:
        yield items.toArrow()
        return
    items = materialize(
        running_total(
            items, item_bytes, pmod(xxhash64("*"), _ITEM_BUCKETS), ["item_id"]
        )
    )
    for start in range(0, total_bytes, chunk_bytes):
        if chunk := items.filter(
            col("running").between(start + 1, start + chunk_bytes)
        ).toArrow():
            yield chunk


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    return PUNCTUATION_SPLITTER.split(texts, lower=False).without(spans)
