"""Substring deduplication: remove passages that occur more than once in a corpus.

Each sliding window of words gets a Rabin-Karp hash, and the hashes are counted across the corpus.
Each document's repeated windows are then merged into maximal spans and removed.

One hash selects a window's bucket, and an independent 64-bit hash is its key within that bucket. The
collision probability per window is therefore about 1 in 10**13, regardless of corpus size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from quayside.llm.arrays import OTHER_BASE, concat_ranges, rolling_hashes, is_run_start
from quayside.llm.corpus import (
    DOC_ID,
    TEXT,
    with_result_columns,
    join_sparse_results,
    select_texts_with_id,
    deduplicate_by_id,
    text_or_empty,
)
from quayside.llm.repeats import OCCURRENCE_FIELDS, repeats_by_document
from quayside.llm.words import WHITESPACE_SPLITTER, SPANS_TYPE, to_span_lists
from quayside.llm.workers import apply_text_udf, to_struct_array

WINDOW_WORDS = 35

_WINDOW_DTYPE = np.dtype([*OCCURRENCE_FIELDS, ("position", "<i4")])


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove all words covered by a repeated window from `text`; add `n_words`, `n_removed` and `removed_spans`.

    Words are split on ASCII whitespace and compared without normalization. A window is repeated if it also
    occurs at another position in the input, including in the same document; all its occurrences are removed.
    The remaining text keeps its spacing. Texts shorter than a window are unchanged; null becomes empty.

    Rows are deduplicated by id, keeping the row with the greatest text. Rows with a null id are
    excluded from matching and have nothing removed.
    """
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, not {window_words}")
    docs = deduplicate_by_id(docs)
    repeated_spans = repeats_by_document(
        select_texts_with_id(docs),
        partial(_extract_windows, width=window_words),
        _WINDOW_DTYPE,
        count_up_to=2,
        wanted=["position"],
        summarize=partial(_merge_windows, width=window_words),
        schema=f"{DOC_ID} bigint, spans {SPANS_TYPE}",
    )
    docs_with_spans = join_sparse_results(
        docs,
        repeated_spans,
        lambda result: {"removed_spans": coalesce(result["spans"], array())},
    )
    cleaned = apply_text_udf(
        _remove_spans,
        f"{TEXT} string, n_words bigint, n_removed bigint",
        text_or_empty(),
        col("removed_spans"),
    )
    return with_result_columns(
        docs_with_spans,
        cleaned,
        lambda result: {name: result[name] for name in (TEXT, "n_words", "n_removed")},
    )


def _extract_windows(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    words = WHITESPACE_SPLITTER.split(batch[TEXT], lower=False)
    word_hashes = words.hashes()
    starts, n_windows = words.windows(width)
    windows = np.empty(len(starts), _WINDOW_DTYPE)
    windows["key"] = rolling_hashes(word_hashes, starts, width)
    windows[DOC_ID] = np.repeat(batch[DOC_ID].to_numpy(), n_windows)
    windows["position"] = concat_ranges(0, n_windows)
    return windows, rolling_hashes(word_hashes, starts, width, OTHER_BASE)


def _merge_windows(windows: np.ndarray, width: int) -> pa.RecordBatch:
    """Merge overlapping or adjacent windows into spans, returning one row per document."""
    positions = windows["position"]
    is_doc_start = is_run_start(windows[DOC_ID])
    is_span_start = is_doc_start | (np.diff(positions, prepend=0) > width)
    is_span_end = np.roll(is_span_start, -1)
    offsets = np.append(
        np.flatnonzero(is_doc_start[is_span_start]), is_span_start.sum()
    )
    spans = to_span_lists(
        positions[is_span_start], positions[is_span_end] + width, offsets
    )
    return pa.record_batch({DOC_ID: windows[DOC_ID][is_doc_start], "spans": spans})


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = WHITESPACE_SPLITTER.split(texts, lower=False)
    text_indices, starts, ends = words.locate(spans)
    n_removed = np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64)
    return to_struct_array(
        text=words.without(spans), n_words=words.counts, n_removed=n_removed
    )
