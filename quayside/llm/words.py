"""Vectorized splitting of text batches into words and word spans, without a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import (
    to_list_array,
    hash_bytes,
    counts_to_parent_indices,
    concat_ranges,
)

# Half-open [start, end) ranges of zero-based word indices within a text.
SPANS_TYPE = "array<struct<start: int, end: int>>"
_SPAN_FIELDS = ["start", "end"]


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the per-text offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of True in `mask`, split at `offsets`."""
    before = np.concatenate(([False], mask))
    after = np.concatenate((mask, [False]))
    is_boundary = before != after
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & after), np.flatnonzero(is_boundary & before)


def interval_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size `length` marking the positions covered by any interval. Intervals may overlap."""
    deltas = np.zeros(length + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as byte ranges and indexed consecutively across the batch."""

    data: bytes
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.byte_bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.ends - self.starts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each sliding window of `width` words within a text, and the window count per text."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], n_windows), n_windows

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at `indices`."""
        offsets = np.append(np.column_stack((self.starts, self.ends)), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        return words_and_gaps.take(2 * indices)

    def spans_of(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's maximal spans of words selected by `mask`."""
        offsets = self.bounds
        starts, ends = find_true_runs(mask, offsets)
        span_offsets = np.searchsorted(starts, offsets)
        first_word = offsets[counts_to_parent_indices(np.diff(span_offsets))]
        return to_span_lists(starts - first_word, ends - first_word, span_offsets)

    def locate(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each span's text index and batch-wide start and end word indices. Null lists have no spans."""
        text_indices = pc.list_parent_indices(spans).to_numpy()
        flat_spans = spans.flatten()
        offsets = self.bounds
        start, end = (
            np.minimum(
                offsets[text_indices] + flat_spans.field(name).to_numpy(),
                offsets[text_indices + 1],
            )
            for name in _SPAN_FIELDS
        )
        return text_indices, start, end

    def without(self, spans: pa.ListArray) -> pa.Array:
        """Return the texts with the disjoint spans and their trailing separators removed. Other bytes are unchanged."""
        text_indices, start, end = self.locate(spans)
        word_starts = np.append(self.starts, len(self.data))
        start_byte, end_byte = (
            np.minimum(word_starts[boundary], self.byte_bounds[text_indices + 1])
            for boundary in (start, end)
        )
        remaining_bytes = np.frombuffer(self.data, np.uint8)[
            ~interval_mask(start_byte, end_byte, len(self.data))
        ]
        n_removed = np.bincount(
            text_indices + 1, end_byte - start_byte, len(self.byte_bounds)
        ).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(self.byte_bounds - np.cumsum(n_removed)),
            pa.py_buffer(remaining_bytes),
        ]
        return pa.Array.from_buffers(pa.large_string(), len(spans), buffers).cast(
            pa.string()
        )


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    return to_list_array(
        pa.StructArray.from_arrays(
            [starts.astype(np.int32), ends.astype(np.int32)], _SPAN_FIELDS
        ),
        offsets,
    )


class WordSplitter:
    """Splits texts into words on the given ASCII separators."""

    def __init__(self, separators: bytes):
        self._is_word_byte = bytes(byte not in separators for byte in range(256))

    def split(self, texts: pa.Array, lower: bool) -> Words:
        """Split the texts into words, lowercasing ASCII letters if `lower` is set."""
        data, offsets = text_bytes(texts)
        starts, ends = find_true_runs(
            np.frombuffer(data.translate(self._is_word_byte), bool), offsets
        )
        return Words(data.lower() if lower else data, offsets, starts, ends)


# Split on ASCII whitespace and on any non-alphanumeric ASCII character, respectively.
WHITESPACE_SPLITTER = WordSplitter(b" \t\n\v\f\r")
PUNCTUATION_SPLITTER = WordSplitter(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
