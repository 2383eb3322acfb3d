"""Hashed word and prefix features for linear text classifiers, with evidence-based feature scaling.

Prefixes let a model match all inflections of a stem, in any language, without a dictionary.
"""

import tempfile
import weakref
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, count, count_if, explode

from quayside.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    distinct_hashes,
    hash_bytes,
    counts_to_parent_indices,
    is_run_start,
)
from quayside.llm.corpus import TEXT
from quayside.llm.logistic import SparseMatrix
from quayside.llm.words import PUNCTUATION_SPLITTER
from quayside.llm.workers import apply_text_udf

INPUTS_PER_FEATURE = 2

# Equal to the rate of one occurrence in 100 words, so regularization affects both inputs equally.
_PRESENCE = 0.1

_PREFIX_BYTES = range(4, 9)

# The log-likelihood ratio that a feature independent of the label exceeds with a probability of about 1e-5.
_FULL_EVIDENCE = 19.5

Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def feature_rates(texts: pa.Array, features: np.ndarray) -> Block:
    """Return per-text feature counts, indices into the sorted `features`, and rates (occurrences / sqrt(word count))."""
    hashes, text_indices, n_words = _extract_feature_occurrences(texts)
    unique_hashes, inverse = distinct_hashes(hashes)
    left, right = (
        np.searchsorted(features, unique_hashes, side) for side in ("left", "right")
    )
    feature_indices = np.where(left < right, left, -1)[inverse]
    pairs, counts = np.unique(
        (text_indices * len(features) + feature_indices)[feature_indices >= 0],
        return_counts=True,
    )
    text_indices, feature_indices = np.divmod(pairs, len(features))
    rates = counts / np.sqrt(n_words[text_indices])
    return (
        np.bincount(text_indices, minlength=len(texts)),
        feature_indices.astype(np.int32),
        rates.astype(np.float32),
    )


class SpooledBlocks:
    """Blocks spooled to a process-local temporary file. Supports repeated iteration, loading one block at a time."""

    def __init__(self, blocks: Iterable[Block]):
        self._file = tempfile.TemporaryFile()
        weakref.finalize(self, self._file.close)
        self._places = [[self._write(part) for part in block] for block in blocks]

    def __iter__(self) -> Iterator[Block]:
        return (
            tuple(self._read(*location) for location in locations)
            for locations in self._places
        )

    def _write(self, part: np.ndarray) -> tuple[int, int, np.dtype]:
        return self._file.tell(), self._file.write(part.tobytes()), part.dtype

    def _read(self, offset: int, n_bytes: int, dtype: np.dtype) -> np.ndarray:
        self._file.seek(offset)
        return np.frombuffer(self._file.read(n_bytes), dtype)


@dataclass(frozen=True)
class TextInputs:
    """A feature matrix with one row per text: `INPUTS_PER_FEATURE` columns per feature, then the `dense` columns.

    A feature's first input is its rate, for words that are harmless occasionally but not when frequent.
    The second is a presence indicator, for words that are predictive at any frequency. Each item in `blocks`
    is the output of `feature_rates` for a batch of consecutive texts.
    """

    blocks: list[Block] | SpooledBlocks
    n_features: int
    dense: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.dense)

    @property
    def n_text_columns(self) -> int:
        return INPUTS_PER_FEATURE * self.n_features

    @property
    def n_columns(self) -> int:
        return self.n_text_columns + self.dense.shape[1]

    def times(self, weights: np.ndarray) -> np.ndarray:
        feature_weights = weights[: self.n_text_columns].reshape(-1, INPUTS_PER_FEATURE)
        sums = self.dense @ weights[self.n_text_columns :]
        for rows, counts, features, rates in self._filled_rows():
            rate_weights, presence_weights = feature_weights.take(features, axis=0).T
            sums[rows] += np.add.reduceat(
                rates * rate_weights + _PRESENCE * presence_weights,
                counts_to_offsets(counts)[:-1],
            )
        return sums

    def transposed_times(self, row_values: np.ndarray) -> np.ndarray:
        # Pack a feature's two sums into one complex number to update both with a single memory access.
        sums = np.zeros(self.n_features, np.complex128)
        for rows, counts, features, rates in self._filled_rows():
            terms = (row_values[rows] * complex(1, _PRESENCE)).repeat(counts)
            terms.real *= rates
            np.add.at(sums, features.astype(np.intp), terms)
        return np.append(sums.view(np.float64), row_values @ self.dense)

    def only(self, column_mask: np.ndarray) -> SparseMatrix:
        new_indices = np.cumsum(column_mask) - 1
        rows, columns = np.nonzero(self.dense * column_mask[self.n_text_columns :])
        parts = [
            (
                rows,
                new_indices[self.n_text_columns + columns],
                self.dense[rows, columns],
            )
        ]
        for rows, counts, features, rates in self._filled_rows():
            rows = rows.repeat(counts)
            for input_index, values in enumerate(
                (rates, np.full(len(rates), _PRESENCE))
            ):
                columns = INPUTS_PER_FEATURE * features + input_index
                selected = np.flatnonzero(column_mask.take(columns))
                parts.append(
                    (rows[selected], new_indices[columns[selected]], values[selected])
                )
        return SparseMatrix(
            *map(np.concatenate, zip(*parts)), self.n_rows, int(column_mask.sum())
        )

    def narrowed(self, row_mask: np.ndarray, feature_mask: np.ndarray) -> "TextInputs":
        """Select the features in `feature_mask` and all dense columns. Rows outside `row_mask` get no text features."""
        blocks = SpooledBlocks(self._narrowed_blocks(row_mask, feature_mask))
        return TextInputs(blocks, int(feature_mask.sum()), self.dense)

    def with_column(self, values: np.ndarray) -> "TextInputs":
        return replace(self, dense=np.column_stack((self.dense, values)))

    def _narrowed_blocks(
        self, row_mask: np.ndarray, feature_mask: np.ndarray
    ) -> Iterator[Block]:
        new_indices = np.cumsum(feature_mask, dtype=np.int32) - 1
        row_offset = 0
        for counts, features, rates in self.blocks:
            selected = np.flatnonzero(
                feature_mask.take(features)
                & row_mask[row_offset : row_offset + len(counts)].repeat(counts)
            )
            yield np.diff(
                np.searchsorted(selected, counts_to_offsets(counts))
            ), new_indices[features[selected]], rates[selected]
            row_offset += len(counts)

    def _filled_rows(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (row indices, counts, features, rates) for each block, skipping rows with no features."""
        row_offset = 0
        for counts, features, rates in self.blocks:
            nonempty_rows = np.flatnonzero(counts)
            yield row_offset + nonempty_rows, counts[nonempty_rows], features, rates
            row_offset += len(counts)


def shared_features(examples: DataFrame) -> np.ndarray:
    """Return the sorted hashes of features found in multiple examples, at least one of them positive in any category.

    `examples` must have a `text` column and a boolean array column `labels`.
    """
    features = apply_text_udf(_distinct_features, "array<bigint>", col(TEXT))
    shared_df = (
        examples.select(
            array_contains("labels", True).alias("is_positive"),
            features.alias("features"),
        )
        .select("is_positive", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(
            count("*").alias("n_examples"), count_if("is_positive").alias("n_positive")
        )
        .filter("n_examples > 1 AND n_positive > 0")
    )
    return np.sort(
        shared_df.select("feature").toArrow()["feature"].to_numpy().view(np.uint64)
    )


def input_scales(
    inputs: TextInputs, label: np.ndarray, row_mask: np.ndarray
) -> np.ndarray:
    """Compute a scale from 0 (excluded) to 1 (unscaled) for each input, using the rows in `row_mask`.

    A text input is scaled by the evidence that it is over-represented in positive rows. There is no cutoff:
    abusive terms in a language with few examples have weak evidence but must still be learned. Without scaling,
    the model would instead overfit to thousands of words that correlate with the label by chance. An input gets
    0 only if it isn't over-represented in positive rows, or if it occurs in a single row, which it would memorize.
    """
    class_masks = [row_mask & (label == 1), row_mask & (label == 0)]
    class_sizes = np.sum(class_masks, axis=1)[:, None]
    observed = (
        np.array(
            [
                inputs.transposed_times(mask)[: inputs.n_text_columns]
                for mask in class_masks
            ]
        )
        / _PRESENCE
    )
    expected = observed.sum(axis=0) * class_sizes / max(class_sizes.sum(), 1)
    g_statistic = 2 * (
        observed
        * np.log(
            np.divide(
                observed, expected, out=np.ones_like(observed), where=observed > 0
            )
        )
    ).sum(axis=0)
    is_shared = (np.rint(observed.sum(axis=0)[1::INPUTS_PER_FEATURE]) > 1).repeat(
        INPUTS_PER_FEATURE
    )
    scales = np.minimum(g_statistic / _FULL_EVIDENCE, 1) ** 2 * (
        is_shared & (observed[0] > expected[0])
    )
    return np.append(scales, np.ones(inputs.dense.shape[1]))


def _extract_feature_occurrences(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = PUNCTUATION_SPLITTER.split(texts, lower=True)
    lengths = words.ends - words.starts
    text_indices = counts_to_parent_indices(words.counts)
    # Invert whole-word hashes to distinguish them from prefixes with the same bytes.
    hashes = [~words.hashes()]
    parent_indices = [text_indices]
    for n_bytes in _PREFIX_BYTES:
        word_indices = np.flatnonzero(lengths >= n_bytes)
        hashes.append(
            hash_bytes(
                words.data,
                words.starts[word_indices],
                np.full(len(word_indices), n_bytes),
            )
        )
        parent_indices.append(text_indices[word_indices])
    return np.concatenate(hashes), np.concatenate(parent_indices), words.counts


def _distinct_features(texts: pa.Array) -> pa.Array:
    hashes, text_indices, _ = _extract_feature_occurrences(texts)
    order = np.lexsort((hashes, text_indices))
    hashes = hashes[order]
    text_indices = text_indices[order]
    is_first = is_run_start(hashes) | is_run_start(text_indices)
    return to_list_array(
        hashes[is_first].view(np.int64),
        np.searchsorted(text_indices[is_first], np.arange(len(texts) + 1)),
    )
