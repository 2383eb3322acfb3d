"""An n-gram language model with interpolated, modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end-of-sequence (EOS) token appended. A
beginning-of-sequence (BOS) marker is prepended as context only. No pruning is applied.

Each order is counted in one shuffle, highest order first, and stored as sorted hash arrays. Lower orders
need sums over the distinct n-grams of the next higher order. Each occurrence of such an n-gram contributes
1 / count, so all statistics are additive: tasks pre-aggregate them before the shuffle, and the occurrences
of a word or context are never collected in a single task, however frequent it is.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    BASE,
    distinct_hashes,
    mix64,
    counts_to_parent_indices,
    concat_ranges,
)
from quayside.llm.corpus import TEXT, with_result_columns, text_or_empty
from quayside.llm.exchange import (
    Exchange,
    Chunks,
    bucket_bits,
    materialize_and_clean_shuffles,
)
from quayside.llm.hash_arrays import HashArrays
from quayside.llm.words import WHITESPACE_SPLITTER
from quayside.llm.workers import apply_text_udf, to_struct_array
from quayside.sources import files

ORDER = 3

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Indices of the statistics stored per n-gram. The adjusted count is the number of distinct preceding tokens,
# or the raw count if there can be none; the highest order stores only that. The other four describe the n-gram
# as a context: the sum of its continuations' adjusted counts, and how many of those are 1, 2 and 3+.
_ADJUSTED = 0
_CONTEXT_TOTAL = 1
_CONTINUATIONS = slice(2, 5)
_COUNT = -1
_N_STATISTICS = 6

_BEGIN, _END = mix64(np.array([1, 2]))
_SUMMARY_COLUMNS = (
    "n_different",
    "n_occurrences",
    "adjusted_total",
    "ones",
    "twos",
    "threes",
    "fours",
)
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, unigram_score double, score double"
_SCORING_BATCH_BYTES = 3 << 20

# Each lookup batch touches every file, so keep the file count low. Beyond 2 ** 9 files, each holds up to
# 2 ** 5 shuffle buckets, which is about 100 MB.
_FEW_FILES_BITS = 9
_BUCKETS_PER_FILE_BITS = 5


@dataclass(frozen=True)
class KneserNeyModel:
    """The location of a model's hash arrays, plus its summary statistics. `discounts` is ordered from unigrams up."""

    address: str
    bits: int
    discounts: Sequence[Sequence[float]]
    n_tokens: int
    n_types: int
    unigram_total: int
    unigram_continuations: Sequence[int]

    @classmethod
    def train(
        cls, docs: DataFrame, model_dir: str, order: int = ORDER
    ) -> "KneserNeyModel":
        """Count all n-grams and save the model to `model_dir`, which must be accessible to the executors.

        Every row is counted regardless of its ID, and a null or empty text is a single EOS token. A model
        trained on no rows assigns probability 1 to every text.
        """
        if order < 1:
            raise ValueError(f"the order must be at least 1, not {order}")
        spark = docs.sparkSession
        texts = docs.select(text_or_empty().alias(TEXT))
        # Use a unique subdirectory, since workers may still have an earlier model from this directory memory-mapped.
        address = f"{files.qualify_path(spark, model_dir)}/arrays-{uuid.uuid4().hex}"
        shuffle_bits = bucket_bits(texts)
        shard_bits = max(
            min(shuffle_bits, _FEW_FILES_BITS), shuffle_bits - _BUCKETS_PER_FILE_BITS
        )
        tables = _tables(address, shard_bits, order)
        summaries = [
            _count_order(texts, tables, n, shuffle_bits) for n in range(order, 0, -1)
        ][::-1]
        unigrams = summaries[0]
        model = cls(
            address,
            shard_bits,
            discounts=[
                estimate_discounts(row.ones, row.twos, row.threes, row.fours)
                for row in summaries
            ],
            n_tokens=unigrams.n_occurrences,
            n_types=unigrams.n_different,
            unigram_total=unigrams.adjusted_total,
            unigram_continuations=[
                unigrams.ones,
                unigrams.twos,
                unigrams.n_different - unigrams.ones - unigrams.twos,
            ],
        )
        files.write_json(spark, f"{model_dir}/model.json", asdict(model))
        return model

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "KneserNeyModel":
        metadata = files.read_json(spark, f"{model_dir}/model.json")
        return cls(
            **metadata
            | {
                "address": f"{files.qualify_path(spark, model_dir)}/{metadata['address'].rpartition('/')[2]}"
            }
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `n_tokens`, `n_known` (in-vocabulary tokens), `score` (log10 probability) and `perplexity`.

        `unigram_score` is a baseline log10 probability from add-one smoothed unigram counts. All out-of-vocabulary
        words share one extra type. Rows are scored independently, and a null or empty text is a single EOS token.
        """

        def to_columns(scores: Column) -> dict[str, Column]:
            columns = {
                name: scores[name]
                for name in ("n_tokens", "n_known", "unigram_score", "score")
            }
            return columns | {
                "perplexity": F.pow(10.0, -scores["score"] / scores["n_tokens"])
            }

        scores = apply_text_udf(
            self._score_texts,
            _SCORES_SCHEMA,
            text_or_empty(),
            n_bytes=_SCORING_BATCH_BYTES,
        )
        return with_result_columns(docs, scores, to_columns)

    def _score_texts(self, texts: pa.Array) -> pa.StructArray:
        """Score texts, starting from the uniform distribution and interpolating each order whose context is known."""
        order = len(self.discounts)
        n_symbols, positions, hashes = _hash_ngrams(texts, order)
        probability = np.full(len(positions), 1 / (self.n_types + 1))
        total = np.float64(self.unigram_total)
        backoff_mass = np.dot(self.unigram_continuations, self.discounts[0])
        for n, table in enumerate(_tables(self.address, self.bits, order), start=1):
            stats = table.look_up(hashes[n - 1])
            if n == 1:
                unigram_counts = stats[:, _COUNT].copy()
            adjusted = stats[:, _ADJUSTED].astype(np.int64)
            discounted = adjusted - np.take(
                [0, *self.discounts[n - 1]], adjusted, mode="clip"
            )
            np.divide(
                discounted + backoff_mass * probability,
                total,
                out=probability,
                where=(total > 0) & (positions >= n - 1),
            )
            if n < order:
                total = np.roll(stats[:, _CONTEXT_TOTAL], 1)
                backoff_mass = np.roll(stats[:, _CONTINUATIONS] @ self.discounts[n], 1)

        def sum_by_document(values: np.ndarray) -> np.ndarray:
            return np.bincount(
                counts_to_parent_indices(n_symbols), values * (positions > 0)
            )

        return to_struct_array(
            n_tokens=n_symbols - 1,
            n_known=sum_by_document(unigram_counts > 0).astype(np.int64),
            unigram_score=sum_by_document(
                np.log10((unigram_counts + 1) / (self.n_tokens + self.n_types + 1))
            ),
            score=sum_by_document(np.log10(probability)),
        )


def estimate_discounts(*counts_of_counts: int) -> list[float]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams with each adjusted count from 1 to 4."""
    if all(counts_of_counts):
        ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        discounts = [
            k - (k + 1) * ratio * counts_of_counts[k] / counts_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return list(FALLBACK_DISCOUNTS)


def _tables(address: str, shard_bits: int, order: int) -> list[HashArrays]:
    """Return the hash arrays for each order. The unigram table is small, so it stores full hashes."""
    return [
        HashArrays(
            f"{address}/{n}-grams",
            shard_bits,
            1 if n == order else _N_STATISTICS,
            stored_bits=64 if n == 1 else 32,
        )
        for n in range(1, order + 1)
    ]


def _hash_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return symbol counts per text, symbol positions, and for each n the hash of the n-gram ending at each position.

    BOS is at position 0. N-gram hashes are valid from position n - 1 onward; earlier values are meaningless.
    """
    words = WHITESPACE_SPLITTER.split(texts, lower=True)
    n_symbols = words.counts + 2
    positions = concat_ranges(0, n_symbols)
    symbols = np.where(positions == 0, _BEGIN, _END)
    symbols[(positions > 0) & (np.roll(positions, -1) > 0)] = words.hashes()
    hashes = [symbols]
    while len(hashes) < order:
        hashes.append(mix64(np.roll(hashes[-1], 1) * BASE + symbols))
    return n_symbols, positions, hashes


def _count_order(
    texts: DataFrame, tables: Sequence[HashArrays], n: int, shuffle_bits: int
) -> Row:
    """Count and write the n-grams of order `n` and return their summary. Higher orders must already be written."""
    table = tables[n - 1]
    exchange = Exchange(
        np.dtype([("hash", "<u8"), ("sums", "<f4", (table.width,))]), shuffle_bits
    )

    def pre_aggregate(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        hashes, contributions = _ngram_contributions(
            batch[TEXT], n, tables[n] if n < len(tables) else None
        )
        unique_hashes, inverse = distinct_hashes(hashes)
        records = np.empty(len(unique_hashes), exchange.dtype)
        records["hash"] = unique_hashes
        for stat_index, weights in enumerate(contributions):
            records["sums"][:, stat_index] = np.bincount(
                inverse, weights, len(unique_hashes)
            )
        return records, unique_hashes

    packed = exchange.send(texts, pre_aggregate).union(
        exchange.empty_buckets(texts.sparkSession)
    )
    schema = ", ".join(f"{name} bigint" for name in _SUMMARY_COLUMNS)
    run_bits = shuffle_bits - table.bits
    write_shard = partial(_write_shard, table=table, n_buckets=1 << run_bits)
    summaries = exchange.receive_runs(packed, run_bits, write_shard, schema)
    return (
        materialize_and_clean_shuffles(summaries)
        .agg(*(F.sum(name).alias(name) for name in _SUMMARY_COLUMNS))
        .first()
    )


def _ngram_contributions(
    texts: pa.Array, n: int, higher_order_table: HashArrays | None
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the hash of every n-gram occurrence and its contribution to each stored statistic."""
    _, positions, hashes = _hash_ngrams(texts, n + 1 if higher_order_table else n)
    is_valid = positions >= n - 1
    is_token = positions > 0
    if higher_order_table is None:
        return hashes[-1][is_valid], [is_token[is_valid]]
    stats = higher_order_table.look_up(hashes[-1])
    has_higher_order = positions >= n
    weights = has_higher_order / np.maximum(stats[:, _COUNT], 1)
    # An n-gram is the context of the (n + 1)-gram that ends at the next position.
    next_weights = np.roll(weights, -1)
    next_adjusted = np.roll(stats[:, _ADJUSTED], -1)
    continuations = (
        next_weights * (np.minimum(next_adjusted, 3) == k) for k in (1, 2, 3)
    )
    contributions = (
        np.where(has_higher_order, weights, is_token),
        next_weights * next_adjusted,
        *continuations,
        is_token,
    )
    return hashes[-2][is_valid], [values[is_valid] for values in contributions]


def _write_shard(
    shard: int, buckets: Iterator[Chunks], table: HashArrays, n_buckets: int
) -> pa.RecordBatch:
    """Write one shard file and return a summary row for each of its buckets."""
    summaries = []

    def count_and_summarize(chunks: Chunks) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts = _count_bucket(chunks)
        adjusted = counts[:, _ADJUSTED]
        counts_of_counts = ((adjusted == k).sum() for k in (1, 2, 3, 4))
        summaries.append(
            (
                np.count_nonzero(adjusted),
                counts[:, _COUNT].sum(),
                adjusted.sum(),
                *counts_of_counts,
            )
        )
        return hashes, counts

    table.write(shard, map(count_and_summarize, buckets), n_buckets)
    return pa.record_batch(list(np.array(summaries, np.int64).T), _SUMMARY_COLUMNS)


def _count_bucket(chunks: Chunks) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate chunks incrementally and return the distinct hashes in ascending order with their statistics."""
    parts = []
    for chunk in chunks:
        parts.append((chunk["hash"], chunk["sums"]))
        if sum(len(hashes) for hashes, _ in parts) > 2 * len(parts[0][0]):
            parts = [_sum_by_hash(parts)]
    hashes, sums = _sum_by_hash(parts)
    return hashes, np.rint(sums)


def _sum_by_hash(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge (hashes, sums) partial aggregates into one pair, with distinct hashes in ascending order."""
    hashes, sums = map(np.concatenate, zip(*parts))
    unique_hashes, inverse = distinct_hashes(hashes)
    return (
        unique_hashes,
        np.array(
            [np.bincount(inverse, column, len(unique_hashes)) for column in sums.T],
            np.float64,
        ).T,
    )
