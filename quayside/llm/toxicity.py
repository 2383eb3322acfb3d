"""Toxicity scoring with a chain of linear classifiers (Read et al., "Classifier Chains", 2011).

Categories are predicted sequentially. Each classifier is a logistic regression on the text's words and
word prefixes and on the probabilities of all previous categories. It is trained on out-of-fold
probabilities, predicted by models that haven't seen the example, so the weights it gives to previous
classifiers reflect how well they perform on unseen text.

Spark handles sampling and feature extraction. The sparse feature matrix (eight bytes per feature present in
an example) is spooled to a local temporary file and read block by block during training. Features with weak
evidence are shrunk rather than dropped, and the number of features is not capped.
"""

import zlib
from array import array
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    broadcast,
    col,
    exists,
    exp,
    lit,
    pmod,
    transform,
    xxhash64,
)

from quayside.llm.arrays import to_list_array, is_run_start
from quayside.llm.corpus import (
    DOC_ID,
    TEXT,
    with_result_columns,
    unused_column_name,
    text_or_empty,
)
from quayside.llm.logistic import fit_logistic, sigmoid
from quayside.llm.shingle_sets import SimilarityConfig, distinct_shingles
from quayside.llm.word_features import (
    INPUTS_PER_FEATURE,
    SpooledBlocks,
    TextInputs,
    feature_rates,
    input_scales,
    shared_features,
)
from quayside.llm.workers import map_slices, apply_text_udf
from quayside.operators.columns import quoted
from quayside.operators.dedup import first_per_key
from quayside.sources import files
from quayside.sources.scratch import materialize

MAX_EXAMPLES = 20_000
N_FOLDS = 3

_L2_PENALTY = 1e-5

# Bytes of text per block of the feature matrix, sized so that intermediate arrays fit in the CPU cache.
_BLOCK_BYTES = 128 << 10
_BLOCK_TYPES = (np.int64, np.int32, np.float32)


@dataclass(frozen=True)
class ChainClassifier:
    """A logistic regression with one weight per text input and one per previous category in the chain."""

    bias: float
    text_weights: Sequence[float]
    earlier_weights: Sequence[float]

    def probability(
        self, text_margin: Column, previous_probs: Sequence[Column]
    ) -> Column:
        margin = sum(
            (
                weight * prob
                for weight, prob in zip(self.earlier_weights, previous_probs)
            ),
            text_margin + self.bias,
        )
        return 1 / (1 + exp(-margin))


@dataclass(frozen=True)
class ToxicityChain:
    """A classifier chain: categories in prediction order, sorted feature hashes, and one classifier per category."""

    categories: Sequence[str]
    features: Sequence[int]
    links: Sequence[ChainClassifier]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        max_examples: int = MAX_EXAMPLES,
        n_folds: int = N_FOLDS,
    ) -> "ToxicityChain":
        """Train the chain on `labels`, which has `doc_id` and a 0/1 column for each category.

        Up to `max_examples` labelled documents are sampled by id hash. A null label excludes the document
        from that category only. Rows with a null id are ignored, and duplicate ids resolve to the maximum
        text and labels. A category that is missing either class gets a constant probability: 0 if it has
        no positive examples, otherwise 1.
        """
        if not categories or n_folds < 2:
            raise ValueError("a chain needs a category and at least two folds")
        examples = _labelled_sample(docs, labels, categories, max_examples, n_folds)
        features = shared_features(examples)
        inputs, labels, folds = _collect_sample(examples, features, len(categories))

        # Column layout: text inputs, a constant for the bias, then one column per previous classifier.
        classifiers, bias_index, inputs = (
            [],
            inputs.n_columns,
            inputs.with_column(np.ones(inputs.n_rows)),
        )
        for label in labels:
            weights = array(
                "d", _train_classifier(inputs, label, np.ones(inputs.n_rows, bool))
            )
            classifiers.append(
                ChainClassifier(
                    weights[bias_index], weights[:bias_index], weights[bias_index + 1 :]
                )
            )
            if len(classifiers) < len(categories):
                fold_margins = [
                    inputs.times(_train_classifier(inputs, label, folds != holdout))
                    for holdout in range(n_folds)
                ]
                inputs = inputs.with_column(
                    sigmoid(np.array(fold_margins)[folds, np.arange(inputs.n_rows)])
                )
        return cls(list(categories), array("Q", features), classifiers)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `p_{category}` column per category. Rows are scored independently; null text is treated as empty."""
        return with_result_columns(docs, self._text_margins(), self._probabilities)

    def drop_toxic(
        self,
        docs: DataFrame,
        rejected_categories: Sequence[str],
        threshold: float = 0.5,
    ) -> DataFrame:
        """Drop rows whose probability exceeds `threshold` for any rejected category. Other rows are unchanged."""
        margins_col = unused_column_name(docs)
        probs = self._probabilities(col(margins_col))
        max_prob = array_max(
            F.array(
                lit(0.0), *(probs[f"p_{category}"] for category in rejected_categories)
            )
        )
        return (
            docs.withColumn(margins_col, self._text_margins())
            .filter(max_prob <= threshold)
            .drop(margins_col)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        def to_json_dict(fields: list[tuple[str, object]]) -> dict:
            return {
                name: list(value) if isinstance(value, array) else value
                for name, value in fields
            }

        files.write_json(spark, path, asdict(self, dict_factory=to_json_dict))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityChain":
        saved = files.read_json(spark, path)
        return cls(
            saved["categories"],
            saved["features"],
            [ChainClassifier(**params) for params in saved["links"]],
        )

    def _text_margins(self) -> Column:
        """Return an array column with the text features' contribution to each classifier's margin."""
        features = np.array(self.features, np.uint64)
        weights = np.array([classifier.text_weights for classifier in self.links])

        def compute_margins(texts: pa.Array) -> pa.Array:
            inputs = TextInputs(
                [feature_rates(texts, features)],
                len(features),
                np.empty((len(texts), 0)),
            )
            margins = np.column_stack(
                [inputs.times(text_weights) for text_weights in weights]
            )
            return to_list_array(
                margins.ravel().astype(np.float64),
                np.arange(len(texts) + 1) * len(weights),
            )

        return apply_text_udf(compute_margins, "array<double>", text_or_empty())

    def _probabilities(self, text_margins: Column) -> dict[str, Column]:
        """Evaluate the chain. Binding the probabilities to a lambda variable avoids recomputing them on each use."""

        def append_probability(index: int, acc: Column) -> Column:
            previous_probs = [acc[i] for i in range(index)]
            return array_append(
                acc, self.links[index].probability(text_margins[index], previous_probs)
            )

        probs = _empty_double_array()
        for index in range(len(self.links)):
            probs = transform(F.array(probs), partial(append_probability, index))[0]
        return {
            f"p_{category}": probs[index]
            for index, category in enumerate(self.categories)
        }


def _empty_double_array() -> Column:
    return F.array().cast("array<double>")


def _labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int,
    n_folds: int,
) -> DataFrame:
    """Return a materialized training sample with `doc_id`, `text`, `labels` and `fold`.

    Exact and near duplicates with the same labels are deduplicated. Otherwise every word of a heavily
    duplicated text would look predictive, and data would leak between folds.
    """
    label_array = F.array(
        *(F.max(col(quoted(category)).cast("double") > 0) for category in categories)
    )
    sampled_labels = (
        labels.groupBy(DOC_ID)
        .agg(label_array.alias("labels"))
        .filter(exists("labels", lambda label: label.isNotNull()))
        .join(docs.select(DOC_ID), DOC_ID, "left_semi")
        .orderBy(xxhash64(DOC_ID), DOC_ID)
        .limit(max_examples)
    )
    texts = docs.select(DOC_ID, text_or_empty().alias(TEXT)).join(
        broadcast(sampled_labels), DOC_ID
    )
    examples = texts.groupBy(DOC_ID, "labels").agg(F.max(TEXT).alias(TEXT))
    examples = examples.withColumn(
        "family", apply_text_udf(_min_shingle_hash, "bigint", col(TEXT))
    )
    fold = pmod(xxhash64("family"), n_folds).cast("int")
    return materialize(
        first_per_key(examples, ["family", "labels"], [DOC_ID]).withColumn("fold", fold)
    )


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    """Compute a single-value MinHash per text. Most near duplicates get the same value."""
    hashes, text_indices = distinct_shingles(texts, SimilarityConfig.shingle_words)
    min_hashes = np.zeros(len(texts), np.uint64)
    min_hashes[text_indices[is_run_start(text_indices)]] = hashes[
        is_run_start(text_indices)
    ]
    return pa.array(min_hashes.view(np.int64))


def _collect_sample(
    examples: DataFrame, features: np.ndarray, n_categories: int
) -> tuple[TextInputs, np.ndarray, np.ndarray]:
    """Collect the feature matrix, per-category labels (NaN for null) and folds, ordered by document id."""
    label_rows = sorted(examples.select(DOC_ID, "labels", "fold").collect())
    texts = examples.select(DOC_ID, TEXT).orderBy(DOC_ID)
    extract_rates = partial(_extract_feature_rates, features=features)
    blocks_df = map_slices(
        texts,
        extract_rates,
        "counts binary, features binary, rates binary",
        _BLOCK_BYTES,
    )
    # Fetch compressed blocks one partition at a time, so the JVM never holds the whole matrix.
    block_rows = blocks_df.toLocalIterator()
    blocks = SpooledBlocks(
        tuple(map(np.frombuffer, map(zlib.decompress, row), _BLOCK_TYPES))
        for row in block_rows
    )
    labels = np.array([row.labels for row in label_rows], np.float64).reshape(
        -1, n_categories
    )
    folds = np.array([row.fold for row in label_rows], np.int64)
    return (
        TextInputs(blocks, len(features), np.empty((len(label_rows), 0))),
        labels.T,
        folds,
    )


def _extract_feature_rates(
    batch: pa.RecordBatch, features: np.ndarray
) -> pa.RecordBatch:
    parts = zip(feature_rates(batch[TEXT], features), _BLOCK_TYPES)
    columns = [[zlib.compress(part.astype(dtype), level=1)] for part, dtype in parts]
    return pa.record_batch(columns, ["counts", "features", "rates"])


def _train_classifier(
    inputs: TextInputs, label: np.ndarray, row_mask: np.ndarray
) -> np.ndarray:
    """Return one weight per input. Both the input scales and the fit use only the rows in `row_mask`."""
    return _fit_link(inputs, label, row_mask, input_scales(inputs, label, row_mask))


def _fit_link(
    inputs: TextInputs, label: np.ndarray, row_mask: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Fit one weight per input on the labelled rows in `row_mask`.

    If the previous classifiers' outputs alone predict all of these rows correctly, the text weights are zero.
    """
    row_mask = row_mask & ~np.isnan(label)
    bias_index = inputs.n_text_columns
    if len(set(label[row_mask])) < 2:
        return np.where(
            np.arange(inputs.n_columns) == bias_index,
            np.inf if label[row_mask].any() else -np.inf,
            0.0,
        )
    dense_inputs = TextInputs([], 0, inputs.dense)
    weights = fit_logistic(
        dense_inputs, label, row_mask, scales[bias_index:], _L2_PENALTY
    )
    if np.array_equal(dense_inputs.times(weights)[row_mask] > 0, label[row_mask]):
        return np.append(np.zeros(bias_index), weights)

    # Features with a zero scale always get a zero weight, so exclude them from the fit.
    feature_mask = scales[:bias_index].reshape(-1, INPUTS_PER_FEATURE).any(axis=1)
    column_mask = np.append(
        feature_mask.repeat(INPUTS_PER_FEATURE), np.ones(dense_inputs.n_columns, bool)
    )
    weights = np.zeros(inputs.n_columns)
    selected_inputs = inputs.narrowed(row_mask, feature_mask)
    weights[column_mask] = fit_logistic(
        selected_inputs, label, row_mask, scales[column_mask], _L2_PENALTY
    )
    return weights
