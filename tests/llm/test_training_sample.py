"""Test the memory usage of the training sample, using synthetic texts and labels."""

import tracemalloc

import numpy as np

from quayside.llm import toxicity
from quayside.llm.word_features import shared_features
from quayside.session import create_local_dataframe
from tests.llm.samples import make_random_text


def test_sample_feature_matrix_is_not_held_in_memory(spark):
    rows = [
        (doc_id, make_random_text(doc_id, 1500, vocabulary=5000), [True], 0)
        for doc_id in range(400)
    ]
    examples = create_local_dataframe(
        spark, rows, "doc_id bigint, text string, labels array<boolean>, fold int"
    )
    features = shared_features(examples)
    tracemalloc.start()
    try:
        inputs, _, _ = toxicity._collect_sample(examples, features, 1)
        submatrix = inputs.narrowed(
            np.ones(len(rows), bool), np.ones(len(features), bool)
        )
        allocated_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert allocated_bytes < sum(
        array.nbytes for block in inputs.blocks for array in block
    )
    weights = np.arange(inputs.n_columns, dtype=np.float64)
    assert inputs.times(weights).all() and np.array_equal(
        inputs.times(weights), submatrix.times(weights)
    )
