import re
import sys
from collections import Counter
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from quayside.embedding.encoder import embed_columns
from quayside.embedding.sentence_model import ModelEncoder, sentence_encoder
from quayside.embedding.word_vectors import WordVectorEncoder
from quayside.jobs.work_units import UnitEmbedding
from quayside.operators.vectors import expand_vectors, mean_vector
from quayside.queries.embedding import WIDE_JOIN_VECTORS_SQL, wide_join_embed_resume
from quayside.schema import TEXT_COLUMNS
from quayside.session import create_local_dataframe
from quayside.sources.parquet import write_table
from tests.compare import assert_matches_sql, get_file_mtimes

WORD_VECTORS = {"sal": [1.0, 0.0], "mar": [0.0, 4.0], "aplica": [2.0, 2.0]}


@pytest.fixture
def encoder(spark):
    return WordVectorEncoder(
        create_local_dataframe(
            spark, WORD_VECTORS.items(), "token_text string, token_vector array<float>"
        ),
        width=2,
    )


@pytest.fixture
def fact(spark):
    schema = "file_year int, id_carga bigint, " + ", ".join(
        f"{name} string" for name in TEXT_COLUMNS
    )
    return create_local_dataframe(
        spark,
        [(2019, 1, "sal", None, "mar", ""), (2020, 1, "mar", "sal", "sal", "mar")],
        schema,
    )


def collect_embeddings(spark, encoder, texts):
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(embed_columns(df, {"text": "vector"}, encoder).collect())


def test_averages_word_vectors_over_in_vocabulary_words(spark, encoder):
    expected = {
        "SAL, sal; sal-mar?": [0.75, 1.0],
        "sal unknown": [1.0, 0.0],
        "x " * 256 + "sal": [0, 0],
        None: [0, 0],
    }
    assert collect_embeddings(spark, encoder, expected) == expected


def test_model_encodes_each_distinct_text_once_and_respects_batch_size(spark):
    n_encoded = spark.sparkContext.accumulator(0)

    def fake_model(texts):
        n_encoded.add(len(texts))
        return np.array([[len(text), len(texts) <= 4] for text in texts])

    texts = ["x" * (i % 100) for i in range(1000)]
    vectors = collect_embeddings(
        spark, ModelEncoder("lengths", lambda: fake_model, 2, batch_size=4), texts
    )
    assert vectors == {text: [len(text), 1] for text in texts}
    assert n_encoded.value == 100


def test_rejects_model_with_wrong_embedding_dimension(spark):
    with pytest.raises(Exception, match="width 3"):
        collect_embeddings(
            spark,
            ModelEncoder("zeros", lambda: lambda texts: np.zeros((len(texts), 2)), 3),
            ["sal"],
        )


def test_onnx_mean_pooling_excludes_padding(spark, tmp_path, monkeypatch):
    tokenizer = Tokenizer(
        models.WordLevel({"[PAD]": 0, "sal": 1, "mar": 2}, unk_token="[PAD]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    (tmp_path / "model.onnx").touch()
    # Stub the inference session to return a fixed hidden state for each token.
    hidden_states = np.array([[9.0, 9.0], WORD_VECTORS["sal"], WORD_VECTORS["mar"]])
    fake_session = SimpleNamespace(
        get_inputs=lambda: [SimpleNamespace(name="input_ids")],
        run=lambda _, inputs: [hidden_states[inputs["input_ids"]]],
    )
    monkeypatch.setattr("onnxruntime.InferenceSession", lambda *_: fake_session)
    expected = {
        "sal": [1.0, 0.0],
        "sal mar": [0.5, 2.0],
        "sal " * 256 + "mar": [1.0, 0.0],
        "": [0.0, 0.0],
    }
    encoder = sentence_encoder(spark, tmp_path.as_uri(), 2)
    (tmp_path / "tokenizer.json").write_text("Only the shipped copy may be read.")
    assert (
        encoder.load_model()(list(expected)).tolist() == list(expected.values())
        and encoder.batch_size == 128
    )
    assert encoder.identity != sentence_encoder(spark, str(tmp_path), 2).identity


def test_sentence_transformer_is_distributed_and_configured(
    spark, tmp_path, monkeypatch
):
    # Mock the package and create a fake model directory.
    mock_package = Mock()
    monkeypatch.setitem(sys.modules, "sentence_transformers", mock_package)
    (tmp_path / "1_Pooling").mkdir()
    (tmp_path / "1_Pooling" / "config.json").write_text("{}")

    encoder = sentence_encoder(spark, tmp_path.as_uri(), 2)
    encoder.load_model()(["sal"] * encoder.batch_size)
    (model_dir,), model = (
        mock_package.SentenceTransformer.call_args.args,
        mock_package.SentenceTransformer.return_value,
    )
    assert (
        Path(model_dir) != tmp_path
        and Path(model_dir, "1_Pooling", "config.json").read_text() == "{}"
    )
    assert model.max_seq_length == 256
    assert model.encode.call_args.kwargs == {
        "batch_size": 128,
        "normalize_embeddings": False,
    }


def test_model_batch_size_defaults_to_128(spark):
    encoder = ModelEncoder(
        "batch sizes", lambda: lambda texts: np.full((len(texts), 1), len(texts)), 1
    )
    n_texts = 300 * spark.sparkContext.defaultParallelism
    assert max(
        collect_embeddings(spark, encoder, map(str, range(n_texts))).values()
    ) == [128]


def test_mean_vectors_skip_nulls_and_expand_to_columns(spark):
    rows = [(1, [1.0, 5.0], 1), (1, [3.0, 5.0], 3), (1, None, 9), (2, None, 1)]
    df = create_local_dataframe(spark, rows, "key int, v array<float>, w int")
    means_df = df.groupBy("key").agg(mean_vector("v", "w", 2).alias("v"))
    expanded_df = expand_vectors(means_df, ["v", "absent"])
    assert (expanded_df.columns, sorted(expanded_df.collect())) == (
        ["key", "v_0", "v_1"],
        [(1, 2.5, 5.0), (2, None, None)],
    )


def test_work_units_preserve_duplicates_and_ignore_source_changes_on_resume(
    spark, encoder, tmp_path
):
    df = create_local_dataframe(spark, [("sal",)] * 7, "text string")
    job = UnitEmbedding(spark, str(tmp_path), "text", n_units=3, units_per_commit=1)
    assert job.run(df, encoder, last_unit=1) == [1]
    assert job.run(df.limit(0), encoder) == [2, 3]
    mtimes_before_rerun = get_file_mtimes(tmp_path)
    assert (
        job.run(df, encoder) == [] and get_file_mtimes(tmp_path) == mtimes_before_rerun
    )
    assert Counter((row.unit_no, row.run_no) for row in job.read().collect()) == {
        (1, 1): 3,
        (2, 2): 2,
        (3, 2): 2,
    }


def test_wide_join_is_fully_embedded_in_fifty_work_units(spark, awkward_dir):
    stored_df = wide_join_embed_resume(spark, awkward_dir)
    assert_matches_sql(
        stored_df.drop("unit_no", "run_no"), WIDE_JOIN_VECTORS_SQL, awkward_dir
    )
    unit_size, remainder = divmod(stored_df.count(), 50)
    expected = [
        (unit, 1 if unit <= 20 else 2, unit_size + (unit <= remainder))
        for unit in range(1, 51)
    ]
    assert sorted(stored_df.groupBy("unit_no", "run_no").count().collect()) == expected
