"""Encoders that run a pretrained model inside Spark's Python workers.

Model loaders are closures, so they are serialized by value and import their dependencies on the workers.
A model folder can be on any storage that Spark can read, and is distributed to the executors from there.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark import SparkFiles
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import ArrayType, FloatType

from quayside.embedding.encoder import EMBEDDING, MAX_TOKENS, TEXT
from quayside.sources import files
from quayside.sources.shipping import distribute_folder

BATCH_SIZE = 128

Model = Callable[[list[str]], np.ndarray]


@dataclass(frozen=True)
class ModelEncoder:
    """Encoder backed by any function that maps a list of texts to a matrix with `width` columns.

    `load_model` is called once per worker, and the texts are repartitioned across all workers. `identity`
    must change whenever the model does.
    """

    identity: str
    load_model: Callable[[], Model]
    width: int
    batch_size: int = BATCH_SIZE

    def encode(self, texts: DataFrame) -> DataFrame:
        load_model, width = self.load_model, self.width

        def make_predict_fn() -> Callable[[np.ndarray], np.ndarray]:
            model = load_model()

            def encode_batch(batch: np.ndarray) -> np.ndarray:
                vectors = np.asarray(
                    model(batch.reshape(-1).tolist()), dtype=np.float32
                )
                if vectors.shape != (batch.size, width):
                    raise ValueError(
                        f"expected {batch.size} vectors of width {width}, got shape {vectors.shape}"
                    )
                return vectors

            return encode_batch

        embed_udf = predict_batch_udf(
            make_predict_fn,
            return_type=ArrayType(FloatType()),
            batch_size=self.batch_size,
        )
        n_partitions = texts.sparkSession.sparkContext.defaultParallelism
        # Repartition by a hash. Spark would optimize away a repartition on the text column as redundant
        # and coalesce the small input into a single task.
        return texts.repartition(n_partitions, xxhash64(TEXT)).withColumn(
            EMBEDDING, embed_udf(TEXT)
        )


def sentence_encoder(spark: SparkSession, model: str, width: int) -> ModelEncoder:
    """Build an ONNX encoder if `model` is a folder with an ONNX export, otherwise a sentence-transformers encoder."""
    build_encoder = (
        onnx_sentence_model
        if files.exists(spark, f"{model}/model.onnx")
        else sentence_transformer
    )
    return build_encoder(spark, model, width)


def sentence_transformer(
    spark: SparkSession,
    model: str,
    width: int,
    device: str | None = None,
    max_tokens: int = MAX_TOKENS,
) -> ModelEncoder:
    """Build an encoder using sentence-transformers, which must be installed on the executors.

    `model` is a folder, or a model name that the package resolves on each executor. Embeddings aren't normalised.
    """
    distributed_dir = (
        distribute_folder(spark, model) if files.exists(spark, model) else None
    )

    def load_model() -> Model:
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as error:
            raise ImportError(
                "install sentence-transformers on the executors, or use an ONNX export"
            ) from error
        transformer = SentenceTransformer(
            SparkFiles.get(distributed_dir) if distributed_dir else model, device=device
        )
        transformer.max_seq_length = max_tokens
        return lambda texts: transformer.encode(
            texts, batch_size=len(texts), normalize_embeddings=False
        )

    version = _content_digest(spark, model) if distributed_dir else model
    return ModelEncoder(
        f"sentence transformer {version}, {max_tokens} tokens", load_model, width
    )


def onnx_sentence_model(
    spark: SparkSession, folder: str, width: int, max_tokens: int = MAX_TOKENS
) -> ModelEncoder:
    """Encodes with a sentence model exported as `model.onnx` and `tokenizer.json`.

    A text's vector is the mean of its tokens' output states, not normalised.
    """
    for name in ("model.onnx", "tokenizer.json"):
        files.require_path(spark, f"{folder}/{name}", "a part of the sentence model")
    distributed_dir = distribute_folder(spark, folder)

    def load_model() -> Model:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(
            SparkFiles.get(f"{distributed_dir}/tokenizer.json")
        )
        tokenizer.enable_truncation(max_tokens)
        tokenizer.enable_padding(pad_id=(tokenizer.padding or {}).get("pad_id", 0))
        options = onnxruntime.SessionOptions()
        # Spark already runs one worker per core.
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            SparkFiles.get(f"{distributed_dir}/model.onnx"), options
        )

        def encode(texts: list[str]) -> np.ndarray:
            encodings = tokenizer.encode_batch(texts)
            input_ids = np.array(
                [encoding.ids for encoding in encodings], dtype=np.int64
            )
            mask = np.array(
                [encoding.attention_mask for encoding in encodings], dtype=np.int64
            )
            inputs = {
                "input_ids": input_ids,
                "attention_mask": mask,
                "token_type_ids": np.zeros_like(input_ids),
            }
            hidden_states = session.run(
                None, {spec.name: inputs[spec.name] for spec in session.get_inputs()}
            )[0]
            return (hidden_states * mask[:, :, None]).sum(axis=1) / np.maximum(
                mask.sum(axis=1, keepdims=True), 1
            )

        return encode

    return ModelEncoder(
        f"ONNX model {_content_digest(spark, folder)}, {max_tokens} tokens",
        load_model,
        width,
    )


def _content_digest(spark: SparkSession, folder: str) -> str:
    """Hash the contents of all files in `folder`, independently of their paths."""
    return format(
        sum(
            int(files.sha256(spark, file), 16)
            for file in files.list_files_recursively(spark, folder).values()
        ),
        "x",
    )
