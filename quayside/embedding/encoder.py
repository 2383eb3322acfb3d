"""The text encoder protocol and helpers for embedding text columns in large DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, count, explode, lit

from quayside.errors import MixedEncodersError
from quayside.operators.joins import lookup_join
from quayside.sources.scratch import materialize

TEXT = "source_text"
EMBEDDING = "embedding"

# The context length of the encoders.
MAX_TOKENS = 256


class Encoder(Protocol):
    """Maps texts to fixed-width embeddings. Encoders with the same `identity` produce the same embeddings."""

    identity: str
    width: int

    def encode(self, texts: DataFrame) -> DataFrame:
        """Add an `embedding` float array column. Input rows must be distinct, with a non-null `source_text`."""


def get_encoder_metadata(encoder: Encoder) -> dict[str, Any]:
    """Return the encoder metadata recorded in the completion marker of stored embeddings."""
    return {"encoder": encoder.identity, "width": encoder.width}


def require_same_encoder(
    encoder: Encoder, markers: Iterable[Mapping[str, Any]], store_path: str
) -> None:
    """Raise `MixedEncodersError` if a marker records a different encoder, as the embeddings aren't comparable."""
    for marker in markers:
        if not get_encoder_metadata(encoder).items() <= marker.items():
            raise MixedEncodersError(
                f"{store_path} holds vectors of {marker.get('encoder', 'an unknown encoder')}, not of {encoder.identity};"
                " embed everything anew or use another folder"
            )


def count_texts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each distinct text in `columns` as `n_uses`, treating null as an empty string."""
    texts = array(*(coalesce(name, lit("")) for name in columns))
    return (
        df.select(explode(texts).alias(TEXT))
        .groupBy(TEXT)
        .agg(count("*").alias("n_uses"))
    )


def encode_distinct(
    df: DataFrame, columns: Sequence[str], encoder: Encoder
) -> DataFrame:
    """Encode each distinct text once and return a materialized text-to-embedding lookup table."""
    return materialize(
        encoder.encode(count_texts(df, columns).select(TEXT)).select(TEXT, EMBEDDING)
    )


def look_up_vectors(
    df: DataFrame, embeddings: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Join embeddings onto `df`. `column_mapping` maps each text column to its output vector column."""
    for text_column, vector_column in column_mapping.items():
        keyed_df = df.withColumn(TEXT, coalesce(text_column, lit("")))
        lookup_df = embeddings.withColumnRenamed(EMBEDDING, vector_column)
        df = lookup_join(keyed_df, lookup_df, [TEXT], is_dense=True).drop(TEXT)
    return df


def embed_columns(
    df: DataFrame, column_mapping: Mapping[str, str], encoder: Encoder
) -> DataFrame:
    """Encode the text columns in `column_mapping` and add their embeddings to `df`."""
    return look_up_vectors(
        df, encode_distinct(df, list(column_mapping), encoder), column_mapping
    )
