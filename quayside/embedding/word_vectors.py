"""An encoder that averages word vectors using a join and an aggregation."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    count,
    explode_outer,
    forall,
    lit,
    lower,
    regexp_extract_all,
    size,
    xxhash64,
)

from quayside.embedding.encoder import EMBEDDING, MAX_TOKENS, TEXT
from quayside.errors import require_columns
from quayside.functions.arrays import zeros
from quayside.functions.numbers import finite_or_null
from quayside.operators.joins import lookup_join
from quayside.operators.vectors import mean_vector
from quayside.sources.parquet import read_table

_TOKEN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class WordVectorEncoder:
    """Embeds a text as the unnormalised mean of its in-vocabulary word vectors, or zeros if there are none.

    Tokens are the alphanumeric sequences in the lower-cased text. `max_tokens` is the encoder's
    context length, as in a sentence model. The vocabulary has one `token_vector` per `token_text`;
    entries that don't have exactly `width` values, all finite, are treated as out-of-vocabulary.
    """

    vocabulary: DataFrame
    width: int = 32
    max_tokens: int = MAX_TOKENS

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, width: int = 32
    ) -> "WordVectorEncoder":
        vocabulary = read_table(spark, path)
        require_columns(vocabulary.columns, ["token_text", "token_vector"], path)
        return cls(vocabulary, width)

    @cached_property
    def identity(self) -> str:
        (digest,) = self.vocabulary.agg(
            bit_xor(xxhash64("token_text", "token_vector"))
        ).first()
        return (
            f"word vectors {(digest or 0) % (1 << 64):016x}, {self.max_tokens} tokens"
        )

    def known_words(self) -> DataFrame:
        is_finite = forall(
            "token_vector", lambda element: finite_or_null(element).isNotNull()
        )
        valid_df = self.vocabulary.filter(
            (size("token_vector") == self.width) & is_finite
        )
        return valid_df.select("token_text", "token_vector")

    def encode(self, texts: DataFrame) -> DataFrame:
        """Add `n_known` (the in-vocabulary token count) and `embedding`."""
        words = F.slice(
            regexp_extract_all(lower(TEXT), lit(_TOKEN), 0), 1, self.max_tokens
        )
        tokens = texts.select(
            "*", explode_outer(words).alias("token_text"), lit(1).alias("once")
        )
        return (
            lookup_join(tokens, self.known_words(), ["token_text"], is_dense=True)
            .groupBy(*texts.columns)
            .agg(
                count("token_vector").cast("int").alias("n_known"),
                coalesce(
                    mean_vector("token_vector", "once", self.width), zeros(self.width)
                ).alias(EMBEDDING),
            )
        )
