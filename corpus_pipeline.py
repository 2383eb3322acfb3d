"""Convert raw documents to token ids: filter toxic content, deduplicate, decontaminate, then tokenize.

Each stage takes a Spark session, the previous stage's output, and the directory containing `labels`
and `benchmark`. Every stage except the last returns the filtered documents with their schema unchanged.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.llm.bpe import encode_and_decode
from quayside.llm.corpus import DOC_ID, text_or_empty
from quayside.llm.decontamination import drop_contaminated
from quayside.llm.exact_dedup import drop_exact_duplicates
from quayside.llm.jaccard_join import drop_near_duplicates
from quayside.llm.queries import (
    RANK_FILE,
    TOXIC,
    bpe_digests,
    load,
    tokenizer_path,
    train_moderation_chain,
)
from quayside.llm.shingle_sets import SimilarityConfig
from quayside.session import start_session
from quayside.sources.parquet import CODEC
from quayside.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a moderation chain on the labelled documents and drop the documents it classifies as toxic."""
    return train_moderation_chain(docs, load(spark, sf_dir, "labels")).drop_toxic(
        docs, [TOXIC]
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per connected component of near-duplicates (80% Jaccard similarity, 5-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into little-endian 32-bit ids and flag whether the round trip is lossless."""
    is_lossless = col("decoded") == text_or_empty().cast("binary")
    encoded_df = encode_and_decode(docs, tokenizer_path(RANK_FILE))
    return encoded_df.select(
        DOC_ID, "n_tokens", *bpe_digests(), is_lossless.alias("is_lossless"), "id_bytes"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(start_session("corpus-pipeline"), args.tables).write.parquet(
        args.output, compression=CODEC
    )
