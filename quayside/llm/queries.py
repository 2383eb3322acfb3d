"""Predefined corpus queries that take a session and a directory containing `documents`, `labels` and `benchmark`.

Each query applies one operator to all documents and returns one row per document, with digests in place of
texts and ids. Queries that can be expressed in SQL are followed by their DuckDB equivalent. Tokenizer
files are read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    btrim,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
)

from quayside.llm.bpe import encode_and_decode
from quayside.llm.corpus import DOC_ID, TEXT, text_or_empty
from quayside.llm.decontamination import find_contamination
from quayside.llm.exact_dedup import find_copies
from quayside.llm.jaccard_join import group_near_duplicates
from quayside.llm.language_model import KneserNeyModel
from quayside.llm.license_templates import BASE_PHRASES
from quayside.llm.licenses import scan_licenses
from quayside.llm.shingle_sets import SimilarityConfig
from quayside.llm.substring_dedup import remove_repeated_passages
from quayside.llm.token_counts import count_tokens
from quayside.llm.token_store import read_tokens, write_tokens
from quayside.llm.toxicity import ToxicityChain
from quayside.sources.parquet import read_table
from quayside.sources.scratch import create_scratch_dir

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
TOXIC = "toxic"

_LOWER_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLAIN_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_SPACED_WORD = r"[^\x20\x09-\x0D]+"


def load(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return read_table(spark, f"{data_dir}/{table}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def train_moderation_chain(docs: DataFrame, labels: DataFrame) -> ToxicityChain:
    """Train a classifier chain on the `quality` and `toxic` labels that predicts junk first, then toxicity."""
    category_labels = labels.select(DOC_ID, (1 - col("quality")).alias("junk"), TOXIC)
    return ToxicityChain.train(docs, category_labels, ["junk", TOXIC])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and junk probabilities, and whether it is flagged as toxic."""
    docs = load(spark, data_dir)
    scored = train_moderation_chain(docs, load(spark, data_dir, "labels")).score(docs)
    return scored.select(
        DOC_ID, (col("p_toxic") > 0.5).alias(TOXIC), "p_toxic", "p_junk"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    contamination = find_contamination(
        load(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    return contamination.select(
        DOC_ID,
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_PLAIN_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
wanted AS (
    SELECT item, width,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM docs, (SELECT DISTINCT width FROM wanted)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS ids
    FROM (SELECT doc_id, item, unnest(range(place, place + width)) AS word FROM runs JOIN wanted USING (run))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the id of the document retained from its group of exact duplicates."""
    duplicate_groups = find_copies(
        load(spark, data_dir).withColumn("text_sha256", sha2(text_or_empty(), 256))
    )
    return duplicate_groups.select(
        DOC_ID, "keep_id", "group_size", "kept", "text_sha256"
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and the digests of its token ids and decoded bytes."""
    round_tripped = encode_and_decode(
        load(spark, data_dir), tokenizer_path(RANK_FILE, tokenizer_dir)
    )
    return round_tripped.select(DOC_ID, "n_tokens", *bpe_digests())


def bpe_digests() -> list[Column]:
    return [
        sha2("id_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions, license labels and best match score."""
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scan_licenses(load(spark, data_dir)).select(
        DOC_ID,
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["start"]).cast("bigint").alias("first_word"),
        array_max(base_matches["start"]).cast("bigint").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all token ids to ORC, then read back each document's offset, length and checksum."""
    output_dir = create_scratch_dir(spark, "tokens")
    write_tokens(
        load(spark, data_dir), output_dir, tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )

    @arrow_udf("bigint")
    def checksum(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in id_lists],
            pa.int64(),
        )

    return read_tokens(spark, output_dir).select(
        DOC_ID, "start", "n_tokens", checksum("token_ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6/7 of the corpus, and a unigram baseline."""
    is_held_out = (crc32(col(DOC_ID).cast("string")) % 7).eqNullSafe(2)
    docs = load(spark, data_dir).withColumn("held_out", is_held_out)
    model = KneserNeyModel.train(
        docs.filter(~col("held_out")), create_scratch_dir(spark, "language-model")
    )
    return model.score(docs).select(
        DOC_ID,
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose three-word shingles have a Jaccard similarity of at least 90%."""
    groups = group_near_duplicates(
        load(spark, data_dir), SimilarityConfig(shingle_words=3, percent=90)
    )
    return groups.select(DOC_ID, "n_shingles", "component_id")


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 2], ' ')
        FOR i IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_SQL}, '{_SPACED_WORD}') AS words FROM documents)),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = one)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by repeated 35-word windows, and hash the remaining words."""
    normalized_text = btrim(
        regexp_replace(TEXT, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "), lit(" ")
    )
    deduplicated = remove_repeated_passages(load(spark, data_dir), window_words=35)
    return deduplicated.select(
        DOC_ID, "n_words", "n_removed", sha2(normalized_text, 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{_SPACED_WORD}') AS words FROM documents),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS place,
        unnest([array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS run
    FROM docs),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 35)) AS place
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY run) > 1)),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word FROM docs)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)"""


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds a 1,024-token context window."""
    counts = count_tokens(
        load(spark, data_dir), tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    n_bytes = octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    return counts.select(
        DOC_ID,
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
