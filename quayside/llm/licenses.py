"""Detect license names and notices by k-gram matching and diagonal voting.

The corpus's word k-grams are joined to the template k-grams on their hash. Each match votes for a
diagonal: its document position minus its template offset. An exact copy puts all votes on one diagonal,
while insertions and deletions shift later votes to a nearby one, so nearby diagonals are merged into bands.
Each band with enough votes yields a candidate span, which is verified against the template word by word.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    lag,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from quayside.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    rolling_hashes,
)
from quayside.llm.corpus import (
    DOC_ID,
    TEXT,
    join_results,
    with_result_columns,
    text_or_empty,
)
from quayside.llm.license_templates import TEMPLATES, Template
from quayside.llm.words import PUNCTUATION_SPLITTER, Words
from quayside.llm.workers import map_slices, apply_text_udf, to_struct_array
from quayside.session import create_local_dataframe
from quayside.sources.scratch import materialize

GRAM_WORDS = 3

# Limit the total template size because the template k-grams are broadcast.
MAX_TEMPLATE_WORDS = 1_000_000

_MATCH_TYPE = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "score": pa.float64(),
    }
)
_RESULT_SCHEMA = "n_words bigint, matches array<struct<template: int, label: string, start: int, end: int, score: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Add `n_words` and `matches`, which lists every template occurrence in text order.

    Each match has a `template` index, a `label`, a word range from `start` to `end` (exclusive), and a
    `score`: the fraction of span and template words in their longest common subsequence. Words are runs
    of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. A null or empty text has
    no matches. Each row is scanned independently, even if its id is null or duplicated.
    """
    words = PUNCTUATION_SPLITTER.split(
        pa.array([template.text for template in templates], pa.string()), lower=True
    )
    if (
        not templates
        or not words.counts.all()
        or len(words) > MAX_TEMPLATE_WORDS
        or gram_words < 1
    ):
        raise ValueError(
            f"templates and k-grams need a word each, and all templates at most {MAX_TEMPLATE_WORDS}"
        )
    # Key collisions are harmless: colliding rows only get extra candidate spans, which fail verification.
    row_key = xxhash64(DOC_ID, TEXT)
    widths = np.unique(np.minimum(words.counts, gram_words)).tolist()
    keyed_texts = docs.select(row_key.alias("row_key"), text_or_empty().alias(TEXT))
    kgrams = map_slices(
        keyed_texts,
        partial(_extract_kgrams, widths=widths),
        "row_key bigint, grams array<bigint>",
    )
    votes = kgrams.select(
        "row_key", posexplode("grams").alias("position", "gram")
    ).join(
        broadcast(
            _build_template_kgrams(docs.sparkSession, templates, words, gram_words)
        ),
        "gram",
    )
    candidates = join_results(
        docs,
        materialize(_find_candidate_spans(votes)),
        lambda result: {"matches": result["spans"]},
        row_key,
    )
    verify = partial(
        _verify,
        templates=tuple(templates),
        wordings=_word_lists(words, words.bounds[:-1], words.counts),
    )
    verified = apply_text_udf(verify, _RESULT_SCHEMA, text_or_empty(), col("matches"))
    return with_result_columns(
        candidates,
        verified,
        lambda result: {name: result[name] for name in ("n_words", "matches")},
    )


def _extract_kgrams(batch: pa.RecordBatch, widths: Sequence[int]) -> pa.RecordBatch:
    """Return one row of k-gram hashes per text and width. Templates shorter than k words need smaller widths."""
    words = PUNCTUATION_SPLITTER.split(batch[TEXT], lower=True)
    word_hashes, batches = words.hashes(), []
    for width in widths:
        starts, n_kgrams = words.windows(width)
        kgrams = to_list_array(
            rolling_hashes(word_hashes, starts, width).view(np.int64),
            counts_to_offsets(n_kgrams),
        )
        batches.append(pa.record_batch({"row_key": batch["row_key"], "grams": kgrams}))
    return pa.concat_batches(batches)


def _build_template_kgrams(
    spark: SparkSession, templates: Sequence[Template], words: Words, gram_words: int
) -> DataFrame:
    """Return each template k-gram with its `offset`. A template allows `slack` word edits, each costing up to k votes."""
    rows = []
    for template_index, (template, word_hashes) in enumerate(
        zip(templates, np.split(words.hashes(), words.bounds[1:-1]))
    ):
        width, slack = min(gram_words, len(word_hashes)), round(
            (1 - template.min_score) * len(word_hashes)
        )
        kgrams = (
            rolling_hashes(word_hashes, np.arange(len(word_hashes) - width + 1), width)
            .view(np.int64)
            .tolist()
        )
        min_votes = max(1, len(kgrams) - width * slack)
        rows += [
            (kgram, template_index, offset, width, slack, min_votes)
            for offset, kgram in enumerate(kgrams)
        ]
    return create_local_dataframe(
        spark,
        rows,
        "gram bigint, template int, offset int, width int, slack int, least_votes int",
    )


def _find_candidate_spans(votes: DataFrame) -> DataFrame:
    """Return each row's candidate `spans`: bands of nearby diagonals with votes from enough distinct k-grams."""
    group_cols = ["row_key", "template", "width", "slack", "least_votes"]
    diagonal_window = Window.partitionBy("row_key", "template").orderBy("diagonal")
    is_band_start = col("diagonal") - lag("diagonal").over(diagonal_window) > col(
        "slack"
    )
    return (
        votes.groupBy(*group_cols, (col("position") - col("offset")).alias("diagonal"))
        .agg(collect_set("offset").alias("offsets"))
        .withColumn("band", count_if(is_band_start).over(diagonal_window))
        .groupBy(*group_cols, "band")
        .agg(
            size(array_distinct(flatten(collect_list("offsets")))).alias("n_votes"),
            F.min(col("diagonal") + array_min("offsets")).alias("start"),
            F.max(col("diagonal") + array_max("offsets") + col("width")).alias("end"),
        )
        .filter("n_votes >= least_votes")
        .groupBy("row_key")
        .agg(
            sort_array(collect_list(struct("start", "end", "template"))).alias("spans")
        )
    )


def _verify(
    texts: pa.Array,
    spans: pa.ListArray,
    templates: Sequence[Template],
    wordings: list[list[bytes]],
) -> pa.StructArray:
    words = PUNCTUATION_SPLITTER.split(texts, lower=True)
    text_indices, starts, ends = words.locate(spans)
    matches = [[] for _ in range(len(texts))]
    for text_index, span, span_words in zip(
        text_indices,
        spans.flatten().to_pylist(),
        _word_lists(words, starts, ends - starts),
    ):
        template = templates[span["template"]]
        template_words = wordings[span["template"]]
        score = (
            2
            * lcs_length(template_words, span_words)
            / (len(template_words) + len(span_words))
        )
        if score >= template.min_score:
            matches[text_index].append(span | {"label": template.label, "score": score})
    return to_struct_array(
        n_words=words.counts, matches=pa.array(matches, pa.list_(_MATCH_TYPE))
    )


def _word_lists(
    words: Words, starts: np.ndarray, counts: np.ndarray
) -> list[list[bytes]]:
    return to_list_array(
        words.take(concat_ranges(starts, counts)), counts_to_offsets(counts)
    ).to_pylist()


def lcs_length(reference: Sequence[bytes], candidate: Sequence[bytes]) -> int:
    """Return the longest common subsequence length, using the bit-vector algorithm of Crochemore et al. (2001)."""
    position_masks: dict[bytes, int] = {}
    for position, word in enumerate(reference):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(reference)) - 1
    for word in candidate:
        matching = unmatched & position_masks.get(word, 0)
        unmatched = ((unmatched + matching) | (unmatched - matching)) & full_mask
    return len(reference) - unmatched.bit_count()
