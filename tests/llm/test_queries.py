"""Test the predefined queries and the corpus pipeline on the sample documents plus edge-case texts."""

import hashlib
import math
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quayside.llm import queries
from quayside.llm.license_templates import BASE_PHRASES
from quayside.sources.scratch import materialize
from tests.compare import assert_matches_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    plain_words,
    make_random_text,
    spaced_words,
    windows,
)

ORIGINAL, COPY, NEAR_COPY, LEAK, CLEAN, INSULTS = range(10_000, 10_006)


@pytest.fixture(scope="module")
def data_dir(small_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        name: pq.read_table(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    }
    benchmark_text = tables["benchmark"]["text"][0].as_py()
    # Synthetic documents and labels, with a nonsense word in place of abusive language.
    synthetic_texts = [
        make_random_text(1, 80),
        make_random_text(1, 80),
        f"{make_random_text(1, 80)} more",
        f"{make_random_text(2, 200)} {benchmark_text}",
        make_random_text(3, 80),
    ]
    synthetic_texts += [
        f"{make_random_text(seed, 30)} grumph grumph" for seed in range(4, 40)
    ]
    extra_docs = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate([*synthetic_texts, *EDGE_CASE_TEXTS], ORIGINAL)
    ]
    labels = [
        {"doc_id": row["doc_id"], "toxic": 1}
        for row in extra_docs[6 : len(synthetic_texts)]
    ]
    short_item = {"item_id": 99, "text": "two words"}
    for name, rows in {
        "documents": extra_docs,
        "labels": labels,
        "benchmark": [short_item],
    }.items():
        extra_table = pa.Table.from_pylist(rows, tables[name].schema)
        pq.write_table(
            pa.concat_tables([tables[name], extra_table]),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=[
        "benchmark_overlap",
        "exact_copies",
        "near_duplicate_groups",
        "repeated_passages",
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_token_queries_match_reference_tokenizer_and_round_trip(
    spark, data_dir, texts, library_ids
):
    token_ids_by_doc = {
        doc_id: library_ids(text) for doc_id, text in sorted(texts.items())
    }
    assert collect_by_id(
        queries.token_counts(spark, data_dir), "n_bytes", "n_tokens", "over_limit"
    ) == {
        doc_id: (len(texts[doc_id].encode()), len(ids), len(ids) > 1024)
        for doc_id, ids in token_ids_by_doc.items()
    }
    offsets = accumulate((len(ids) + 1 for ids in token_ids_by_doc.values()), initial=0)
    assert collect_by_id(
        queries.stored_token_ids(spark, data_dir), "start", "n_tokens", "ids_crc32"
    ) == {
        doc_id: (offset, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        for offset, (doc_id, ids) in zip(offsets, token_ids_by_doc.items())
    }
    digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(queries.bpe_round_trip(spark, data_dir), "decoded_sha256")
        == digests
    )


def test_license_matches_agree_with_brute_force_search(spark, data_dir, texts):
    rows = queries.license_matches(spark, data_dir).collect()
    for row in rows:
        words = plain_words(texts[row.doc_id])
        matches = {
            start: phrase.label
            for phrase in BASE_PHRASES
            for start, window in enumerate(windows(words, len(phrase.text.split())))
            if " ".join(window) == phrase.text
        }
        labels = ",".join(sorted(set(matches.values())))
        assert row[1:6] == (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            labels,
        )
        assert set(matches.values()) <= set(row.labels.split(",")) and (
            row.score > 0
        ) == bool(row.labels)
    assert len(rows) == len(texts) and any(
        row.labels != row.base_labels for row in rows
    )


def test_language_model_scores(spark, data_dir, texts):
    tokens = {doc_id: [*spaced_words(text), None] for doc_id, text in texts.items()}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    counts = Counter(
        token for doc_id in texts if not held_out[doc_id] for token in tokens[doc_id]
    )
    rows = queries.language_model_scores(spark, data_dir).collect()
    total = counts.total()
    for row in rows:
        frequencies = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            held_out[row.doc_id],
            len(frequencies),
            sum(map(bool, frequencies)),
            total,
        )
        baseline = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        assert row.base_score == pytest.approx(baseline)
    assert len(rows) == len(texts) and all(-math.inf < row.score < 0 for row in rows)


def test_each_pipeline_stage_removes_expected_documents(
    spark, data_dir, texts, monkeypatch
):
    stage_dfs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: stage_dfs.append(materialize(df)) or stage_dfs[-1],
    )
    encoded_df = corpus_pipeline.run(spark, data_dir)
    assert all(
        df.dtypes == queries.load(spark, data_dir).dtypes for df in stage_dfs[:-1]
    )

    retained_ids = [
        set(texts),
        *({row.doc_id for row in df.collect()} for df in stage_dfs),
    ]
    synthetic_ids = {ORIGINAL, COPY, NEAR_COPY, LEAK, CLEAN, INSULTS}
    removed_ids = [
        synthetic_ids & before - after
        for before, after in zip(retained_ids, retained_ids[1:])
    ]
    assert removed_ids == [{INSULTS}, {ORIGINAL}, {NEAR_COPY}, {LEAK}, set()]
    assert (
        retained_ids[-1] == retained_ids[-2]
        and len(retained_ids[-1]) > len(texts) / 2
        and encoded_df.filter("NOT is_lossless").isEmpty()
    )
