from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import greatest, lit, posexplode

from quayside.llm import jaccard_join
from quayside.llm.candidates import candidate_pairs
from quayside.llm.jaccard_join import (
    drop_near_duplicates,
    group_near_duplicates,
    similar_pairs,
)
from quayside.llm.shingle_sets import ShingleSets, SimilarityConfig
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_random_text,
    spaced_words,
    windows,
)


def make_near_duplicate_texts(n_clusters, n_variants):
    """Generate texts by repeatedly replacing, inserting or deleting words, so many pairs fall near the threshold."""
    rng, texts = Random(1), []
    for cluster_id in range(n_clusters):
        variants = [
            make_random_text(cluster_id, rng.randint(4, 70), vocabulary=40).split()
        ]
        for _ in range(n_variants):
            words = list(rng.choice(variants))
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randint(0, 2)] = [
                f"x{rng.randrange(3)}"
            ] * rng.randint(0, 2)
            variants.append(words)
        texts += [" ".join(words) for words in variants if rng.random() < 0.8]
    return rng.sample(texts, len(texts))


def shingles(text, width):
    words = spaced_words(text)
    return frozenset(windows(words, min(width, len(words))) if words else ())


def links(sets, percent):
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return {pair for pair in pairs if pair[2] and 100 * pair[2] >= percent * pair[3]}


@pytest.mark.parametrize(
    "similarity, is_large",
    [(SimilarityConfig(3, 90), False), (SimilarityConfig(), True)],
)
def test_components_match_brute_force_reference(spark, request, similarity, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two   words",
        *make_near_duplicate_texts(15, 25),
    ]
    sets = {
        doc_id: shingles(text, similarity.shingle_words)
        for doc_id, text in enumerate(texts)
    }
    component_ids = {doc_id: doc_id for doc_id in sets}
    for left, right, _, _ in links(sets, similarity.percent):
        new_root, old_root = sorted((component_ids[left], component_ids[right]))
        component_ids = {
            doc_id: new_root if root == old_root else root
            for doc_id, root in component_ids.items()
        }
    actual = collect_by_id(
        group_near_duplicates(documents(spark, texts), similarity),
        "n_shingles",
        "component_id",
    )
    assert actual == {
        doc_id: (len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets
    }


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = ["a b c", "a b c d e", "", "", *make_near_duplicate_texts(6, 25)]
    first_ids = {
        shingles(text, 1): doc_id for doc_id, text in reversed(list(enumerate(texts)))
    }
    pairs_df, duplicates_df = similar_pairs(
        documents(spark, texts), SimilarityConfig(1, 60, n_orders=4)
    )
    assert sorted(pairs_df.collect()) == sorted(
        links({doc_id: words for words, doc_id in first_ids.items()}, 60)
    )
    representatives = (
        (doc_id, first_ids[shingles(text, 1)])
        for doc_id, text in enumerate(texts)
        if text
    )
    assert collect_by_id(duplicates_df, "representative") == {
        doc_id: min_id for doc_id, min_id in representatives if min_id != doc_id
    }


def test_candidate_pairs_are_independent_of_block_size(spark):
    sets_df = ShingleSets.of(
        documents(spark, make_near_duplicate_texts(2, 60)), SimilarityConfig(2, 70)
    ).linkable
    postings_df = sets_df.select(
        "doc_id", posexplode("prefix").alias("position", "shingle")
    ).withColumn("component", greatest("doc_id", lit(50)))
    large_block_pairs, small_block_pairs = (
        sorted(candidate_pairs(postings_df, sets_df, 70, size).collect())
        for size in (1000, 3)
    )
    assert (
        large_block_pairs == small_block_pairs
        and len(large_block_pairs) > 100
        and all(right > 50 for _, right in large_block_pairs)
    )


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    candidate_dfs = []
    original_verify = jaccard_join._verify
    monkeypatch.setattr(
        jaccard_join,
        "_verify",
        lambda pairs_df, *args: candidate_dfs.append(pairs_df)
        or original_verify(pairs_df, *args),
    )
    texts = [
        *(f"{make_random_text(1, 60)} copy{i}" for i in range(1500)),
        make_random_text(2, 60),
        make_random_text(2, 60),
        make_random_text(1, 60),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts, ids=[*range(1500), 2000, 2000, None])
    )
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        0: 1,
        2000: 1,
        None: 1,
    }
    assert sum(pairs_df.count() for pairs_df in candidate_dfs) < 1500
