import re
from collections import Counter
from random import Random

from quayside.llm import exact_dedup
from quayside.llm.exact_dedup import (
    drop_exact_duplicates,
    find_copies,
    fingerprint_documents,
)
from tests.compare import plan_of
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, documents


def test_duplicate_groups_match_grouping_by_text(spark):
    rng = Random(1)
    similar_texts = ["".join(rng.choices("aé", k=rng.randrange(7))) for _ in range(300)]
    texts = [
        None,
        "",
        "a ",
        "a\0",
        "abcdabcd",
        "abcd",
        "cdab",
        *similar_texts,
        *["a third of all"] * 150,
    ]
    group_sizes = Counter(text or "" for text in texts)
    last_ids = {text or "": doc_id for doc_id, text in enumerate(texts)}
    actual = collect_by_id(
        find_copies(documents(spark, texts), block_bytes=4),
        "keep_id",
        "group_size",
        "kept",
    )
    assert actual == {
        doc_id: (
            last_ids[text or ""],
            group_sizes[text or ""],
            last_ids[text or ""] == doc_id,
        )
        for doc_id, text in enumerate(texts)
    }


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup.F, "xxhash64", lambda *_: exact_dedup.F.lit(7).cast("bigint")
    )
    texts = ["ab"] * 100 + ["ba"] * 100 + ["aa", "b"]
    assert sorted(
        collect_by_id(
            drop_exact_duplicates(documents(spark, texts), block_bytes=1), "text"
        )
    ) == [99, 199, 200, 201]


def test_fingerprints_are_partition_independent_and_avoid_python_udfs(
    spark, monkeypatch
):
    plans = []
    original_materialize = exact_dedup.materialize
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda table: plans.append(plan_of(table)) or original_materialize(table),
    )
    docs_df = documents(spark, EDGE_CASE_TEXTS[1:])
    first, second = (
        collect_by_id(fingerprint_documents(df, 64), "level", "name")
        for df in (docs_df, docs_df.repartition(2))
    )
    assert first == second and len(set(first.values())) == len(first)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|SinglePartition", "".join(plans)
    )


def test_deduplicates_repeated_rows_and_keeps_null_ids(spark):
    docs_df = documents(
        spark, ["a", "a", "b", "c", "c", "a", "a"], ids=[1, 1, 2, 2, 3, None, None]
    )
    assert Counter(drop_exact_duplicates(docs_df).collect()) == {
        (1, "a"): 1,
        (3, "c"): 1,
        (None, "a"): 2,
    }
