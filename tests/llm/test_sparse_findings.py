from quayside.llm import corpus
from quayside.llm.corpus import join_sparse_results
from quayside.llm.substring_dedup import remove_repeated_passages
from quayside.sources.scratch import materialize
from tests.llm.samples import documents
from tests.shuffles import get_plan_nodes


def test_substring_dedup_filters_texts_before_shuffle(spark, as_if_large):
    deduped_df = remove_repeated_passages(
        materialize(documents(spark, ["a b c", "a b d", "e f g"])), window_words=2
    )
    nodes = [node for node, columns in get_plan_nodes(deduped_df) if "text" in columns]
    assert "Filter" in nodes[: nodes.index("Exchange")]
    assert [row.n_removed for row in deduped_df.orderBy("doc_id").collect()] == [
        2,
        2,
        0,
    ]


def test_bitmap_collisions_do_not_change_join_results(spark, monkeypatch):
    monkeypatch.setattr(corpus, "_MOST_BITMAP_WORDS", 1)
    docs = spark.range(-150, 150).selectExpr("nullif(id, 0) AS doc_id")
    sparse_df = docs.filter("doc_id % 5 = 0").selectExpr(
        "doc_id", "2 * doc_id AS twice"
    )
    rows = join_sparse_results(
        docs, sparse_df, lambda result: {"twice": result["twice"]}
    ).collect()
    assert len(rows) == 300
    assert dict(rows) == {
        i or None: 2 * i if i and i % 5 == 0 else None for i in range(-150, 150)
    }
