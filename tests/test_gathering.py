from quayside.plans.call_vectors import CodeVectors
from quayside.plans.cargo import deduplicate_items
from quayside.queries.common import load_word_encoder
from quayside.session import SMALL_TABLE_BYTES, default_settings
from quayside.sources.parquet import load_tables
from tests.shuffles import get_shuffles, get_plan_nodes


def test_cargo_dedup_sorts_before_shuffle_only_for_hot_keys(spark, as_if_large):
    for n_items, sorts_before_shuffle in ((150, False), (2, True)):
        items = deduplicate_items(
            spark.range(200).selectExpr(
                "int(id % 2) AS file_year", f"id % {n_items} AS id_carga"
            )
        )
        nodes = [node for node, _ in get_plan_nodes(items)]
        assert (nodes.index("Sort") < nodes.index("Exchange")) == sorts_before_shuffle
        assert sorted(row.id_carga for row in items.collect()) == list(range(n_items))


def test_per_call_vectors_use_single_shuffle_for_all_code_columns(spark, awkward_dir):
    vectors = CodeVectors.of(
        load_tables(spark, awkward_dir), load_word_encoder(spark, awkward_dir)
    )
    code_exprs = (
        f"string(id % 3) AS {code_list.code}" for code_list in vectors.code_lists
    )
    items = spark.range(6000).selectExpr(
        "int(id % 2) AS file_year",
        "id % 50 AS id_atracacao",
        "id % 4 + 1 AS vl_peso_carga_bruta",
        *code_exprs,
    )
    with default_settings(spark, {SMALL_TABLE_BYTES: "40000"}):
        means_df = vectors.per_call(items)
    assert len(get_shuffles(means_df)) == 1
    assert sorted(means_df.collect()) == sorted(vectors.per_call(items).collect())
