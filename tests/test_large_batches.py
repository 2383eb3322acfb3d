from quayside.operators import combinations
from quayside.plans.cargo import CARGO_CATEGORIES
from quayside.queries.cargo import CARGO_FACT_SQL
from quayside.sources.parquet import load_tables
from quayside.streaming import cargo
from quayside.streaming.arrivals import (
    StreamConfig,
    read_parquet_stream,
    read_raw_table_stream,
    deduplicate_cargo_stream,
    read_appended,
)
from tests.compare import assert_matches_sql


def test_large_batch_join_excludes_category_columns(
    spark, awkward_dir, tmp_path, monkeypatch
):
    joined_columns = set()
    with_totals = cargo.with_totals

    def spy_with_totals(items, totals):
        joined_columns.update(items.columns)
        return with_totals(items, totals)

    monkeypatch.setattr(cargo, "with_totals", spy_with_totals)
    monkeypatch.setattr(cargo, "_MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(combinations, "is_small", lambda df: False)
    tables = load_tables(spark, awkward_dir)
    tables.pop("carga").write.parquet(f"{tmp_path}/inbox")
    stream = read_raw_table_stream(spark, f"{tmp_path}/inbox", "carga")
    config = StreamConfig(f"{tmp_path}/progress")
    cargo.StreamingFactBuilder(tables).start(
        stream, f"{tmp_path}/fact", config
    ).awaitTermination()
    assert joined_columns and joined_columns.isdisjoint(CARGO_CATEGORIES)
    assert_matches_sql(
        read_appended(spark, f"{tmp_path}/fact"), CARGO_FACT_SQL, awkward_dir
    )


def test_stream_deduplicates_without_counting_state_rows(spark, tmp_path):
    batch_counts = []
    config = StreamConfig(f"{tmp_path}/progress")
    for n_items in (10, 15):
        items = spark.range(n_items).selectExpr("2020 AS file_year", "id AS id_carga")
        items.write.mode("append").parquet(f"{tmp_path}/inbox")
        stream = deduplicate_cargo_stream(
            read_parquet_stream(spark, f"{tmp_path}/inbox", items.schema)
        )
        query = config.start(
            stream, lambda batch, _: batch_counts.append(batch.count()), "append"
        )
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numRowsTotal <= 0
    assert batch_counts == [10, 5]
