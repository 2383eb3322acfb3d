"""Test each streaming job by restarting it for a year-old input file, then replaying a batch it already wrote."""

import os
import re
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, make_date, year

from quayside.plans.calls import build_calls
from quayside.plans.cargo import build_fact, build_cargo_items
from quayside.plans.port_calls import aggregate_by_call
from quayside.queries.cargo import CARGO_FACT_SQL
from quayside.queries.common import load_word_encoder
from quayside.queries.embedding import ITEM_VECTORS_SQL
from quayside.schema import ITEM_KEY
from quayside.session import default_settings
from quayside.sources.parquet import load_tables
from quayside.streaming import calls, cargo, totals
from quayside.streaming.arrivals import (
    STATE_STORE,
    StreamConfig,
    read_raw_table_stream,
    read_appended,
)
from tests import awkward
from tests.compare import assert_matches_sql, assert_same_rows, plan_of


@pytest.fixture
def tables(spark, awkward_dir):
    return load_tables(spark, awkward_dir)


@pytest.fixture
def play(spark, tmp_path):
    def run_with_replay(start_query, *table_names):
        rows = awkward.make_tables()
        checkpoint_dir = tmp_path / "progress"
        for batch_id in range(2):
            for name in table_names:
                file = tmp_path / name / f"{batch_id}.parquet"
                file.parent.mkdir(exist_ok=True)
                pq.write_table(awkward.as_arrow(name, rows[name][batch_id::2]), file)
                mtime = time.time() - batch_id * 365 * 86400
                os.utime(file, (mtime, mtime))
            streams = [
                read_raw_table_stream(spark, f"{tmp_path}/{name}", name)
                for name in table_names
            ]
            start_query(*streams, StreamConfig(str(checkpoint_dir))).awaitTermination()
        for commit in ("1", ".1.crc"):
            (checkpoint_dir / "commits" / commit).unlink()
        replay_query = start_query(*streams, StreamConfig(str(checkpoint_dir)))
        replay_query.awaitTermination()
        assert (
            replay_query.recentProgress[0]["batchId"] == 1
            and replay_query.recentProgress[0]["numInputRows"] > 0
        )
        assert (
            "RocksDB" in (checkpoint_dir / "offsets" / "1").read_text()
            and spark.conf.get(STATE_STORE, None) is None
        )

    return run_with_replay


@pytest.mark.parametrize("is_large", [False, True])
def test_cargo_fact(spark, tables, play, awkward_dir, tmp_path, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    builder = cargo.StreamingFactBuilder(tables)
    play(
        lambda stream, config: builder.start(stream, f"{tmp_path}/out", config), "carga"
    )
    assert_matches_sql(
        read_appended(spark, f"{tmp_path}/out"), CARGO_FACT_SQL, awkward_dir
    )


def test_batch_prunes_year_partitions_and_uses_configured_state_store(
    spark, tables, tmp_path, monkeypatch
):
    plans = []
    on_heap_provider = spark.conf.get(STATE_STORE)
    monkeypatch.setattr(cargo, "append_batch", lambda df, *_: plans.append(plan_of(df)))
    tables["carga"].filter("file_year = 2020").write.parquet(f"{tmp_path}/inbox")
    stream = read_raw_table_stream(spark, f"{tmp_path}/inbox", "carga")
    checkpoint_dir = tmp_path / "progress"
    with default_settings(spark, {STATE_STORE: on_heap_provider}):
        cargo.StreamingFactBuilder(tables).start(
            stream, f"{tmp_path}/out", StreamConfig(str(checkpoint_dir))
        ).awaitTermination()
    assert len(re.findall(r"PartitionFilters: .*= 2020", plans[0])) == 3
    assert on_heap_provider in (checkpoint_dir / "offsets" / "0").read_text()


def test_cargo_embeddings(spark, tables, play, awkward_dir, tmp_path):
    lookups = {"instalacao_origem": tables["instalacao_origem"]}
    encoder = load_word_encoder(spark, awkward_dir)
    play(
        lambda stream, config: cargo.embed_stream(
            stream, lookups, encoder, f"{tmp_path}/out", config
        ),
        "carga",
    )
    stored = read_appended(spark, f"{tmp_path}/out")
    assert stored.count() == tables["carga"].distinct().count()
    expected = f"""
    SELECT id_carga, file_year, embedding AS origem_embedding FROM ({ITEM_VECTORS_SQL}) WHERE text_column = 'origem'
    """
    assert_matches_sql(
        stored.join(build_fact(tables), ITEM_KEY, "left_semi"), expected, awkward_dir
    )


def test_call_totals(spark, tables, play, tmp_path):
    table = totals.call_totals_table(spark, f"{tmp_path}/out")
    play(
        lambda stream, config: totals.upsert_call_totals(stream, table, config), "carga"
    )
    items = (
        build_cargo_items(tables)
        .filter("id_atracacao is not null")
        .withColumn("heaviest_id", col("id_carga"))
    )
    expected = aggregate_by_call(items).withColumnsRenamed(
        {"teu": "teu_total", "vl_peso_carga_bruta": "weight_total"}
    )
    assert_same_rows(table.read(), expected.select(*table.read().columns).collect())


def test_port_totals(spark, tables, play, awkward_dir, tmp_path):
    table = totals.port_totals_table(spark, f"{tmp_path}/out")
    play(
        lambda stream, config: totals.upsert_port_totals(
            stream, tables["atracacao"], table, config
        ),
        "carga",
    )
    weight = "vl_peso_carga_bruta"
    month = make_date(year("ts_atrac"), F.month("ts_atrac"), lit(1))
    expected = (
        build_fact(tables)
        .groupBy("porto_atracacao", month)
        .agg(count("*"), F.sum(weight), F.max(weight))
    )
    assert_same_rows(table.read(), expected.collect())


def test_calls_with_durations(spark, tables, play, tmp_path):
    table = calls.call_durations_table(spark, f"{tmp_path}/out")

    def start_query(berthings, durations, config):
        return calls.upsert_call_durations(berthings, durations, table, config)

    play(start_query, "atracacao", "tempos_atracacao")
    join_keys = ["file_year", "id_atracacao"]
    counts = (
        tables["tempos_atracacao"]
        .groupBy(join_keys)
        .agg(count("*").alias("n_duration_rows"))
    )
    expected = (
        build_calls(tables)
        .join(counts, join_keys, "left")
        .fillna({"n_duration_rows": 0})
    )
    assert_same_rows(table.read(), expected.select(*table.read().columns).collect())
