"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from quayside.errors import MissingColumnError, MissingInputError
from quayside.plans.cargo import build_fact
from quayside.plans.port_calls import build_observed_port_calls
from quayside.plans.wide import join_raw_tables
from quayside.queries.common import load_word_encoder
from quayside.queries.features import split_port_calls
from quayside.queries.reports import port_commodity_throughput
from quayside.sources.parquet import load_tables
from tests.compare import plan_of


def test_port_calls_plan_has_no_python_udfs_or_cross_joins(spark, awkward_dir):
    plan = plan_of(
        build_observed_port_calls(
            load_tables(spark, awkward_dir), load_word_encoder(spark, awkward_dir)
        )
    )
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("is_large", [False, True])
def test_report_prunes_unused_cargo_columns(spark, awkward_dir, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    plan = plan_of(port_commodity_throughput(spark, awkward_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(id_carga.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "id_carga",
        "id_atracacao",
        "cd_mercadoria",
        "teu",
        "vl_peso_carga_bruta",
        "file_year",
    ]


def test_year_filter_is_pushed_down_to_every_yearly_scan(spark, awkward_dir):
    plan = plan_of(
        build_fact(load_tables(spark, awkward_dir)).where("file_year = 2020")
    )
    assert plan.count("EqualTo(file_year,2020)") == 7


def test_joining_cargo_to_four_child_tables_uses_three_shuffles(
    spark, awkward_dir, as_if_large
):
    plan = plan_of(build_fact(load_tables(spark, awkward_dir)))
    assert plan.count("hashpartitioning(id_carga") == 3


@pytest.mark.parametrize("query", [split_port_calls])
def test_port_calls_scan_cargo_tables_once(spark, awkward_dir, monkeypatch, query):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(plan_of(query(spark, awkward_dir)))
    assert [
        "".join(plans).count(f"/{name}.parquet")
        for name in ("carga", "carga_conteinerizada")
    ] == [1, 1]


def test_errors_name_missing_tables_and_columns(spark, tmp_path):
    with pytest.raises(MissingInputError, match="mercadoria.parquet"):
        load_tables(spark, str(tmp_path), ["mercadoria"])
    spark.range(1).toDF("cd_mercadoria").write.parquet(f"{tmp_path}/mercadoria.parquet")
    with pytest.raises(
        MissingColumnError, match="mercadoria lacks .* grupo_mercadoria"
    ):
        load_tables(spark, str(tmp_path), ["mercadoria"])


def test_wide_join_keeps_shared_column_from_both_tables(spark, awkward_dir):
    tables = load_tables(spark, awkward_dir)
    overrides = {
        name: tables[name].withColumn("obs. geral", lit(name))
        for name in ("carga", "atracacao")
    }
    row = join_raw_tables(tables | overrides).first()
    assert (row["obs. geral_carga"], row["obs. geral_atracacao"]) == (
        "carga",
        "atracacao",
    )
