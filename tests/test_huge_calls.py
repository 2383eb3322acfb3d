"""Test a large cargo table with small lookup tables, where items are heavily skewed toward one port call."""

import pytest
from quayside.plans import port_calls
from quayside.plans.call_vectors import CodeVectors
from quayside.queries.common import load_word_encoder
from quayside.schema import ITEM_ID, MOVEMENT_TOTAL
from quayside.session import HOT_KEY_ROWS, SMALL_TABLE_BYTES, default_settings
from quayside.sources.parquet import load_tables
from tests.compare import assert_same_rows
from tests.shuffles import get_shuffles


def test_skewed_call_does_not_cause_item_shuffle_per_code_column(spark, awkward_dir):
    vectors = CodeVectors.of(
        load_tables(spark, awkward_dir), load_word_encoder(spark, awkward_dir)
    )
    known_codes_sql = ", ".join(
        repr(row.code) for row in vectors.entries.filter("code IS NOT NULL").collect()
    )
    code_exprs = (
        f"get(array('unknown', {known_codes_sql}), int(id % 97)) AS {code_list.code}"
        for code_list in vectors.code_lists
    )
    items = spark.range(6000).selectExpr(
        "int(id % 2) AS file_year",
        "if(id < 3000, 0, id % 50) AS id_atracacao",
        "cast(if(id % 2 = 0, nullif(id % 7, 6) - 1, 0) AS decimal(18,2)) AS vl_peso_carga_bruta",
        *code_exprs,
    )
    with default_settings(spark, {SMALL_TABLE_BYTES: "40000", HOT_KEY_ROWS: "500"}):
        means_df = vectors.per_call(items)
    assert (
        sum("vl_peso_carga_bruta" in columns for columns in get_shuffles(means_df)) == 1
    )
    assert_same_rows(means_df, vectors.per_call(items).collect())


def test_item_shuffle_excludes_movement_total(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(port_calls, "is_small", lambda df: False)
    calls = port_calls.build_observed_port_calls(
        load_tables(spark, awkward_dir), load_word_encoder(spark, awkward_dir)
    )
    (item_shuffle_columns,) = (
        columns for columns in get_shuffles(calls) if ITEM_ID in columns
    )
    assert (
        MOVEMENT_TOTAL in calls.columns and MOVEMENT_TOTAL not in item_shuffle_columns
    )
