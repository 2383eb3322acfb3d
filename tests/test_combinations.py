from itertools import product

import pytest
from pyspark.sql.functions import xxhash64

from quayside.operators import combinations
from quayside.operators.combinations import Combinations
from quayside.plans.cargo import CARGO_CATEGORIES, CARGO_FLAGS
from quayside.plans.cleaning import clean_cargo_from_raw
from quayside.queries.cleaning import CLEAN_FACT_SQL
from quayside.session import create_local_dataframe
from quayside.sources.parquet import load_tables
from tests.compare import assert_matches_sql
from tests.shuffles import get_shuffled_columns


@pytest.fixture(autouse=True)
def worth_packing(monkeypatch):
    monkeypatch.setattr(combinations, "is_small", lambda df: False)


@pytest.fixture
def rows(spark):
    pairs = [*product([None, "", "a", "aa"], repeat=2)] * 2
    return create_local_dataframe(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "id int, one string, other string",
    )


def test_pack_round_trip_preserves_nulls_and_empty_strings(rows):
    encoder = Combinations.of(rows, ["one", "other"])
    packed_df = encoder.pack(rows)
    assert len(packed_df.columns) == 2
    assert sorted(encoder.unpack(packed_df).select(rows.columns).collect()) == sorted(
        rows.collect()
    )


def test_skips_packing_on_hash_collision(rows, monkeypatch):
    monkeypatch.setattr(
        combinations, "_number_of", lambda columns: xxhash64(*columns) % 3
    )
    assert Combinations.of(rows, ["one", "other"]).pack(rows) is rows


def test_skips_packing_on_high_cardinality(rows, as_if_large):
    assert Combinations.of(rows, ["one", "other"]).pack(rows) is rows


def test_cargo_cleaning_does_not_shuffle_categorical_columns(spark, awkward_dir):
    clean_df = clean_cargo_from_raw(load_tables(spark, awkward_dir))
    assert get_shuffled_columns(clean_df).isdisjoint((*CARGO_FLAGS, *CARGO_CATEGORIES))
    assert_matches_sql(clean_df, CLEAN_FACT_SQL, awkward_dir)
