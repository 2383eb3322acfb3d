"""Build the port-call table: cargo aggregated to one row per call, used as model input."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from quayside.embedding.encoder import Encoder
from quayside.functions.numbers import number_in
from quayside.operators.columns import select_in_order, existing_columns
from quayside.operators.dedup import first_per_key
from quayside.operators.joins import IS_HOT, separate_hot_keys, store_hot_keys_apart
from quayside.operators.sizing import is_small, estimate_grouping_partitions
from quayside.plans.call_vectors import CodeVectors, average_item_vectors
from quayside.plans.calls import build_calls
from quayside.plans.cargo import (
    CALL_ATTRIBUTES,
    CARGO_CATEGORIES,
    CARGO_FLAGS,
    build_cargo_items,
    gross_weight,
    build_encoded_cargo_items,
    parse_cargo,
    with_totals,
)
from quayside.plans.cleaning import impute_durations, fill_missing_totals
from quayside.plans.code_lists import join_code_labels, fill_missing_labels
from quayside.plans.splits import with_exact_split
from quayside.schema import (
    CALL_ID,
    CALL_KEY,
    CONTAINER_WEIGHT,
    DURATIONS,
    ITEM_ID,
    MOVEMENT_COLUMNS,
    MOVEMENT_TOTAL,
    TEXT_COLUMNS,
    WEIGHT,
    YEAR,
    Tables,
    call_vector,
    item_vector,
    missing_flag,
)
from quayside.session import run_concurrently
from quayside.sources.scratch import materialize

QUANTITIES = ("teu", "qt_carga")
SUMMED_COLUMNS = (*QUANTITIES, WEIGHT, CONTAINER_WEIGHT, *MOVEMENT_COLUMNS)
PORT_CALL_COLUMNS = (
    YEAR,
    CALL_ID,
    "n_items",
    *SUMMED_COLUMNS,
    *CALL_ATTRIBUTES,
    "nacionalidade_armador",
    *DURATIONS,
    *map(missing_flag, DURATIONS),
    *CARGO_FLAGS,
    *CARGO_CATEGORIES,
    *TEXT_COLUMNS,
    *map(call_vector, TEXT_COLUMNS),
)


def heaviest_item_struct(*columns: str) -> Column:
    """Return an aggregate expression that selects `columns` from a group's heaviest item as a struct."""
    return min_by(struct(*columns), struct(*_heaviest_first_sort_keys(WEIGHT)))


def _heaviest_first_sort_keys(weight: str) -> list[Column | str]:
    """Return sort keys for descending weight with nulls last, breaking ties by lowest item id."""
    return [col(weight).isNull(), -col(weight), ITEM_ID]


def _with_parsed_quantities(items: DataFrame) -> DataFrame:
    dtypes = dict(items.dtypes)
    return items.withColumns(
        {name: number_in(name) for name in QUANTITIES if dtypes[name] == "string"}
    )


def aggregate_by_call(items: DataFrame) -> DataFrame:
    """Aggregate to one row per call: `n_items`, summed measures and the heaviest item's remaining columns."""
    measure_cols = existing_columns(items, SUMMED_COLUMNS)
    attribute_cols = [
        name
        for name in items.columns
        if name not in (*CALL_KEY, ITEM_ID, *measure_cols)
    ]
    return (
        _with_parsed_quantities(items)
        .groupBy(*CALL_KEY)
        .agg(
            count("*").alias("n_items"),
            *(F.sum(name).alias(name) for name in measure_cols),
            heaviest_item_struct(*attribute_cols).alias("heaviest"),
        )
        .select(*CALL_KEY, "n_items", *measure_cols, "heaviest.*")
    )


def _aggregate_stored_by_call(items: DataFrame) -> DataFrame:
    """Fill missing totals and apply `aggregate_by_call` to materialized items in any order.

    Partial aggregation sorts each input split and spills on large ones. Only hot keys benefit from it, so
    all other items are repartitioned by call first. Their quantities are parsed before the shuffle, and
    their movement total is dropped and recomputed afterwards.
    """
    if is_small(items):
        return aggregate_by_call(fill_missing_totals(items.drop(IS_HOT)))
    regular_items, hot_items = separate_hot_keys(items, CALL_KEY)
    n_partitions = estimate_grouping_partitions(items)
    repartitioned = (
        _with_parsed_quantities(regular_items)
        .drop(MOVEMENT_TOTAL)
        .repartition(n_partitions, *CALL_KEY)
    )
    calls = aggregate_by_call(fill_missing_totals(with_totals(repartitioned, ())))
    return (
        calls
        if hot_items is None
        else calls.unionByName(
            aggregate_by_call(fill_missing_totals(hot_items))
        ).repartition(n_partitions, *CALL_KEY)
    )


def build_port_calls_from_fact(fact: DataFrame) -> DataFrame:
    """Aggregate a materialized, cleaned fact table by call, averaging any item vectors it contains."""
    text_cols = [name for name in TEXT_COLUMNS if item_vector(name) in fact.columns]
    calls = aggregate_by_call(fact.drop(*map(item_vector, text_cols)))
    if text_cols:
        calls = calls.join(average_item_vectors(fact, text_cols), CALL_KEY, "left")
    return select_in_order(calls, existing_columns(calls, PORT_CALL_COLUMNS))


def build_observed_port_calls(
    tables: Tables, encoder: Encoder | None = None, with_split: bool = False
) -> DataFrame:
    """Build port calls from the raw tables, without imputing durations or joining code labels.

    Cargo is aggregated before the join to calls, so the join sees one row per call and hot keys are
    reduced map-side. Vectors are added only if an encoder is given. In that case the items are
    materialized first and reused for the sums, the vectors and the exact `split`.
    """
    if encoder is None:
        calls = aggregate_by_call(fill_missing_totals(build_cargo_items(tables))).join(
            build_calls(tables), CALL_KEY
        )
        return with_exact_split(calls, tables) if with_split else calls
    items, combinations = build_encoded_cargo_items(tables)
    raw_cargo = tables["carga"]
    store = (
        materialize
        if is_small(raw_cargo)
        else partial(store_hot_keys_apart, keys=CALL_KEY, keys_from=raw_cargo)
    )
    items, vectors = run_concurrently(
        items.sparkSession,
        partial(store, items),
        partial(CodeVectors.of, tables, encoder),
    )
    calls = _aggregate_stored_by_call(items).join(build_calls(tables), CALL_KEY)
    calls = calls.join(vectors.per_call(items), CALL_KEY, "left")
    return combinations.unpack(
        with_exact_split(calls, tables | {"carga": items}) if with_split else calls
    )


def build_port_call_categories(tables: Tables) -> DataFrame:
    """Build port calls with attributes, durations and the heaviest item's categories, but no summed measures.

    Duplicates don't affect which item is heaviest, so it is selected map-side from the raw rows and the
    other items are never shuffled.
    """
    cargo_with_weight = tables["carga"].withColumn("tonnes", gross_weight())
    heaviest_items = parse_cargo(
        first_per_key(cargo_with_weight, CALL_KEY, _heaviest_first_sort_keys("tonnes"))
    )
    return heaviest_items.drop(ITEM_ID, *SUMMED_COLUMNS).join(
        build_calls(tables), CALL_KEY
    )


def build_port_calls_from_raw(tables: Tables, encoder: Encoder) -> DataFrame:
    """Build the same result as `build_port_calls_from_fact` without materializing the item-level fact table."""
    calls = materialize(
        fill_missing_labels(
            join_code_labels(build_observed_port_calls(tables, encoder), tables)
        ),
        [YEAR],
    )
    calls = impute_durations(calls, weight="n_items")
    return select_in_order(calls, existing_columns(calls, PORT_CALL_COLUMNS))
