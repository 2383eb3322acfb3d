"""Detect cargo that the fact table would drop or leave incomplete, and recover late-arriving items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    first,
    lit,
    struct,
    when,
)

from quayside.functions.numbers import number_in
from quayside.operators.joins import lookup_join
from quayside.operators.sizing import is_small
from quayside.plans.calls import build_calls
from quayside.plans.cargo import deduplicate_items, gross_weight
from quayside.schema import CALL_ID, CALL_KEY, ITEM_ID, PORT, STAY, WEIGHT, YEAR, Tables
from quayside.sources.scratch import materialize

# Referential integrity checks: failure reason -> (code column, code list).
CODE_CHECKS = {
    "unknown_commodity": ("cd_mercadoria", "mercadoria"),
    "unknown_origin": ("origem", "instalacao_origem"),
    "unknown_destination": ("destino", "instalacao_destino"),
}


def collect_delivery_years(table: DataFrame, id_column: str) -> DataFrame:
    """Return one row per id, with the delivery `years` in which it appears."""
    return table.groupBy(id_column).agg(collect_set(YEAR).alias("years"))


def validate_cargo(tables: Tables) -> DataFrame:
    """Deduplicate raw cargo and add `problems`, an array with the `reason` and `raw_value` of each failed check."""
    raw_cargo = tables["carga"]
    items = deduplicate_items(raw_cargo)
    unmatched_ids = _find_unmatched_call_ids(tables)
    items = lookup_join(
        items,
        unmatched_ids,
        [CALL_ID],
        keys_from=raw_cargo,
        spread_by=[ITEM_ID],
        is_repetitive=True,
    )
    checks = {
        "no_call_id": (CALL_ID, col(CALL_ID).isNull()),
        "call_in_other_year": (CALL_ID, ~array_contains("years", col(YEAR))),
        "unknown_call": (CALL_ID, col("in_doubt") & col("years").isNull()),
        "bad_weight": (WEIGHT, number_in(WEIGHT).isNull()),
    }
    for reason, (code, code_list) in CODE_CHECKS.items():
        items = lookup_join(
            items,
            tables[code_list].select(code, lit(True).alias(f"in_{code_list}")),
            [code],
        )
        checks[reason] = (code, col(f"in_{code_list}").isNull())
    problems = (
        when(
            is_invalid,
            struct(
                lit(reason).alias("reason"),
                col(column).cast("string").alias("raw_value"),
            ),
        )
        for reason, (column, is_invalid) in checks.items()
    )
    return items.select(
        *raw_cargo.columns, array_compact(array(*problems)).alias("problems")
    )


def _find_unmatched_call_ids(tables: Tables) -> DataFrame:
    """Materialize the call ids missing from a referencing item's delivery, with any `years` that do contain them.

    They are computed from keys alone and are usually few, which avoids shuffling the cargo by call.
    """
    in_same_delivery = coalesce(array_contains("years", col(YEAR)), lit(False))
    call_keys = (
        tables["carga"].select(*CALL_KEY).filter(col(CALL_ID).isNotNull()).distinct()
    )
    unmatched = call_keys.join(
        collect_delivery_years(tables["atracacao"], CALL_ID), CALL_ID, "left"
    ).filter(~in_same_delivery)
    return materialize(
        unmatched.groupBy(CALL_ID).agg(
            first("years").alias("years"), lit(True).alias("in_doubt")
        )
    )


def match_late_cargo(tables: Tables) -> DataFrame:
    """Match cargo whose call is missing from its own delivery to the latest earlier delivery containing the call.

    The affected calls are identified first, from keys alone, and are often few enough to broadcast.
    """
    raw_cargo = tables["carga"]
    is_late = ~array_contains("years", col(YEAR)) & (array_min("years") < col(YEAR))
    late_calls = (
        raw_cargo.select(*CALL_KEY)
        .distinct()
        .join(collect_delivery_years(tables["atracacao"], CALL_ID), CALL_ID)
        .filter(is_late)
        .withColumn(
            "call_year", array_max(F.filter("years", lambda year: year < col(YEAR)))
        )
        .join(
            build_calls(tables).withColumnRenamed(YEAR, "call_year"),
            [CALL_ID, "call_year"],
        )
    )
    call_cols = ("call_year", PORT, "ts_atrac", STAY)
    late_calls = materialize(late_calls.select(*CALL_KEY, *call_cols))
    # Duplicates of an item get the same salt, so deduplicate first if the join has to shuffle the cargo.
    items = raw_cargo if is_small(late_calls) else deduplicate_items(raw_cargo)
    late_items = lookup_join(
        items, late_calls, CALL_KEY, "inner", keys_from=raw_cargo, spread_by=[ITEM_ID]
    )
    return deduplicate_items(late_items).select(
        YEAR, ITEM_ID, CALL_ID, *call_cols, gross_weight().alias(WEIGHT)
    )
