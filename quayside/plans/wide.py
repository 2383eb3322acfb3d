"""Join raw cargo with its calls, durations, commodities and container lines, without cleaning."""

from pyspark.sql import DataFrame

from quayside.operators.columns import select_in_order, suffix_shared_columns
from quayside.operators.joins import fanout_join, lookup_join, with_file_row_index
from quayside.operators.sizing import is_small_when_loaded, repartition_if_small
from quayside.schema import CALL_KEY, CONTAINER_CODE, ITEM_KEY, YEAR, Tables
from quayside.session import map_concurrently

WIDE_TABLES = (
    "carga",
    "atracacao",
    "tempos_atracacao",
    "mercadoria",
    "carga_conteinerizada",
    "mercadoria_conteinerizada",
)


def join_raw_tables(tables: Tables) -> DataFrame:
    """Return one row per combination of matching raw rows, with all values unchanged.

    Cargo without a call, durations or a known commodity is dropped, and duplicate rows fan out.
    Non-key columns shared by cargo and calls get the suffixes '_carga' and '_atracacao'.
    """
    sources = {name: tables[name] for name in WIDE_TABLES}
    sources["carga"], sources["atracacao"] = suffix_shared_columns(
        tables["carga"], tables["atracacao"], CALL_KEY, ("_carga", "_atracacao")
    )
    cargo, calls, durations, commodities, lines, container_commodities = (
        with_file_row_index(source, f"_place_in_{name}")
        for name, source in sources.items()
    )

    _, *are_small = map_concurrently(
        cargo.sparkSession, is_small_when_loaded, (lines, calls, durations)
    )
    joined = fanout_join(repartition_if_small(cargo), lines, ITEM_KEY, "left")
    # Join large call tables to each other first, so that the cargo is shuffled by call only once.
    for call_table in (
        (calls, durations)
        if all(are_small)
        else (fanout_join(calls, durations, CALL_KEY, "inner"),)
    ):
        joined = fanout_join(joined, call_table, CALL_KEY, "inner")
    joined = lookup_join(joined, commodities, ["cd_mercadoria"], "inner")
    joined = lookup_join(joined, container_commodities, [CONTAINER_CODE])
    return select_in_order(
        joined,
        [YEAR, *(name for source in sources.values() for name in source.columns)],
    )
