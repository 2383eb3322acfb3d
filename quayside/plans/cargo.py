"""Build the cargo fact table: one typed row per cargo item, with call attributes, totals and labels.

Plans take a dictionary of raw tables and join whichever are present. All eleven tables produce the full
schema; a subset produces the same rows with only the columns derived from those tables.
"""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from quayside.functions.numbers import (
    number_in,
    numeric_flag,
    to_hundredths,
    null_safe_sum,
)
from quayside.functions.text import blank_to_null
from quayside.operators.columns import union_by_name, select_in_order, existing_columns
from quayside.operators.combinations import Combinations
from quayside.operators.dedup import first_per_key
from quayside.operators.joins import repartition_by_key, lookup_join
from quayside.plans.calls import build_calls
from quayside.plans.code_lists import join_code_labels
from quayside.schema import (
    CALL_ID,
    CALL_KEY,
    CONTAINER_CODE,
    CONTAINER_WEIGHT,
    DURATIONS,
    GROUP_COLUMNS,
    ITEM_ID,
    ITEM_KEY,
    MOVEMENT_COLUMNS,
    MOVEMENT_TABLES,
    MOVEMENT_TOTAL,
    PORT,
    ROUTE_COLUMNS,
    WEIGHT,
    YEAR,
    Tables,
    missing_flag,
    raw_schema,
)

# Flags parsed as booleans, with the default for non-numeric values.
FLAG_DEFAULTS = {
    "flag_cabotagem": False,
    "flag_cabotagem_movimentacao": False,
    "flag_longo_curso": True,
}

CARGO_FLAGS = (*FLAG_DEFAULTS, "flag_mc_operacao_carga", "flag_transporte_via_interior")
CARGO_CATEGORIES = (
    "tipo_operacao_carga",
    "carga_geral_acondicionamento",
    "conteiner_estado",
    "percurso_transporte_interiores",
    "st_natureza_carga",
    "natureza_carga",
    "sentido",
)
CALL_ATTRIBUTES = (
    "lon",
    "lat",
    "ts_atrac",
    "ts_atrac_epoch_s",
    "mes_num",
    "mes_sin",
    "mes_cos",
    "uf",
    "instalacao_portuaria_em_rio",
    PORT,
    "tipo_autoridade_portuaria",
    "ano",
    "tipo_navegacao_atracacao",
)
FACT_COLUMNS = (
    *CARGO_FLAGS,
    "teu",
    "qt_carga",
    *ROUTE_COLUMNS,
    *DURATIONS,
    WEIGHT,
    CONTAINER_WEIGHT,
    *CARGO_CATEGORIES,
    *CALL_ATTRIBUTES,
    *GROUP_COLUMNS,
    "nacionalidade_armador",
    *MOVEMENT_COLUMNS,
    ITEM_ID,
    CALL_ID,
    "cd_mercadoria",
    CONTAINER_CODE,
    YEAR,
)


@cache
def gross_weight() -> Column:
    """Parse the gross weight of a raw cargo row as tonnes with two decimal places."""
    return to_hundredths(number_in(WEIGHT))


def deduplicate_items(raw_cargo: DataFrame) -> DataFrame:
    """Deduplicate cargo by item key. Rows that share a key are identical, so any one can be kept."""
    return first_per_key(repartition_by_key(raw_cargo, ITEM_KEY), ITEM_KEY)


def parse_cargo(raw_cargo: DataFrame) -> DataFrame:
    """Parse raw cargo into typed columns and rename the facility codes to free their names for the labels."""
    return (
        raw_cargo.select(*raw_schema("carga").names)
        .withColumns(_typed_cargo_columns())
        .withColumnsRenamed({"origem": "cd_origem", "destino": "cd_destino"})
    )


@cache
def _typed_cargo_columns() -> dict[str, Column]:
    return {
        **{
            name: numeric_flag(col(name), default)
            for name, default in FLAG_DEFAULTS.items()
        },
        WEIGHT: gross_weight(),
        "percurso_transporte_interiores": blank_to_null(
            col("percurso_transporte_interiores")
        ),
    }


def aggregate_container_totals(lines: DataFrame) -> DataFrame:
    """Aggregate container lines per item: line count (`n_rows`), lexicographic minimum code and total net weight."""
    parsed_lines = lines.withColumn(
        "net_weight", number_in("vl_peso_carga_conteinerizada")
    )
    return parsed_lines.groupBy(*ITEM_KEY).agg(
        count("*").alias("n_rows"),
        F.min(CONTAINER_CODE).alias(CONTAINER_CODE),
        F.sum("net_weight").alias(CONTAINER_WEIGHT),
    )


def aggregate_movement_totals(tables: Tables) -> DataFrame:
    """Sum each cargo item's region, waterway and river tonnage in a single shuffle."""
    tonnes = number_in("valor_movimentado")
    movements = union_by_name(
        tables[table].select(*ITEM_KEY, tonnes.alias(total))
        for table, total in MOVEMENT_TABLES.items()
    )
    return movements.groupBy(*ITEM_KEY).agg(
        *(F.sum(total).alias(total) for total in MOVEMENT_TABLES.values())
    )


def aggregate_item_totals(tables: Tables) -> list[DataFrame]:
    """Aggregate the container and movement tables present in `tables` to one row per cargo item."""
    totals = []
    if "carga_conteinerizada" in tables:
        totals.append(
            aggregate_container_totals(tables["carga_conteinerizada"]).drop("n_rows")
        )
    if any(table in tables for table in MOVEMENT_TABLES):
        totals.append(aggregate_movement_totals(tables))
    return totals


def with_totals(items: DataFrame, totals: Iterable[DataFrame]) -> DataFrame:
    """Left-join the results of `aggregate_item_totals` to items and add the sum of any movement columns."""
    for item_totals in totals:
        items = items.join(item_totals, ITEM_KEY, "left")
    movement_cols = existing_columns(items, MOVEMENT_TABLES.values())
    return (
        items.withColumn(MOVEMENT_TOTAL, null_safe_sum(*map(col, movement_cols)))
        if movement_cols
        else items
    )


def build_cargo_items(tables: Tables) -> DataFrame:
    """Build one typed row per cargo item with container and movement totals, even if it has no matching call.

    The child tables are aggregated to one row per item first. This preserves the grain and lets the joins
    reuse the partitioning from deduplication.
    """
    return with_totals(
        parse_cargo(deduplicate_items(tables["carga"])), aggregate_item_totals(tables)
    )


def build_encoded_cargo_items(tables: Tables) -> tuple[DataFrame, Combinations]:
    """Build the rows of `build_cargo_items`, dictionary-encoding flags and categories for large inputs.

    Returns the items and the `Combinations` that decodes them. Those twelve columns make up most of a row,
    so this suits plans that need them all, but only after shuffling.
    """
    parsed_cargo = parse_cargo(tables["carga"])
    combinations = Combinations.of(parsed_cargo, (*CARGO_FLAGS, *CARGO_CATEGORIES))
    if combinations.table is None:
        return build_cargo_items(tables), combinations
    return (
        with_totals(
            deduplicate_items(combinations.pack(parsed_cargo)),
            aggregate_item_totals(tables),
        ),
        combinations,
    )


def build_fact(tables: Tables) -> DataFrame:
    """Build the fact table, with one row per cargo item whose call is in the same yearly delivery."""
    return assemble_fact(build_cargo_items(tables), build_calls(tables), tables)


def assemble_fact(
    items: DataFrame,
    calls: DataFrame,
    tables: Tables,
    combinations: Combinations = Combinations(),
) -> DataFrame:
    """Join typed items and calls into the fact table. `tables` holds the raw cargo and the code lists.

    Labels are joined and `combinations` decoded last, so that only short codes are shuffled.
    """
    items_with_calls = lookup_join(
        items, calls, CALL_KEY, "inner", keys_from=tables["carga"], spread_by=[ITEM_ID]
    )
    fact = join_code_labels(combinations.unpack(items_with_calls), tables)
    return select_in_order(
        fact, existing_columns(fact, (*FACT_COLUMNS, *map(missing_flag, DURATIONS)))
    )
