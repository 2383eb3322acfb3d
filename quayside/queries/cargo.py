"""Queries for the cargo fact table and its components."""

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.numbers import number_in
from quayside.jobs.cargo import current_cargo, merge_delivery, store_fact
from quayside.operators.columns import existing_columns
from quayside.plans.calls import aggregate_max_durations, build_calls
from quayside.plans.cargo import build_cargo_items, aggregate_container_totals
from quayside.plans.code_lists import join_code_labels
from quayside.plans.wide import WIDE_TABLES, join_raw_tables
from quayside.queries.common import build_fact_from_dir, sql_list, sql_number
from quayside.schema import (
    COMMODITY_LISTS,
    CONTAINER_CODE,
    CONTAINER_WEIGHT,
    DURATIONS,
    FACILITY_LISTS,
    ITEM_ID,
    MOVEMENT_COLUMNS,
    MOVEMENT_TABLES,
    ROUTE_COLUMNS,
    WEIGHT,
    YEAR,
)
from quayside.sources.parquet import load_tables, get_distinct_years
from quayside.sources.scratch import materialize, create_scratch_dir


def cargo_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each cargo item's TEU, quantity and gross weight as numbers. Invalid values become null."""
    items = build_cargo_items(load_tables(spark, data_dir, ["carga"]))
    return items.select(YEAR, ITEM_ID, number_in("teu"), number_in("qt_carga"), WEIGHT)


CARGO_NUMBERS_SQL = f"""
SELECT DISTINCT file_year, id_carga, {sql_number("teu")} AS teu, {sql_number("qt_carga")} AS qt_carga,
    try_cast(try_cast(round(({sql_number("vl_peso_carga_bruta")}) * 100) AS BIGINT)::DECIMAL(30, 0) * 0.01
        AS DECIMAL(18, 2)) AS vl_peso_carga_bruta
FROM carga
"""


def calls_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return port calls with parsed coordinates, berthing time, month and flags, and category defaults applied."""
    return build_calls(load_tables(spark, data_dir, ["atracacao"]))


CALLS_TYPED_SQL = f"""
SELECT DISTINCT file_year, id_atracacao,
    {sql_number("split_part(coordenadas, ',', 1)")} AS lon,
    {sql_number("split_part(coordenadas, ',', 2)")} AS lat,
    CASE WHEN regexp_full_match(data_atracacao, ' *\\d\\d?/\\d\\d?/\\d{{4}} \\d\\d?:\\d\\d?:\\d\\d? *')
            AND data_atracacao NOT LIKE '%/0000 %'
        THEN try_strptime(trim(data_atracacao, ' '), '%d/%m/%Y %H:%M:%S') END AS ts_atrac,
    epoch(ts_atrac) AS ts_atrac_epoch_s,
    list_position(
        ['jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dez'], lower(trim(mes, ' '))
    ) AS mes_num,
    sin(radians(30 * mes_num)) AS mes_sin,
    cos(radians(30 * mes_num)) AS mes_cos,
    ifnull(uf, 'São Paulo') AS uf,
    ((lower(trim(instalacao_portuaria_em_rio, ' ')) IN ('1', 's', 'sim', 'true', 'yes', 'y')) IS TRUE)::INT
        AS instalacao_portuaria_em_rio,
    porto_atracacao, tipo_autoridade_portuaria, ano,
    ifnull(tipo_navegacao_atracacao, 'Longo Curso') AS tipo_navegacao_atracacao,
    (({sql_number("nacionalidade_armador")}) IS DISTINCT FROM 1)::INT AS nacionalidade_armador
FROM atracacao
"""


def call_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric maximum of each duration per port call, ignoring outlier markers."""
    (raw_durations,) = load_tables(spark, data_dir, ["tempos_atracacao"]).values()
    return aggregate_max_durations(raw_durations)


CALL_DURATIONS_SQL = f"""
SELECT file_year, id_atracacao, count(*) AS n_rows, {sql_list(f"max({sql_number('@')}) AS @", DURATIONS)}
FROM tempos_atracacao
GROUP BY file_year, id_atracacao
"""


def legacy_call_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicographic maximum of each duration per port call, for reconciliation with legacy tables."""
    (raw_durations,) = load_tables(spark, data_dir, ["tempos_atracacao"]).values()
    return aggregate_max_durations(raw_durations, in_text_order=True)


LEGACY_CALL_DURATIONS_SQL = f"""
SELECT file_year, id_atracacao, n_rows, {sql_list(f"{sql_number('@')} AS @", DURATIONS)}
FROM (
    SELECT file_year, id_atracacao, count(*) AS n_rows,
        {sql_list("max(replace(@, ',', '.')) FILTER (@ <> 'Valor Discrepante') AS @", DURATIONS)}
    FROM tempos_atracacao
    GROUP BY file_year, id_atracacao
)
"""


def container_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate container lines to one commodity code and a total weight per cargo item."""
    (container_lines,) = load_tables(spark, data_dir, ["carga_conteinerizada"]).values()
    return aggregate_container_totals(container_lines).select(
        YEAR, ITEM_ID, "n_rows", CONTAINER_CODE, CONTAINER_WEIGHT
    )


CONTAINER_ROLLUP_SQL = f"""
SELECT file_year, id_carga, count(*) AS n_rows, min(cd_mercadoria_conteinerizada) AS cd_mercadoria_conteinerizada,
    sum({sql_number("vl_peso_carga_conteinerizada")}) AS vl_peso_carga_conteinerizada_total
FROM carga_conteinerizada
GROUP BY file_year, id_carga
"""


def inland_movement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cargo item's region, waterway and river tonnage totals, and their sum."""
    tables = load_tables(spark, data_dir, ["carga", *MOVEMENT_TABLES])
    return build_cargo_items(tables).select(YEAR, ITEM_ID, *MOVEMENT_COLUMNS)


_MOVED_SQL = f"""(
    SELECT sum({sql_number("valor_movimentado")}) FROM carga_@ AS stretch
    WHERE stretch.file_year = item.file_year AND stretch.id_carga = item.id_carga
) AS valor_mov_@_total"""

INLAND_MOVEMENT_TOTALS_SQL = f"""
SELECT *, list_sum([0, valor_mov_regiao_total, valor_mov_hidrovia_total, valor_mov_rio_total])
    AS valor_mov_total_hidrografia
FROM (
    SELECT file_year, id_carga, {sql_list(_MOVED_SQL, ["regiao", "hidrovia", "rio"])}
    FROM (SELECT DISTINCT file_year, id_carga FROM carga) AS item
)
"""


def route_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cargo item's origin and destination labels (facility, country, continent and economic bloc)."""
    tables = load_tables(spark, data_dir, ["carga", *FACILITY_LISTS])
    return join_code_labels(build_cargo_items(tables), tables).select(
        YEAR, ITEM_ID, *ROUTE_COLUMNS
    )


def _facility_label_sql(lookup_table: str) -> str:
    code_column, *label_columns = FACILITY_LISTS[lookup_table]
    return f"""ifnull((
        SELECT array_to_string(
            [part FOR part IN [{sql_list("trim(@, ' ')", label_columns)}] IF part NOT IN ('', '-', 'Não se aplica', 'n/a')],
            ', '
        )
        FROM {lookup_table} AS facility WHERE facility.{code_column} = carga.{code_column}
    ), '') AS {code_column}"""


ROUTE_LABELS_SQL = f"""
SELECT DISTINCT file_year, id_carga, {_facility_label_sql("instalacao_origem")}, {_facility_label_sql("instalacao_destino")}
FROM carga
"""


def commodity_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the groups for each cargo item's commodity code and its minimum container commodity code."""
    tables = load_tables(
        spark, data_dir, ["carga", "carga_conteinerizada", *COMMODITY_LISTS]
    )
    commodity_columns = (
        name for columns in COMMODITY_LISTS.values() for name in columns
    )
    return join_code_labels(build_cargo_items(tables), tables).select(
        YEAR, ITEM_ID, *commodity_columns
    )


COMMODITY_LOOKUP_SQL = f"""
SELECT DISTINCT file_year, id_carga, cd_mercadoria, grupo_mercadoria,
    cd_mercadoria_conteinerizada, grupo_mercadoria_conteinerizada
FROM carga
LEFT JOIN ({CONTAINER_ROLLUP_SQL}) USING (file_year, id_carga)
LEFT JOIN mercadoria USING (cd_mercadoria)
LEFT JOIN mercadoria_conteinerizada USING (cd_mercadoria_conteinerizada)
"""


def cargo_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the eleven raw tables into a typed fact table (one row per cargo item) and write it partitioned by year."""
    return store_fact(
        load_tables(spark, data_dir), f"{create_scratch_dir(spark, 'cargo')}/fact"
    )


CARGO_FACT_SQL = f"""
SELECT (({sql_number("flag_cabotagem")}) = 1) IS TRUE AS flag_cabotagem,
    (({sql_number("flag_cabotagem_movimentacao")}) = 1) IS TRUE AS flag_cabotagem_movimentacao,
    (({sql_number("flag_longo_curso")}) = 1) IS NOT FALSE AS flag_longo_curso,
    flag_mc_operacao_carga, flag_transporte_via_interior, item.teu, item.qt_carga, route.origem, route.destino,
    {", ".join(DURATIONS)},
    numbers.vl_peso_carga_bruta, vl_peso_carga_conteinerizada_total,
    tipo_operacao_carga, carga_geral_acondicionamento, conteiner_estado,
    nullif(trim(percurso_transporte_interiores, ' '), '') AS percurso_transporte_interiores,
    st_natureza_carga, natureza_carga, sentido,
    berth.* EXCLUDE (file_year, id_atracacao, nacionalidade_armador),
    grupo_mercadoria, grupo_mercadoria_conteinerizada, nacionalidade_armador,
    moved.* EXCLUDE (file_year, id_carga),
    id_carga, id_atracacao, item.cd_mercadoria, goods.cd_mercadoria_conteinerizada, file_year
FROM (SELECT DISTINCT * FROM carga) AS item
JOIN ({CALLS_TYPED_SQL}) AS berth USING (file_year, id_atracacao)
JOIN ({CARGO_NUMBERS_SQL}) AS numbers USING (file_year, id_carga)
JOIN ({ROUTE_LABELS_SQL}) AS route USING (file_year, id_carga)
JOIN ({COMMODITY_LOOKUP_SQL}) AS goods USING (file_year, id_carga)
JOIN ({INLAND_MOVEMENT_TOTALS_SQL}) AS moved USING (file_year, id_carga)
LEFT JOIN ({CONTAINER_ROLLUP_SQL}) AS boxes USING (file_year, id_carga)
LEFT JOIN ({CALL_DURATIONS_SQL}) AS hours USING (file_year, id_atracacao)
"""


def wide_cargo_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cargo, port calls, durations, commodities and container lines into one uncleaned wide table."""
    return join_raw_tables(load_tables(spark, data_dir, WIDE_TABLES))


WIDE_CARGO_JOIN_SQL = """
SELECT file_year, * EXCLUDE (file_year)
FROM (
    SELECT * FROM carga
    JOIN atracacao USING (file_year, id_atracacao)
    JOIN tempos_atracacao USING (file_year, id_atracacao)
    JOIN mercadoria USING (cd_mercadoria)
    LEFT JOIN carga_conteinerizada USING (file_year, id_carga)
    LEFT JOIN mercadoria_conteinerizada USING (cd_mercadoria_conteinerizada)
)
"""


def upsert_cargo_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each year in order, replay the first year, and return the latest record for each cargo ID."""
    target_table = current_cargo(spark, create_scratch_dir(spark, "current-cargo"))
    fact = build_fact_from_dir(spark, data_dir, "tempos_atracacao")
    fact = materialize(
        fact.select(*existing_columns(fact, target_table.read().columns)), [YEAR]
    )
    years = get_distinct_years(fact)
    for year in years + years[:1]:
        merge_delivery(target_table, fact, year)
    return target_table.read()


CURRENT_CARGO_SQL = f"""
SELECT id_carga, file_year, id_atracacao, cd_mercadoria, porto_atracacao, ts_atrac, vl_peso_carga_bruta,
    {", ".join(DURATIONS)},
    min(file_year) OVER versions AS first_year, (count(*) OVER versions)::INT AS n_versions
FROM ({CARGO_FACT_SQL})
WINDOW versions AS (PARTITION BY id_carga)
QUALIFY file_year = max(file_year) OVER versions
"""
