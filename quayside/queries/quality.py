"""Data quality queries for the raw tables: audits, quarantine and recovery of late-arriving records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from quayside.jobs.cargo import quarantine
from quayside.plans import audits
from quayside.plans.calls import build_calls
from quayside.plans.validation import match_late_cargo
from quayside.queries.cargo import (
    CALL_DURATIONS_SQL,
    CALLS_TYPED_SQL,
    CARGO_NUMBERS_SQL,
)
from quayside.queries.common import load_cargo_and_calls, sql_number
from quayside.schema import (
    CALL_ID,
    DURATIONS,
    FACILITY_LISTS,
    ITEM_ID,
    YEAR,
    YEARLY_TABLES,
)
from quayside.sources.parquet import load_tables
from quayside.sources.scratch import create_scratch_dir


def quarantine_cargo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per quarantined cargo item and failure reason, with the offending value."""
    tables = load_cargo_and_calls(spark, data_dir, "mercadoria", *FACILITY_LISTS)
    _, quarantined = quarantine(tables, f"{create_scratch_dir(spark, 'cargo')}/checked")
    return quarantined.select(YEAR, ITEM_ID, inline("problems"))


CARGO_PROBLEMS_SQL = f"""
SELECT file_year, id_carga,
    CASE WHEN id_atracacao IS NULL THEN 'no_call_id'
        WHEN id_atracacao IN (SELECT id_atracacao FROM atracacao) THEN 'call_in_other_year'
        ELSE 'unknown_call' END AS reason,
    id_atracacao::VARCHAR AS raw_value
FROM carga ANTI JOIN atracacao USING (file_year, id_atracacao)
UNION
SELECT file_year, id_carga, 'bad_weight', vl_peso_carga_bruta
FROM carga WHERE ({sql_number("vl_peso_carga_bruta")}) IS NULL
UNION
SELECT file_year, id_carga, 'unknown_commodity', cd_mercadoria FROM carga ANTI JOIN mercadoria USING (cd_mercadoria)
UNION
SELECT file_year, id_carga, 'unknown_origin', origem FROM carga ANTI JOIN instalacao_origem USING (origem)
UNION
SELECT file_year, id_carga, 'unknown_destination', destino FROM carga ANTI JOIN instalacao_destino USING (destino)
"""


def recover_late_cargo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join late-arriving cargo, which the fact table drops, to its port call from an earlier file year."""
    return match_late_cargo(load_cargo_and_calls(spark, data_dir, "tempos_atracacao"))


LATE_CARGO_SQL = f"""
SELECT late.file_year, late.id_carga, late.id_atracacao, berth.file_year AS call_year,
    porto_atracacao, ts_atrac, t_estadia, vl_peso_carga_bruta
FROM (
    FROM (SELECT DISTINCT file_year, id_carga, id_atracacao FROM carga)
    ANTI JOIN atracacao USING (file_year, id_atracacao)
    JOIN ({CARGO_NUMBERS_SQL}) USING (file_year, id_carga)
) AS late
ASOF JOIN (FROM ({CALLS_TYPED_SQL}) LEFT JOIN ({CALL_DURATIONS_SQL}) USING (file_year, id_atracacao)) AS berth
    ON late.id_atracacao = berth.id_atracacao AND late.file_year > berth.file_year
"""


def call_duration_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find port calls with conflicting durations and flag where the lexicographic and numeric maximums differ."""
    return audits.find_duration_conflicts(
        *load_tables(spark, data_dir, ["tempos_atracacao"]).values()
    )


DURATION_CONFLICTS_SQL = f"""
SELECT * EXCLUDE (last_text), {sql_number("last_text")} AS legacy_value,
    legacy_value IS DISTINCT FROM greatest_value AS differs
FROM (
    SELECT file_year, id_atracacao, target, count(DISTINCT parsed) AS n_values,
        min(parsed) AS least_value, max(parsed) AS greatest_value,
        max(replace(reported, ',', '.')) FILTER (reported <> 'Valor Discrepante') AS last_text
    FROM (
        SELECT *, {sql_number("reported")} AS parsed
        FROM (UNPIVOT tempos_atracacao ON {", ".join(DURATIONS)} INTO NAME target VALUE reported)
    )
    GROUP BY 1, 2, 3
)
WHERE n_values > 1
"""


def duration_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stay and berth durations that differ from the sum of their components, making them unreliable labels."""
    return audits.find_inconsistent_durations(
        build_calls(load_tables(spark, data_dir, ["atracacao", "tempos_atracacao"]))
    )


INCONSISTENT_DURATIONS_SQL = f"""
FROM (
    SELECT file_year, id_atracacao, porto_atracacao, unnest(['t_atracado', 't_estadia']) AS target,
        unnest([t_atracado, t_estadia]) AS reported,
        unnest([t_espera_inicio_op + t_operacao + t_espera_desatracacao, t_espera_atracacao + t_atracado]) AS of_parts
    FROM ({CALLS_TYPED_SQL}) JOIN ({CALL_DURATIONS_SQL}) USING (file_year, id_atracacao)
)
WHERE abs(reported - of_parts) > 0.02
"""


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched rows per year for each of the ten foreign keys."""
    return audits.audit_foreign_keys(load_tables(spark, data_dir))


def _join_losses_sql(child: str, join_key: str, parent: str) -> str:
    key_match_sql = (
        f"FROM {parent} AS parent WHERE parent.{join_key} = child.{join_key}"
    )
    year_condition = (
        "parent.file_year = child.file_year" if parent in YEARLY_TABLES else "true"
    )
    return f"""
    SELECT '{child}' AS table_name, '{join_key}' AS column_name, file_year, count(*) AS n_rows,
        count(*) - count({join_key}) AS n_null, count(*) FILTER (is_matched) AS n_matched,
        count(*) FILTER (is_known AND NOT is_matched) AS n_other_year, count({join_key}) FILTER (NOT is_known) AS n_unknown
    FROM (
        SELECT *, EXISTS ({key_match_sql}) AS is_known, EXISTS ({key_match_sql} AND {year_condition}) AS is_matched FROM {child} AS child
    )
    GROUP BY file_year
    """


JOIN_LOSSES_SQL = "UNION ALL".join(
    _join_losses_sql(child, join_key, parent)
    for parent, (join_key, children) in audits.FOREIGN_KEYS.items()
    for child in children
)


def raw_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric string column by year, counting missing values, outlier markers and unparseable values."""
    return audits.profile_values(load_tables(spark, data_dir, audits.NUMERIC_TEXT))


_NUMERIC_CELLS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, file_year, {column} AS cell FROM {table}"
    for table, columns in audits.NUMERIC_TEXT.items()
    for column in columns
)

VALUE_PROFILE_SQL = f"""
SELECT table_name, column_name, file_year, count(*) AS n_rows, count(*) - count(cell) AS n_null,
    count(*) FILTER (cell = 'Valor Discrepante') AS n_outlier,
    count(*) FILTER (trim(cell, ' ') IN ('', '-', 'Não se aplica', 'n/a')) AS n_placeholder,
    count(parsed) AS n_number, n_rows - n_null - n_outlier - n_placeholder - n_number AS n_bad,
    min(parsed) AS least_value, max(parsed) AS greatest_value
FROM (SELECT *, {sql_number("cell")} AS parsed FROM ({_NUMERIC_CELLS_SQL}))
GROUP BY 1, 2, 3
"""


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows, duplicate keys and the most frequent key for each ID column and year."""
    return audits.audit_duplicate_keys(load_tables(spark, data_dir, YEARLY_TABLES))


def _duplicate_keys_sql(table: str, key: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name, file_year, sum(n)::BIGINT AS n_rows,
        sum(n_different)::BIGINT AS n_distinct_rows, count(*) AS n_keys, count(*) FILTER (n > 1) AS n_repeated_keys,
        first({key} ORDER BY n DESC, {key}) AS heaviest_key, max(n) AS heaviest_rows
    FROM (
        SELECT file_year, {key}, count(*) AS n, count(DISTINCT whole_row) AS n_different
        FROM {table} AS whole_row WHERE {key} IS NOT NULL GROUP BY 1, 2
    )
    GROUP BY file_year
    """


DUPLICATE_KEYS_SQL = "UNION ALL".join(
    [
        _duplicate_keys_sql("carga", CALL_ID),
        *(
            _duplicate_keys_sql(table, columns[0])
            for table, columns in YEARLY_TABLES.items()
        ),
    ]
)
