"""Reports on ports, trade lanes and waterways."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.plans import reports
from quayside.plans.calls import build_calls
from quayside.plans.congestion import compute_congestion_at_arrival
from quayside.queries.cargo import CALL_DURATIONS_SQL, CALLS_TYPED_SQL, CARGO_FACT_SQL
from quayside.queries.common import build_fact_from_dir, sql_list, sql_number
from quayside.schema import FACILITY_LISTS, MOVEMENT_COLUMNS, MOVEMENT_TABLES
from quayside.sources.delimited import export_decimal_comma, read_delimited
from quayside.sources.parquet import load_tables
from quayside.sources.scratch import create_scratch_dir


def port_commodity_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cargo weight and TEU by port, commodity group and year."""
    return reports.throughput_by_commodity(
        build_fact_from_dir(spark, data_dir, "mercadoria")
    )


THROUGHPUT_SQL = f"""
SELECT file_year, porto_atracacao, ifnull(grupo_mercadoria, 'Não se aplica') AS grupo_mercadoria,
    count(*) AS n_items, count(DISTINCT id_atracacao) AS n_calls,
    sum(vl_peso_carga_bruta)::DECIMAL(28, 2) AS weight_total, sum({sql_number("teu")}) AS teu_total
FROM ({CARGO_FACT_SQL})
GROUP BY 1, 2, 3
"""


def exported_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the throughput report to CSV with decimal commas and read it back as strings."""
    report = port_commodity_throughput(spark, data_dir).drop("n_calls", "teu_total")
    path = f"{create_scratch_dir(spark, 'export')}/throughput"
    if export_decimal_comma(report, path):
        return read_delimited(spark, path, report.columns)
    return report.limit(0).select(
        *(col(name).cast("string") for name in report.columns)
    )


EXPORTED_THROUGHPUT_SQL = f"""
SELECT file_year::VARCHAR AS file_year, nullif(porto_atracacao, '') AS porto_atracacao,
    nullif(grupo_mercadoria, '') AS grupo_mercadoria, n_items::VARCHAR AS n_items,
    replace(weight_total::VARCHAR, '.', ',') AS weight_total
FROM ({THROUGHPUT_SQL})
"""


def port_monthly_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wait and stay durations by port and month, counting each port call once."""
    return reports.monthly_durations(
        build_calls(load_tables(spark, data_dir, ["atracacao", "tempos_atracacao"]))
    )


MONTHLY_DURATIONS_SQL = f"""
SELECT porto_atracacao, file_year, mes_num, count(*) AS n_calls,
    count(t_espera_atracacao) AS n_wait, avg(t_espera_atracacao) AS mean_wait,
    median(t_espera_atracacao) AS median_wait,
    count(t_estadia) AS n_stay, avg(t_estadia) AS mean_stay, median(t_estadia) AS median_stay,
    max(t_estadia) AS max_stay
FROM ({CALLS_TYPED_SQL}) LEFT JOIN ({CALL_DURATIONS_SQL}) USING (file_year, id_atracacao)
GROUP BY 1, 2, 3
"""


def stay_against_port_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between each cargo item's stay and its port's median stay."""
    return reports.excess_stays(
        build_fact_from_dir(spark, data_dir, "tempos_atracacao")
    )


EXCESS_STAYS_SQL = f"""
SELECT file_year, id_carga, porto_atracacao, t_estadia,
    if(porto_atracacao IS NULL, NULL, median(t_estadia) OVER (PARTITION BY porto_atracacao)) AS port_median,
    median(t_estadia) OVER () AS overall_median,
    t_estadia - ifnull(port_median, overall_median) AS excess
FROM ({CARGO_FACT_SQL})
"""


def leading_trade_lanes(
    spark: SparkSession, data_dir: str, n_lanes: int = 20
) -> DataFrame:
    """Return the top `n_lanes` origin-destination lanes per year by total cargo weight."""
    return reports.top_lanes_by_weight(
        build_fact_from_dir(spark, data_dir, *FACILITY_LISTS), n_lanes
    )


TOP_LANES_SQL = f"""
SELECT file_year,
    (row_number() OVER (PARTITION BY file_year ORDER BY weight_total DESC, origem, destino))::INT AS lane_rank,
    * EXCLUDE (file_year)
FROM (
    SELECT file_year, origem, destino, count(*) AS n_items, count(DISTINCT id_atracacao) AS n_calls,
        sum(vl_peso_carga_bruta)::DECIMAL(28, 2) AS weight_total
    FROM ({CARGO_FACT_SQL})
    WHERE origem <> '' AND destino <> '' AND vl_peso_carga_bruta IS NOT NULL
    GROUP BY 1, 2, 3
)
QUALIFY lane_rank <= 20
"""


def container_contents_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate container contents by port, using all container lines rather than the fact table's single code."""
    lines, commodities = load_tables(
        spark, data_dir, ["carga_conteinerizada", "mercadoria_conteinerizada"]
    ).values()
    return reports.container_contents(
        build_fact_from_dir(spark, data_dir), lines, commodities
    )


CONTAINER_CONTENTS_SQL = f"""
SELECT file_year, porto_atracacao,
    ifnull(grupo_mercadoria_conteinerizada, 'Não se aplica') AS grupo_mercadoria_conteinerizada,
    count(*) AS n_lines, count(DISTINCT id_carga) AS n_items,
    sum({sql_number("vl_peso_carga_conteinerizada")}) AS net_weight
FROM carga_conteinerizada
JOIN (SELECT file_year, id_carga, porto_atracacao FROM ({CARGO_FACT_SQL})) USING (file_year, id_carga)
LEFT JOIN mercadoria_conteinerizada USING (cd_mercadoria_conteinerizada)
GROUP BY 1, 2, 3
"""


def inland_traffic_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate region, waterway and river tonnage by year, state and facility type (river or sea)."""
    return reports.inland_traffic(
        build_fact_from_dir(spark, data_dir, *MOVEMENT_TABLES)
    )


INLAND_TRAFFIC_SQL = f"""
SELECT file_year, uf, instalacao_portuaria_em_rio, count(*) AS n_items,
    count(*) FILTER ({sql_list("@ IS NOT NULL", MOVEMENT_TABLES.values(), " OR ")}) AS n_inland,
    {sql_list("sum(ifnull(@, 0)) AS @", MOVEMENT_COLUMNS)}
FROM ({CARGO_FACT_SQL})
GROUP BY 1, 2, 3
"""


def port_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each port call's wait time and the number of other ships waiting or berthed on arrival."""
    return compute_congestion_at_arrival(
        build_calls(load_tables(spark, data_dir, ["atracacao", "tempos_atracacao"]))
    )


PORT_CONGESTION_SQL = f"""
WITH visits AS (
    SELECT id_atracacao, file_year, porto_atracacao, t_espera_atracacao, ts_atrac_epoch_s AS berthing,
        berthing - if(t_espera_atracacao >= 0, round(t_espera_atracacao * 3600), NULL) AS arrival,
        berthing + if(t_atracado >= 0, round(t_atracado * 3600), NULL) AS departure
    FROM ({CALLS_TYPED_SQL}) LEFT JOIN ({CALL_DURATIONS_SQL}) USING (file_year, id_atracacao)
    QUALIFY row_number() OVER (PARTITION BY id_atracacao ORDER BY file_year DESC) = 1
)
SELECT own.id_atracacao, own.file_year, own.porto_atracacao, own.arrival AS arrival_epoch_s, own.t_espera_atracacao,
    if(own.porto_atracacao IS NULL OR own.arrival IS NULL, NULL,
        count(*) FILTER (other.arrival <= own.arrival AND own.arrival < other.berthing)) AS n_waiting,
    if(own.porto_atracacao IS NULL OR own.arrival IS NULL, NULL,
        count(*) FILTER (other.berthing <= own.arrival AND own.arrival < other.departure)) AS n_berthed
FROM visits AS own
LEFT JOIN visits AS other ON own.porto_atracacao = other.porto_atracacao AND own.id_atracacao <> other.id_atracacao
GROUP BY 1, 2, 3, 4, 5
"""
