"""Reports on cargo and port calls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    when,
)

from quayside.functions.numbers import number_in
from quayside.operators.joins import group_lookup_join, lookup_join
from quayside.operators.statistics import (
    group_and_overall_medians,
    medians,
    to_value_counts,
)
from quayside.plans.code_lists import join_code_labels, fill_missing_labels
from quayside.schema import (
    CALL_ID,
    CONTAINER_CODE,
    ITEM_ID,
    ITEM_KEY,
    MOVEMENT_COLUMNS,
    MOVEMENT_TABLES,
    PORT,
    ROUTE_COLUMNS,
    STAY,
    WEIGHT,
    YEAR,
)


def throughput_by_commodity(fact: DataFrame) -> DataFrame:
    """Count items and calls, and sum tonnes and TEU, per year, port and commodity group."""
    group_cols = [YEAR, PORT, "grupo_mercadoria"]
    items = fill_missing_labels(fact).select(
        *group_cols, CALL_ID, WEIGHT, number_in("teu")
    )
    return items.groupBy(*group_cols).agg(
        count("*").alias("n_items"),
        count_distinct(CALL_ID).alias("n_calls"),
        F.sum(WEIGHT).alias("weight_total"),
        F.sum("teu").alias("teu_total"),
    )


def monthly_durations(calls: DataFrame) -> DataFrame:
    """Summarize berth wait and stay durations per port, year and month, without imputation."""
    group_cols = [PORT, YEAR, "mes_num"]
    measures = ["wait", "stay"]
    calls = calls.select(
        *group_cols, col("t_espera_atracacao").alias("wait"), col(STAY).alias("stay")
    )
    summary = calls.groupBy(*group_cols).agg(
        count("*").alias("n_calls"),
        *(count(name).alias(f"n_{name}") for name in measures),
        *(avg(name).alias(f"mean_{name}") for name in measures),
        F.max("stay").alias("max_stay"),
    )
    value_counts = to_value_counts(
        calls.unpivot(group_cols, measures, "measure", "hours"),
        [*group_cols, "measure"],
        "hours",
    )
    monthly_medians = (
        medians(value_counts, [*group_cols, "measure"])
        .groupBy(*group_cols)
        .agg(
            *(
                F.max(when(col("measure") == name, col("value"))).alias(
                    f"median_{name}"
                )
                for name in measures
            )
        )
    )
    stat_cols = [
        f"{statistic}_{name}"
        for name in measures
        for statistic in ("n", "mean", "median")
    ]
    return group_lookup_join(summary, monthly_medians, group_cols).select(
        *group_cols, "n_calls", *stat_cols, "max_stay"
    )


def excess_stays(fact: DataFrame) -> DataFrame:
    """Compare each item's stay with the port and overall medians, computed over cargo rows from all years."""
    stay_medians = group_and_overall_medians(to_value_counts(fact, [PORT], STAY), PORT)
    overall_median = stay_medians.filter(col(PORT).isNull()).select("value").scalar()
    return (
        lookup_join(
            fact, stay_medians.withColumnRenamed("value", "port_median"), [PORT]
        )
        .select(
            YEAR,
            ITEM_ID,
            PORT,
            STAY,
            "port_median",
            overall_median.alias("overall_median"),
        )
        .withColumn("excess", col(STAY) - coalesce("port_median", "overall_median"))
    )


def top_lanes_by_weight(fact: DataFrame, n_lanes: int = 20) -> DataFrame:
    """Return each year's top origin-destination lanes by weight, excluding cargo missing a label or weight."""
    is_complete = (
        (col("origem") != "") & (col("destino") != "") & col(WEIGHT).isNotNull()
    )
    lanes = (
        fact.filter(is_complete)
        .groupBy(YEAR, *ROUTE_COLUMNS)
        .agg(
            count("*").alias("n_items"),
            count_distinct(CALL_ID).alias("n_calls"),
            F.sum(WEIGHT).alias("weight_total"),
        )
    )
    rank = row_number().over(
        Window.partitionBy(YEAR).orderBy(desc("weight_total"), *ROUTE_COLUMNS)
    )
    ranked = lanes.select(
        YEAR,
        rank.alias("lane_rank"),
        *ROUTE_COLUMNS,
        "n_items",
        "n_calls",
        "weight_total",
    )
    return ranked.filter(col("lane_rank") <= n_lanes)


def container_contents(
    fact: DataFrame, lines: DataFrame, commodities: DataFrame
) -> DataFrame:
    """Summarize all raw container lines of the fact table's items per year, port and commodity group."""
    group_col = "grupo_mercadoria_conteinerizada"
    lines = lines.select(
        *ITEM_KEY,
        CONTAINER_CODE,
        number_in("vl_peso_carga_conteinerizada").alias("net"),
    )
    item_totals = (
        fill_missing_labels(
            join_code_labels(lines, {"mercadoria_conteinerizada": commodities})
        )
        .groupBy(*ITEM_KEY, group_col)
        .agg(count("*").alias("n_lines"), F.sum("net").alias("net"))
    )
    return (
        item_totals.join(fact.select(*ITEM_KEY, PORT), ITEM_KEY)
        .groupBy(YEAR, PORT, group_col)
        .agg(
            F.sum("n_lines").alias("n_lines"),
            count("*").alias("n_items"),
            F.sum("net").alias("net_weight"),
        )
    )


def inland_traffic(fact: DataFrame) -> DataFrame:
    """Sum inland waterway tonnage per year, state and facility type."""
    return fact.groupBy(YEAR, "uf", "instalacao_portuaria_em_rio").agg(
        count("*").alias("n_items"),
        count(coalesce(*MOVEMENT_TABLES.values())).alias("n_inland"),
        *(coalesce(F.sum(name), lit(0.0)).alias(name) for name in MOVEMENT_COLUMNS),
    )
