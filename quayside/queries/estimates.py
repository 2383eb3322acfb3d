"""Approximate statistics of the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import estimates
from quayside.plans.cargo import build_cargo_items
from quayside.plans.code_lists import join_code_labels
from quayside.queries.common import build_fact_from_dir
from quayside.schema import CALL_ID, ITEM_ID, ROUTE_COLUMNS
from quayside.sources.parquet import load_tables


def approx_duration_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-port medians used to impute missing durations."""
    return estimates.estimate_port_duration_medians(
        build_fact_from_dir(spark, data_dir, "tempos_atracacao")
    )


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of item weight per commodity group."""
    tables = load_tables(spark, data_dir, ["carga", "mercadoria"])
    return estimates.estimate_weight_quantiles(
        join_code_labels(build_cargo_items(tables), tables)
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of items, port calls, commodities and facilities, per file year and overall."""
    (raw_cargo,) = load_tables(spark, data_dir, ["carga"]).values()
    return estimates.estimate_distinct_counts(
        raw_cargo, [ITEM_ID, CALL_ID, "cd_mercadoria", *ROUTE_COLUMNS]
    )
