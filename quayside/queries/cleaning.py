"""Queries that impute missing values in the cargo fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.cargo import store_clean_fact
from quayside.plans.cleaning import (
    HANDLING_CATEGORIES,
    LOCATION_TIME_COLUMNS,
    impute_handling_categories,
    impute_location_and_time,
)
from quayside.queries.cargo import CARGO_FACT_SQL
from quayside.queries.common import build_fact_from_dir, sql_list
from quayside.schema import (
    CONTAINER_WEIGHT,
    DURATIONS,
    GROUP_COLUMNS,
    ITEM_ID,
    MOVEMENT_COLUMNS,
    PORT,
    YEAR,
)
from quayside.sources.parquet import load_tables
from quayside.sources.scratch import create_scratch_dir


def _impute_sql(source_sql: str, columns: Sequence[str], agg_template: str) -> str:
    """Build SQL that imputes nulls by year and port, then by year. '@' in `agg_template` is the column placeholder."""
    agg_exprs = sql_list(f"{agg_template} AS @", columns)
    fill_exprs = sql_list("ifnull(gaps.@, fills.@) AS @", columns)
    return f"""
    WITH original AS ({source_sql}),
    by_port AS (
        SELECT gaps.* REPLACE ({fill_exprs})
        FROM original AS gaps
        LEFT JOIN (SELECT file_year, porto_atracacao, {agg_exprs} FROM original GROUP BY 1, 2) AS fills
            USING (file_year, porto_atracacao)
    )
    SELECT gaps.* REPLACE ({fill_exprs})
    FROM by_port AS gaps JOIN (SELECT file_year, {agg_exprs} FROM by_port GROUP BY 1) AS fills USING (file_year)
    """


def _impute_with_count_sql(columns: Sequence[str], agg_template: str) -> str:
    """Build SQL that imputes the given fact columns and counts the imputed values per row."""
    null_count_expr = sql_list("(@ IS NULL)::INT", columns, " + ")
    select_list = ", ".join((YEAR, ITEM_ID, PORT, *columns))
    imputed_sql = _impute_sql(
        f"SELECT {select_list}, {null_count_expr} AS n_null FROM ({CARGO_FACT_SQL})",
        columns,
        agg_template,
    )
    return f"SELECT * EXCLUDE (n_null), n_null - ({null_count_expr}) AS n_filled FROM ({imputed_sql})"


def clean_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null durations, totals and groups, flag imputed durations, and write the fact table partitioned by year."""
    return store_clean_fact(
        load_tables(spark, data_dir), f"{create_scratch_dir(spark, 'cargo')}/clean"
    )


_FLAGGED_SQL = f"""
SELECT * REPLACE (
        {sql_list("ifnull(@, 0) AS @", (CONTAINER_WEIGHT, *MOVEMENT_COLUMNS))},
        {sql_list("ifnull(@, 'Não se aplica') AS @", GROUP_COLUMNS)}
    ),
    {sql_list("(@ IS NULL)::INT AS @_missing", DURATIONS)}
FROM ({CARGO_FACT_SQL})
"""

CLEAN_FACT_SQL = _impute_sql(_FLAGGED_SQL, DURATIONS, "median(@)")


def impute_call_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each fact row's missing coordinates and berthing time with the port median, else the yearly median."""
    imputed = impute_location_and_time(build_fact_from_dir(spark, data_dir))
    return imputed.select(
        YEAR, ITEM_ID, PORT, *LOCATION_TIME_COLUMNS, "ts_atrac", "n_filled"
    )


IMPUTED_LOCATION_TIME_SQL = f"""
SELECT * EXCLUDE (n_filled), make_timestamp((ts_atrac_epoch_s * 1000)::BIGINT * 1000) AS ts_atrac, n_filled
FROM ({_impute_with_count_sql(LOCATION_TIME_COLUMNS, "median(@)")})
"""


def impute_cargo_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each fact row's missing packaging, container state and inland route with the mode."""
    return impute_handling_categories(build_fact_from_dir(spark, data_dir)).select(
        YEAR, ITEM_ID, PORT, *HANDLING_CATEGORIES, "n_filled"
    )


IMPUTED_HANDLING_SQL = _impute_with_count_sql(
    HANDLING_CATEGORIES,
    "list_min([{'rank': -seen.value::BIGINT, 'text': seen.key} FOR seen IN map_entries(histogram(@))]).text",
)
