"""Impute missing values in cargo tables. Each year is imputed using only its own rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.functions.temporal import from_epoch_seconds
from quayside.operators.columns import existing_columns
from quayside.operators.impute import Fills
from quayside.operators.statistics import medians, modes
from quayside.plans.calls import build_calls_with_item_counts
from quayside.plans.cargo import assemble_fact, build_encoded_cargo_items
from quayside.plans.code_lists import fill_missing_labels
from quayside.schema import (
    CONTAINER_WEIGHT,
    DURATIONS,
    MOVEMENT_COLUMNS,
    PORT,
    YEAR,
    Tables,
    missing_flag,
)
from quayside.session import run_concurrently
from quayside.sources.scratch import materialize

LOCATION_TIME_COLUMNS = ("lon", "lat", "ts_atrac_epoch_s")
HANDLING_CATEGORIES = (
    "carga_geral_acondicionamento",
    "conteiner_estado",
    "percurso_transporte_interiores",
)


def impute_durations(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Impute missing durations with the port median, falling back to the yearly median.

    `weight` names an optional frequency weight column. Imputed values are flagged to distinguish them
    from observations.
    """
    flags = {missing_flag(name): col(name).isNull().cast("int") for name in DURATIONS}
    return Fills.learn(
        df, DURATIONS, medians, scope=YEAR, group=PORT, weight=weight
    ).apply(df.withColumns(flags))


def fill_missing_totals(df: DataFrame) -> DataFrame:
    """Fill null totals with 0 for cargo without container lines or inland movements."""
    return df.fillna(0.0, existing_columns(df, (CONTAINER_WEIGHT, *MOVEMENT_COLUMNS)))


def clean_cargo(fact: DataFrame) -> DataFrame:
    """Fill missing durations, totals and commodity groups in a materialized fact table."""
    return fill_missing_labels(fill_missing_totals(impute_durations(fact)))


def clean_cargo_from_raw(tables: Tables) -> DataFrame:
    """Build the same result as `clean_cargo` directly from the raw tables.

    A call's items share its durations, so these are imputed once per call, before the cargo join.
    """
    calls, (items, combinations) = run_concurrently(
        tables["carga"].sparkSession,
        lambda: impute_durations(
            materialize(build_calls_with_item_counts(tables)), weight="n_items"
        ),
        lambda: build_encoded_cargo_items(tables),
    )
    return fill_missing_labels(
        fill_missing_totals(assemble_fact(items, calls, tables, combinations))
    )


def impute_location_and_time(fact: DataFrame) -> DataFrame:
    """Impute coordinates and berthing times, and add `n_filled`.

    Uses the port median, falling back to the yearly median.
    """
    imputed = Fills.learn(
        fact, LOCATION_TIME_COLUMNS, medians, scope=YEAR, group=PORT
    ).apply(fact, "n_filled")
    return imputed.withColumn("ts_atrac", from_epoch_seconds(col("ts_atrac_epoch_s")))


def impute_handling_categories(fact: DataFrame) -> DataFrame:
    """Impute packaging, container state and inland route, and add `n_filled`.

    Uses the port mode, falling back to the yearly mode.
    """
    return Fills.learn(fact, HANDLING_CATEGORIES, modes, scope=YEAR, group=PORT).apply(
        fact, "n_filled"
    )
