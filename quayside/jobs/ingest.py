"""Ingest raw text deliveries into the Parquet tables used by all downstream queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayside.operators.columns import union_by_name
from quayside.operators.inference import infer_types, with_inferred_types
from quayside.schema import YEAR, YEARLY_TABLES, Tables
from quayside.session import map_concurrently
from quayside.sources.deliveries import Deliveries
from quayside.sources.parquet import replace_years, write_table


def ingest_years(
    spark: SparkSession, raw_folder: str, output_folder: str, years: Sequence[int]
) -> Tables:
    """Write the seven yearly tables, overwriting only the given years.

    All folders and headers are validated before anything is written.
    """
    tables = Deliveries(spark, raw_folder).yearly_tables(years)

    def write_yearly_table(name: str) -> DataFrame:
        return replace_years(tables[name], f"{output_folder}/{name}.parquet", years)

    return dict(zip(tables, map_concurrently(spark, write_yearly_table, tables)))


def ingest_code_lists(
    spark: SparkSession, raw_folder: str, output_folder: str
) -> Tables:
    """Write the four code lists, overwriting any existing versions."""
    code_lists = Deliveries(spark, raw_folder).code_lists()

    def write_code_list(name: str) -> DataFrame:
        return write_table(code_lists[name], f"{output_folder}/{name}.parquet")

    return dict(zip(code_lists, map_concurrently(spark, write_code_list, code_lists)))


def load_with_inferred_types(
    spark: SparkSession, raw_folder: str, table: str
) -> DataFrame:
    """Load all years of a raw table, casting columns that contain only plain numbers to numeric types."""
    deliveries = Deliveries(spark, raw_folder)
    return with_inferred_types(deliveries.as_text(table, deliveries.years()))


def infer_raw_types(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Infer the type of each raw column from all of its values, per table and year."""
    deliveries = Deliveries(spark, raw_folder)
    years = deliveries.years()

    def infer_table_types(name: str) -> DataFrame:
        return infer_types(deliveries.as_text(name, years), [YEAR]).select(
            lit(name).alias("table_name"), "*"
        )

    return union_by_name(map_concurrently(spark, infer_table_types, YEARLY_TABLES))
