"""Input loaders and SQL helpers shared across queries."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quayside.embedding.word_vectors import WordVectorEncoder
from quayside.plans.cargo import build_fact
from quayside.schema import CODE_LISTS, Tables
from quayside.sources.parquet import load_tables

# Tables needed, in addition to cargo and port calls, to build an item's four text columns.
TEXT_TABLES = ("carga_conteinerizada", *CODE_LISTS)


def load_cargo_and_calls(
    spark: SparkSession, data_dir: str, *extra_tables: str
) -> Tables:
    return load_tables(spark, data_dir, ("carga", "atracacao", *extra_tables))


def build_fact_from_dir(
    spark: SparkSession, data_dir: str, *extra_tables: str
) -> DataFrame:
    """Build all rows of the cargo fact table, with the columns available from cargo, port calls and `extra_tables`."""
    return build_fact(load_cargo_and_calls(spark, data_dir, *extra_tables))


def load_word_encoder(spark: SparkSession, data_dir: str) -> WordVectorEncoder:
    return WordVectorEncoder.load(spark, f"{data_dir}/encoder_vocab.parquet")


def sql_list(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for every '@' in `template` and join the results with `separator`."""
    return separator.join(template.replace("@", name) for name in names)


def sql_number(expr: str) -> str:
    """Build SQL that parses a string with a decimal comma or point. Invalid and non-finite values become null."""
    normalized = f"replace(trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ',', '.')"
    return (
        f"CASE WHEN regexp_full_match({normalized}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
        f" AND isfinite(try_cast({normalized} AS DOUBLE)) THEN try_cast({normalized} AS DOUBLE) END"
    )
