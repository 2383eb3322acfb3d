"""Read and write the Parquet tables passed between pipeline stages."""

import re
from collections.abc import Iterable, Sequence
from fnmatch import fnmatchcase
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from quayside.errors import MissingInputError, require_columns
from quayside.operators.columns import union_by_name, select_in_order
from quayside.schema import (
    FEATURE_BLOCKS,
    RAW_TABLES,
    TEXT_COLUMNS,
    YEAR,
    Tables,
    call_vector,
    raw_schema,
)
from quayside.session import map_concurrently, unsorted_writes
from quayside.sources import files

CODEC = "zstd"
_SCHEMA = "_SCHEMA.json"

# Each open file buffers a row group in memory, so partitioned writes use smaller row groups.
_PARTITIONED_WRITE_OPTIONS = {"parquet.block.size": str(16 << 20)}

# Unlike item vectors, port call vectors are means with too many distinct values for dictionary encoding,
# and no filter uses their statistics. Disable both to avoid the per-element overhead.
_CALL_VECTOR_OPTIONS = {
    f"parquet.{option}#{column}.list.element": "false"
    for column in (*map(call_vector, TEXT_COLUMNS), *FEATURE_BLOCKS)
    for option in (
        "enable.dictionary",
        "column.statistics.enabled",
        "size.statistics.enabled",
    )
}

# Multiple threads may overwrite year partitions of the same table.
_schema_write_lock = Lock()


def load_tables(
    spark: SparkSession, directory: str, names: Iterable[str] = RAW_TABLES
) -> Tables:
    """Load raw tables from `{directory}/{name}.parquet`, raising if a table or column is missing."""

    def load_table(name: str) -> tuple[str, DataFrame]:
        table = read_table(spark, f"{directory}/{name}.parquet")
        require_columns(table.columns, raw_schema(name).names, f"table {name}")
        return name, table

    return dict(map_concurrently(spark, load_table, names))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table. A saved schema, if present, preserves column order and allows empty tables."""
    files.require_path(spark, path, "table")
    if not files.exists(spark, f"{path}/{_SCHEMA}"):
        return spark.read.parquet(path)
    schema = StructType.fromJson(files.read_json(spark, f"{path}/{_SCHEMA}"))
    return select_in_order(spark.read.schema(schema).parquet(path), schema.names)


def save_schema(table: DataFrame, path: str) -> None:
    files.write_json(
        table.sparkSession, f"{path}/{_SCHEMA}", table.schema.toNullable().jsonValue()
    )


def write_table(
    table: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table as ZSTD Parquet, overwriting any existing data, and read it back."""
    _write(table, path, partition_by, "static")
    save_schema(table, path)
    return read_table(table.sparkSession, path)


def overwrite_partitions(
    table: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Dynamically overwrite the partitions present in `table`, once all of them are computed."""
    _write(table, path, partition_by, "dynamic")


def replace_years(table: DataFrame, path: str, years: Iterable[int]) -> DataFrame:
    """Overwrite the given year partitions with `table` and return the full stored table.

    Other partitions are not modified, and a failure leaves the given years unchanged.
    """
    spark = table.sparkSession
    old_files_by_year = {
        year: files.list_folder(spark, f"{path}/{YEAR}={year}") for year in years
    }
    overwrite_partitions(table, path, [YEAR])
    for year, old_files in old_files_by_year.items():
        has_no_new_rows = old_files and old_files == files.list_folder(
            spark, f"{path}/{YEAR}={year}"
        )
        if has_no_new_rows:
            _write(table.drop(YEAR).limit(0), f"{path}/{YEAR}={year}", (), "static")
    with _schema_write_lock:
        has_schema = files.exists(spark, f"{path}/{_SCHEMA}")
        save_schema(
            union_by_name([table, read_table(spark, path)]) if has_schema else table,
            path,
        )
        return read_table(spark, path)


def _write(
    table: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> None:
    write_parquet_files(
        table,
        path,
        partition_by,
        "overwrite",
        compression=CODEC,
        partitionOverwriteMode=overwrite_mode,
    )


def write_parquet_files(
    table: DataFrame, path: str, partition_by: Sequence[str], mode: str, **options: str
) -> None:
    """Write a table as Parquet, partitioned by the given columns, without sorting its rows."""
    writer = table.write.mode(mode).options(
        **options, **(_PARTITIONED_WRITE_OPTIONS if partition_by else {})
    )
    with unsorted_writes(table.sparkSession):
        writer.options(**_CALL_VECTOR_OPTIONS).partitionBy(*partition_by).parquet(path)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """Return the sorted values of an integer partition column, parsed from directory names."""
    matches = (
        re.fullmatch(rf"{column}=(-?\d+)", entry.name)
        for entry in files.list_folder(spark, path)
    )
    return sorted(int(match[1]) for match in matches if match)


def get_distinct_years(table: DataFrame) -> list[int]:
    return sorted(year for (year,) in table.select(YEAR).distinct().collect())


def list_year_files(
    spark: SparkSession, directory: str, pattern: str
) -> list[tuple[int, str]]:
    """List (year, path) for files matching e.g. 'df_*_atracacoes.parquet'. The year follows the first underscore."""
    matches = (
        entry
        for entry in files.list_folder(spark, directory)
        if fnmatchcase(entry.name, pattern)
    )
    return [(int(re.split(r"[_.]", entry.name)[1]), entry.path) for entry in matches]


def read_year_files(
    spark: SparkSession,
    directory: str,
    pattern: str,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Read the files from `list_year_files` and union them by column name, optionally filtering to `years`."""

    def read_year(match: tuple[int, str]) -> DataFrame:
        year, path = match
        return read_table(spark, path).drop(YEAR).select(lit(year).alias(YEAR), "*")

    matches = list_year_files(spark, directory, pattern)
    if not matches:
        raise MissingInputError(f"no file in {directory} matches {pattern}")
    df = union_by_name(map_concurrently(spark, read_year, matches))
    return df if years is None else df.filter(col(YEAR).isin(*years))


def write_year_files(
    table: DataFrame, directory: str, pattern: str, years: Iterable[int]
) -> None:
    """Write one table per year, substituting the year for '*' in `pattern`. Other years are not modified."""

    def write_year(year: int) -> None:
        write_table(
            table.filter(col(YEAR) == year).drop(YEAR),
            f"{directory}/{pattern.replace('*', str(year))}",
        )

    map_concurrently(table.sparkSession, write_year, years)
