"""Read and write semicolon-delimited CSV files with a header, preserving values exactly."""

import csv
import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    raise_error,
    size,
    translate,
    when,
)
from pyspark.sql.types import FractionalType

from quayside.errors import MissingInputError, require_columns
from quayside.operators.columns import quoted
from quayside.sources import files
from quayside.sources.quoted_lines import fields_of_record, read_records
from quayside.sources.scratch import materialize

# UTF-8, ';' delimiter, embedded quotes doubled, surrounding whitespace preserved. An empty field is null.
CSV_OPTIONS = {
    "header": True,
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Source header words that column names omit, and a correction for a misspelled source header.
_HEADER_STOPWORDS = ("de", "da", "do")
_HEADER_TYPOS = {"flagtransporteviainterioir": "flagtransporteviainterior"}


def normalize_name(name: str) -> str:
    """Normalize a name so that, e.g., 'Tipo Operação da Carga' matches 'tipo_operacao_carga'."""
    unaccented = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()
    normalized = "".join(
        word
        for word in re.findall("[a-z0-9]+", unaccented.lower())
        if word not in _HEADER_STOPWORDS
    )
    return _HEADER_TYPOS.get(normalized, normalized)


def read_delimited(
    spark: SparkSession, path: str, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Read a CSV file, or a directory of part files that each have a header, with all columns as strings.

    `required_columns` are matched by normalized header name, in any order, and a missing one raises
    an error. Other columns keep their original headers. To avoid data loss, the read fails if a part
    file's header differs from the first file's or a record has the wrong number of fields.

    Files remain splittable even if values contain line breaks or unescaped quotes.
    """
    part_files = [
        entry
        for entry in files.list_folder(spark, path)
        if not entry.is_folder and entry.n_bytes
    ]
    if not part_files:
        raise MissingInputError(f"{path} is missing or empty")
    header = files.read_first_line(spark, part_files[0].path).removeprefix("\ufeff")
    raw_names = next(csv.reader([header], delimiter=";"))
    canonical_names = {normalize_name(name): name for name in required_columns}
    names = [
        canonical_names.get(normalize_name(raw_name), raw_name)
        for raw_name in raw_names
    ]
    require_columns(names, required_columns, path)

    parsed_df = read_records(spark, path, header).withColumn(
        "fields", fields_of_record()
    )
    error_message = concat(
        lit(f"MALFORMED record in {path}, which should have {len(names)} fields: "),
        "record",
    )
    validated_fields = when(size("fields") == len(names), col("fields")).otherwise(
        raise_error(error_message)
    )
    # The explode blocks predicate pushdown, so each record is parsed once rather than again for every filter.
    validated_df = parsed_df.select(explode(array(validated_fields)).alias("fields"))
    return validated_df.selectExpr(
        *(f"nullif(fields[{i}], '') AS {quoted(name)}" for i, name in enumerate(names))
    )


def write_delimited(table: DataFrame, path: str) -> None:
    """Write a table as a directory of CSV part files, overwriting any existing output."""
    table.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def export_decimal_comma(table: DataFrame, path: str) -> bool:
    """Export a table as CSV for spreadsheets that expect decimal commas. Empty tables are skipped.

    Return True if the table was written.
    """
    table = materialize(table)
    if table.isEmpty():
        return False
    fractional_columns = (
        field.name
        for field in table.schema
        if isinstance(field.dataType, FractionalType)
    )
    formatted_columns = {
        name: translate(table[name].cast("string"), ".", ",")
        for name in fractional_columns
    }
    write_delimited(table.withColumns(formatted_columns), path)
    return True
