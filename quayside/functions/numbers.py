"""Column expressions for parsing numeric strings and converting numbers."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    nanvl,
    replace,
    split_part,
    when,
)

# An optional sign, digits with at most one decimal comma or dot, and an optional exponent. Stricter than
# Spark's cast, which also accepts values such as 'NaN', '12d' and hexadecimal numbers.
_NUMBER = r"\A\s*+[+-]?+(?:\d++[.,]?+\d*+|[.,]\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null, using the fact that only they give NaN when multiplied by 0.

    Unlike a conditional, this form lets Spark evaluate an expensive `number` only once.
    """
    return nanvl(number + number * 0, lit(None))


def parse_number(text: Column) -> Column:
    """Parse a string with a decimal comma or dot as a double. Invalid input, such as '1.234,5', returns null."""
    normalised = replace(text, lit(","), lit("."))
    return finite_or_null(when(text.rlike(_NUMBER), normalised.try_cast("double")))


@cache
def number_in(column: str) -> Column:
    """Parse the named string column as a double, keeping its name."""
    return parse_number(col(column)).alias(column)


def to_hundredths(number: Column) -> Column:
    """Convert a double to decimal(18,2), returning null on overflow.

    Rounding is half away from zero and applies to the binary value: 1.005 is stored just below the
    midpoint and rounds to 1.00.
    """
    hundredths = F.round(number * 100).try_cast("bigint").try_cast("decimal(18,0)")
    return (hundredths * expr("0.01BD")).cast("decimal(18,2)")


def numeric_flag(text: Column, default: bool) -> Column:
    """Parse a boolean flag: true for 1, false for any other number, and `default` for null or non-numeric input."""
    parsed = coalesce(parse_number(text) == 1, lit(default))
    return when(text.isin("0", "1"), text == "1").otherwise(parsed)


def null_safe_sum(*numbers: Column) -> Column:
    """Sum several columns, treating null as 0."""
    first, *others = (coalesce(number, lit(0.0)) for number in numbers)
    return sum(others, first)


def to_feature(number: Column) -> Column:
    """Cast to a finite 32-bit float, replacing null, NaN and out-of-range values with 0."""
    return coalesce(finite_or_null(number.cast("float")), lit(0)).cast("float")


def parse_coordinates(text: Column) -> tuple[Column, Column]:
    """Parse 'lon,lat' into longitude and latitude. The comma is the delimiter, so decimals must use dots."""
    longitude, latitude = (
        parse_number(split_part(text, lit(","), lit(position))) for position in (1, 2)
    )
    return longitude, latitude


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact for counts beyond the precision of a double."""
    return call_function("div", dividend, lit(divisor))
