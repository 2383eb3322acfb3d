"""Expressions for berthing timestamps and months. Timestamps are timezone-naive and ignore the session time zone."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    cos,
    expr,
    lit,
    lower,
    make_dt_interval,
    nullif,
    regexp_replace,
    sin,
    trim,
    when,
)

from quayside.functions.arrays import constant_array

# Portuguese abbreviations of the months, January to December.
MONTHS = (
    "jan",
    "fev",
    "mar",
    "abr",
    "mai",
    "jun",
    "jul",
    "ago",
    "set",
    "out",
    "nov",
    "dez",
)

_DAY_FIRST = r"\A *(\d{1,2})/(\d{1,2})/(?!0000)(\d{4}) (\d{1,2}:\d{1,2}:\d{1,2}) *\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_timestamp(text: Column) -> Column:
    """Parse 'day/month/year hour:minute:second'. Other formats and invalid timestamps return null."""
    year_first = regexp_replace(text, _DAY_FIRST, "$3-$2-$1 $4")
    return when(text.rlike(_DAY_FIRST), year_first.try_cast("timestamp_ntz"))


def epoch_seconds(timestamp: Column) -> Column:
    """Return Unix epoch seconds as a double, treating the timezone-naive timestamp as UTC."""
    return (timestamp - expr(_EPOCH)).cast("decimal(18,6)").cast("double")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds from `epoch_seconds` back to a timestamp, with microsecond precision."""
    return expr(_EPOCH) + make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def month_number(text: Column) -> Column:
    """Map a month abbreviation to 1-12, ignoring case and surrounding spaces. Unknown values return null."""
    position = array_position(constant_array(MONTHS, "string"), lower(trim(text)))
    return nullif(position.cast("int"), lit(0))


def cyclical_encode(value: Column, period: int) -> tuple[Column, Column]:
    """Encode a periodic value as sine and cosine so that, for example, December is adjacent to January."""
    angle = value * (2 * math.pi) / period
    return sin(angle), cos(angle)
