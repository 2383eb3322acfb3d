"""Column expressions for flags, labels and placeholders in free text. Trimming removes only U+0020."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, lower, nullif, trim, when

from quayside.schema import OUTLIER_MARKER, PLACEHOLDERS

# Lowercase values that mean "yes" in the raw deliveries.
TRUTHY_VALUES = ("1", "s", "sim", "true", "yes", "y")


def truthy_flag(text: Column) -> Column:
    """Return 1 for a truthy value, ignoring case and surrounding spaces, and 0 otherwise (including null)."""
    return when(lower(trim(text)).isin(*TRUTHY_VALUES), 1).otherwise(0)


def blank_to_null(text: Column) -> Column:
    """Trim the text and return null if the result is empty."""
    return nullif(trim(text), lit(""))


def outlier_mark_to_null(text: Column) -> Column:
    """Replace exact matches of the publisher's marker for suppressed outliers with null."""
    return nullif(text, lit(OUTLIER_MARKER))


def is_placeholder(text: Column) -> Column:
    """Check whether the trimmed text is a missing-value placeholder (case-sensitive)."""
    return trim(text).isin(*PLACEHOLDERS)


def compose_label(*parts: Column) -> Column:
    """Join the trimmed parts with ', ', skipping nulls and placeholders. Return an empty string if none remain."""
    return concat_ws(", ", *(when(~is_placeholder(part), trim(part)) for part in parts))
