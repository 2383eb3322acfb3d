"""Constant arrays."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array_repeat, from_json, lit


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one Py4J call; `lit` makes several per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def zeros(width: int) -> Column:
    return array_repeat(lit(0).cast("float"), width)
