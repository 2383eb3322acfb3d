"""Dictionary encoding that replaces several low-cardinality columns with a single id to reduce shuffle size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, isnull, xxhash64

from quayside.operators.sizing import is_small, is_small_when_loaded
from quayside.sources.scratch import materialize

_COMBINATION_ID = "_combination"


@dataclass(frozen=True)
class Combinations:
    """A materialized lookup `table` that assigns a unique id to each distinct combination of values in `columns`.

    If `table` is None, `pack` and `unpack` are no-ops.
    """

    columns: Sequence[str] = ()
    table: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Combinations":
        """Build the lookup table from all rows of a large DataFrame, scanning only `columns`.

        Encoding is enabled only if the lookup table is small enough to broadcast and has no id collisions.
        """
        if is_small(df):
            return cls()
        lookup_df = materialize(
            df.select(*columns)
            .distinct()
            .withColumn(_COMBINATION_ID, _number_of(columns))
        )
        if (
            is_small_when_loaded(lookup_df)
            and lookup_df.groupBy(_COMBINATION_ID).count().filter("count > 1").isEmpty()
        ):
            return cls(columns, lookup_df)
        return cls()

    def pack(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their combination id. Rows must come from the data used to build the lookup table."""
        if self.table is None:
            return df
        return df.withColumn(_COMBINATION_ID, _number_of(self.columns)).drop(
            *self.columns
        )

    def unpack(self, df: DataFrame) -> DataFrame:
        """Restore the original columns, using a broadcast join to avoid a shuffle."""
        if self.table is None:
            return df
        return df.join(broadcast(self.table), _COMBINATION_ID, "left").drop(
            _COMBINATION_ID
        )


def _number_of(columns: Sequence[str]) -> Column:
    """Hash the columns into a combination id. Null indicators are included because `xxhash64` skips nulls."""
    return xxhash64(*columns, *map(isnull, columns))
