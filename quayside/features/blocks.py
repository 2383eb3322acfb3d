"""Encode port calls as three feature blocks: base, commodity vector and container vector."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, raise_error, size, when

from quayside.features.one_hot import OneHotEncoder
from quayside.features.port_encoding import PORT_ENCODED, PortEncoder
from quayside.functions.arrays import zeros
from quayside.functions.numbers import number_in, to_feature
from quayside.operators.columns import add_missing_columns
from quayside.operators.vectors import element_names
from quayside.schema import (
    CONTAINER_WEIGHT,
    FEATURE_BLOCKS,
    GROUP_COLUMNS,
    MOVEMENT_COLUMNS,
    PORT,
    ROUTE_COLUMNS,
    STAY,
    TEXT_COLUMNS,
    WEIGHT,
    call_vector,
)
from quayside.session import run_concurrently
from quayside.sources import files

BASE, COMMODITY, CONTAINER = FEATURE_BLOCKS
BLOCKS = (BASE, COMMODITY, CONTAINER)

# The numeric features at the start of the base block. Ids, timestamps, missing-value flags, raw text and
# the shipowner's nationality are not used as features.
NUMERIC_FEATURES = (
    "teu",
    "qt_carga",
    WEIGHT,
    CONTAINER_WEIGHT,
    "lon",
    "lat",
    "mes_sin",
    "mes_cos",
    PORT_ENCODED,
    "ano",
    *MOVEMENT_COLUMNS,
)


def as_features(calls: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Cast the columns to finite 32-bit floats. Strings are parsed, and null or invalid values become 0."""
    dtypes = dict(calls.dtypes)
    numbers = (
        number_in(name) if dtypes[name] == "string" else calls[name] for name in columns
    )
    return [to_feature(number).alias(name) for name, number in zip(columns, numbers)]


@dataclass(frozen=True)
class BlockEncoder:
    """The feature layout and encoders fitted on the training set.

    Columns missing at fit time are excluded from the layout. Columns missing at transform time are
    filled with zeros, so that feature indices stay stable.
    """

    numeric: list[str]
    widths: dict[str, int]
    categories: OneHotEncoder
    ports: PortEncoder

    @classmethod
    def fit(cls, train: DataFrame, widths: dict[str, int]) -> "BlockEncoder":
        """Fit on the training set. `widths` gives the length of each vector column to include."""
        columns = (
            {*train.columns, PORT_ENCODED}
            if {PORT, STAY} <= set(train.columns)
            else train.columns
        )
        encoders = run_concurrently(
            train.sparkSession,
            lambda: OneHotEncoder.fit(train),
            lambda: PortEncoder.fit(train),
        )
        return cls(
            [name for name in NUMERIC_FEATURES if name in columns], widths, *encoders
        )

    @property
    def feature_names(self) -> dict[str, list[str]]:
        """The feature names of each block, in index order."""
        vectors = map(call_vector, TEXT_COLUMNS)
        commodity, container, origin, destination = (
            element_names(name, self.widths.get(name, 0)) for name in vectors
        )
        base = [*self.numeric, *self.categories.feature_names, *origin, *destination]
        return {BASE: base, COMMODITY: commodity, CONTAINER: container}

    @property
    def block_widths(self) -> dict[str, int]:
        return {block: len(names) for block, names in self.feature_names.items()}

    def transform(self, calls: DataFrame) -> DataFrame:
        """Add the three blocks. The base block holds numeric features, one-hot indicators and both route vectors."""
        calls = self.categories.transform(self.ports.transform(calls))
        dtypes = dict.fromkeys(self.numeric, "double") | dict.fromkeys(
            self.widths, "array<float>"
        )
        calls = add_missing_columns(calls, dtypes)
        base = concat(
            array(*as_features(calls, self.numeric)).cast("array<float>"),
            col("indicators").cast("array<float>"),
            *map(self._vector, ROUTE_COLUMNS),
        )
        commodity, container = map(self._vector, GROUP_COLUMNS)
        return calls.withColumns(
            {BASE: base, COMMODITY: commodity, CONTAINER: container}
        )

    def _vector(self, text_column: str) -> Column:
        """Return the call's vector, or zeros if null. A width mismatch raises, as it would shift feature indices."""
        name = call_vector(text_column)
        width = self.widths.get(name, 0)
        if width == 0:
            return zeros(0)
        return (
            when(col(name).isNull(), zeros(width))
            .when(size(name) == width, col(name).cast("array<float>"))
            .otherwise(
                raise_error(f"{name} must have {width} elements, as it had in training")
            )
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.categories.save(spark, folder)
        self.ports.save(folder)
        files.write_json(
            spark,
            f"{folder}/layout.json",
            {"numeric": self.numeric, "widths": self.widths},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BlockEncoder":
        layout = files.read_json(spark, f"{folder}/layout.json")
        return cls(
            **layout,
            categories=OneHotEncoder.load(spark, folder),
            ports=PortEncoder.load(spark, folder),
        )
