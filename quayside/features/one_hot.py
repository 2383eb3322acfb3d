"""One-hot encoding of categorical columns, with a fixed layout across splits and future years."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_insert,
    array_position,
    array_remove,
    array_repeat,
    col,
    concat_ws,
    count,
    expr,
    flatten,
    lit,
    posexplode,
    size,
    when,
    zip_with,
)

from quayside.functions.arrays import constant_array
from quayside.operators.numbering import number_rows
from quayside.sources import files

# The categorical features of a call, in one-hot encoding order.
CATEGORICAL_COLUMNS = (
    "uf",
    "tipo_navegacao_atracacao",
    "tipo_operacao_carga",
    "natureza_carga",
    "percurso_transporte_interiores",
    "sentido",
    "tipo_autoridade_portuaria",
    "flag_cabotagem",
    "flag_cabotagem_movimentacao",
    "flag_longo_curso",
    "flag_mc_operacao_carga",
    "flag_transporte_via_interior",
    "instalacao_portuaria_em_rio",
    "carga_geral_acondicionamento",
    "conteiner_estado",
    "st_natureza_carga",
)

# Each level adds an element to every row. Cardinality above this limit suggests a free-text column.
MAX_LEVELS = 100_000


def count_levels(
    calls: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Count calls per `column_no` and non-null `level_text` as `n_train`."""
    return (
        calls.select(
            posexplode(_values_as_strings(calls, columns)).alias(
                "column_no", "level_text"
            )
        )
        .filter(col("level_text").isNotNull())
        .groupBy("column_no", "level_text")
        .agg(count("*").alias("n_train"))
    )


def vocabulary(
    calls: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Return the vocabulary that `OneHotEncoder` would fit: one row per indicator, with its index and name."""
    column_name = constant_array(columns, "string")[col("column_no")]
    return number_rows(
        count_levels(calls, columns), col("column_no"), ["level_text"]
    ).select(
        column_name.alias("column_name"),
        "level_text",
        (col("row_no") - 1).cast("int").alias("feature_no"),
        concat_ws("_", column_name, "level_text").alias("feature_name"),
        "n_train",
    )


@dataclass(frozen=True)
class OneHotEncoder:
    """One-hot encoder with each column's levels sorted by code point. All levels are kept, however rare."""

    levels: dict[str, list[str]]

    @classmethod
    def fit(
        cls, calls: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
    ) -> "OneHotEncoder":
        level_rows = (
            count_levels(calls, columns)
            .orderBy("column_no", "level_text")
            .take(MAX_LEVELS + 1)
        )
        if len(level_rows) > MAX_LEVELS:
            raise ValueError(
                f"the categorical columns have more than {MAX_LEVELS:,} levels"
            )
        levels = {name: [] for name in columns}
        for row in level_rows:
            levels[columns[row.column_no]].append(row.level_text)
        return cls(levels)

    @property
    def feature_names(self) -> list[str]:
        return [
            f"{name}_{level}"
            for name, levels in self.levels.items()
            for level in levels
        ]

    def transform(self, calls: DataFrame) -> DataFrame:
        """Add `indicators` and `n_unseen`, the number of columns whose value wasn't seen in training.

        Nulls, unseen values and missing columns all encode as zeros. Higher-order functions iterate
        over the columns because per-column expressions generate code too large for the JVM to compile.
        """
        levels = constant_array(self.levels.values(), "array<string>")
        positions = zip_with(
            levels,
            _values_as_strings(calls, self.levels),
            lambda vocab, value: array_position(vocab, value),
        )
        encoded_columns = {
            "indicators": flatten(zip_with(levels, "_places", _one_hot_vector)),
            "n_unseen": size("_places") - size(array_remove("_places", 0)),
        }
        return (
            calls.withColumn("_places", positions)
            .withColumns(encoded_columns)
            .drop("_places")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_json(spark, f"{folder}/levels.json", self.levels)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "OneHotEncoder":
        return cls(files.read_json(spark, f"{folder}/levels.json"))


def _values_as_strings(calls: DataFrame, columns: Iterable[str]) -> Column:
    """Return an array of the column values cast to strings, with null for missing columns."""
    available = set(calls.columns)
    return array(
        *(
            expr(f"string(`{name}`)" if name in available else "string(null)")
            for name in columns
        )
    )


def _one_hot_vector(levels: Column, place: Column) -> Column:
    """Build a column's one-hot vector from `place`, the 1-based position of its value in `levels`."""
    n_levels = size(levels)
    one_hot = array_insert(array_repeat(lit(0), n_levels - 1), place.cast("int"), 1)
    return when(place > 0, one_hot).otherwise(array_repeat(lit(0), n_levels))
