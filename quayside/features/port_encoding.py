"""Target encoding of each port by its median stay in the training set."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from quayside.features.targets import mask_imputed_durations
from quayside.operators.columns import add_missing_columns
from quayside.operators.joins import lookup_join
from quayside.operators.statistics import group_and_overall_medians, to_value_counts
from quayside.schema import PORT, STAY
from quayside.sources.parquet import read_table, write_table

PORT_ENCODED = "porto_encoded"


@dataclass(frozen=True)
class PortEncoder:
    """Target encoder with each port's median stay in `value`. The row with a null port holds the overall median."""

    medians: DataFrame

    @classmethod
    def fit(cls, calls: DataFrame) -> "PortEncoder":
        """Compute exact, unsmoothed medians from the observed (non-imputed) stays."""
        calls = add_missing_columns(
            mask_imputed_durations(calls), {PORT: "string", STAY: "double"}
        )
        return cls(
            group_and_overall_medians(to_value_counts(calls, [PORT], STAY), PORT)
        )

    def transform(self, calls: DataFrame) -> DataFrame:
        """Add `porto_encoded` and `used_fallback`. Null or unseen ports fall back to the overall median."""
        overall_median = (
            self.medians.filter(col(PORT).isNull()).select("value").scalar()
        )
        lookup_df = self.medians.withColumnRenamed("value", PORT_ENCODED)
        encoded_columns = {
            PORT_ENCODED: coalesce(PORT_ENCODED, overall_median),
            "used_fallback": col(PORT_ENCODED).isNull(),
        }
        return lookup_join(
            add_missing_columns(calls, {PORT: "string"}), lookup_df, [PORT]
        ).withColumns(encoded_columns)

    def save(self, folder: str) -> None:
        write_table(self.medians, f"{folder}/port_medians")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PortEncoder":
        return cls(read_table(spark, f"{folder}/port_medians"))
