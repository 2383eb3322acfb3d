"""Standard scaling for feature blocks."""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size, transform

from quayside.functions.arrays import constant_array
from quayside.sources import files


@dataclass(frozen=True)
class Scaler:
    """Standardises features by their mean and population standard deviation (MLlib uses the sample estimate).

    Constant features use a standard deviation of 1. A scaler fitted on an empty DataFrame is a no-op.
    """

    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "Scaler":
        metrics = Summarizer.metrics("count", "mean", "variance", "min", "max")
        # Summarizer fails on empty input. Grouping by array length avoids this by producing no groups.
        summaries = (
            df.groupBy(size(column))
            .agg(metrics.summary(array_to_vector(col(column))))
            .take(2)
        )
        if not summaries:
            return cls([], [])
        if len(summaries) > 1:
            raise ValueError(f"{column} mixes arrays of different lengths")
        n, *statistics = summaries[0][1]
        mean, variance, minimum, maximum = (vector.toArray() for vector in statistics)
        is_constant = minimum == maximum
        return cls(
            np.where(is_constant, minimum, mean).tolist(),
            np.where(is_constant, 1.0, np.sqrt(variance * (n - 1) / n)).tolist(),
        )

    def scale(self, values: Column) -> Column:
        if not self.means:
            return values
        means = constant_array(self.means, "double")
        stddevs = constant_array(self.deviations, "double")
        return transform(
            values, lambda value, i: ((value - means[i]) / stddevs[i]).cast("float")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_json(spark, f"{folder}/scaling.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Scaler":
        return cls(**files.read_json(spark, f"{folder}/scaling.json"))
