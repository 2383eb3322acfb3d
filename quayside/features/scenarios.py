"""The four feature sets of the ablation study that tests whether text embeddings improve predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, inline, lit, size, struct

from quayside.features.blocks import BASE, COMMODITY, CONTAINER
from quayside.features.scaling import Scaler
from quayside.plans.splits import TRAIN, in_split_set

SCENARIOS = {
    "C1": (BASE,),
    "C2": (BASE, COMMODITY),
    "C3": (BASE, CONTAINER),
    "C4": (BASE, COMMODITY, CONTAINER),
}
ALL_BLOCKS = "C4"


def fit_base_scaler(features: DataFrame) -> Scaler:
    """Fit the base block's scaler on all training rows, including unlabelled ones."""
    return Scaler.fit(features.filter(in_split_set(TRAIN)), BASE)


def with_scaled_base(features: DataFrame, scaler: Scaler) -> DataFrame:
    """Standardise the base block. The commodity and container vectors are never scaled."""
    return features.withColumn(BASE, scaler.scale(col(BASE)))


def scenario_features(scenario: str) -> Column:
    """Concatenate a scenario's feature blocks into one array."""
    return concat(*SCENARIOS[scenario])


def explode_scenarios(scaled_df: DataFrame) -> DataFrame:
    """Explode each call into one row per `scenario`, with its `features` and `n_features`."""
    structs = (
        struct(lit(name).alias("scenario"), scenario_features(name).alias("features"))
        for name in SCENARIOS
    )
    return scaled_df.select("*", inline(array(*structs))).withColumn(
        "n_features", size("features")
    )
