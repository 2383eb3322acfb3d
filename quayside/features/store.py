"""The feature store used for tuning and training."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    count_if,
    size,
    zeroifnull,
)

from quayside.errors import MissingInputError
from quayside.features.blocks import BASE, BLOCKS, COMMODITY, CONTAINER, BlockEncoder
from quayside.features.targets import mask_imputed_durations
from quayside.operators.columns import existing_columns
from quayside.operators.vectors import vector_widths
from quayside.plans.splits import SPLIT_SETS, SPLIT, TRAIN, in_split_set
from quayside.schema import (
    CALL_ID,
    CALL_KEY,
    DURATIONS,
    STAY,
    TEXT_COLUMNS,
    YEAR,
    call_vector,
)
from quayside.session import create_local_dataframe
from quayside.sources import files
from quayside.sources.parquet import read_table, write_table


@dataclass(frozen=True)
class Features:
    """A feature table and its fitted encoder. Each row holds one call's key, split, three blocks and labels.

    Labels keep their full precision and are null where no duration was observed.
    """

    rows: DataFrame
    encoder: BlockEncoder

    @classmethod
    def prepare(cls, calls: DataFrame) -> "Features":
        """Fit the encoder on the training split and transform all splits. Scans `calls` several times."""
        calls = mask_imputed_durations(calls)
        widths = vector_widths(
            calls, existing_columns(calls, map(call_vector, TEXT_COLUMNS))
        )
        encoder = BlockEncoder.fit(calls.filter(in_split_set(TRAIN)), widths)
        return cls(
            encoder.transform(calls).select(
                YEAR, CALL_ID, SPLIT, *BLOCKS, *existing_columns(calls, DURATIONS)
            ),
            encoder,
        )

    @property
    def targets(self) -> list[str]:
        return existing_columns(self.rows, DURATIONS)

    def of(self, set_name: str) -> DataFrame:
        """Return the rows in the 'train', 'validation', 'refit' or 'test' set."""
        return self.rows.filter(in_split_set(set_name))

    def save(self, folder: str) -> "Features":
        """Write the rows (partitioned by split), encoder and feature names, and return the saved features."""
        spark = self.rows.sparkSession
        saved_df = write_table(self.rows, f"{folder}/rows", [SPLIT])
        self.encoder.save(spark, f"{folder}/encoder")
        files.write_json(
            spark,
            f"{folder}/names.json",
            self.encoder.feature_names | {"targets": self.targets},
        )
        files.write_completion_marker(spark, f"{folder}/rows")
        return Features(saved_df, self.encoder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Features":
        if files.read_completion_marker(spark, f"{folder}/rows") is None:
            raise MissingInputError(f"no prepared features in {folder}")
        return cls(
            read_table(spark, f"{folder}/rows"),
            BlockEncoder.load(spark, f"{folder}/encoder"),
        )


def summarize_splits(features: DataFrame, calls: DataFrame) -> DataFrame:
    """Return call, item and label counts and block widths for 'all' rows and each split set, including empty sets.

    `n_items` is joined from `calls`.
    """
    widths = {"base_width": BASE, "merc_width": COMMODITY, "cont_width": CONTAINER}
    counts = {
        "n_calls": F.count("*"),
        "n_items": F.sum("n_items"),
        "n_labelled": F.count(STAY),
        "n_fully_labelled": count_if(
            size(array_compact(array(*DURATIONS))) == len(DURATIONS)
        ),
    }
    max_widths = [F.max(name).alias(name) for name in widths]
    split_stats = (
        features.withColumns(
            {name: array_size(block) for name, block in widths.items()}
        )
        .join(calls.select(*CALL_KEY, "n_items"), CALL_KEY)
        .groupBy(SPLIT)
        .agg(*(count.alias(name) for name, count in counts.items()), *max_widths)
    )
    memberships = {
        (name, split)
        for set_name, splits in SPLIT_SETS.items()
        for split in splits
        for name in (set_name, "all")
    }
    split_sets = create_local_dataframe(
        features.sparkSession, sorted(memberships), f"set_name string, {SPLIT} string"
    )
    totals = (zeroifnull(F.sum(name)).alias(name) for name in counts)
    return (
        split_sets.join(split_stats, SPLIT, "left")
        .groupBy("set_name")
        .agg(*totals, *max_widths)
    )
