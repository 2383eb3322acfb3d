"""Intermediate tables stored in the shared checkpoint directory so that they survive executor loss."""

import re
import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.sources import files
from quayside.sources.parquet import write_parquet_files

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="quayside-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return files.make_temporary_folder(
        spark, get_checkpoint_dir(spark), f"quayside-{prefix}"
    )


def materialize(
    table: DataFrame, partition_by: Sequence[str] = (), codec: str = "snappy"
) -> DataFrame:
    """Write a table to a scratch directory and read it back, so that it is computed only once.

    This truncates lineage like a checkpoint. Because the copy is Parquet, downstream steps also
    get column pruning and accurate size statistics for join planning.
    """
    spark = table.sparkSession
    scratch_dir = create_scratch_dir(spark, "step")
    write_parquet_files(table, scratch_dir, partition_by, "append", compression=codec)
    return spark.read.schema(table.schema).parquet(scratch_dir)
