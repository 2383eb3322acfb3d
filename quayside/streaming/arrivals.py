"""Shared streaming utilities: file sources, query startup and exactly-once appends.

No job sets a watermark. New files may correct or complete any earlier data, so late rows are never
dropped and state grows with the number of keys. State is stored on disk in RocksDB unless the session
configures another state store provider.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quayside.schema import ITEM_KEY, YEAR, raw_schema
from quayside.session import default_settings
from quayside.sources.parquet import read_table, overwrite_partitions, save_schema

_BATCH = "batch_no"

# By default, Spark silently skips files more than a week older than the newest one.
_MAX_FILE_AGE = "36500d"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_SETTINGS = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs an extra lookup for every key written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream Parquet files found recursively under `path`, reading about `batch_bytes` per micro-batch."""
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=batch_bytes,
        maxFileAge=_MAX_FILE_AGE,
    )
    return reader.schema(schema).parquet(path)


def read_raw_table_stream(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a raw yearly table as a stream."""
    return read_parquet_stream(spark, path, raw_schema(table))


def deduplicate_cargo_stream(cargo: DataFrame) -> DataFrame:
    """Deduplicate cargo items by key across all micro-batches."""
    return cargo.dropDuplicates(ITEM_KEY)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an `interval`, such as '1 minute', the query processes all available data and stops. Output is
    stored by batch ID, so a new checkpoint directory also requires a new output directory.
    """

    folder: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str,
    ) -> StreamingQuery:
        """Start the query. `write_batch` must be idempotent because Spark replays the last batch after a failure."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", self.folder
        )
        with default_settings(stream.sparkSession, _ROCKSDB_STATE_SETTINGS):
            return writer.trigger(**trigger).foreachBatch(write_batch).start()


@contextmanager
def cached(batch_df: DataFrame) -> Iterator[dict[int, int]]:
    """Cache a micro-batch for reuse within the context and yield its row counts by year."""
    try:
        yield dict(batch_df.persist().groupBy(YEAR).count().collect())
    finally:
        batch_df.unpersist()


def append_batch(batch_df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch to a table partitioned by year and batch ID. A replay overwrites its own partitions."""
    output_df = batch_df.withColumn(_BATCH, lit(batch_id).cast("bigint"))
    overwrite_partitions(output_df, path, [YEAR, _BATCH])
    if batch_id == 0:
        save_schema(output_df, path)


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by `append_batch`, dropping the batch ID column."""
    return read_table(spark, path).drop(_BATCH)
