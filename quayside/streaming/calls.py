"""Streaming jobs that merge port calls with their durations and score incoming calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from quayside.models.duration_model import DurationModel
from quayside.models.metrics import PREDICTION
from quayside.plans.calls import merge_calls_and_durations
from quayside.schema import CALL_ID, CALL_KEY, DURATIONS, PORT, YEAR
from quayside.sources.keyed_table import KeyedTable
from quayside.streaming.arrivals import StreamConfig, append_batch


def call_durations_table(spark: SparkSession, path: str) -> KeyedTable:
    durations_ddl = ", ".join(f"{name} double" for name in DURATIONS)
    call_ddl = f"{YEAR} int, {CALL_ID} bigint, {PORT} string, ts_atrac timestamp_ntz, n_duration_rows bigint"
    return KeyedTable(spark, path, f"{call_ddl}, {durations_ddl}", CALL_KEY)


def upsert_call_durations(
    raw_calls: DataFrame,
    raw_durations: DataFrame,
    table: KeyedTable,
    config: StreamConfig,
) -> StreamingQuery:
    """Upsert port calls with their maximum durations from two raw streams that may arrive in any order.

    State holds one row per call. Durations that arrive before their call are buffered in state, and
    late corrections update the stored row.
    """
    return config.start(
        merge_calls_and_durations(raw_calls, raw_durations), table.upsert, "update"
    )


def score_stream(
    calls: DataFrame, model_dir: str, output_path: str, config: StreamConfig
) -> StreamingQuery:
    """Score a stream of port calls with a saved model and append the predictions to a table."""
    model = DurationModel.load(calls.sparkSession, model_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions = model.score(batch_df).select(YEAR, CALL_ID, PORT, PREDICTION)
        append_batch(
            predictions.withColumn("max_rounds", lit(model.facts["max_rounds"])),
            output_path,
            batch_id,
        )

    return config.start(calls, write_batch, "append")
