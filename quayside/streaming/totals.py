"""Streaming aggregations of cargo totals by port call, and by port and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.numbers import number_in
from quayside.plans.calls import build_calls
from quayside.plans.cargo import gross_weight
from quayside.plans.port_calls import heaviest_item_struct
from quayside.schema import CALL_ID, CALL_KEY, ITEM_ID, PORT, WEIGHT, YEAR
from quayside.sources.keyed_table import KeyedTable
from quayside.sources.scratch import materialize
from quayside.streaming.arrivals import StreamConfig, cached, deduplicate_cargo_stream


def call_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = (
        f"{YEAR} int, {CALL_ID} bigint, n_items bigint, teu_total double, weight_total decimal(28,2),"
        " heaviest_id bigint, natureza_carga string, cd_mercadoria string"
    )
    return KeyedTable(spark, path, schema, CALL_KEY)


def upsert_call_totals(
    cargo_df: DataFrame, totals_table: KeyedTable, config: StreamConfig
) -> StreamingQuery:
    """Upsert each port call's totals and heaviest item. A micro-batch writes only the calls it changes."""
    detail_columns = ("natureza_carga", "cd_mercadoria")
    items_df = deduplicate_cargo_stream(
        cargo_df.filter(col(CALL_ID).isNotNull()).select(
            *CALL_KEY, ITEM_ID, "teu", WEIGHT, *detail_columns
        )
    )
    call_totals_df = (
        items_df.withColumns(
            {
                "teu": number_in("teu"),
                WEIGHT: gross_weight(),
                "heaviest_id": col(ITEM_ID),
            }
        )
        .groupBy(*CALL_KEY)
        .agg(
            count("*").alias("n_items"),
            F.sum("teu").alias("teu_total"),
            F.sum(WEIGHT).alias("weight_total"),
            heaviest_item_struct("heaviest_id", *detail_columns).alias("heaviest"),
        )
    )
    return config.start(
        call_totals_df.select("*", "heaviest.*"), totals_table.upsert, "update"
    )


def port_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = f"{PORT} string, berth_month date, n_items bigint, weight_total decimal(28,2), heaviest decimal(18,2)"
    return KeyedTable(spark, path, schema, [PORT, "berth_month"])


def upsert_port_totals(
    cargo_df: DataFrame,
    raw_calls_df: DataFrame,
    totals_table: KeyedTable,
    config: StreamConfig,
) -> StreamingQuery:
    """Maintain running totals by port and berthing month for cargo with a matching port call.

    Each micro-batch is pre-aggregated by call, so a skewed call contributes only one row to the join.
    The result is merged with the table's state from before the batch, which makes retries idempotent.
    """
    berth_month = trunc(col("ts_atrac").cast("date"), "month").alias("berth_month")
    calls_df = materialize(
        build_calls({"atracacao": raw_calls_df}).select(*CALL_KEY, PORT, berth_month),
        [YEAR],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        call_totals_df = batch_df.groupBy(*CALL_KEY).agg(
            count("*").alias("n_items"),
            F.sum(WEIGHT).alias("weight_total"),
            F.max(WEIGHT).alias("heaviest"),
        )
        with cached(call_totals_df) as calls_per_year:
            increments_df = call_totals_df.join(
                calls_df.filter(col(YEAR).isin(list(calls_per_year))), CALL_KEY
            ).drop(*CALL_KEY)
            updated_df = (
                increments_df.unionByName(totals_table.read(before=batch_id))
                .groupBy(*totals_table.keys)
                .agg(
                    F.sum("n_items").alias("n_items"),
                    F.sum("weight_total").alias("weight_total"),
                    F.max("heaviest").alias("heaviest"),
                )
            )
            totals_table.replace(updated_df, batch_id)

    items_df = deduplicate_cargo_stream(
        cargo_df.select(*CALL_KEY, ITEM_ID, WEIGHT)
    ).withColumn(WEIGHT, gross_weight())
    return config.start(items_df, write_batch, "append")
