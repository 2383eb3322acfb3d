import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from quayside.llm.workers import map_slices, apply_text_udf

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def measure_peak_worker_bytes(spark):
    """Return the peak worker text buffer size for apply_text_udf and for map_slices, given 16 MB of input."""

    def get_buffer_sizes(texts):
        return pa.array([texts.get_total_buffer_size()] * len(texts))

    docs = spark.range(0, 2000, 1, 1).selectExpr("rpad(string(id), 8000, 'x') AS text")
    result_dfs = (
        docs.select(
            apply_text_udf(get_buffer_sizes, "bigint", col("text")).alias("held")
        ),
        map_slices(
            docs,
            lambda batch: pa.record_batch({"held": get_buffer_sizes(batch["text"])}),
            "held bigint",
        ),
    )
    stats = [df.agg(count("*"), F.max("held")).first() for df in result_dfs]
    assert [n_rows for n_rows, _ in stats] == [2000, 2000]
    return [peak_bytes for _, peak_bytes in stats]


def test_arrow_batch_size_is_capped_unless_overridden(spark):
    spark.conf.set(BATCH_LIMIT, "32m")
    try:
        assert min(measure_peak_worker_bytes(spark)) >= 16_000_000
    finally:
        spark.conf.unset(BATCH_LIMIT)
    assert max(measure_peak_worker_bytes(spark)) < 5_000_000
