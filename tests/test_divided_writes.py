import pytest
from pyspark.sql import DataFrameWriter

from quayside.session import default_settings
from quayside.sources.parquet import replace_years, write_table
from quayside.sources.scratch import materialize


@pytest.mark.parametrize(
    "store",
    [
        lambda df, path: write_table(df, path, ["file_year"]),
        lambda df, path: replace_years(df, path, range(7)),
        lambda df, path: materialize(df, ["file_year"]),
    ],
    ids=["write_table", "replace_years", "materialize"],
)
def test_partitioned_write_uses_concurrent_writers_instead_of_sorting(
    spark, tmp_path, monkeypatch, store
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        writer_limits.append(int(spark.conf.get(config_key)))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    df = spark.range(500).selectExpr(
        "id", "array_repeat(float(id), 8) AS vector", "int(id % 7) AS file_year"
    )
    stored_df = store(df, f"{tmp_path}/table")
    assert min(writer_limits) > 7 and spark.conf.get(config_key, None) is None
    assert sorted(stored_df.collect()) == sorted(df.collect())


def test_write_handles_more_partitions_than_concurrent_writers(spark, tmp_path):
    df = spark.range(500, numPartitions=1).selectExpr("id", "int(id % 40) AS file_year")
    assert sorted(
        write_table(df, f"{tmp_path}/table", ["file_year"]).collect()
    ) == sorted(df.collect())


def test_default_setting_persists_until_last_overlapping_context_exits(spark):
    config_key = "spark.quayside.example"
    first_context, second_context = (
        default_settings(spark, {config_key: "on"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key, None) == "on"
    assert spark.conf.get(config_key, None) is None
