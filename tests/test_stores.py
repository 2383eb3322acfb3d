from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, raise_error

from quayside.errors import MissingInputError
from quayside.session import create_local_dataframe
from quayside.sources.keyed_table import KeyedTable
from quayside.sources.parquet import (
    list_partition_values,
    read_table,
    read_year_files,
    write_table,
    write_year_files,
)
from quayside.sources.scratch import materialize, get_checkpoint_dir

COLUMNS = "key int, name string"


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_spark)


def test_partitioned_table_preserves_column_order_even_when_empty(spark, tmp_path):
    for rows in ([(1, "a")], []):
        write_table(
            create_local_dataframe(spark, rows, COLUMNS), f"{tmp_path}/table", ["key"]
        )
        stored = read_table(spark, f"{tmp_path}/table")
        assert (stored.columns, stored.collect()) == (["key", "name"], rows)


def test_year_files_are_unioned_by_column_name(spark, tmp_path):
    create_local_dataframe(spark, [("x", 1)], "ano string, a int").write.parquet(
        f"{tmp_path}/df_2019_calls.parquet"
    )
    create_local_dataframe(spark, [(2, "y")], "b int, ano string").write.parquet(
        f"{tmp_path}/df_2020_calls.parquet"
    )
    create_local_dataframe(spark, [(3,)], "c int").write.parquet(
        f"{tmp_path}/df_2020_cleaned.parquet"
    )
    combined = read_year_files(spark, str(tmp_path), "df_*_calls.parquet")
    assert combined.collect() == [(2019, "x", 1, None), (2020, "y", None, 2)]
    with pytest.raises(MissingInputError):
        read_year_files(spark, str(tmp_path), "df_*_other.parquet")


def test_write_year_files_overwrites_only_specified_years(spark, tmp_path):
    for years in ([2019, 2020], [2020]):
        df = create_local_dataframe(
            spark, [(year, len(years)) for year in years], "file_year int, n int"
        )
        write_year_files(df, str(tmp_path), "df_*_calls.parquet", years)
    assert read_year_files(spark, str(tmp_path), "df_*_calls.parquet").collect() == [
        (2019, 2),
        (2020, 1),
    ]


def test_writer_deletes_only_its_own_outdated_versions(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), COLUMNS, ["key"]).replace(
        create_local_dataframe(spark, [(0, "earlier run")], COLUMNS), 0
    )
    table = KeyedTable(spark, str(tmp_path), COLUMNS, ["key"])
    for version in range(1, 6):
        table.replace(
            create_local_dataframe(spark, [(version, "this run")], COLUMNS), version
        )
    assert list_partition_values(spark, str(tmp_path), "version") == [0, 4, 5]
    assert (table.read(before=5).first().key, table.read().first().key) == (4, 5)


def test_upserts_match_dict_updates_and_respect_max_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COLUMNS, ["key"], max_versions=2)
    expected = {}
    assert table.read().isEmpty()
    for changes in [{1: "a", None: "b"}, {1: None, 2: "c"}, {None: "d"}, {}, {2: "e"}]:
        table.upsert(create_local_dataframe(spark, changes.items(), COLUMNS))
        expected |= changes
        assert Counter(table.read().collect()) == Counter(expected.items())
        assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 2


def test_failed_upsert_preserves_previous_version_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COLUMNS, ["key"])
    table.upsert(create_local_dataframe(spark, [(1, "old")], COLUMNS))
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            spark.range(1).select(
                lit(1).alias("key"), raise_error("lost").cast("string").alias("name")
            )
        )
    create_local_dataframe(spark, [(1, "half-written")], COLUMNS).write.mode(
        "append"
    ).parquet(f"{tmp_path}/version=1")
    assert table.read().collect() == [(1, "old")]
    table.upsert(create_local_dataframe(spark, [(1, "new")], COLUMNS))
    assert table.read().collect() == [(1, "new")]
