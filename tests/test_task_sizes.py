"""Test port call aggregation on tables that are large relative to the session's shuffle partition count."""

from quayside.operators import sizing
from quayside.queries.features import split_port_calls
from quayside.session import default_settings, get_shuffle_partitions
from tests.compare import assert_same_rows


def test_larger_tables_aggregate_with_more_partitions_and_same_result(
    spark, awkward_dir, monkeypatch
):
    expected = split_port_calls(spark, awkward_dir).collect()
    original_conf = spark.conf.getAll
    monkeypatch.setattr(sizing, "_source_bytes", lambda df: 8 << 20)
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1"}
    ):
        with default_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
        ):
            calls = split_port_calls(spark, awkward_dir)
    assert len(calls.inputFiles()) > 2 * get_shuffle_partitions(spark)
    assert spark.conf.getAll == original_conf
    assert_same_rows(calls, expected)
