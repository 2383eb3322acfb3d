from pyspark.sql.functions import col, lit

from quayside.plans.validation import validate_cargo
from quayside.session import SMALL_TABLE_BYTES, default_settings
from quayside.sources.parquet import load_tables
from tests.shuffles import get_shuffles


def test_validation_against_large_calls_table_does_not_shuffle_cargo_by_call(
    spark, awkward_dir
):
    tables = load_tables(spark, awkward_dir)
    extra_calls = spark.range(10**12, 10**12 + 50_000).select(
        col("id").alias("id_atracacao"), lit(1).alias("file_year")
    )
    all_calls = tables["atracacao"].unionByName(extra_calls, allowMissingColumns=True)
    with default_settings(
        spark,
        {SMALL_TABLE_BYTES: "200000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        validated = validate_cargo(tables | {"atracacao": all_calls})
        assert sum("sentido" in columns for columns in get_shuffles(validated)) == 1

    call_keys = {
        (call.file_year, call.id_atracacao) for call in tables["atracacao"].collect()
    }
    known_call_ids = {call_id for _, call_id in call_keys}
    for item in validated.filter("id_atracacao IS NOT NULL").collect():
        reasons = {problem.reason for problem in item.problems}
        is_known = item.id_atracacao in known_call_ids
        assert ("unknown_call" in reasons) == (not is_known)
        assert ("call_in_other_year" in reasons) == (
            is_known and (item.file_year, item.id_atracacao) not in call_keys
        )
