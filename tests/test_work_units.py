from quayside.jobs import work_units
from quayside.operators.numbering import cut_into_chunks
from quayside.queries.common import load_word_encoder
from tests.shuffles import get_shuffled_columns


def test_work_units_are_assigned_without_shuffling_position_column(
    spark, awkward_dir, tmp_path, monkeypatch
):
    shuffled_columns = set()

    def spy_cut_into_chunks(numbered, n_chunks):
        shuffled_columns.update(get_shuffled_columns(numbered))
        return cut_into_chunks(numbered, n_chunks)

    monkeypatch.setattr(work_units, "cut_into_chunks", spy_cut_into_chunks)
    df = (
        spark.range(50, numPartitions=5)
        .filter("id < 3 OR id >= 20")
        .selectExpr("id", "'sal' AS text")
    )
    job = work_units.UnitEmbedding(spark, str(tmp_path), "text", n_units=4)
    job.run(df, load_word_encoder(spark, awkward_dir))
    assert [row.unit_no for row in job.read().orderBy("id").collect()] == [1] * 9 + [
        2
    ] * 8 + [3] * 8 + [4] * 8
    assert shuffled_columns and "_position" not in shuffled_columns
