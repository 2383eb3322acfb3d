import pytest
from pyspark.sql.functions import array, col, lit, when

from quayside.errors import MissingInputError
from quayside.features import one_hot
from quayside.features.blocks import BLOCKS, BlockEncoder
from quayside.features.one_hot import OneHotEncoder
from quayside.features.port_encoding import PortEncoder
from quayside.features.scaling import Scaler
from quayside.features.store import Features
from quayside.features.targets import select_targets
from quayside.schema import DURATIONS
from quayside.session import create_local_dataframe


@pytest.fixture
def calls(spark):
    return create_local_dataframe(
        spark,
        [
            (2020, 1, "train", "A", "Beta", 2.0, 1.0, 0, [1.0, 2.0]),
            (2020, 2, "train", "A", "Alfa", None, 3.0, 0, None),
            (2020, 3, "train", "B", None, 1.0, 10.0, 0, [3.0, 4.0]),
            (2020, 4, "train", "B", "Alfa", 1.0, 999.0, 1, [3.0, 4.0]),
            (2020, 5, "validation", "C", "Gama", 1.0, 7.0, 0, [5.0, 6.0]),
            (2020, 6, "test", None, "Beta", 1.0, 8.0, 0, [7.0, 8.0]),
        ],
        "file_year int, id_atracacao bigint, split string, porto_atracacao string, uf string, teu double,"
        " t_estadia double, t_estadia_missing int, origem_embedding_peso array<float>",
    )


def test_unknown_targets_are_ignored():
    assert select_targets(["t_total", "t_operacao", "t_operacao"]) == ["t_operacao"]
    assert select_targets(["t_total"]) == select_targets([]) == list(DURATIONS)


def test_stored_features_use_only_available_columns_and_observed_labels(
    spark, calls, tmp_path
):
    with pytest.raises(MissingInputError):
        Features.load(spark, str(tmp_path))
    Features.prepare(calls).save(str(tmp_path))
    features = Features.load(spark, str(tmp_path))
    route_features = ["origem_embedding_peso_0", "origem_embedding_peso_1"]
    assert features.encoder.feature_names["x_base"] == [
        "teu",
        "porto_encoded",
        "uf_Alfa",
        "uf_Beta",
        *route_features,
    ]
    assert features.rows.orderBy("id_atracacao").select(
        *BLOCKS, *features.targets
    ).collect() == [
        ([2, 2, 0, 1, 1, 2], [], [], 1),
        ([0, 2, 1, 0, 0, 0], [], [], 3),
        ([1, 10, 0, 0, 3, 4], [], [], 10),
        ([1, 10, 1, 0, 3, 4], [], [], None),
        ([1, 3, 0, 0, 5, 6], [], [], 7),
        ([1, 3, 0, 1, 7, 8], [], [], 8),
    ]
    assert [
        features.of(split).count() for split in ("train", "validation", "refit", "test")
    ] == [4, 1, 5, 1]


def test_held_out_labels_do_not_leak_into_features(calls):
    relabeled_df = calls.withColumn(
        "t_estadia", when(col("split") == "train", col("t_estadia")).otherwise(1e6)
    )
    before, after = (
        sorted(Features.prepare(df).rows.drop("t_estadia").collect())
        for df in (calls, relabeled_df)
    )
    assert before == after


def test_transform_preserves_feature_layout_and_rejects_wrong_vector_size(calls):
    encoder = BlockEncoder.fit(
        calls.filter("split = 'train'"), {"origem_embedding_peso": 2}
    )
    assert encoder.transform(calls.select("teu").limit(1)).first().x_base == [
        2,
        3,
        0,
        0,
        0,
        0,
    ]
    with pytest.raises(Exception, match="must have 2 elements"):
        encoder.transform(
            calls.withColumn("origem_embedding_peso", array(lit(1.0)))
        ).collect()


def test_encoders_fitted_on_empty_input_treat_values_as_unseen(calls):
    encoded_df = PortEncoder.fit(calls.limit(0)).transform(
        OneHotEncoder.fit(calls.limit(0)).transform(calls)
    )
    assert encoded_df.select(
        "indicators", "n_unseen", "porto_encoded", "used_fallback"
    ).first() == ([], 1, None, True)


def test_one_hot_encoder_rejects_high_cardinality_instead_of_truncating(
    calls, monkeypatch
):
    monkeypatch.setattr(one_hot, "MAX_LEVELS", 2)
    with pytest.raises(ValueError, match="more than 2 levels"):
        OneHotEncoder.fit(calls)


def test_scaler_uses_population_standard_deviation(spark):
    df = create_local_dataframe(spark, [([1.0, 0.1],), ([3.0, 0.1],)], "x array<float>")

    def collect_scaled(scaler):
        return df.select(scaler.scale(df.x)).collect()

    assert collect_scaled(Scaler.fit(df, "x")) == [([-1, 0],), ([1, 0],)]
    assert collect_scaled(Scaler.fit(df.limit(0), "x")) == df.collect()
