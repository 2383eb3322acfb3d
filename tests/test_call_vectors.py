from quayside.plans.call_vectors import average_item_vectors
from quayside.session import create_local_dataframe
from tests.shuffles import get_shuffles


def test_item_vectors_are_averaged_without_shuffling_their_elements(spark):
    ones, fives = [1.0] * 16, [5.0] * 16
    items = create_local_dataframe(
        spark,
        [
            (2020, 1, 3.0, ones),
            (2020, 1, 1.0, fives),
            (2020, 1, 4.0, None),
            (2020, 2, 2.0, None),
        ],
        "file_year int, id_atracacao bigint, vl_peso_carga_bruta double, origem_embedding array<float>",
    )
    means_df = average_item_vectors(items, ["origem"])
    assert max(map(len, get_shuffles(means_df))) < len(ones)
    assert sorted(means_df.collect()) == [(1, 2020, 8, [2.0] * 16), (2, 2020, 2, None)]
