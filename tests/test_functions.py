import math
import re
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import array, col, lit

from quayside.functions import numbers, temporal, text
from quayside.session import create_local_dataframe


@pytest.fixture
def evaluate(spark):
    def apply_to_values(function, values, data_type="string"):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return dict(df.select("value", function(col("value"))).collect())

    return apply_to_values


def reference_parse_number(value):
    normalized = value.strip(" \t\n\v\f\r").replace(",", ".")
    if re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", normalized
    ) and math.isfinite(float(normalized)):
        return float(normalized)
    return None


def test_parse_number_matches_python_reference_on_short_strings(evaluate):
    candidates = [
        "".join(chars)
        for length in range(6)
        for chars in product("9,.e- d", repeat=length)
    ]
    assert evaluate(numbers.parse_number, candidates) == {
        value: reference_parse_number(value) for value in candidates
    }


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_number_is_stricter_than_cast(spark, evaluate, ansi):
    invalid_values = [
        None,
        "NaN",
        "inf",
        "-Infinity",
        "1f",
        "0x1p3",
        "1e999",
        "\x001",
        "1\xa0",
        "１",
        "9" * 5000 + "x",
    ]
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert evaluate(numbers.parse_number, invalid_values) == dict.fromkeys(
            invalid_values
        )
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_to_hundredths_rounds_as_binary_float_and_returns_null_on_overflow(evaluate):
    expected = {
        1.005: "1.00",
        2.675: "2.68",
        0.125: "0.13",
        -0.125: "-0.13",
        1e15: "1e15",
        1e16: None,
        1e308: None,
    }
    assert evaluate(numbers.to_hundredths, expected, "double") == {
        number: rounded and Decimal(rounded) for number, rounded in expected.items()
    }


@pytest.mark.parametrize("default", [True, False])
def test_numeric_flags(evaluate, default):
    expected = {
        "1": True,
        "1,0": True,
        "0": False,
        "2": False,
        "x": default,
        None: default,
    }
    assert (
        evaluate(lambda value: numbers.numeric_flag(value, default), expected)
        == expected
    )


def test_features_are_finite(evaluate):
    expected = {1.5: 1.5, None: 0.0, 1e300: 0.0, -math.inf: 0.0}
    assert evaluate(numbers.to_feature, expected, "double") == expected


def test_coordinates_are_split_on_commas_before_parsing(evaluate):
    expected = {
        "-46.3, -23.9": [-46.3, -23.9],
        "-46.3": [-46.3, None],
        "-46,3,-23,9": [-46, 3],
        ",": [None, None],
    }
    assert (
        evaluate(lambda value: array(*numbers.parse_coordinates(value)), expected)
        == expected
    )


def test_truthy_flags(evaluate):
    expected = {" SIM ": 1, "y": 1, "1": 1, "Não": 0, "\xa0sim": 0, None: 0}
    assert evaluate(text.truthy_flag, expected) == expected


def test_only_exact_outlier_sentinel_becomes_null(evaluate):
    expected = {"Valor Discrepante": None, "valor discrepante": "valor discrepante"}
    assert evaluate(text.outlier_mark_to_null, expected) == expected


def test_compose_label_omits_placeholders(evaluate):
    expected = {
        " Cais ": "Cais, Sul",
        "N/A": "N/A, Sul",
        " n/a": "Sul",
        "-": "Sul",
        "": "Sul",
        None: "Sul",
    }
    assert (
        evaluate(lambda value: text.compose_label(value, lit("Sul")), expected)
        == expected
    )


def test_parse_timestamp(evaluate):
    expected = {
        " 5/3/2019 7:08:09 ": datetime(2019, 3, 5, 7, 8, 9),
        "10/10/1582 00:00:00": datetime(1582, 10, 10),
        **dict.fromkeys(["31/02/2019 00:00:00", "05/03/2019", "1/1/2019 1:1:60"]),
        **dict.fromkeys(["1/1/2019 1:1:1\n", "2019-03-05 1:1:1"]),
    }
    assert evaluate(temporal.parse_timestamp, expected) == expected


def test_epoch_conversion_preserves_timestamp_in_dst_gap(evaluate):
    dst_gap_time = "04/11/2018 00:30:00"
    assert evaluate(
        lambda value: temporal.epoch_seconds(temporal.parse_timestamp(value)),
        [dst_gap_time],
    ) == {dst_gap_time: 1541291400}
    assert evaluate(temporal.from_epoch_seconds, [1541291400.5], "double") == {
        1541291400.5: datetime(2018, 11, 4, 0, 30, 0, 500_000)
    }


def test_month_number(evaluate):
    expected = {"jan": 1, "FEV": 2, " dez ": 12, "feb": None, "2": None, None: None}
    assert evaluate(temporal.month_number, expected) == expected
