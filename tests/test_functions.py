"""Edge-case tests for column expressions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.functions import parsing, roles
from fitloom.functions.randomness import uniform
from fitloom.functions.scores import apply_threshold, array_argmax
from fitloom.runtime import create_small_dataframe


def assert_column_function(spark, function, cases: dict, data_type: str = "string"):
    df = create_small_dataframe(
        spark, [(value,) for value in cases], f"value {data_type}"
    )
    assert [row[0] for row in df.select(function(F.col("value"))).collect()] == list(
        cases.values()
    )


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"], autouse=True)
def either_sql_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)
    configure("spark.sql.session.timeZone", "America/New_York")


def test_parse_decimal(spark):
    valid = {" 12 ": 12.0, "-.5": -0.5, "+3.": 3.0, "1E-2": 0.01}
    invalid = [
        "",
        "54k",
        "$61",
        "NaN",
        "Infinity",
        "1,204.50",
        "1e999",
        "5d",
        "0x10",
        "\t5",
        "5\n",
        ".",
        "٣",
        None,
    ]
    assert_column_function(spark, parsing.parse_decimal, valid | dict.fromkeys(invalid))


def test_parse_integer_id_truncates_toward_zero_without_precision_loss(spark):
    valid = {
        "3.7": 3,
        "-3.7": -3,
        " 1e3 ": 1000,
        "1e-999999999": 0,
        "9007199254740993.5": 9007199254740993,
    }
    edge_cases = {
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "9.3e18": None,
        "1e30": None,
        "guest": None,
    }
    assert_column_function(spark, parsing.parse_integer_id, valid | edge_cases)


def test_parse_timestamp_ntz_validates_input_and_ignores_time_zone(spark):
    valid = {
        " 2020-02-29 ": datetime(2020, 2, 29),
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
    }
    invalid = [
        "2021-02-30",
        "25/07/2020",
        "2020-1-1",
        "2020-01-01T00:00:00",
        "2020-01-01 24:00:00",
        "0000-01-01",
        None,
    ]
    assert_column_function(
        spark, parsing.parse_timestamp_ntz, valid | dict.fromkeys(invalid)
    )
    day_first = {
        "05-02-2010": datetime(2010, 2, 5),
        "2010-02-05": None,
        "5-2-2010": None,
    }
    assert_column_function(
        spark, lambda text: parsing.parse_timestamp_ntz(text, "dd-MM-yyyy"), day_first
    )


def test_token_lowercases_and_trims_all_whitespace(spark):
    assert_column_function(
        spark,
        parsing.token,
        {"\t Yes\r\n": "yes", "a  B ": "a  b", " N": "n", " ": "", None: None},
    )


def test_threshold_argmax_and_seeded_uniform(spark):
    assert_column_function(spark, apply_threshold, {0.5: 1, 0.4999: 0}, "double")
    assert_column_function(spark, array_argmax, {(0.1, 0.7, 0.7): 1}, "array<double>")
    assert_column_function(
        spark, lambda key: uniform(42, key), {7: 1477910627807661 / 2**52}, "long"
    )


def test_roles_prefer_earlier_candidates_then_later_columns(spark):
    candidates = roles.ROLE_CANDIDATES["exam"]["target"]
    headers = ("Score", "Final Score", "FINAL_SCORE_", "Höhe")
    assert roles.find_role_column(headers, candidates) == "FINAL_SCORE_"
    cases = {headers: 2, ("Scöre",): None}
    assert_column_function(
        spark,
        lambda names: roles.find_role_index(roles.normalise_headers(names), candidates),
        cases,
        "array<string>",
    )
    with pytest.raises(InputError, match="No target column"):
        roles.require_role_column(["a"], "exam", "target")
