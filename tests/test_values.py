"""Test scalar casting and parsing. The malformed numbers and documents are synthetic."""

import pytest

from barrilake.functions.casts import cast_string
from barrilake.functions.documents import csv_lines, csv_width, is_json, parse_json
from tests.support import apply_column_function

CAST_CASES = {
    "int": {
        "7": 7,
        " +7 ": 7,
        "-12.9": -12,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "1e2": None,
        "": None,
    },
    "bigint": {"2147483648": 2**31, "9" * 30: None, "1 2": None, None: None},
    "double": {
        "84.5": 84.5,
        " 1e2": 100.0,
        ".5": 0.5,
        "84,5": None,
        "-": None,
        "NaN": None,
        "7d": None,
        "0x1p3": None,
    },
    "boolean": {"true": True, "false": False, "yes": None, "1": None},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", CAST_CASES)
def test_cast_string_returns_null_for_invalid_input(spark, kind, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert apply_column_function(
        session, lambda text: cast_string(text, kind), CAST_CASES[kind]
    ) == list(CAST_CASES[kind].values())


def test_is_json_requires_single_complete_value(spark):
    cases = {
        "[1]": True,
        " null\n": True,
        "{}": True,
        "[1": False,
        "[1] x": False,
        "[1][2]": False,
        "['a']": False,
    }
    cases |= {
        "[NaN]": False,
        "": False,
        None: False,
        '[1],"a":2': False,
        "[1],2": False,
        '1],"a":[2': False,
    }
    assert apply_column_function(spark, is_json, cases) == list(cases.values())


def test_parse_json_returns_null_for_truncated_array(spark):
    payloads = ['[{"a":1},2]', '[{"a":1},2', '{"a":1}']
    assert apply_column_function(
        spark, lambda payload: parse_json(payload, "array<string>"), payloads
    ) == [['{"a":1}', "2"], None, None]


def test_csv_line_splitting_and_field_counts(spark):
    assert apply_column_function(spark, csv_lines, ["\ufeffa\r\n\n \nb\n", None]) == [
        ["a", "b"],
        [],
    ]
    assert apply_column_function(
        spark, csv_width, ["a", ",,", '"a,b",c', '"a"",b",c', 'a"b,c']
    ) == [1, 3, 2, 2, 2]
