import itertools
import sys

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barrilake.functions.text import equals_ignoring_ascii_case, name_key, strip_accents
from tests.support import apply_column_function, plain_key, plain_stripped

EXPECTED_NAME_KEYS = {
    "Vall-Llòbrega": "vall llobrega",
    "El Pla de l'Estació": "el pla de l estacio",
    "Can Pi - Parc d’Amunt": "can pi parc d amunt",
    "Sant Roc, la Creu": "sant roc, la creu",
    " Til·lers\t\r\nÇà ": "til·lers ca",
    "Moli\u0301": "moli",
    "a–b": "a–b",
    "\xa0a\xa0": "\xa0a\xa0",
    "Øß Łİ": "øß łi",
    "ΟΔΌΣ'Α": "οδος α",
    "-": "",
    "": "",
    None: None,
}


def test_name_key_normalizes_names(spark):
    assert apply_column_function(spark, name_key, EXPECTED_NAME_KEYS) == list(
        EXPECTED_NAME_KEYS.values()
    )


@pytest.mark.parametrize(
    ("function", "plain"), [(strip_accents, plain_stripped), (name_key, plain_key)]
)
def test_assigned_characters_match_unicode_database(spark, function, plain):
    assigned_chars = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if c.isprintable() or c.isspace() or c.isascii()
    ]
    texts = [
        "|".join(assigned_chars[start : start + 200])
        for start in range(0, len(assigned_chars), 200)
    ]
    assert apply_column_function(spark, function, texts) == list(map(plain, texts))


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.text(" -'’\t\nAaÉéç·\u0301\u0327Σά한글ガ\u09cb🏠"),
        min_size=100,
        max_size=100,
    )
)
def test_mixed_scripts_match_unicode_database(spark, texts):
    assert apply_column_function(spark, name_key, texts) == list(map(plain_key, texts))


def test_adjacent_spacing_marks_are_canonically_ordered(spark):
    marks = (
        "\U0001d16d",
        "\U0001d165",
        "\U0001d16e",
        "\u0301",
        "\u034f",
        "\u0f73",
        "\u302e",
        "\U0001d160",
        "a",
    )
    texts = list(map("".join, itertools.product(marks, repeat=3)))
    assert apply_column_function(spark, strip_accents, texts) == list(
        map(plain_stripped, texts)
    )


def test_name_key_does_not_truncate_long_strings(spark):
    assert apply_column_function(spark, name_key, ["É–" * 100_000 + " 길"]) == [
        "e–" * 100_000 + " " + plain_stripped("길")
    ]


def test_label_comparison_ignores_ascii_case_only(spark):
    labels = ["Kilo", "KILO", "\u212ailo", "Kilo ", None]
    matches = apply_column_function(
        spark, lambda text: equals_ignoring_ascii_case(text, "kilo"), labels
    )
    assert matches == [True, True, False, False, None]
