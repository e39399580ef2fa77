"""Edge-case tests for landing zone files, with hand-computed expected results. All names and contents are synthetic."""

import json
import logging
from datetime import date

import pytest

from barrilake.plans.quality.files import build_field_inventory, json_file_checks
from barrilake.plans.quality.landed import profile_landing_zone
from barrilake.plans.zones import formatting
from barrilake.schemas import LANDED_FILE_SCHEMA
from barrilake.sources.landing import parse_listings, read_files, read_income
from barrilake.sources.scratch import OUTPUT_DIR_CONFIG_KEY
from barrilake.sources.tables import create_local_dataframe
from tests.awkward_city import CSV_HEADER, make_timestamp, write_tables
from tests.support import get_query_plan, rows

LANDED_AT = make_timestamp(date(2020, 3, 2))
LOCATION_JSON_FIELDS = (
    '"municipality": "Barcelona", "district": "a", "neighborhood": "b"'
)


def make_file_rows(bodies: dict[str, str]) -> list[dict]:
    return [
        {"file_name": name, "landed_at": LANDED_AT, "body": body}
        for name, body in bodies.items()
    ]


def make_files_df(spark, bodies: dict[str, str]):
    return create_local_dataframe(
        spark, [row.values() for row in make_file_rows(bodies)], LANDED_FILE_SCHEMA
    )


def make_page_json(*counts: str) -> str:
    location_fields = '"Nom_Districte": "a", "Nom_Barri": "b"'
    records = (
        f'{{{location_fields}, "Mes": {month}, "Nombre" : {count}}}'
        for month, count in enumerate(counts)
    )
    return f'{{"result": {{"records": [{", ".join(records)}]}}}}'


def make_snapshot_json(*extra_fields: str) -> str:
    return (
        "["
        + ", ".join(
            f"{{{LOCATION_JSON_FIELDS}{fields and ', '}{fields}}}"
            for fields in extra_fields
        )
        + "]"
    )


def test_json_with_trailing_content_is_malformed(spark, tmp_path):
    listing_files = make_file_rows(
        {
            "2020_a.json": make_snapshot_json("") + ',"total":1',
            "2020_b.json": make_snapshot_json("") + ",1",
        }
    )
    pages = make_file_rows(
        {
            "p.json": make_page_json("1") + ',"success":true',
            "q.json": make_page_json("1") + ',"complete":true}',
        }
    )
    data_dir = write_tables(
        tmp_path, listing_files=listing_files, unemployment_pages=pages
    )
    assert (
        rows(json_file_checks(spark, data_dir).select("verdict")) == [("broken",)] * 4
    )
    assert formatting.format_listings(spark, data_dir).isEmpty()
    assert formatting.format_unemployment(spark, data_dir).isEmpty()


def test_unquoted_numbers_are_read_verbatim(spark, tmp_path):
    expected_counts = {
        "1e2": None,
        "12345678.5": 12345678,
        "0.99999999999999999999": 0,
        "-0.0001": 0,
        "7": 7,
        '": 1.5"': None,
    }
    data_dir = write_tables(
        tmp_path,
        unemployment_pages=make_file_rows({"p.json": make_page_json(*expected_counts)}),
    )
    formatted_df = formatting.format_unemployment(spark, data_dir)
    assert rows(formatted_df.select("month", "count")) == list(
        enumerate(expected_counts.values())
    )


def test_stringified_json_object_is_not_parsed_as_listing(spark):
    body = r'["{\"address\": \"a\"}", "{}", {"address": "{\"b\": 1.5, \"{"}]'
    assert rows(
        parse_listings(make_files_df(spark, {"a": body})).select("item_no", "address")
    ) == [(3, '{"b": 1.5, "{')]


def test_audit_counts_files_with_special_characters_in_name(spark, tmp_path):
    income_files = make_file_rows({"_a.csv": f"{CSV_HEADER}\n2016,1,a,2,b,3,4"})
    pages = make_file_rows(
        {".a.json": make_page_json("1"), "a:b.json": make_page_json("1")}
    )
    data_dir = write_tables(
        tmp_path, income_files=income_files, unemployment_pages=pages
    )
    audit_df = formatting.landing_to_formatted(spark, data_dir)
    assert rows(audit_df.filter("rows_read > 0")) == [
        ("income", 1, 1, 0),
        ("unemployment", 2, 2, 0),
    ]


def test_warns_about_hidden_files_skipped_by_spark(spark, tmp_path, caplog):
    (tmp_path / "_a.csv").write_text(CSV_HEADER)
    with caplog.at_level(logging.WARNING):
        read_income(spark, str(tmp_path))
    assert "_a.csv" in caplog.text and "%~5Fa.csv" in caplog.text


def test_field_inventory_finds_nested_fields_without_python_udfs(spark):
    body = '[{"a": {"b": {"c": "{"}}, "d": 1, "d": "1", "e": [{"f": 1}], "g": null}, {"d": true}, "{}"]'
    inventory_df = build_field_inventory(
        make_files_df(spark, {"x": body, "y": body, "cut": body[:-1]})
    )
    field_types = [
        ("a", "object"),
        ("a.b", "object"),
        ("a.b.c", "string"),
        ("d", "boolean"),
        ("d", "string"),
    ]
    assert rows(inventory_df) == [
        (*field_type, 2, 2, "x", "y")
        for field_type in [*field_types, ("e", "array"), ("g", "null")]
    ]
    assert "Python" not in get_query_plan(inventory_df)
    assert (
        build_field_inventory(
            make_files_df(spark, {"deep": "[" + '{"a":' * 900 + "1" + "}" * 900 + "]"})
        ).count()
        == 900
    )


@pytest.fixture(scope="module")
def drifting_dir(tmp_path_factory) -> str:
    first_snapshot = make_snapshot_json(
        '"views": 3, "Views": true, "mixed": 1.5, "parkingSpace": {"lot": "7"}',
        "",
        '"tags": ["a", 1.0]',
    )
    second_snapshot = make_snapshot_json(
        '"views": 3.0, "mixed": "x", "price": {"net": 2}',
        '"mixed": {"in": false}, "tags": [ "a",1 ]',
    )
    no_location_snapshot = '[{"views": "3", "never": null}]'
    bodies = {
        "2020_a": first_snapshot,
        "2020_b": second_snapshot,
        "2020_c": no_location_snapshot,
        "2019_d": make_snapshot_json('"old": 1'),
    }
    return write_tables(
        tmp_path_factory.mktemp("drifting"), listing_files=make_file_rows(bodies)
    )


def test_new_fields_are_stored_with_inferred_types(spark, drifting_dir, tmp_path):
    session = spark.newSession()
    session.conf.set(OUTPUT_DIR_CONFIG_KEY, str(tmp_path))
    assert rows(
        formatting.carry_new_listing_fields(session, drifting_dir).drop("property_code")
    ) == [
        ("2020_a", 1, "Views", None, 1.0),
        ("2020_a", 1, "mixed", "1.5", None),
        ("2020_a", 1, "parkingSpace.lot", "7", None),
        ("2020_a", 1, "views", None, 3.0),
        ("2020_a", 2, None, None, None),
        ("2020_a", 3, "tags", '["a",1.0]', None),
        ("2020_b", 1, "mixed", "x", None),
        ("2020_b", 1, "price.net", None, 2.0),
        ("2020_b", 1, "views", None, 3.0),
        ("2020_b", 2, "mixed.in", None, 0.0),
        ("2020_b", 2, "tags", '["a",1]', None),
    ]
    stored_dtypes = dict(
        spark.read.parquet(f"{tmp_path}/formatted/listings.parquet")
        .select("new_fields.*")
        .dtypes
    )
    assert len(stored_dtypes) == 7
    assert {
        "mixed": "string",
        "mixed_in": "boolean",
        "price_net": "bigint",
    }.items() <= stored_dtypes.items()


def test_profile_compares_values_by_type_and_content(spark, drifting_dir):
    profile_rows = (
        profile_landing_zone(spark, drifting_dir)
        .filter("dataset = 'listings'")
        .collect()
    )
    stats_by_column = {
        row.column_name: (*row[3:6], json.loads(row.sample_values))
        for row in profile_rows
    }
    assert stats_by_column["views"] == (6, 3, 2, ["3", 3])
    assert stats_by_column["mixed"] == (6, 4, 2, ["x", 1.5])
    assert stats_by_column["tags"] == (6, 4, 1, [["a", 1]])
    assert stats_by_column["never"] == (6, 6, 0, [])
    assert not {"price", "parkingSpace", "old"} & stats_by_column.keys()
