"""Tests for ties, nulls and revisions on a small synthetic dataset, with hand-computed expected results."""

from datetime import date

import pytest
from barrilake.plans.indicators.income import income_yearly
from barrilake.plans.indicators.unemployment import unemployment_monthly
from barrilake.plans.places.directory import place_directory, resolve_places
from barrilake.plans.places.recovery import score_place_recovery
from barrilake.plans.upkeep.listings import current_listings
from barrilake.sources.tables import TableReader
from barrilake.streaming.alerts import stream_price_drop_alerts
from tests.awkward_city import (
    CSV_HEADER,
    make_listing,
    make_lookup_row,
    make_timestamp,
    write_tables,
)
from tests.support import rows

JANUARY = date(2020, 1, 9)
MARCH = date(2020, 3, 9)
APRIL = date(2020, 4, 9)
EARLY = make_timestamp(date(2020, 5, 1))
LATE = make_timestamp(date(2020, 6, 1))


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    def make_listing_row(
        property_code,
        snapshot_date,
        source_file,
        item_no,
        price,
        landed_at=EARLY,
        neighborhood="Can Pi",
    ) -> dict:
        location = {
            "district": "Riuet",
            "neighborhood": neighborhood,
            "latitude": 41.4,
            "longitude": 2.2,
        }
        return make_listing(
            property_code,
            snapshot_date,
            item_no,
            source_file=source_file,
            price=price,
            landed_at=landed_at,
            **location,
        )

    def make_indicator_row(source_file, item_no, landed_at, **values) -> dict:
        lineage = {
            "source_file": source_file,
            "item_no": item_no,
            "landed_at": landed_at,
        }
        return {"nom_districte": "RIUET", "nom_barri": "Can-Pí", **lineage, **values}

    def make_income_row(year, income_index, *lineage) -> dict:
        return make_indicator_row(
            *lineage, any_ref=year, poblacio="10", index_rfd=income_index
        )

    def make_unemployment_row(
        record_id, month, count, *lineage, demand="Atur Registrat"
    ) -> dict:
        values = {
            "any_ref": "2020",
            "mes": month,
            "nombre": count,
            "demanda_ocupacio": demand,
            "sexe": "DONES",
        }
        return make_indicator_row(
            *lineage, resource_id="r", record_id=record_id, **values
        )

    def make_file_row(name, body, landed_at=LATE) -> dict:
        return {"file_name": name, "landed_at": landed_at, "body": body}

    listing_json = (
        '[{"propertyCode": "c", "district": "Riuet", "neighborhood": "Can Pi"}]'
    )
    refetched_page_json = """{"result": {"resource_id": "r", "records": [{"_id": 1, "Any": 2020, "Mes": 2, "Nombre": 8,
        "Nom_Districte": "Riuet", "Nom_Barri": "Can Pi", "Demanda_ocupacio": "Atur Registrat"}]}}"""
    lookup_rows = [
        make_lookup_row("Riuet", "Can Pi", "D", neighborhood_id)
        for neighborhood_id in ("N2", "N1", "N1", None)
    ]
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        lookup_income=lookup_rows,
        lookup_listings=lookup_rows,
        listings=[
            *[make_listing_row("a", MARCH, "2020_03_09_x", 1, 100.0)] * 2,
            make_listing_row("a", MARCH, "2020_03_09_y", 1, 90.0),
            make_listing_row("a", JANUARY, "2020_01_09_x", 1, 50.0, LATE),
            make_listing_row("b", MARCH, "2020_03_09_x", 2, 70.0),
            make_listing_row(
                "b", APRIL, "2020_04_09_x", 1, 60.0, neighborhood="Can Pu"
            ),
            make_listing_row(None, APRIL, "2020_04_09_x", 2, 1.0, neighborhood=None),
        ],
        income_rows=[
            *[make_income_row("2016", "80", "i1", 1, EARLY)] * 2,
            make_income_row("2017", "90", "i1", 2, EARLY),
            make_income_row(None, "70", "i1", 3, EARLY),
            make_income_row("2017", "100", "i2", 1, LATE),
            make_income_row("2016", "-", "i2", 2, LATE),
        ],
        unemployment_records=[
            make_unemployment_row(1, "2", "5", "u1", 1, EARLY),
            make_unemployment_row(1, "2", "6", "u2", 1, EARLY),
            make_unemployment_row(2, "3", "4", "u1", 2, EARLY, demand=None),
        ],
        listing_files=[
            make_file_row(name, listing_json)
            for name in ("2020_02_30_x", "2020_04_01_x", "2020_03_09_y")
        ],
        income_files=[
            make_file_row("a.csv", f"{CSV_HEADER}\n2016,1,Riuet,2,Can Pi,10,85")
        ],
        unemployment_pages=[make_file_row("p", refetched_page_json, EARLY)],
    )


def test_duplicate_lookup_key_resolves_to_smallest_id(spark, folder):
    assert (
        rows(place_directory(spark, folder).drop("lookup_name"))
        == [("riuet", "can pi", "D", "N1", 3)] * 2
    )


def test_resolve_places_gives_same_result_with_and_without_broadcast(
    spark, cluster, folder
):
    readers = [TableReader(session, folder) for session in (spark, cluster)]
    broadcast_df, shuffled_df = (
        resolve_places(tables["listings"], tables["lookup_listings"])
        for tables in readers
    )
    assert broadcast_df.columns == shuffled_df.columns and rows(broadcast_df) == rows(
        shuffled_df
    )
    assert rows(shuffled_df.filter("neighborhood IS NULL").select("district_n")) == [
        ("riuet",)
    ]


def test_only_valid_revisions_overwrite_income_values(spark, folder):
    income_df = income_yearly(spark, folder).select(
        "year", "average_family_income", "growth_ratio"
    )
    assert rows(income_df) == [(2016, 80.0, None), (2017, 100.0, 1.25)]


def test_refetched_record_tie_is_broken_by_latest_file_name(spark, folder):
    monthly_df = unemployment_monthly(spark, folder).select(
        "month", "registered", "registered_women", "other_demand"
    )
    assert rows(monthly_df) == [(2, 6, 6, 0), (3, 0, 0, 4)]


def test_late_arriving_snapshot_does_not_overwrite_newer_snapshot(spark, folder):
    current_df = current_listings(spark, folder).select(
        "first_seen", "n_observations", "price", "neighborhood_id"
    )
    assert rows(current_df) == [(JANUARY, 3, 90.0, "N1"), (MARCH, 2, 60.0, None)]


def test_same_day_and_out_of_order_observations_do_not_trigger_alerts(spark, folder):
    assert rows(stream_price_drop_alerts(spark, folder)) == [
        ("b", APRIL, 60.0, MARCH, 70.0)
    ]


def test_misspelled_place_is_recovered_by_spelling_and_position(spark, folder):
    expected = [
        (method, "unknown_name", 1, 1, 1, 1.0, 1.0)
        for method in ("position", "spelling")
    ]
    assert rows(score_place_recovery(spark, folder)) == expected
