"""Small source tables that combine many edge cases: hot keys, ties, gaps, NaN and malformed files.

All names, listings and file contents are synthetic test data, and the corruption is intentional.
"""

import json
import math
import random
import unicodedata
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from barrilake.schemas import INCOME_HEADER, TABLE_SCHEMAS, UNEMPLOYMENT_FIELDS
from tests.support import plain_key

DISTRICTS = ["Pla d'Amunt", "Vall-Llòbrega", "Riuet"]
NEIGHBORHOODS = [
    "el Molí",
    "l'Estació",
    "Sant Roc, la Creu i el Pou",
    "Can Pi",
    'Mas "Nou"',
    "Torre - Til·lers",
]
PLACES = [
    (district, neighborhood, f"D{d}", f"N{d}{n}")
    for d, district in enumerate(DISTRICTS)
    for n, neighborhood in enumerate(NEIGHBORHOODS)
]
BAD_NUMERIC_STRINGS = [
    None,
    "",
    "-",
    "n/d",
    "84,5",
    "12.5",
    "1e2",
    " 7 ",
    "+7",
    "-3",
    "0",
    "99999999999",
    "NaN",
    "1e999",
    "7d",
]
BAD_DOUBLES = [None, 0.0, -0.0, -1.0, math.nan, math.inf, -math.inf]
CSV_HEADER = ",".join(f'"{name}"' for name in INCOME_HEADER.values())


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write all source tables to ``directory``. Omitted tables are empty and omitted columns are null."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def make_timestamp(day: date, hours: float = 8) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(
        hours=hours
    )


def make_lookup_row(
    district, neighborhood, district_id, neighborhood_id, **overrides
) -> dict:
    return {
        "district": district,
        "neighborhood": neighborhood,
        "district_n_reconciled": district,
        "district_n": plain_key(district),
        "district_id": district_id,
        "neighborhood_n_reconciled": neighborhood,
        "neighborhood_n": plain_key(neighborhood),
        "neighborhood_id": neighborhood_id,
        **overrides,
    }


def make_listing(code, day: date, item_no: int = 1, **overrides) -> dict:
    """Build a default sale listing located in ``PLACES[0]`` with snapshot date ``day``."""
    return {
        "property_code": code,
        "operation": "sale",
        "price": 200_000.0,
        "size": 80.0,
        "rooms": 3,
        "municipality": "Barcelona",
        "district": PLACES[0][0],
        "neighborhood": PLACES[0][1],
        "source_file": f"{day:%Y_%m_%d}_listings_1.json",
        "item_no": item_no,
        "snapshot_date": day,
        "landed_at": make_timestamp(day),
        **overrides,
    }


class _DirtyDataGenerator(random.Random):
    def mostly(self, default, edge_cases: list, probability: float = 0.08):
        return self.choice(edge_cases) if self.random() < probability else default

    def spelling(self, name: str):
        same_key_variants = [
            name.upper(),
            f" {name}\t",
            unicodedata.normalize("NFD", name),
            name.replace("'", "’"),
        ]
        different_key_variants = [
            name[:-1],
            name + "s",
            name.replace(" ", "\xa0"),
            "-",
            "",
            "No consta",
            "NO CONSTA",
            None,
        ]
        return self.mostly(name, same_key_variants + different_key_variants, 0.12)


def _make_lookups() -> dict[str, list[dict]]:
    def make_dirty_rows(start_index: int) -> list[dict]:
        a, b, c = PLACES[start_index : start_index + 3]
        return [
            make_lookup_row(*a),
            make_lookup_row(b[0], b[1], "D9", "N00"),
            make_lookup_row(c[0], "Nom Antic", *c[2:]),
            make_lookup_row(c[0], c[1] + "s", *c[2:]),
            make_lookup_row(*a, neighborhood_n=a[1]),
            make_lookup_row(*b, district_n=None),
            make_lookup_row(c[0], "Sense Codi", c[2], None),
            make_lookup_row(
                "-",
                "",
                "D7",
                "N70",
                neighborhood_n_reconciled=' padded, "quoted" \\ and\nbroken ',
            ),
            {},
        ]

    edits = [
        ("put", 3, make_lookup_row(*PLACES[0][:2], "D5", "N55")),
        ("delete", 1, make_lookup_row(*PLACES[0])),
        ("put", 2, make_lookup_row(*PLACES[1])),
        ("delete", 2, make_lookup_row(*PLACES[1])),
        ("put", 1, make_lookup_row(*PLACES[-1])),
        ("put", 1, make_lookup_row(*PLACES[4])),
        ("put", 1, make_lookup_row(*PLACES[5][:3], None)),
        ("PUT", 9, make_lookup_row(*PLACES[6][:2], "D5", "N55")),
        ("delete", 1, make_lookup_row("Enlloc", "Enlloc", None, None)),
        ("put", 1, make_lookup_row(*PLACES[7], district_n=None)),
    ]
    return {
        "lookup_listings": [make_lookup_row(*place) for place in PLACES[:-1]]
        + make_dirty_rows(0),
        "lookup_income": [
            make_lookup_row(*place) for place in PLACES if place != PLACES[9]
        ]
        + make_dirty_rows(0)
        + make_dirty_rows(2),
        "lookup_edits": [
            {
                **row,
                "edit_id": edit_id,
                "edit_kind": kind,
                "edited_at": make_timestamp(date(2020, 5, day)),
            }
            for edit_id, (kind, day, row) in enumerate(edits)
        ],
    }


def _make_listings(rng: _DirtyDataGenerator) -> list[dict]:
    snapshot_dates = [
        date(2019, 12, 30),
        date(2020, 1, 5),
        date(2020, 1, 6),
        date(2020, 2, 20),
        date(2020, 4, 6),
    ]
    snapshot_dates += [
        date(2020, 5, 31),
        date(2020, 8, 31),
        date(2020, 9, 1),
        date(2020, 11, 1),
        date(2021, 1, 3),
    ]
    edge_case_coords = [
        (None, 2.0),
        (0.0, -0.0),
        (91.0, 2.0),
        (math.nan, 2.0),
        (41.0, math.inf),
        (0.0, 0.001),
        (-0.0, 0.001),
    ]
    edge_case_coords += [
        (10.0, 179.9999),
        (10.0001, -179.9998),
        (89.9999, 10.0),
        (89.9998, -120.0),
    ]
    rows = []
    for file_no, day in enumerate(snapshot_dates * 2):
        for item_no in range(1, 46):
            code = rng.mostly(
                f"c{rng.randrange(330)}", ["hot"] * 12 + [None, "", "Ç"], 0.4
            )
            property_rng = _DirtyDataGenerator(
                f"{file_no} {item_no}" if code is None else code
            )
            district, neighborhood, _, _ = property_rng.mostly(
                property_rng.choice(PLACES), PLACES[:1], 0.3
            )
            coords = (
                41 + property_rng.random() / 150,
                (property_rng.random() - 0.5) / 150,
            )
            latitude, longitude = rng.mostly(
                property_rng.mostly(coords, [(41.001, 0.001)], 0.25),
                edge_case_coords,
                0.15,
            )
            size = float(property_rng.randrange(40, 130, 10))
            price = (
                size
                * property_rng.randrange(2000, 5000, 250)
                * rng.choice([1, 1, 0.875, 1.125])
            )
            row = make_listing(
                code,
                day,
                item_no,
                source_file=f"{day:%Y_%m_%d}_listings_{file_no}.json",
                landed_at=make_timestamp(
                    day, rng.mostly(8, [47.9, 48, 1500, 4000], 0.2)
                ),
                thumbnail=rng.mostly(
                    f"{code}.jpg", [None, "", f"c{rng.randrange(40)}.jpg"], 0.2
                ),
                num_photos=rng.mostly(5, [None, 2**31, -(2**31) - 1]),
                floor=rng.choice(["1", "bj", None]),
                price=rng.mostly(price, [*BAD_DOUBLES, price * 10, price * 10]),
                size=rng.mostly(size, BAD_DOUBLES),
                price_by_area=rng.mostly(
                    price / size, [*BAD_DOUBLES, price / size + 1]
                ),
                operation=rng.mostly(
                    property_rng.choice(["sale"] * 4 + ["rent"]), [None, "Sale"], 0.04
                ),
                property_type=property_rng.choice(["flat", "studio", None]),
                status=property_rng.choice(["good", "renew", "newdevelopment", None]),
                rooms=rng.mostly(property_rng.choice([2, 3]), [None]),
                bathrooms=rng.mostly(property_rng.choice([1, 2]), [None]),
                has_lift=property_rng.choice([True, False, None]),
                exterior=property_rng.choice([True, False, None]),
                address=property_rng.choice(
                    [
                        None,
                        "",
                        "Carrer d'Ènit, 3",
                        "ΟΔΟΣ ΆΛΦΑ",
                        "한강길 7",
                        'a "b"\nc',
                        "é" * 3000,
                    ]
                ),
                municipality=rng.mostly("Barcelona", [None, "barcelona", "Barcelona "]),
                district=rng.spelling(district),
                neighborhood=rng.spelling(neighborhood),
                latitude=latitude,
                longitude=longitude,
                detailed_type=rng.choice(
                    [None, {"typology": "flat"}, {"sub_typology": "duplex"}]
                ),
                parking_space=rng.choice(
                    [
                        None,
                        {},
                        {"has_parking_space": True, "parking_space_price": 9000.0},
                    ]
                ),
            )
            rows += [row] * rng.mostly(1, [2, 3])
    last_file_rows = [
        row for row in rows if row["source_file"] == rows[-1]["source_file"]
    ]
    redelivered_rows = [
        {**row, "source_file": "2021_01_03_listings_99.json"} for row in last_file_rows
    ]
    return rows + redelivered_rows + rows[100:101] * 300


def _make_income_rows(rng: _DirtyDataGenerator) -> list[dict]:
    rows = []
    for version, year in enumerate([2013, 2014, 2016, 2016, 2017, 2019, 2020]):
        for item_no, (district, neighborhood, _, neighborhood_id) in enumerate(
            PLACES[: 3 if year > 2017 else None], 1
        ):
            row = {
                "any_ref": rng.mostly(
                    str(year), [*BAD_NUMERIC_STRINGS, "1899", f"{year}.9"]
                ),
                "nom_districte": rng.spelling(district),
                "codi_barri": rng.mostly(neighborhood_id, ["99", None, "N11"]),
                "nom_barri": rng.spelling(neighborhood),
                "poblacio": rng.mostly(
                    str(rng.randrange(1, 9) * 1000),
                    [*BAD_NUMERIC_STRINGS, "2147483647"],
                    0.15,
                ),
                "index_rfd": rng.mostly(
                    f"{rng.randrange(60, 160, 20)}.5", BAD_NUMERIC_STRINGS, 0.15
                ),
                "source_file": f"{year}_income_1_v{version}.csv",
                "item_no": item_no,
                "landed_at": make_timestamp(date(year + 1, 6, 1)),
            }
            rows += [row] * rng.mostly(1, [0, 2], 0.15)
    return rows


def _make_unemployment_record(
    rng: _DirtyDataGenerator, record_id: int, year: int, month: int, place: tuple
) -> dict:
    return {
        "record_id": record_id,
        "any_ref": rng.mostly(str(year), [*BAD_NUMERIC_STRINGS, "2101"], 0.03),
        "mes": rng.mostly(str(month), ["0", "13", "gen", None], 0.03),
        "nom_districte": rng.spelling(place[0]),
        "codi_barri": rng.mostly(place[3], ["99", None]),
        "nom_barri": rng.spelling(place[1]),
        "sexe": rng.mostly(rng.choice(["Homes", "Dones"]), ["DONES", "Homes ", None]),
        "demanda_ocupacio": rng.mostly(
            "Atur Registrat", ["ATUR REGISTRAT", "Demanda No Aturats", None], 0.3
        ),
        "nombre": rng.mostly(str(rng.randrange(4) * 50), BAD_NUMERIC_STRINGS),
    }


def _make_unemployment_records(rng: _DirtyDataGenerator) -> list[dict]:
    rows = []
    for year, month in [
        (2019, 1),
        (2019, 11),
        (2019, 12),
        (2020, 1),
        (2020, 2),
        (2020, 8),
        (2020, 11),
    ]:
        for version in range(2):
            for item_no, place in enumerate(PLACES[: 4 if version else -2] * 2, 1):
                row = _make_unemployment_record(
                    rng, month * 100 + item_no, year, month, place
                )
                row.update(
                    resource_id=f"res-{year}",
                    source_file=f"{year}_{month}_v{version}.json",
                    item_no=item_no,
                )
                rows += [
                    {
                        **row,
                        "landed_at": make_timestamp(
                            date(2021, 1, 1 + version * (month % 2))
                        ),
                    }
                ] * rng.mostly(1, [0, 2])
    return rows


def _make_landed_files(bodies_by_name: dict[str, str | None], day: date) -> list[dict]:
    return [
        {
            "file_name": name,
            "landed_at": make_timestamp(day, 8 + (1 - index % 3) * 24),
            "body": body,
        }
        for index, (name, body) in enumerate(bodies_by_name.items())
    ]


def _make_listing_files() -> list[dict]:
    listing = {
        "propertyCode": "f1",
        "municipality": "Barcelona",
        "district": PLACES[0][0],
        "neighborhood": PLACES[0][1],
    }
    listings = [
        {
            **listing,
            "price": 1e5,
            "size": 50,
            "rooms": 2,
            "has3DTour": True,
            "has360": False,
            "distance": 963,
        },
        {
            **listing,
            "price": " 1.5e5 ",
            "rooms": "3.7",
            "numPhotos": 2**31,
            "propertyCode": 12345678901234,
        },
        {
            **listing,
            "price": "a convenir",
            "size": "NaN",
            "rooms": "1e2",
            "exterior": "potser",
            "floor": 4,
        },
        {
            **listing,
            "parkingSpace": {"parkingSpacePrice": "9000"},
            "detailedType": {},
            "suggestedTexts": None,
        },
        {
            **listing,
            "parkingSpace": "no",
            "detailedType": [1],
            "price": {"amount": 3},
            "newDevelopmentFinished": True,
        },
        {
            **listing,
            "labels": [{"a": 1}],
            "contact": {"phone": {"prefix": None}},
            "address": 'Ünï "q"\n\\ 🏠',
        },
        {**listing, "district": "-", "neighborhood": ""},
        {**listing, "district": PLACES[2][0], "neighborhood": PLACES[2][1]},
        {**listing, "district": None},
        {**listing, "municipality": "barcelona"},
        {},
    ]
    valid_json = json.dumps(listings)
    bodies = [
        valid_json,
        valid_json,
        json.dumps(listings, indent=2, ensure_ascii=False) + "\n",
    ]
    bodies += [json.dumps([1, None, listing, "x", []])]
    bodies += [
        "[]",
        " [ ] ",
        "[]",
        None,
        "",
        " \n",
        valid_json[:-1],
        valid_json[:200],
        valid_json + " x",
        valid_json + valid_json,
        "null",
        "7",
    ]
    bodies += [
        json.dumps(listing),
        "<html>Try again later</html>",
        "[{'propertyCode': 'f2'}]",
    ]
    bodies_by_name = {
        f"2020_03_01_listings_{index}.json": body for index, body in enumerate(bodies)
    }
    return _make_landed_files(
        {
            **bodies_by_name,
            "2019_12_01_listings_1.json": valid_json,
            "2020 còpia+1%.json": valid_json,
        },
        date(2020, 3, 2),
    )


def _make_income_files() -> list[dict]:
    def make_csv_line(year, place, population="1000", income_index='"90.5"') -> str:
        district, neighborhood = (name.replace('"', '""') for name in place[:2])
        return f'{year},1,"{district}",2,"{neighborhood}",{population},{income_index}'

    valid_lines = [make_csv_line(2016, place) for place in PLACES[:6]]
    bad_numeric_lines = [
        make_csv_line(2018, PLACES[index], f'"{value}"', f'"{value}"')
        for index, value in enumerate(BAD_NUMERIC_STRINGS[1:])
    ]
    malformed_lines = [
        '2018,1,"Riuet"',
        '2018,1,"Riuet",2,"Can Pi"',
        make_csv_line(2015, PLACES[0]) + ',"x",',
        ",,,,,,",
    ]
    malformed_lines += ['2018,1,"",2,"a",1,1']
    malformed_lines += [
        '2018,99,"No consta",99,"No consta",5,"-"',
        "   ",
        "",
        make_csv_line("", PLACES[0]),
        '2018,1," a\\",2,b ,1,1',
    ]
    reversed_header = ",".join(reversed(CSV_HEADER.split(",")))
    bodies_by_name = {
        "2016_income_1_v7.csv": "\n".join(
            [CSV_HEADER, *valid_lines, make_csv_line(2016, PLACES[0], "7")]
        ),
        "2016_income_1_v8.csv": "\r\n".join(
            ["\ufeff" + CSV_HEADER, make_csv_line(2016, PLACES[8]), ""]
        ),
        "2016_income_1_v9.csv": "\n".join(
            ["", " ", reversed_header, make_csv_line(2016, PLACES[10]), CSV_HEADER]
        ),
        "2018_income_1_v1.csv": "\n".join(
            [CSV_HEADER.replace("ó", "o"), *bad_numeric_lines, *malformed_lines]
        ),
        "2018_income_2_v1.csv": CSV_HEADER + ",",
        "2018_income_3_v1.csv": "",
        "2018_income_4_v1.csv": None,
        "2018_income_5_v1.csv.bak": "\n".join([CSV_HEADER, *valid_lines]),
    }
    return _make_landed_files(bodies_by_name, date(2017, 6, 1))


def _make_unemployment_pages(rng: _DirtyDataGenerator) -> list[dict]:
    def make_page(resource_id, records, **extra_fields) -> str:
        return json.dumps(
            {
                "success": True,
                "result": {
                    "resource_id": resource_id,
                    "records": records,
                    **extra_fields,
                },
            }
        )

    def make_records(first_id: int) -> list[dict]:
        rows = [
            _make_unemployment_record(rng, first_id + index, 2020, 1, place)
            for index, place in enumerate(PLACES)
        ]
        return [
            {
                "_id": row["record_id"],
                **{
                    field: row.get(column)
                    for column, field in UNEMPLOYMENT_FIELDS.items()
                },
            }
            for row in rows
        ]

    first_page = make_page("res-2020", make_records(101), total=60)
    numeric_record = {
        "Any": 2021,
        "Mes": 1,
        "Nombre": 12,
        "Nom_Districte": PLACES[0][0],
        "Nom_Barri": PLACES[0][1],
    }
    bodies = [
        first_page,
        make_page("res-2020", make_records(201), total=50),
        make_page("res-2020", make_records(801)),
        first_page,
    ]
    duplicate_records = [
        {**numeric_record, "_id": 1},
        {**numeric_record, "_id": 1, "Nombre": 13},
        numeric_record,
        None,
    ]
    bodies += [make_page("res-2021", duplicate_records, total=1)]
    bodies += [
        make_page(None, make_records(1)),
        make_page("res-a", []),
        make_page("res-b", None, total=0),
        make_page("res-c", "none", total=4),
    ]
    bodies += [
        first_page[:-1],
        first_page[:300],
        None,
        "",
        "[]",
        json.dumps({"success": False}),
        json.dumps({"result": 3}),
    ]
    return _make_landed_files(
        {f"page_{index}.json": body for index, body in enumerate(bodies)},
        date(2021, 1, 1),
    )


def write_edge_case_dataset(directory: Path, seed: int = 1) -> str:
    rng = _DirtyDataGenerator(seed)
    return write_tables(
        directory,
        listings=_make_listings(rng),
        income_rows=_make_income_rows(rng),
        unemployment_records=_make_unemployment_records(rng),
        listing_files=_make_listing_files(),
        income_files=_make_income_files(),
        unemployment_pages=_make_unemployment_pages(rng),
        **_make_lookups(),
    )
