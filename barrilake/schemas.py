"""Explicit schemas and key columns. Declaring them avoids the extra pass over the input that schema inference needs."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Location columns: raw feed names, normalized join keys, IDs shared by the lookup tables, and display names.
PLACE_NAME_COLUMNS = ["district", "neighborhood"]
NAME_KEY_COLUMNS = ["district_n", "neighborhood_n"]
PLACE_ID_COLUMNS = ["district_id", "neighborhood_id"]
DISPLAY_NAME_COLUMNS = ["district_n_reconciled", "neighborhood_n_reconciled"]

# Deduplication key: archived rows with the same values in both columns are duplicates.
ROW_ID_COLUMNS = ["source_file", "item_no"]
LINEAGE_COLUMNS = [*ROW_ID_COLUMNS, "snapshot_date", "landed_at"]
ARRIVAL_ORDER = ["landed_at", *ROW_ID_COLUMNS]
SNAPSHOT_ORDER = ["snapshot_date", *ROW_ID_COLUMNS]

# API record IDs are only unique within a resource.
RECORD_KEY_COLUMNS = ["resource_id", "record_id"]

# Raw column names mapped to the field names in the statistics office's files.
INCOME_HEADER = {
    "any_ref": "Any",
    "codi_districte": "Codi_Districte",
    "nom_districte": "Nom_Districte",
    "codi_barri": "Codi_Barri",
    "nom_barri": "Nom_Barri",
    "poblacio": "Població",
    "index_rfd": "Índex RFD Barcelona = 100",
}
UNEMPLOYMENT_FIELDS = {
    "any_ref": "Any",
    "mes": "Mes",
    "codi_districte": "Codi_Districte",
    "nom_districte": "Nom_Districte",
    "codi_barri": "Codi_Barri",
    "nom_barri": "Nom_Barri",
    "sexe": "Sexe",
    "demanda_ocupacio": "Demanda_ocupacio",
    "nombre": "Nombre",
}


def record(*base_schemas: Iterable[StructField], **field_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by one field per entry in ``field_types``."""
    extra_fields = [
        StructField(name, data_type) for name, data_type in field_types.items()
    ]
    return StructType(
        [field for schema in (*base_schemas, extra_fields) for field in schema]
    )


def string_schema(names: Iterable[str]) -> StructType:
    return record(**dict.fromkeys(names, StringType()))


# Listing fields with their formatted zone types.
LISTING_SCHEMA = record(
    property_code=StringType(),
    thumbnail=StringType(),
    external_reference=StringType(),
    num_photos=IntegerType(),
    floor=StringType(),
    price=DoubleType(),
    property_type=StringType(),
    operation=StringType(),
    size=DoubleType(),
    exterior=BooleanType(),
    rooms=IntegerType(),
    bathrooms=IntegerType(),
    address=StringType(),
    province=StringType(),
    municipality=StringType(),
    district=StringType(),
    country=StringType(),
    neighborhood=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    show_address=BooleanType(),
    url=StringType(),
    distance=StringType(),
    has_video=BooleanType(),
    status=StringType(),
    new_development=BooleanType(),
    has_lift=BooleanType(),
    price_by_area=DoubleType(),
    has_plan=BooleanType(),
    has_3d_tour=BooleanType(),
    has_360=BooleanType(),
    has_staging=BooleanType(),
    top_new_development=BooleanType(),
    new_development_finished=BooleanType(),
    detailed_type=string_schema(["typology", "sub_typology"]),
    suggested_texts=string_schema(["subtitle", "title"]),
    parking_space=record(
        has_parking_space=BooleanType(),
        is_parking_space_included_in_price=BooleanType(),
        parking_space_price=DoubleType(),
    ),
)

# The archive stores integers as 64-bit and lacks one field that newer files have.
ARCHIVED_LISTING_SCHEMA = record(
    StructField(
        field.name, LongType() if field.dataType == IntegerType() else field.dataType
    )
    for field in LISTING_SCHEMA
    if field.name != "new_development_finished"
)

LOOKUP_SCHEMA = string_schema(
    [
        "district",
        "neighborhood",
        "district_n_reconciled",
        "district_n",
        "district_id",
        "neighborhood_n_reconciled",
        "neighborhood_n",
        "neighborhood_id",
    ]
)
LOOKUP_TABLE_NAMES = ["lookup_income", "lookup_listings"]

LANDED_FILE_SCHEMA = record(
    file_name=StringType(), landed_at=TimestampType(), body=StringType()
)
_ROW_ID_SCHEMA = record(source_file=StringType(), item_no=LongType())

TABLE_SCHEMAS = {
    "listings": record(
        ARCHIVED_LISTING_SCHEMA,
        _ROW_ID_SCHEMA,
        snapshot_date=DateType(),
        landed_at=TimestampType(),
    ),
    "income_rows": record(
        string_schema(INCOME_HEADER), _ROW_ID_SCHEMA, landed_at=TimestampType()
    ),
    "unemployment_records": record(
        record(record_id=LongType()),
        string_schema([*UNEMPLOYMENT_FIELDS, "resource_id"]),
        _ROW_ID_SCHEMA,
        landed_at=TimestampType(),
    ),
    "listing_files": LANDED_FILE_SCHEMA,
    "income_files": LANDED_FILE_SCHEMA,
    "unemployment_pages": LANDED_FILE_SCHEMA,
    "lookup_income": LOOKUP_SCHEMA,
    "lookup_listings": LOOKUP_SCHEMA,
    "lookup_edits": record(
        record(edit_id=LongType(), edited_at=TimestampType(), edit_kind=StringType()),
        LOOKUP_SCHEMA,
    ),
}
