"""Schema evolution for formatted listings as the portal adds fields.

Each new field becomes a typed field of the ``new_fields`` struct. Its original JSON path is stored in the
schema metadata, because Spark column names are case-insensitive while the portal's are case-sensitive.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    inline,
    inline_outer,
    lit,
    map_from_arrays,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from barrilake.functions.documents import deduplicate_by_path
from barrilake.operators.reshape import leaves
from barrilake.schemas import ARCHIVED_LISTING_SCHEMA, ROW_ID_COLUMNS
from barrilake.sources.landing import (
    advert_list,
    extract_item_fields,
    parse_listings,
    to_raw_field,
)
from barrilake.sources.scratch import materialize

# Above this limit the field names are likely data (e.g. IDs used as keys), so the job fails rather than drop fields.
MAX_NEW_FIELDS = 5_000

_KNOWN_LEAVES = leaves(
    StructType([to_raw_field(field) for field in ARCHIVED_LISTING_SCHEMA])
)
_KNOWN_PATHS = sorted(
    {path for leaf in _KNOWN_LEAVES for path in (leaf.name, leaf.path[0])}
)
_FIELD_VALUES_SCHEMA = (
    "array<struct<field_path: string, text_value: string, number_value: double>>"
)


def parse_listings_with_unknown_fields(files_df: DataFrame) -> DataFrame:
    """Run ``parse_listings``, adding an ``unlisted`` array of the non-null fields that are not in the archive schema."""

    def is_unknown_field(field: Column) -> Column:
        return field["text"].isNotNull() & ~field["field_path"].isin(_KNOWN_PATHS)

    unknown_fields = transform(
        extract_item_fields(advert_list),
        lambda fields: deduplicate_by_path(F.filter(fields, is_unknown_field)),
    )
    return parse_listings(files_df, unlisted=unknown_fields)


def _infer_column_types(listings_df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each unknown field, falling back to string on conflicts."""
    is_number = col("json_type") == "number"
    is_integer = col("text").try_cast("bigint").isNotNull()
    inferred_type = (
        when(bool_and(col("json_type") == "boolean"), "boolean")
        .when(bool_and(is_number & is_integer), "bigint")
        .when(bool_and(is_number), "double")
        .otherwise("string")
    )
    field_types = (
        listings_df.select(inline("unlisted"))
        .groupBy("field_path")
        .agg(inferred_type)
        .take(MAX_NEW_FIELDS + 1)
    )
    if len(field_types) > MAX_NEW_FIELDS:
        raise ValueError(
            f"The listing files have more than {MAX_NEW_FIELDS} new fields."
        )
    return dict(sorted(field_types))


def _build_column_names(paths: Collection[str]) -> dict[str, str]:
    """Map paths to snake_case column names. Colliding names get a hash suffix that is independent of input order."""
    base_names = {
        path: re.sub(r"(?<=[a-z])(?=[A-Z])|\W|\A\Z", "_", path, flags=re.ASCII).lower()
        for path in paths
    }
    name_counts = Counter(base_names.values())
    return {
        path: (
            name
            if name_counts[name] == 1
            else f"{name}_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
        )
        for path, name in base_names.items()
    }


def with_new_fields(listings_df: DataFrame) -> DataFrame:
    """Convert ``unlisted`` to a ``new_fields`` struct, omitted if there are no new fields. Files are parsed only once."""
    listings_df = materialize(listings_df)
    column_types = _infer_column_types(listings_df)
    new_field_cols = [
        col("unlisted")[path]
        .cast(column_types[path])
        .alias(name, metadata={"field_path": path})
        for path, name in _build_column_names(column_types).items()
    ]
    field_map_df = listings_df.withColumn(
        "unlisted", map_from_arrays("unlisted.field_path", "unlisted.text")
    )
    return field_map_df.withColumns(
        {"new_fields": struct(*new_field_cols)} if new_field_cols else {}
    ).drop("unlisted")


def unpivot_new_fields(listings_df: DataFrame) -> DataFrame:
    """Return one row per listing and non-null new field, as a number or text. Listings with none get one row of nulls."""

    def build_entry(field: StructField) -> Column:
        value = col("new_fields")[field.name]
        null_value = lit(None)
        text_value, number_value = (
            (value, null_value)
            if field.dataType.typeName() == "string"
            else (null_value, value)
        )
        return struct(
            lit(field.metadata["field_path"]).alias("field_path"),
            text_value.cast("string").alias("text_value"),
            number_value.cast("double").alias("number_value"),
        )

    fields = (
        listings_df.schema["new_fields"].dataType
        if "new_fields" in listings_df.columns
        else []
    )
    entries = array(*map(build_entry, fields)).cast(_FIELD_VALUES_SCHEMA)
    non_null_entries = F.filter(
        entries,
        lambda entry: entry["text_value"].isNotNull()
        | entry["number_value"].isNotNull(),
    )
    return listings_df.select(
        *ROW_ID_COLUMNS, "property_code", inline_outer(non_null_entries)
    )
