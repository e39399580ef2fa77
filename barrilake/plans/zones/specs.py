"""DuckDB reference queries over the source tables. Tests compare the output of the zone jobs against them."""

from pyspark.sql.types import StructField, StructType

from barrilake.schemas import LISTING_SCHEMA


def name_key(expr: str) -> str:
    """Build SQL to normalize a name into a join key. Latin script only: in others DuckDB also strips spacing marks and recomposes."""
    return rf"trim(lower(regexp_replace(strip_accents({expr}), '[-''’ \t-\r]+', ' ', 'g')), ' ')"


def cast_integer_sql(expr: str, sql_type: str = "INTEGER") -> str:
    return rf"try_cast(regexp_extract({expr}, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS {sql_type})"


def cast_double_sql(expr: str) -> str:
    number_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{number_pattern}') THEN try_cast({expr} AS DOUBLE) END"


def is_positive_sql(expr: str) -> str:
    return f"(isfinite({expr}) AND {expr} > 0)"


def _listing_field_sql(path: str, field: StructField) -> str:
    first, *rest = field.name.split("_")
    path = f"{path}.{first}{''.join(word.title() for word in rest)}"
    if isinstance(field.dataType, StructType):
        fields_sql = ", ".join(
            f"{child.name} := {_listing_field_sql(path, child)}"
            for child in field.dataType
        )
        return f"CASE WHEN json_type(item, '{path}') = 'OBJECT' THEN struct_pack({fields_sql}) END"
    string_expr = f"json_extract_string(item, '{path}')"
    boolean_expr = (
        f"CASE WHEN {string_expr} IN ('true', 'false') THEN {string_expr} = 'true' END"
    )
    casts_by_type = {
        "string": string_expr,
        "int": cast_integer_sql(string_expr),
        "double": cast_double_sql(string_expr),
        "boolean": boolean_expr,
    }
    return casts_by_type[field.dataType.simpleString()]


def json_items_sql(table: str, path: str) -> str:
    """Build a query that unnests the array at ``path`` in each valid JSON body and adds lineage columns."""
    return f"""
SELECT file_name AS source_file, landed_at, document, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
FROM (SELECT *, CASE WHEN json_type(document, '{path}') = 'ARRAY' THEN json_extract(document, '{path}[*]') END AS items
      FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM {table}))"""


NAME_KEY_EXPRS = f"{name_key('district')} AS district_n, {name_key('neighborhood')} AS neighborhood_n"
HAS_NAMES = "district IS NOT NULL AND neighborhood IS NOT NULL"
LISTING_FILTER = (
    f"source_file LIKE '2020%' AND municipality = 'Barcelona' AND {HAS_NAMES}"
)
UNEMPLOYMENT_FILTER = "district <> 'No consta' AND neighborhood <> 'No consta'"
LINEAGE_COLUMNS = "source_file, item_no, landed_at"

LANDED_LISTINGS = f"""
SELECT *, {NAME_KEY_EXPRS} FROM (
    SELECT {", ".join(f"{_listing_field_sql('$', field)} AS {field.name}" for field in LISTING_SCHEMA)}, {LINEAGE_COLUMNS}
    FROM ({json_items_sql("listing_files", "$")}) WHERE json_type(item) = 'OBJECT')"""

CSV_LINES = r"""
SELECT file_name, landed_at, line_no, list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')) AS fields
FROM (SELECT file_name, landed_at, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
      FROM (SELECT *, list_filter(regexp_split_to_array(ltrim(body, chr(65279)), '\r?\n'),
                                  lambda line: regexp_matches(line, '\S')) AS lines
            FROM income_files))"""

LANDED_INCOME_ROWS = f"""
SELECT fields[1] AS any_ref, fields[3] AS nom_districte, fields[5] AS nom_barri, fields[6] AS poblacio,
       fields[7] AS index_rfd, file_name AS source_file, line_no AS item_no, landed_at
FROM ({CSV_LINES}) WHERE line_no > 0 AND file_name LIKE '%.csv'"""

LANDED_UNEMPLOYMENT_ROWS = f"""
SELECT {cast_integer_sql("(item ->> '_id')", "BIGINT")} AS record_id, item ->> 'Any' AS any_ref, item ->> 'Mes' AS mes,
       item ->> 'Nom_Districte' AS nom_districte, item ->> 'Nom_Barri' AS nom_barri, item ->> 'Sexe' AS sexe,
       item ->> 'Demanda_ocupacio' AS demanda_ocupacio, item ->> 'Nombre' AS nombre,
       document ->> '$.result.resource_id' AS resource_id, {LINEAGE_COLUMNS}
FROM ({json_items_sql("unemployment_pages", "$.result.records")}) WHERE json_type(item) = 'OBJECT'"""


def typed_income_sql(raw_relation: str) -> str:
    return f"""
SELECT *, {NAME_KEY_EXPRS} FROM (
    SELECT nom_districte AS district, {cast_integer_sql("any_ref")} AS year, nom_barri AS neighborhood,
           {cast_double_sql("index_rfd")} AS average_family_income, {cast_integer_sql("poblacio")} AS population, {LINEAGE_COLUMNS}
    FROM {raw_relation})"""


def typed_unemployment_sql(raw_relation: str) -> str:
    return f"""
SELECT *, {NAME_KEY_EXPRS} FROM (
    SELECT nom_districte AS district, nom_barri AS neighborhood, {cast_integer_sql("any_ref")} AS year,
           {cast_integer_sql("mes")} AS month, {cast_integer_sql("nombre")} AS count, demanda_ocupacio AS demand_type,
           sexe AS sex, resource_id, record_id, {LINEAGE_COLUMNS}
    FROM {raw_relation})"""


LANDED_INCOME = typed_income_sql(f"({LANDED_INCOME_ROWS})")
LANDED_UNEMPLOYMENT = typed_unemployment_sql(f"({LANDED_UNEMPLOYMENT_ROWS})")
ARCHIVED_INCOME = typed_income_sql("income_rows")
ARCHIVED_UNEMPLOYMENT = typed_unemployment_sql("unemployment_records")
ARCHIVED_LISTINGS = f"SELECT *, {NAME_KEY_EXPRS} FROM listings"

FORMAT_LISTINGS = f"SELECT * EXCLUDE ({LINEAGE_COLUMNS}) FROM ({LANDED_LISTINGS}) WHERE {LISTING_FILTER}"
FORMAT_INCOME = (
    f"SELECT * EXCLUDE ({LINEAGE_COLUMNS}) FROM ({LANDED_INCOME}) WHERE {HAS_NAMES}"
)
FORMAT_UNEMPLOYMENT = f"""
SELECT * EXCLUDE (resource_id, record_id, {LINEAGE_COLUMNS}) FROM ({LANDED_UNEMPLOYMENT}) WHERE {UNEMPLOYMENT_FILTER}"""
FORMAT_LOOKUPS = """
SELECT 'lookup_income' AS lookup_name, * FROM lookup_income
UNION ALL SELECT 'lookup_listings', * FROM lookup_listings"""

FILTERED_LISTINGS = f"""
SELECT * EXCLUDE (snapshot_date, {LINEAGE_COLUMNS})
       REPLACE (try_cast(num_photos AS INTEGER) AS num_photos, try_cast(rooms AS INTEGER) AS rooms,
                try_cast(bathrooms AS INTEGER) AS bathrooms)
FROM ({ARCHIVED_LISTINGS}) WHERE {LISTING_FILTER}"""
FILTERED_INCOME = (
    f"SELECT * EXCLUDE ({LINEAGE_COLUMNS}) FROM ({ARCHIVED_INCOME}) WHERE {HAS_NAMES}"
)
FILTERED_UNEMPLOYMENT = (
    f"SELECT * FROM ({ARCHIVED_UNEMPLOYMENT}) WHERE {UNEMPLOYMENT_FILTER}"
)


def _landing_audit_sql(
    dataset: str, source_query: str, predicate: str, lookup_table: str
) -> str:
    return f"""(
WITH raw AS ({source_query}), kept AS (SELECT district_n, neighborhood_n FROM raw WHERE {predicate})
SELECT '{dataset}' AS dataset, (SELECT count(*) FROM raw) AS rows_read, (SELECT count(*) FROM kept) AS rows_written,
       (SELECT count(*) FROM kept JOIN {lookup_table} USING (district_n, neighborhood_n)) AS rows_matched)"""


_IN_PERIOD_LISTINGS = (
    f"SELECT * FROM ({LANDED_LISTINGS}) WHERE source_file LIKE '2020%'"
)

LANDING_TO_FORMATTED = f"""
{_landing_audit_sql("listings", _IN_PERIOD_LISTINGS, LISTING_FILTER, "lookup_listings")}
UNION ALL {_landing_audit_sql("income", LANDED_INCOME, HAS_NAMES, "lookup_income")}
UNION ALL {_landing_audit_sql("unemployment", LANDED_UNEMPLOYMENT, UNEMPLOYMENT_FILTER, "lookup_income")}
UNION ALL SELECT 'lookup_income', count(*), count(*), NULL FROM lookup_income
UNION ALL SELECT 'lookup_listings', count(*), count(*), NULL FROM lookup_listings"""


def _file_audit_sql(
    dataset: str, source_query: str, predicate: str, lookup_table: str
) -> str:
    return f"""
SELECT '{dataset}' AS dataset, source_file, count(*) AS rows_read, count(*) FILTER ({predicate}) AS rows_written,
       count(is_known) FILTER ({predicate}) AS rows_matched
FROM ({source_query}) LEFT JOIN (SELECT DISTINCT district_n, neighborhood_n, true AS is_known FROM {lookup_table})
     USING (district_n, neighborhood_n)
GROUP BY source_file"""


FORMAT_ARCHIVE = f"""
{_file_audit_sql("listings", ARCHIVED_LISTINGS, LISTING_FILTER, "lookup_listings")}
UNION ALL {_file_audit_sql("income", ARCHIVED_INCOME, HAS_NAMES, "lookup_income")}
UNION ALL {_file_audit_sql("unemployment", ARCHIVED_UNEMPLOYMENT, UNEMPLOYMENT_FILTER, "lookup_income")}"""

FLATTEN_LISTINGS = """
SELECT * EXCLUDE (detailed_type, suggested_texts, parking_space, source_file, item_no, snapshot_date, landed_at),
       detailed_type.typology AS detailed_type_typology, detailed_type.sub_typology AS detailed_type_sub_typology,
       suggested_texts.subtitle AS suggested_texts_subtitle, suggested_texts.title AS suggested_texts_title,
       parking_space.has_parking_space AS parking_space_has_parking_space,
       parking_space.is_parking_space_included_in_price AS parking_space_is_parking_space_included_in_price,
       parking_space.parking_space_price AS parking_space_parking_space_price,
       source_file, item_no, snapshot_date, landed_at
FROM listings"""

UNION_LISTING_DELIVERIES = f"""
SELECT 'archive' AS origin, source_file, snapshot_date, property_code, price, has_staging,
       NULL::BOOLEAN AS new_development_finished, detailed_type.sub_typology AS sub_typology,
       parking_space.parking_space_price AS parking_space_price
FROM listings
UNION ALL
SELECT 'landed', source_file, NULL, property_code, price, has_staging, new_development_finished,
       detailed_type.sub_typology, parking_space.parking_space_price
FROM ({LANDED_LISTINGS})"""


def reconcile_sql(source_query: str, lookup_table: str) -> str:
    return f"""
SELECT district_n, neighborhood_n, feed.* EXCLUDE (district_n, neighborhood_n),
       district_n_reconciled, neighborhood_n_reconciled, district_id, neighborhood_id
FROM ({source_query}) AS feed LEFT JOIN {lookup_table} USING (district_n, neighborhood_n)"""


def unemployment_totals_sql(unemployment_query: str) -> str:
    return f"""
SELECT district_id, neighborhood_id, district_n, neighborhood_n, district_n_reconciled, neighborhood_n_reconciled,
       sum(count)::BIGINT AS annual_unemployment, count(*) AS n_rows
FROM ({reconcile_sql(unemployment_query, "lookup_income")}) GROUP BY ALL"""


def _listings_with_unemployment_sql(
    listings_query: str, unemployment_query: str
) -> str:
    return f"""
SELECT district_id, neighborhood_id, listing.* EXCLUDE (district_id, neighborhood_id), annual_unemployment
FROM ({reconcile_sql(listings_query, "lookup_listings")}) AS listing
LEFT JOIN ({unemployment_totals_sql(unemployment_query)}) USING (district_id, neighborhood_id)"""


INCOME_EXTENDED = reconcile_sql(FILTERED_INCOME, "lookup_income")
LISTINGS_WITH_UNEMPLOYMENT = _listings_with_unemployment_sql(
    FILTERED_LISTINGS, FILTERED_UNEMPLOYMENT
)

FORMATTED_TO_EXPLOITATION = f"""
SELECT dataset, district_id, count(*) AS n_rows, count(DISTINCT neighborhood_id) AS n_places,
       count(measure) AS n_measured, sum(measure)::BIGINT AS measure_sum
FROM (SELECT 'income_extended' AS dataset, district_id, neighborhood_id, population AS measure FROM ({INCOME_EXTENDED})
      UNION ALL
      SELECT 'listings_with_unemployment', district_id, neighborhood_id, annual_unemployment
      FROM ({LISTINGS_WITH_UNEMPLOYMENT}))
GROUP BY ALL"""

LANDING_TO_EXPLOITATION = f"""
SELECT 'income_extended' AS dataset, district_n, neighborhood_n, district_id, neighborhood_id, year,
       average_family_income, population
FROM ({reconcile_sql(FORMAT_INCOME, "lookup_income")})
UNION ALL BY NAME
SELECT 'listings_with_unemployment' AS dataset, district_n, neighborhood_n, district_id, neighborhood_id,
       property_code, price, annual_unemployment
FROM ({_listings_with_unemployment_sql(FORMAT_LISTINGS, FORMAT_UNEMPLOYMENT)})"""
