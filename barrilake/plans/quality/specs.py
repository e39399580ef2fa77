"""Reference DuckDB queries for the profiling and data quality jobs. Tests compare job output against them."""

from barrilake.operators.reshape import leaves
from barrilake.plans.zones.specs import (
    CSV_LINES,
    HAS_NAMES,
    cast_double_sql,
    cast_integer_sql,
    json_items_sql,
    is_positive_sql,
)
from barrilake.schemas import (
    INCOME_HEADER,
    LINEAGE_COLUMNS,
    LOOKUP_TABLE_NAMES,
    TABLE_SCHEMAS,
)

VALID_POSITION = "(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude, longitude) <> (0, 0))"

_PROFILED_COLUMNS = [
    (table, leaf.name, leaf.kind)
    for table in (
        "listings",
        "income_rows",
        "unemployment_records",
        *LOOKUP_TABLE_NAMES,
    )
    for leaf in leaves(TABLE_SCHEMAS[table])
]


def _column_profile_sql(table: str, column: str, data_type: str) -> str:
    value_expr = (
        f"CASE WHEN NOT isnan({column}) THEN {column} END"
        if data_type == "double"
        else column
    )
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
       count(*) - count({value_expr}) AS n_null, count(DISTINCT {value_expr}) AS n_distinct FROM {table}"""


def _column_samples_sql(table: str, column: str, data_type: str) -> str:
    order_by = (
        "value NULLS FIRST"
        if table in LOOKUP_TABLE_NAMES
        else "min((source_file, item_no))"
    )
    text_expr, number_expr = (
        ("value", "NULL") if data_type == "string" else ("NULL", "value")
    )
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, (row_number() OVER (ORDER BY {order_by}))::INT AS sample_no,
       {text_expr}::VARCHAR AS text_value, {number_expr}::DOUBLE AS number_value
FROM (SELECT *, {column} AS value FROM {table}) GROUP BY value QUALIFY sample_no <= 10"""


PROFILE_SOURCES = " UNION ALL ".join(
    _column_profile_sql(*column) for column in _PROFILED_COLUMNS
)

PROFILE_SAMPLE_VALUES = " UNION ALL ".join(
    _column_samples_sql(*column)
    for column in _PROFILED_COLUMNS
    if column[1] not in LINEAGE_COLUMNS
)

NEIGHBORHOOD_NAME_LISTS = """
SELECT table_name, (row_number() OVER (PARTITION BY table_name ORDER BY neighborhood NULLS FIRST))::INT AS list_no,
       neighborhood
FROM (SELECT 'income_rows' AS table_name, nom_barri AS neighborhood FROM income_rows
      UNION SELECT 'listings', neighborhood FROM listings
      UNION SELECT 'lookup_listings', neighborhood FROM lookup_listings)
QUALIFY list_no <= 100"""

FREQUENT_PLACE_SPELLINGS = f"""
SELECT district, neighborhood, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM listings WHERE {HAS_NAMES} GROUP BY district, neighborhood QUALIFY approx_rows * 200 >= total_rows"""

_MISSING_NAME_CASES = "WHEN district IS NULL THEN 'missing_district' WHEN neighborhood IS NULL THEN 'missing_neighborhood'"
_OFFICIAL_NAME_COLUMNS = (
    "source_file, item_no, nom_districte AS district, nom_barri AS neighborhood"
)

REJECTED_ROWS = f"""
SELECT * FROM (
    SELECT 'listings' AS dataset, source_file, item_no, district, neighborhood,
           CASE WHEN source_file NOT LIKE '2020%' THEN 'file_not_selected'
                WHEN municipality IS DISTINCT FROM 'Barcelona' THEN 'out_of_scope' {_MISSING_NAME_CASES} END AS reason
    FROM listings
    UNION ALL SELECT 'income', {_OFFICIAL_NAME_COLUMNS}, CASE {_MISSING_NAME_CASES} END FROM income_rows
    UNION ALL SELECT 'unemployment', {_OFFICIAL_NAME_COLUMNS},
                     CASE {_MISSING_NAME_CASES} WHEN 'No consta' IN (district, neighborhood) THEN 'unknown_place' END
              FROM unemployment_records)
WHERE reason IS NOT NULL"""

_COLUMN_CASTS = [
    *(
        ("income_rows", column, cast_integer_sql(column))
        for column in ("any_ref", "poblacio")
    ),
    ("income_rows", "index_rfd", cast_double_sql("index_rfd")),
    *(
        ("unemployment_records", column, cast_integer_sql(column))
        for column in ("any_ref", "mes", "nombre")
    ),
    *(
        ("listings", column, f"try_cast({column} AS INTEGER)")
        for column in ("num_photos", "rooms", "bathrooms")
    ),
]

CAST_FAILURE_REPORT = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS raw_value, count(*) AS n_rows,
       count(DISTINCT source_file) AS n_files
FROM {table} WHERE {column} IS NOT NULL AND ({cast_expr}) IS NULL GROUP BY {column}"""
    for table, column, cast_expr in _COLUMN_CASTS
)

LISTING_VALUE_CHECKS = f"""
SELECT date_trunc('month', snapshot_date)::DATE AS month_start, count(*) AS n_rows,
       count(*) - count(property_code) AS n_no_code,
       count(*) - count(*) FILTER ({is_positive_sql("price")}) AS n_bad_price,
       count(*) - count(*) FILTER ({is_positive_sql("size")}) AS n_bad_size,
       count(*) FILTER ({is_positive_sql("price")} AND {is_positive_sql("size")} AND isfinite(price_by_area)
                        AND abs(price_by_area - price / size) > 1) AS n_area_mismatch,
       count(*) - count(*) FILTER ({VALID_POSITION}) AS n_bad_position,
       count(*) FILTER (make_timestamp(epoch_us(landed_at))::DATE - snapshot_date > 1) AS n_late,
       count(*) - count(DISTINCT (source_file, item_no)) AS n_repeated
FROM listings GROUP BY month_start"""


def _duplicate_files_sql(table: str) -> str:
    data_columns = ", ".join(
        name for name in TABLE_SCHEMAS[table].names if name not in LINEAGE_COLUMNS
    )
    return f"""
SELECT '{table}' AS table_name, source_file,
       first_value(source_file) OVER (PARTITION BY items ORDER BY landed_at, source_file) AS copy_of,
       len(items) AS n_items
FROM (SELECT source_file, min(landed_at) AS landed_at, list((item_no, {data_columns}) ORDER BY item_no) AS items
      FROM (SELECT DISTINCT * FROM {table}) GROUP BY source_file)
QUALIFY copy_of <> source_file"""


RESENT_ARCHIVE_FILES = " UNION ALL ".join(
    map(_duplicate_files_sql, ("listings", "income_rows", "unemployment_records"))
)


def _json_checks_sql(table: str, json_path: str) -> str:
    return rf"""
SELECT '{table}' AS table_name, file_name,
       CASE WHEN is_blank THEN 'blank' WHEN document IS NULL THEN 'broken' WHEN n_items IS NULL THEN 'no_list'
            WHEN n_items = 0 THEN 'empty' ELSE 'ok' END AS verdict,
       n_items,
       CASE WHEN NOT is_blank
            THEN nullif(first_value(file_name) OVER (PARTITION BY body ORDER BY landed_at, file_name), file_name)
       END AS copy_of
FROM (SELECT *, regexp_full_match(coalesce(body, ''), '[ \t-\r]*') AS is_blank,
             CASE WHEN json_type(document, '{json_path}') = 'ARRAY'
                  THEN json_array_length(document, '{json_path}')::BIGINT END AS n_items
      FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM {table}))"""


JSON_FILE_CHECKS = f"""
{_json_checks_sql("listing_files", "$")} UNION ALL {_json_checks_sql("unemployment_pages", "$.result.records")}"""

INCOME_FILE_CHECKS = f"""
WITH lines AS ({CSV_LINES}),
     measured AS (SELECT file_name, any_value(fields) FILTER (line_no = 0) AS header,
                         count(*) FILTER (line_no > 0) AS n_lines,
                         count(*) FILTER (line_no > 0 AND len(fields) < 7) AS n_short,
                         count(*) FILTER (line_no > 0 AND len(fields) > 7) AS n_long
                  FROM income_files LEFT JOIN lines USING (file_name) GROUP BY file_name)
SELECT file_name,
       CASE WHEN header IS NULL THEN 'missing' WHEN header = {list(INCOME_HEADER.values())} THEN 'expected'
            WHEN list_sort(header) = {sorted(INCOME_HEADER.values())} THEN 'reordered'
            ELSE 'different' END AS header_state,
       n_lines, n_short, n_long
FROM measured"""

LISTING_SCHEMA_DRIFT = f"""
WITH RECURSIVE fields AS (
    SELECT source_file, item_no, NULL::VARCHAR AS field_path, item AS value FROM ({json_items_sql("listing_files", "$")})
    UNION ALL
    SELECT source_file, item_no, concat_ws('.', field_path, unnest(json_keys(value))),
           unnest(json_extract(value, '$.*'))
    FROM fields WHERE json_type(value) = 'OBJECT')
SELECT field_path,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(coalesce(json_type(value), 'null')) END AS json_type,
       count(DISTINCT (source_file, item_no)) AS n_items, count(DISTINCT source_file) AS n_files,
       min(source_file) AS first_file, max(source_file) AS last_file
FROM fields WHERE field_path IS NOT NULL GROUP BY ALL"""

UNEMPLOYMENT_PAGE_COMPLETENESS = f"""
WITH pages AS (SELECT document ->> '$.result.resource_id' AS resource_id, count(*) AS n_pages,
                      max({cast_integer_sql("(document ->> '$.result.total')", "BIGINT")}) AS declared_total
               FROM (SELECT CASE WHEN json_valid(body) THEN body END AS document FROM unemployment_pages) GROUP BY ALL),
     records AS (SELECT document ->> '$.result.resource_id' AS resource_id, count(*) AS n_all,
                        count(DISTINCT {cast_integer_sql("(item ->> '_id')", "BIGINT")}) AS n_ids
                 FROM ({json_items_sql("unemployment_pages", "$.result.records")}) GROUP BY ALL)
SELECT resource_id, n_pages, declared_total, coalesce(n_all, 0) AS n_records, coalesce(n_ids, 0) AS n_distinct,
       CASE WHEN declared_total IS NOT NULL THEN greatest(declared_total - n_distinct, 0) END AS n_missing,
       coalesce(n_missing = 0, false) AS is_complete
FROM pages LEFT JOIN records USING (resource_id) WHERE resource_id IS NOT NULL"""
