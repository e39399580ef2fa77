"""Reference DuckDB queries for the stored tables after all merges. Tests compare job output against them."""

from barrilake.plans.places.specs import deduplicate_lookup_sql, resolve_places_sql
from barrilake.plans.zones import specs as zones
from barrilake.schemas import LOOKUP_SCHEMA

OBSERVATIONS = (
    f"SELECT DISTINCT ON (source_file, item_no) * FROM ({zones.ARCHIVED_LISTINGS})"
)
RESOLVED_OBSERVATIONS = resolve_places_sql(OBSERVATIONS, "lookup_listings")
ORDER_BY_SNAPSHOT_DESC = "ORDER BY snapshot_date DESC, source_file DESC, item_no DESC"
ORDER_BY_LANDED_DESC = "ORDER BY landed_at DESC, source_file DESC, item_no DESC"

CURRENT_LISTINGS = f"""
SELECT property_code, min(snapshot_date) OVER advert AS first_seen, snapshot_date AS last_seen,
       count(*) OVER advert AS n_observations, district_id, neighborhood_id, operation, property_type, status,
       price, size, rooms, bathrooms, exterior, has_lift, latitude, longitude
FROM ({RESOLVED_OBSERVATIONS}) WHERE property_code IS NOT NULL
WINDOW advert AS (PARTITION BY property_code)
QUALIFY row_number() OVER (PARTITION BY property_code {ORDER_BY_SNAPSHOT_DESC}) = 1"""

INCREMENTAL_LISTING_LOAD = f"""
SELECT date_trunc('month', snapshot_date)::DATE AS month_start, count(*) AS n_rows,
       count(DISTINCT source_file) AS n_files, count(DISTINCT (district_n, neighborhood_n)) AS n_key_pairs,
       max(landed_at) AS last_landed_at
FROM ({OBSERVATIONS}) WHERE {zones.LISTING_FILTER} GROUP BY month_start"""

MERGE_INCOME_REVISIONS = f"""
SELECT district_n, neighborhood_n, year, average_family_income, population, source_file,
       CASE WHEN NOT is_landed THEN 'kept' WHEN bool_and(is_landed) OVER figure THEN 'inserted'
            ELSE 'replaced' END AS outcome
FROM (SELECT *, false AS is_landed FROM ({zones.ARCHIVED_INCOME}) UNION ALL SELECT *, true FROM ({zones.LANDED_INCOME}))
WHERE {zones.HAS_NAMES} AND year IS NOT NULL
WINDOW figure AS (PARTITION BY district_n, neighborhood_n, year)
QUALIFY row_number() OVER (figure ORDER BY landed_at DESC, is_landed DESC, source_file DESC, item_no DESC) = 1"""


def latest_records_sql(source_query: str) -> str:
    return f"""
SELECT * FROM ({source_query}) WHERE resource_id IS NOT NULL AND record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY resource_id, record_id {ORDER_BY_LANDED_DESC}) = 1"""


UPSERT_UNEMPLOYMENT_PAGES = f"""
SELECT * EXCLUDE (is_kept) FROM (
    SELECT page.landed_at IS NULL OR coalesce(archive.landed_at > page.landed_at, false) AS is_kept,
           resource_id, record_id, if(is_kept, archive.year, page.year) AS year,
           if(is_kept, archive.month, page.month) AS month,
           if(is_kept, archive.neighborhood, page.neighborhood) AS neighborhood,
           if(is_kept, archive.count, page.count) AS count, archive.count AS previous_count,
           CASE WHEN archive.landed_at IS NULL THEN 'inserted' WHEN is_kept THEN 'kept'
                WHEN archive.count IS NOT DISTINCT FROM page.count THEN 'confirmed' ELSE 'revised' END AS outcome
    FROM ({latest_records_sql(zones.ARCHIVED_UNEMPLOYMENT)}) AS archive
    FULL JOIN ({latest_records_sql(zones.LANDED_UNEMPLOYMENT)}) AS page USING (resource_id, record_id))"""

APPLY_LOOKUP_EDITS = f"""
WITH deciding AS (
    SELECT * FROM lookup_edits
    WHERE edit_kind IN ('put', 'delete') AND district_n IS NOT NULL AND neighborhood_n IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY district_n, neighborhood_n ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT *, NULL::BIGINT AS edit_id FROM lookup_listings ANTI JOIN deciding USING (district_n, neighborhood_n)
UNION ALL SELECT {", ".join(LOOKUP_SCHEMA.names)}, edit_id FROM deciding WHERE edit_kind = 'put'"""

RESTATE_AFTER_LOOKUP_EDITS = f"""
SELECT source_file, item_no, property_code,
       earlier.district_id AS old_district_id, earlier.neighborhood_id AS old_neighborhood_id,
       later.district_id AS new_district_id, later.neighborhood_id AS new_neighborhood_id,
       CASE WHEN old_district_id IS NULL THEN 'gained' WHEN new_district_id IS NULL THEN 'lost'
            ELSE 'moved' END AS change_kind
FROM ({OBSERVATIONS})
LEFT JOIN ({deduplicate_lookup_sql("lookup_listings")}) AS earlier USING (district_n, neighborhood_n)
LEFT JOIN ({deduplicate_lookup_sql(f"({APPLY_LOOKUP_EDITS})")}) AS later USING (district_n, neighborhood_n)
WHERE old_district_id IS DISTINCT FROM new_district_id OR old_neighborhood_id IS DISTINCT FROM new_neighborhood_id"""
