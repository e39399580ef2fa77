"""Reference DuckDB SQL for the place and lookup reports. The tests compare the jobs' output against these queries."""

from barrilake.plans.zones import specs as zones
from barrilake.plans.zones.specs import HAS_NAMES, name_key

_HAS_IDS = "district_id IS NOT NULL AND neighborhood_id IS NOT NULL"
_IS_COMPLETE = f"district_n IS NOT NULL AND neighborhood_n IS NOT NULL AND {_HAS_IDS}"


def deduplicate_lookup_sql(lookup_table: str) -> str:
    return f"""
SELECT district_n, neighborhood_n, district_id, neighborhood_id,
       count(*) OVER (PARTITION BY district_n, neighborhood_n) AS n_rows
FROM {lookup_table} WHERE {_IS_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY district_n, neighborhood_n ORDER BY neighborhood_id, district_id) = 1"""


def resolve_places_sql(feed_query: str, lookup_table: str) -> str:
    return f"""
SELECT feed.*, district_id, neighborhood_id
FROM ({feed_query}) AS feed LEFT JOIN ({deduplicate_lookup_sql(lookup_table)}) USING (district_n, neighborhood_n)"""


PLACE_DIRECTORY = f"""
SELECT 'lookup_income' AS lookup_name, * FROM ({deduplicate_lookup_sql("lookup_income")})
UNION ALL SELECT 'lookup_listings', * FROM ({deduplicate_lookup_sql("lookup_listings")})"""

NORMALIZE_PLACE_NAMES = f"""
SELECT raw_name, strip_accents(raw_name) AS stripped, {name_key("raw_name")} AS name_key, count(*) AS n_uses
FROM (SELECT unnest([district, neighborhood]) AS raw_name FROM listings
      UNION ALL SELECT unnest([nom_districte, nom_barri]) FROM income_rows
      UNION ALL SELECT unnest([nom_districte, nom_barri]) FROM unemployment_records)
WHERE raw_name IS NOT NULL GROUP BY raw_name"""

UNMATCHED_DISTRICTS = f"""
WITH feed AS (SELECT {name_key("district")} AS district_n FROM listings
              WHERE source_file LIKE '2020%' AND municipality = 'Barcelona')
SELECT 'feed_only' AS side, district_n FROM feed ANTI JOIN lookup_listings USING (district_n)
UNION SELECT 'lookup_only', district_n FROM lookup_listings ANTI JOIN feed USING (district_n)"""

UNMATCHED_PLACES = " UNION ALL ".join(
    f"""
SELECT '{dataset}' AS dataset, '{side}' AS side, district_n, neighborhood_n, count(*) AS n_rows
FROM {left} ANTI JOIN {right} USING (district_n, neighborhood_n) GROUP BY district_n, neighborhood_n"""
    for dataset, feed, lookup in (
        ("listings", f"({zones.FILTERED_LISTINGS})", "lookup_listings"),
        ("income", f"({zones.FILTERED_INCOME})", "lookup_income"),
        ("unemployment", f"({zones.FILTERED_UNEMPLOYMENT})", "lookup_income"),
    )
    for side, left, right in (
        ("feed_only", feed, lookup),
        ("lookup_only", lookup, feed),
    )
)

LOOKUP_INTEGRITY = f"""
WITH entries AS (SELECT *, count(DISTINCT (district_n, neighborhood_n))
                           OVER (PARTITION BY lookup_name, district_id, neighborhood_id) AS n_keys
                 FROM ({zones.FORMAT_LOOKUPS})),
     findings AS (
         SELECT lookup_name, district_n, neighborhood_n, count(*) AS n_rows,
                district_n IS NULL OR neighborhood_n IS NULL AS null_key,
                NOT bool_and({_HAS_IDS}) AS null_id,
                count(*) > 1 AS repeated_key,
                count(DISTINCT (district_id, neighborhood_id)) FILTER ({_HAS_IDS}) > 1 AS conflicting_ids,
                bool_or({_HAS_IDS} AND n_keys > 1) AS shared_id,
                bool_or(district_n <> {name_key("district")}
                        OR neighborhood_n <> {name_key("neighborhood")}) AS stale_key
         FROM entries GROUP BY lookup_name, district_n, neighborhood_n)
SELECT lookup_name, district_n, neighborhood_n, issue, n_rows
FROM findings UNPIVOT (found FOR issue IN (null_key, null_id, repeated_key, conflicting_ids, shared_id, stale_key))
WHERE found"""

LOOKUP_CROSSWALK = f"""
SELECT district_id, neighborhood_id,
       count(DISTINCT (district_n, neighborhood_n)) FILTER (lookup_name = 'lookup_income') AS n_income_keys,
       count(DISTINCT (district_n, neighborhood_n)) FILTER (lookup_name = 'lookup_listings') AS n_listing_keys,
       n_income_keys + n_listing_keys - count(DISTINCT (district_n, neighborhood_n)) AS n_shared_keys,
       CASE WHEN n_listing_keys = 0 THEN 'income_only' WHEN n_income_keys = 0 THEN 'listings_only'
            WHEN n_shared_keys > 0 THEN 'same_name' ELSE 'different_name' END AS relation
FROM ({zones.FORMAT_LOOKUPS}) WHERE {_IS_COMPLETE} GROUP BY district_id, neighborhood_id"""

ENRICHMENT_FANOUT_AUDIT = f"""
SELECT *, CASE WHEN rows_out = rows_in * n_lookup_rows THEN 'repeated_lookup_key'
               WHEN n_lookup_rows = 1 THEN 'several_unemployment_groups' ELSE 'both' END AS cause
FROM (SELECT district_n, neighborhood_n, count(*) AS rows_in FROM ({zones.FILTERED_LISTINGS}) GROUP BY ALL)
NATURAL JOIN (SELECT district_n, neighborhood_n, count(*) AS rows_out
              FROM ({zones.LISTINGS_WITH_UNEMPLOYMENT}) GROUP BY ALL)
NATURAL JOIN (SELECT district_n, neighborhood_n, count(*) AS n_lookup_rows FROM lookup_listings GROUP BY ALL)
WHERE rows_out > rows_in"""

_EDIT_DISTANCE_CTES = f"""
WITH unresolved AS (SELECT district_n, neighborhood_n, count(*) AS n_rows
                    FROM ({resolve_places_sql(zones.ARCHIVED_LISTINGS, "lookup_listings")})
                    WHERE {HAS_NAMES} AND district_id IS NULL GROUP BY ALL),
     entries AS ({deduplicate_lookup_sql("lookup_listings")}),
     -- levenshtein() counts bytes, so every character in use is first given a one-byte stand-in.
     alphabet AS (SELECT string_agg(letter, '' ORDER BY number) AS letters,
                         string_agg(chr(number::INT), '' ORDER BY number) AS bytes
                  FROM (SELECT letter, row_number() OVER () AS number
                        FROM (SELECT unnest(string_split(district_n || neighborhood_n, '')) AS letter FROM unresolved
                              UNION SELECT unnest(string_split(district_n || neighborhood_n, '')) FROM entries)
                        WHERE letter <> '')),
     measured AS (SELECT name.district_n, name.neighborhood_n, district_id, neighborhood_id,
                         (levenshtein(translate(name.district_n, letters, bytes),
                                      translate(entry.district_n, letters, bytes))
                          + levenshtein(translate(name.neighborhood_n, letters, bytes),
                                        translate(entry.neighborhood_n, letters, bytes)))::INT AS edit_distance
                  FROM unresolved AS name, entries AS entry, alphabet)"""

SUGGEST_PLACE_MATCHES = f"""{_EDIT_DISTANCE_CTES}
SELECT * FROM unresolved LEFT JOIN (SELECT * FROM measured WHERE edit_distance <= 2) USING (district_n, neighborhood_n)
QUALIFY row_number() OVER (PARTITION BY district_n, neighborhood_n
                           ORDER BY edit_distance, neighborhood_id, district_id) = 1"""

DRAFT_LOOKUP_ENTRIES = f"""{_EDIT_DISTANCE_CTES}
SELECT district, neighborhood, district_n_reconciled, district_n, district_id, neighborhood_n_reconciled,
       neighborhood_n, neighborhood_id, n_rows
FROM unresolved
NATURAL JOIN (SELECT * FROM (SELECT DISTINCT * EXCLUDE (edit_distance) FROM measured WHERE edit_distance <= 2)
              QUALIFY count(*) OVER (PARTITION BY district_n, neighborhood_n) = 1)
NATURAL JOIN (SELECT DISTINCT ON (district_n, neighborhood_n) district_n, neighborhood_n, district, neighborhood
              FROM ({zones.ARCHIVED_LISTINGS}) GROUP BY ALL ORDER BY count(*) DESC, district DESC, neighborhood DESC)
NATURAL JOIN (SELECT DISTINCT ON (district_id, neighborhood_id)
                     district_id, neighborhood_id, district_n_reconciled, neighborhood_n_reconciled
              FROM lookup_listings WHERE {_IS_COMPLETE}
              ORDER BY district_n_reconciled DESC, neighborhood_n_reconciled DESC)"""

PLACE_ALIAS_GROUPS = f"""
WITH RECURSIVE
     mentions AS (
         SELECT [district_n, neighborhood_n] AS name, tag
         FROM (SELECT district_n, neighborhood_n, 'id ' || neighborhood_id AS tag FROM ({zones.FORMAT_LOOKUPS})
               UNION SELECT {name_key("nom_districte")}, {name_key("nom_barri")}, 'code ' || nullif(codi_barri, '99')
                     FROM (SELECT nom_districte, nom_barri, codi_barri FROM income_rows
                           UNION SELECT nom_districte, nom_barri, codi_barri FROM unemployment_records))
         WHERE district_n NOT IN ('', 'no consta') AND neighborhood_n NOT IN ('', 'no consta')),
     links AS (SELECT DISTINCT a.name AS via, b.name AS other FROM mentions AS a JOIN mentions AS b USING (tag)),
     reach AS (SELECT name, name AS via FROM mentions UNION SELECT name, other FROM reach JOIN links USING (via)),
     labels AS (SELECT name, min(via) AS label FROM reach GROUP BY name),
     sizes AS (SELECT label, count(DISTINCT name) AS n_names, count(DISTINCT tag) FILTER (tag LIKE 'id %') AS n_ids
               FROM labels JOIN mentions USING (name) GROUP BY label)
SELECT name[1] AS district_n, name[2] AS neighborhood_n, label[1] AS group_district_n,
       label[2] AS group_neighborhood_n, n_names, n_ids
FROM labels JOIN sizes USING (label)"""


def _unmatched_keys_sql(dataset: str, feed_table: str, lookup_table: str) -> str:
    return " UNION ALL ".join(
        f"""
SELECT '{dataset}' AS dataset, '{level}' AS key_level, '{side}' AS side, district_n, {neighborhood_expr} AS neighborhood_n,
       count(*) AS n_rows, count(DISTINCT {name_column}) AS n_spellings, min({name_column}) AS example_name
FROM {left} ANTI JOIN {right} USING ({join_keys}) GROUP BY {join_keys}"""
        for level, join_keys, neighborhood_expr, name_column in (
            ("district", "district_n", "NULL::VARCHAR", "district"),
            ("place", "district_n, neighborhood_n", "neighborhood_n", "neighborhood"),
        )
        for side, left, right in (
            ("feed_only", feed_table, lookup_table),
            ("lookup_only", lookup_table, feed_table),
        )
    )


DIAGNOSE_FORMATTED_ZONE = f"""
WITH adverts AS ({zones.FORMAT_LISTINGS}), income AS ({zones.FORMAT_INCOME}), records AS ({zones.FORMAT_UNEMPLOYMENT})
{_unmatched_keys_sql("listings", "adverts", "lookup_listings")}
UNION ALL {_unmatched_keys_sql("income", "income", "lookup_income")}
UNION ALL {_unmatched_keys_sql("unemployment", "records", "lookup_income")}"""
