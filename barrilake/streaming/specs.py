"""DuckDB reference queries used by the tests to verify each streaming job's output after all input is processed."""

from barrilake.plans.indicators.specs import (
    LATEST_INCOME,
    PLACE_ID_COLUMNS,
    UNEMPLOYMENT_MONTHLY,
)
from barrilake.plans.market.specs import IS_PRICED
from barrilake.plans.upkeep.specs import RESOLVED_OBSERVATIONS
from barrilake.plans.zones import specs as zones

STREAM_FORMAT_LISTINGS = f"""
SELECT source_file, item_no, property_code, price, size, rooms, district_n, neighborhood_n
FROM ({zones.LANDED_LISTINGS}) WHERE {zones.LISTING_FILTER}"""

STREAM_UNEMPLOYMENT_TOTALS = zones.unemployment_totals_sql(zones.FORMAT_UNEMPLOYMENT)

STREAM_ENRICH_LISTINGS = f"""
SELECT source_file, item_no, property_code, price, {PLACE_ID_COLUMNS}, average_family_income, registered
FROM ({RESOLVED_OBSERVATIONS})
LEFT JOIN ({LATEST_INCOME}) USING ({PLACE_ID_COLUMNS})
LEFT JOIN (SELECT {PLACE_ID_COLUMNS}, last(registered ORDER BY year, month) AS registered
           FROM ({UNEMPLOYMENT_MONTHLY}) GROUP BY {PLACE_ID_COLUMNS}) USING ({PLACE_ID_COLUMNS})
WHERE municipality = 'Barcelona'"""

STREAM_WEEKLY_MARKET = f"""
SELECT date_trunc('week', snapshot_date)::DATE AS week_start, district_id, operation, count(*) AS n_observations,
       sum(price) / sum(size) AS price_m2, min(price) AS min_price, max(price) AS max_price
FROM ({RESOLVED_OBSERVATIONS}) WHERE {IS_PRICED} GROUP BY ALL"""

STREAM_PRICE_DROP_ALERTS = f"""
SELECT property_code, snapshot_date, price, lag(snapshot_date) OVER accepted AS previous_date,
       lag(price) OVER accepted AS previous_price
FROM (SELECT * FROM listings WHERE property_code IS NOT NULL AND {zones.is_positive_sql("price")}
      QUALIFY coalesce(snapshot_date > max(snapshot_date) OVER (
          PARTITION BY property_code ORDER BY landed_at, source_file, item_no
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
WINDOW accepted AS (PARTITION BY property_code ORDER BY snapshot_date) QUALIFY price < previous_price"""

STREAM_UNMATCHED_PLACES = f"""
SELECT district_n, neighborhood_n, count(*) AS n_rows, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at, min(neighborhood) AS example_name
FROM ({zones.ARCHIVED_LISTINGS}) ANTI JOIN lookup_listings USING (district_n, neighborhood_n)
WHERE municipality = 'Barcelona' AND {zones.HAS_NAMES} GROUP BY ALL"""
