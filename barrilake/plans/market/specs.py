"""What the market reports return, stated plainly in DuckDB SQL. The tests hold the jobs to it."""

from barrilake.plans.quality.specs import VALID_POSITION
from barrilake.plans.upkeep.specs import (
    CURRENT_LISTINGS,
    ORDER_BY_SNAPSHOT_DESC,
    RESOLVED_OBSERVATIONS,
)
from barrilake.plans.zones.specs import is_positive_sql

SNAPSHOT_MONTH = "date_trunc('month', snapshot_date)::DATE"
IS_PRICED = f"{is_positive_sql('price')} AND {is_positive_sql('size')}"
PRICED_LISTINGS = (
    f"SELECT *, price / size AS price_m2 FROM ({CURRENT_LISTINGS}) WHERE {IS_PRICED}"
)

_HAVERSINE_DISTANCE_M = """2 * 6371000 * asin(sqrt(least(1,
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"""
_MONTH_SERIES = "unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE"

MONTHLY_PRICE_STATS = f"""
SELECT district_id, neighborhood_id, operation, month_start, count(*) AS n_properties, avg(price / size) AS mean_m2,
       quantile_cont(price / size, 0.25) AS p25_m2, median(price / size) AS median_m2,
       quantile_cont(price / size, 0.75) AS p75_m2
FROM (SELECT *, {SNAPSHOT_MONTH} AS month_start FROM ({RESOLVED_OBSERVATIONS})
      WHERE property_code IS NOT NULL AND operation IS NOT NULL AND district_id IS NOT NULL AND {IS_PRICED}
      QUALIFY row_number() OVER (PARTITION BY property_code, {SNAPSHOT_MONTH} {ORDER_BY_SNAPSHOT_DESC}) = 1)
GROUP BY ALL"""

SALE_PRICE_CUBE = f"""
SELECT grouping(district_id, property_type, status, has_lift)::INT AS totalled, district_id, property_type, status,
       has_lift, count(*) AS n_properties, avg(price) AS mean_price, sum(price) / sum(size) AS price_m2
FROM ({PRICED_LISTINGS}) WHERE operation = 'sale'
GROUP BY CUBE (district_id, property_type, status, has_lift) HAVING count(*) > 0"""

RENTAL_YIELD = f"""
SELECT district_id, neighborhood_id, count(*) FILTER (operation = 'sale') AS n_sale,
       count(*) FILTER (operation = 'rent') AS n_rent, median(price_m2) FILTER (operation = 'sale') AS sale_m2,
       median(price_m2) FILTER (operation = 'rent') AS rent_m2, 12 * rent_m2 / sale_m2 AS gross_yield
FROM ({PRICED_LISTINGS}) WHERE district_id IS NOT NULL
GROUP BY district_id, neighborhood_id HAVING n_sale > 0 AND n_rent > 0"""

PRICE_OUTLIERS = f"""
SELECT *, 0.6745 * (price_m2 - median_m2) / mad_m2 AS score
FROM (SELECT *, median(abs(price_m2 - median_m2)) OVER (PARTITION BY district_id, neighborhood_id, operation) AS mad_m2
      FROM (SELECT property_code, district_id, neighborhood_id, operation, price_m2,
                   median(price_m2) OVER peers AS median_m2
            FROM ({PRICED_LISTINGS}) WHERE district_id IS NOT NULL AND operation IS NOT NULL
            WINDOW peers AS (PARTITION BY district_id, neighborhood_id, operation)
            QUALIFY count(*) OVER peers >= 5))
WHERE mad_m2 > 0 AND abs(score) > 3.5"""

LISTING_PRICE_HISTORY = f"""
WITH days AS (SELECT property_code, snapshot_date, price FROM listings
              WHERE property_code IS NOT NULL AND {is_positive_sql("price")}
              QUALIFY row_number() OVER (PARTITION BY property_code, snapshot_date {ORDER_BY_SNAPSHOT_DESC}) = 1),
     changes AS (SELECT *, lag(price) OVER advert AS previous_price, row_number() OVER advert AS day_no,
                        count(*) OVER (PARTITION BY property_code) AS n_days
                 FROM days WINDOW advert AS (PARTITION BY property_code ORDER BY snapshot_date)
                 QUALIFY price IS DISTINCT FROM previous_price)
SELECT property_code, (row_number() OVER versions)::INT AS version_no, price, previous_price,
       snapshot_date AS valid_from, lead(snapshot_date) OVER versions AS valid_to,
       coalesce(lead(day_no) OVER versions, n_days + 1) - day_no AS n_days_seen
FROM changes WINDOW versions AS (PARTITION BY property_code ORDER BY snapshot_date)"""

TIME_ON_MARKET = """
WITH days AS (SELECT DISTINCT property_code, snapshot_date FROM listings WHERE property_code IS NOT NULL),
     gaps AS (SELECT *,
                     snapshot_date - lag(snapshot_date) OVER (PARTITION BY property_code ORDER BY snapshot_date) AS gap
              FROM days),
     spells AS (SELECT *, (sum(if(gap <= 45, 0, 1)) OVER (PARTITION BY property_code ORDER BY snapshot_date))::INT
                          AS spell_no FROM gaps)
SELECT property_code, spell_no, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       (last_seen - first_seen + 1)::INT AS days_listed, count(*) AS n_days_seen,
       (SELECT max(snapshot_date) FROM listings) - last_seen <= 45 AS is_open
FROM spells GROUP BY property_code, spell_no"""

MONTHLY_STOCK_FLOW = f"""
WITH stock AS (SELECT DISTINCT district_id, property_code, {SNAPSHOT_MONTH} AS month_start FROM ({RESOLVED_OBSERVATIONS})
               WHERE property_code IS NOT NULL AND district_id IS NOT NULL),
     calendar AS (SELECT {_MONTH_SERIES} AS this_month FROM stock),
     states AS (SELECT district_id, property_code, this_month, bool_or(month_start = this_month) AS is_there,
                       bool_or(month_start = this_month - INTERVAL 1 MONTH) AS was_there,
                       bool_or(month_start < this_month) AS was_ever_there
                FROM stock, calendar GROUP BY ALL)
SELECT district_id, this_month AS month_start, count(*) FILTER (is_there) AS n_stock,
       count(*) FILTER (is_there AND NOT was_there) AS n_entered,
       count(*) FILTER (is_there AND NOT was_ever_there) AS n_first_time,
       count(*) FILTER (was_there AND NOT is_there) AS n_left
FROM states GROUP BY ALL"""

REPEAT_LISTING_INDEX = f"""
WITH prices AS (SELECT operation, property_code, {SNAPSHOT_MONTH} AS month_start, price FROM listings
                WHERE property_code IS NOT NULL AND operation IS NOT NULL AND {is_positive_sql("price")}
                QUALIFY row_number() OVER (PARTITION BY operation, property_code, {SNAPSHOT_MONTH} {ORDER_BY_SNAPSHOT_DESC}) = 1),
     links AS (SELECT operation, later.month_start, count(*) AS pairs,
                      exp(avg(ln(later.price / earlier.price))) AS ratio
               FROM prices AS later JOIN prices AS earlier USING (operation, property_code)
               WHERE later.month_start = earlier.month_start + INTERVAL 1 MONTH GROUP BY ALL),
     calendar AS (SELECT operation, {_MONTH_SERIES} AS month_start FROM prices GROUP BY operation)
SELECT operation, month_start, coalesce(pairs, 0) AS n_pairs, coalesce(ratio, 1) AS link_ratio,
       100 * product(coalesce(ratio, 1)) OVER (PARTITION BY operation ORDER BY month_start) AS price_index
FROM calendar LEFT JOIN links USING (operation, month_start)"""

LOCATE_UNRESOLVED_LISTINGS = f"""
WITH adverts AS (SELECT * FROM ({CURRENT_LISTINGS}) WHERE {VALID_POSITION})
SELECT a.property_code, b.property_code AS donor_code, b.district_id, b.neighborhood_id,
       CASE WHEN b.property_code IS NOT NULL THEN {_HAVERSINE_DISTANCE_M} END AS distance_m
FROM (SELECT * FROM adverts WHERE district_id IS NULL) AS a
LEFT JOIN (SELECT * FROM adverts WHERE district_id IS NOT NULL) AS b ON {_HAVERSINE_DISTANCE_M} <= 250
QUALIFY row_number() OVER (PARTITION BY a.property_code ORDER BY distance_m, donor_code) = 1"""

NEAREST_COMPARABLES = f"""
WITH adverts AS (SELECT * FROM ({PRICED_LISTINGS}) WHERE operation = 'sale' AND {VALID_POSITION})
SELECT a.property_code,
       (row_number() OVER (PARTITION BY a.property_code ORDER BY {_HAVERSINE_DISTANCE_M}, b.property_code))::INT AS neighbor_no,
       b.property_code AS comparable_code, {_HAVERSINE_DISTANCE_M} AS distance_m, b.price_m2 AS comparable_m2
FROM adverts AS a JOIN adverts AS b USING (district_id, neighborhood_id, rooms)
WHERE a.property_code <> b.property_code QUALIFY neighbor_no <= 5"""

DUPLICATE_DWELLING_CLUSTERS = f"""
WITH RECURSIVE
     coded AS (SELECT * FROM listings WHERE property_code IS NOT NULL),
     layouts AS (SELECT DISTINCT property_code, latitude, longitude, size, rooms FROM coded
                 WHERE {VALID_POSITION} AND {is_positive_sql("size")}),
     photos AS (SELECT DISTINCT property_code, thumbnail FROM coded WHERE thumbnail <> ''),
     links AS (SELECT a.property_code AS via, b.property_code AS other
               FROM photos AS a JOIN photos AS b USING (thumbnail)
               UNION SELECT a.property_code, b.property_code
                     FROM layouts AS a JOIN layouts AS b USING (latitude, longitude, size, rooms)),
     reach AS (SELECT property_code, property_code AS via FROM coded
               UNION SELECT property_code, other FROM reach JOIN links USING (via))
SELECT *, count(*) OVER (PARTITION BY dwelling_id) AS n_codes
FROM (SELECT property_code, min(via) AS dwelling_id FROM reach GROUP BY property_code)"""

LISTING_HOTSPOTS = f"""
WITH RECURSIVE
     dense AS (SELECT [floor(latitude * 512)::INT, floor(longitude * 512)::INT] AS cell, count(*) AS n_properties
               FROM ({CURRENT_LISTINGS}) WHERE {VALID_POSITION} GROUP BY cell HAVING count(*) >= 5),
     links AS (SELECT a.cell AS via, b.cell AS other FROM dense AS a, dense AS b
               WHERE abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1),
     reach AS (SELECT cell, cell AS via FROM dense UNION SELECT cell, other FROM reach JOIN links USING (via))
SELECT cell[1] AS cell_y, cell[2] AS cell_x, n_properties, hotspot[1] AS hotspot_y, hotspot[2] AS hotspot_x,
       count(*) OVER (PARTITION BY hotspot) AS hotspot_cells,
       (sum(n_properties) OVER (PARTITION BY hotspot))::BIGINT AS hotspot_properties
FROM dense JOIN (SELECT cell, min(via) AS hotspot FROM reach GROUP BY cell) USING (cell)"""
