"""What the price models learn from, stated plainly in DuckDB SQL. The tests hold the job to it."""

from barrilake.plans.indicators.specs import PLACE_INDICATORS
from barrilake.plans.upkeep.specs import CURRENT_LISTINGS
from barrilake.plans.zones.specs import is_positive_sql

PRICE_MODEL_INPUTS = f"""
SELECT property_code, district_id, neighborhood_id, last_seen, price, size, last_seen >= DATE '2020-11-01' AS is_test,
       ln(size) AS log_size, coalesce(rooms, 0)::DOUBLE AS rooms, coalesce(bathrooms, 0)::DOUBLE AS bathrooms,
       if(has_lift, 1, 0)::DOUBLE AS has_lift, if(exterior, 1, 0)::DOUBLE AS exterior,
       if(status = 'renew', 1, 0)::DOUBLE AS needs_work, if(status = 'newdevelopment', 1, 0)::DOUBLE AS is_new,
       ln(average_family_income / 100) AS log_income, unemployed_per_100
FROM ({CURRENT_LISTINGS}) JOIN ({PLACE_INDICATORS}) USING (district_id, neighborhood_id)
WHERE operation = 'sale' AND {is_positive_sql("size")} AND price / size BETWEEN 500 AND 20000
      AND unemployed_per_100 IS NOT NULL"""
