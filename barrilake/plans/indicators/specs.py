"""Reference DuckDB SQL for the indicator reports. Tests compare each job's output against these queries."""

from barrilake.plans.market.specs import PRICED_LISTINGS
from barrilake.plans.places.specs import PLACE_DIRECTORY, resolve_places_sql
from barrilake.plans.upkeep.specs import (
    ORDER_BY_LANDED_DESC,
    RESOLVED_OBSERVATIONS,
    latest_records_sql,
)
from barrilake.plans.zones import specs as zones

PLACE_ID_COLUMNS = "district_id, neighborhood_id"


def _ascii_lower(column: str) -> str:
    return f"translate({column}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


UNEMPLOYMENT_MONTHLY = f"""
SELECT {PLACE_ID_COLUMNS}, year, month, sum(jobless)::BIGINT AS registered,
       sum(if({_ascii_lower("sex")} = 'dones', jobless, 0))::BIGINT AS registered_women,
       sum(if({_ascii_lower("sex")} = 'homes', jobless, 0))::BIGINT AS registered_men,
       sum(count - jobless)::BIGINT AS other_demand, count(*) AS n_records
FROM (SELECT *, if({_ascii_lower("demand_type")} = 'atur registrat', count, 0) AS jobless
      FROM ({resolve_places_sql(latest_records_sql(zones.ARCHIVED_UNEMPLOYMENT), "lookup_income")})
      WHERE year BETWEEN 1900 AND 2100 AND month BETWEEN 1 AND 12 AND count >= 0 AND district_id IS NOT NULL)
GROUP BY ALL"""

UNEMPLOYMENT_YEARLY_ROLLUP = f"""
WITH monthly AS ({UNEMPLOYMENT_MONTHLY}),
     areas AS (SELECT 'neighborhood' AS area_level, * FROM monthly
               UNION ALL SELECT 'district', * REPLACE (NULL AS neighborhood_id) FROM monthly
               UNION ALL SELECT 'city', * REPLACE (NULL AS district_id, NULL AS neighborhood_id) FROM monthly),
     totals AS (SELECT area_level, {PLACE_ID_COLUMNS}, year, month, sum(registered)::BIGINT AS total,
                       sum(registered_women) AS women FROM areas GROUP BY ALL)
SELECT area_level, {PLACE_ID_COLUMNS}, year, count(*)::INT AS n_months, avg(total) AS mean_registered,
       max(total) AS peak_registered, first(month ORDER BY total DESC, month) AS peak_month,
       sum(women) / nullif(sum(total), 0) AS women_share
FROM totals GROUP BY ALL"""

UNEMPLOYMENT_TRENDS = f"""
WITH monthly AS (SELECT {PLACE_ID_COLUMNS}, make_date(year, month, 1) AS month_start, registered FROM ({UNEMPLOYMENT_MONTHLY})),
     calendar AS (SELECT {PLACE_ID_COLUMNS},
                         unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
                             AS month_start
                  FROM monthly GROUP BY {PLACE_ID_COLUMNS})
SELECT *, registered - lag(registered) OVER series AS month_change,
       registered / nullif(lag(registered, 12) OVER series, 0) AS year_ratio,
       avg(registered) OVER (series ROWS 2 PRECEDING) AS mean_3_months
FROM calendar LEFT JOIN monthly USING ({PLACE_ID_COLUMNS}, month_start)
WINDOW series AS (PARTITION BY {PLACE_ID_COLUMNS} ORDER BY month_start)"""

YEARLY_INCOME_METRICS = f"""
SELECT {PLACE_ID_COLUMNS}, year, average_family_income, population FROM ({resolve_places_sql(zones.ARCHIVED_INCOME, "lookup_income")})
WHERE district_id IS NOT NULL AND year BETWEEN 1900 AND 2100 AND population > 0
      AND {zones.is_positive_sql("average_family_income")}
QUALIFY row_number() OVER (PARTITION BY {PLACE_ID_COLUMNS}, year {ORDER_BY_LANDED_DESC}) = 1"""

LATEST_INCOME = f"""
SELECT {PLACE_ID_COLUMNS}, year AS income_year, average_family_income, population FROM ({YEARLY_INCOME_METRICS})
QUALIFY year = max(year) OVER (PARTITION BY {PLACE_ID_COLUMNS})"""

INCOME_YEARLY = f"""
WITH figures AS ({YEARLY_INCOME_METRICS})
SELECT figures.*, rank() OVER (PARTITION BY year ORDER BY average_family_income DESC) AS income_rank,
       average_family_income / previous AS growth_ratio
FROM figures
LEFT JOIN (SELECT {PLACE_ID_COLUMNS}, year + 1 AS year, average_family_income AS previous FROM figures) USING ({PLACE_ID_COLUMNS}, year)"""

INCOME_INEQUALITY = f"""
WITH figures AS ({YEARLY_INCOME_METRICS}),
     areas AS (SELECT 'district' AS area_level, district_id AS area, year, average_family_income AS x, population AS w
               FROM figures UNION ALL SELECT 'city', '', year, average_family_income, population FROM figures),
     means AS (SELECT area_level, area, year, count(*) AS n_places, sum(w)::BIGINT AS population,
                      sum(w * x) / sum(w) AS mean_income FROM areas GROUP BY ALL),
     pairs AS (SELECT area_level, area, year, sum(abs(a.x - b.x) * a.w * b.w) AS differences
               FROM areas AS a JOIN areas AS b USING (area_level, area, year) GROUP BY ALL)
SELECT area_level, if(area_level = 'city', NULL, area) AS district_id, year, n_places, population, mean_income,
       differences / (2 * pow(population, 2) * mean_income) AS gini
FROM means JOIN pairs USING (area_level, area, year)"""


def _projection_2020_sql(column: str) -> str:
    return f"if(count(*) = 1, avg({column}), regr_intercept({column}, year - 2020))"


PROJECT_INCOME = f"""
SELECT {PLACE_ID_COLUMNS}, count(*) AS n_years, max(year) AS last_year,
       {_projection_2020_sql("average_family_income")} AS projected_income,
       {_projection_2020_sql("population")} AS projected_population
FROM ({YEARLY_INCOME_METRICS}) GROUP BY {PLACE_ID_COLUMNS}"""

PLACE_INDICATORS = f"""
SELECT {PLACE_ID_COLUMNS}, income_year, average_family_income, population, mean_registered,
       100 * mean_registered / population AS unemployed_per_100, coalesce(n_adverts, 0) AS n_for_sale, median_price_m2
FROM (SELECT DISTINCT {PLACE_ID_COLUMNS} FROM ({PLACE_DIRECTORY}))
LEFT JOIN ({LATEST_INCOME}) USING ({PLACE_ID_COLUMNS})
LEFT JOIN (SELECT {PLACE_ID_COLUMNS}, avg(registered) AS mean_registered FROM ({UNEMPLOYMENT_MONTHLY})
           WHERE year = 2020 GROUP BY ALL) USING ({PLACE_ID_COLUMNS})
LEFT JOIN (SELECT {PLACE_ID_COLUMNS}, count(*) AS n_adverts, median(price_m2) AS median_price_m2 FROM ({PRICED_LISTINGS})
           WHERE operation = 'sale' GROUP BY ALL) USING ({PLACE_ID_COLUMNS})"""

PRICE_INDICATOR_CORRELATIONS = f"""
WITH points AS (SELECT unnest(['average_family_income', 'unemployed_per_100', 'population']) AS indicator,
                       unnest([average_family_income, unemployed_per_100, population]) AS x, median_price_m2 AS y
                FROM ({PLACE_INDICATORS})),
     ranked AS (SELECT *, rank() OVER by_x + count(*) OVER by_x AS x_rank,
                       rank() OVER by_y + count(*) OVER by_y AS y_rank
                FROM points WHERE x IS NOT NULL AND y IS NOT NULL
                WINDOW by_x AS (PARTITION BY indicator ORDER BY x), by_y AS (PARTITION BY indicator ORDER BY y))
SELECT indicator, count(x) AS n_places,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS pearson,
       CASE WHEN pearson IS NOT NULL THEN corr(y_rank, x_rank) END AS spearman,
       CASE WHEN pearson IS NOT NULL THEN regr_slope(y, x) END AS slope
FROM (SELECT unnest(['average_family_income', 'unemployed_per_100', 'population']) AS indicator)
LEFT JOIN ranked USING (indicator) GROUP BY indicator"""

AFFORDABILITY_RANKING = f"""
SELECT {PLACE_ID_COLUMNS}, 100 * median_price_m2 / median(median_price_m2) OVER () AS price_index,
       price_index / average_family_income AS burden,
       row_number() OVER (ORDER BY median_price_m2 / average_family_income, {PLACE_ID_COLUMNS}) AS burden_rank
FROM ({PLACE_INDICATORS}) WHERE median_price_m2 IS NOT NULL AND average_family_income IS NOT NULL"""

UNEMPLOYMENT_WITH_INCOME = f"""
SELECT totals.* EXCLUDE (n_rows), year, average_family_income, population
FROM ({zones.unemployment_totals_sql(zones.FILTERED_UNEMPLOYMENT)}) AS totals
LEFT JOIN ({zones.INCOME_EXTENDED}) USING ({PLACE_ID_COLUMNS})"""

LISTINGS_WITH_INCOME_HISTORY = f"""
SELECT source_file, item_no, property_code, price, size, {PLACE_ID_COLUMNS}, annual_unemployment, year, average_family_income,
       population
FROM ({RESOLVED_OBSERVATIONS})
LEFT JOIN (SELECT {PLACE_ID_COLUMNS}, sum(count)::BIGINT AS annual_unemployment
           FROM ({resolve_places_sql(zones.FILTERED_UNEMPLOYMENT, "lookup_income")}) GROUP BY ALL) USING ({PLACE_ID_COLUMNS})
LEFT JOIN ({YEARLY_INCOME_METRICS}) USING ({PLACE_ID_COLUMNS})
WHERE {zones.LISTING_FILTER}"""

LISTINGS_WITH_LATEST_INCOME = f"""
SELECT property_code, price, size, {PLACE_ID_COLUMNS}, annual_unemployment, income_year, average_family_income, population
FROM ({zones.LISTINGS_WITH_UNEMPLOYMENT}) LEFT JOIN ({LATEST_INCOME}) USING ({PLACE_ID_COLUMNS})"""

LISTINGS_WITH_PROJECTED_INCOME = f"""
SELECT property_code, price, size, {PLACE_ID_COLUMNS}, annual_unemployment, projected_income, projected_population
FROM ({zones.LISTINGS_WITH_UNEMPLOYMENT}) LEFT JOIN ({PROJECT_INCOME}) USING ({PLACE_ID_COLUMNS})"""

LISTINGS_AS_OF_INDICATORS = f"""
SELECT source_file, item_no, property_code, snapshot_date, listing.district_id, listing.neighborhood_id,
       income.year AS income_year, average_family_income, unemployment_month, registered
FROM ({RESOLVED_OBSERVATIONS}) AS listing
ASOF LEFT JOIN ({YEARLY_INCOME_METRICS}) AS income
     ON listing.district_id = income.district_id AND listing.neighborhood_id = income.neighborhood_id
     AND year(snapshot_date) > income.year
ASOF LEFT JOIN (SELECT *, make_date(year, month, 1) AS unemployment_month FROM ({UNEMPLOYMENT_MONTHLY})) AS jobless
     ON listing.district_id = jobless.district_id AND listing.neighborhood_id = jobless.neighborhood_id
     AND date_trunc('month', snapshot_date)::DATE > unemployment_month"""


def _series_gaps_sql(
    dataset: str, series_sql: str, period_start: str, interval: str
) -> str:
    return f"""(
WITH present AS (SELECT {PLACE_ID_COLUMNS}, {period_start} AS day FROM ({series_sql})),
     calendar AS (SELECT day, row_number() OVER (ORDER BY day) AS period_no
                  FROM (SELECT unnest(generate_series(min(day), max(day), {interval}))::DATE AS day FROM present)),
     missing AS (SELECT *, period_no - row_number() OVER (PARTITION BY {PLACE_ID_COLUMNS} ORDER BY day) AS run
                 FROM (SELECT DISTINCT {PLACE_ID_COLUMNS}, calendar.* FROM ({PLACE_DIRECTORY}), calendar)
                 ANTI JOIN present USING ({PLACE_ID_COLUMNS}, day))
SELECT '{dataset}' AS dataset, {PLACE_ID_COLUMNS}, min(day) AS first_day, (max(day) + {interval})::DATE - 1 AS last_day,
       count(*)::INT AS n_periods
FROM missing GROUP BY {PLACE_ID_COLUMNS}, run)"""


STATISTICS_GAPS = f"""
{_series_gaps_sql("income", YEARLY_INCOME_METRICS, "make_date(year, 1, 1)", "INTERVAL 1 YEAR")}
UNION ALL {_series_gaps_sql("unemployment", UNEMPLOYMENT_MONTHLY, "make_date(year, month, 1)", "INTERVAL 1 MONTH")}"""
