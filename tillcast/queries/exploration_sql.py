"""DuckDB reference SQL for the exploration queries, run against the raw tables."""

from tillcast.queries.preparation_sql import (
    CLEANED_SALES,
    SALES_WITH_HOLIDAYS,
    SALES_WITH_PRODUCTS,
    SALES_WITH_STORES,
)


def build_histogram_sql(source_sql: str, bins: int, count_name: str) -> str:
    """Build the SQL for a histogram of column ``x`` from the query ``source_sql``."""
    return f"""
    WITH points AS (SELECT x FROM ({source_sql}) WHERE x IS NOT NULL),
    span AS (
        SELECT min(x) - CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS lo,
               max(x) + CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS hi
        FROM points HAVING count(*) > 0
    ),
    binned AS (SELECT least(floor((x - lo) * {bins} / (hi - lo)) + 1, {bins}) AS bin FROM points, span)
    SELECT k::INT AS bin, lo + (hi - lo) * (k - 1) / {bins} AS bin_low, lo + (hi - lo) * k / {bins} AS bin_high,
           (SELECT count(*) FROM binned WHERE binned.bin = k) AS {count_name}
    FROM (SELECT lo, hi, unnest(generate_series(1, {bins})) AS k FROM span)
    """


DATASET_PROFILE = f"""
SELECT count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date, count(DISTINCT store_nbr) AS n_stores,
       count(DISTINCT item_nbr) AS n_items, avg(onpromotion) AS promo_rate,
       avg(CASE WHEN unit_sales = 0 THEN 1 ELSE 0 END) AS zero_share
FROM ({CLEANED_SALES})
"""

SALES_HISTOGRAM = build_histogram_sql(
    f"SELECT least(unit_sales, 100) AS x FROM ({CLEANED_SALES}) WHERE unit_sales IS NOT NULL",
    60,
    "n_rows",
)

LOG_SALES_HISTOGRAM = build_histogram_sql(
    f"SELECT ln(1 + unit_sales) AS x FROM ({CLEANED_SALES})", 60, "n_rows"
)

SALES_SKEWNESS = f"""
SELECT count(d) AS n_obs,
       CASE WHEN count(d) < 3 THEN NULL WHEN min(d) = max(d) THEN 0
            ELSE avg(d ** 3) / avg(d ** 2) ** 1.5 * sqrt(count(d) * (count(d) - 1)) / (count(d) - 2) END AS skewness
FROM (SELECT unit_sales - avg(unit_sales) OVER () AS d FROM ({CLEANED_SALES}))
"""

DAILY_TREND = f"""
SELECT date, coalesce(sum(unit_sales), 0) AS total_sales, avg(onpromotion) AS promo_rate
FROM ({CLEANED_SALES}) GROUP BY date
"""

WEEKDAY_SEASONALITY = f"""
SELECT (isodow(date) - 1)::INT AS day_of_week, strftime(date, '%a') AS label, avg(unit_sales) AS mean_sales
FROM ({CLEANED_SALES}) GROUP BY ALL
"""

MONTH_SEASONALITY = f"""
SELECT month(date)::INT AS month, strftime(date, '%b') AS label, avg(unit_sales) AS mean_sales
FROM ({CLEANED_SALES}) GROUP BY ALL
"""

PROMO_EFFECT = f"""
SELECT CASE onpromotion WHEN 1 THEN 'On Promotion' ELSE 'Not Promoted' END AS label, avg(unit_sales) AS mean_sales,
       median(unit_sales) AS median_sales, count(unit_sales) AS n_obs
FROM ({CLEANED_SALES}) GROUP BY ALL
"""

PROMO_LIFT = f"""
SELECT avg(unit_sales) FILTER (onpromotion = 1) AS promoted_mean,
       avg(unit_sales) FILTER (onpromotion = 0) AS regular_mean,
       100 * (promoted_mean / nullif(regular_mean, 0) - 1) AS lift_pct
FROM ({CLEANED_SALES})
"""

FAMILY_PROMO_LIFT = f"""
SELECT family, count(DISTINCT (store_nbr, item_nbr)) AS n_series, count(*) AS n_promoted,
       sum(unit_sales) AS promoted_units, sum(regular_mean) AS expected_units,
       100 * (promoted_units / nullif(expected_units, 0) - 1) AS lift_pct
FROM (
    SELECT *, avg(unit_sales) FILTER (onpromotion = 0) OVER (PARTITION BY store_nbr, item_nbr) AS regular_mean
    FROM ({SALES_WITH_PRODUCTS}) WHERE unit_sales IS NOT NULL AND family IS NOT NULL
) WHERE onpromotion = 1 AND regular_mean IS NOT NULL
GROUP BY family
"""

HOLIDAY_EFFECT = f"""
SELECT CASE is_national_holiday WHEN 1 THEN 'National Holiday' ELSE 'Regular Day' END AS label,
       avg(unit_sales) AS mean_sales
FROM ({SALES_WITH_HOLIDAYS}) GROUP BY ALL
"""

LOCAL_HOLIDAY_EFFECT = f"""
SELECT label, count(unit_sales) AS n_obs, avg(unit_sales) AS mean_sales
FROM (
    SELECT any_value(unit_sales) AS unit_sales,
           CASE WHEN bool_or(locale = 'National') THEN 'National Holiday'
                WHEN bool_or(locale = 'Local' AND locale_name = city OR locale = 'Regional' AND locale_name = state)
                    THEN 'Own Holiday'
                WHEN bool_or(locale IN ('Local', 'Regional')) THEN 'Holiday Elsewhere'
                ELSE 'Regular Day' END AS label
    FROM ({SALES_WITH_STORES}) s LEFT JOIN holiday_events e ON e.date = s.date AND NOT transferred
    GROUP BY id
) GROUP BY label
"""
