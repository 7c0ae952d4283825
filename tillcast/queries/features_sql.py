"""DuckDB SQL equivalents of the feature queries, run against the raw tables."""

from tillcast.columns import FEATURES, TARGET
from tillcast.queries.preparation_sql import (
    CLEANED_SALES,
    CUTOFF,
    DENSE_DAILY_PANEL,
    ENRICHED_SALES,
    SALES_BY_SEGMENT,
)

_SALE = "id, date, store_nbr, item_nbr, unit_sales"

CALENDAR_FEATURES = f"""
SELECT {_SALE}, (isodow(date) - 1)::INT AS day_of_week, month(date)::INT AS month, year(date)::INT AS year,
       weekofyear(date)::INT AS week_of_year, (isodow(date) > 5)::INT AS is_weekend, day(date)::INT AS day_of_month,
       quarter(date)::INT AS quarter
FROM ({CLEANED_SALES})
"""

HISTORY_FEATURES = f"""
SELECT {_SALE},
       coalesce(lag(unit_sales, 1) OVER series, 0) AS lag_1,
       coalesce(lag(unit_sales, 7) OVER series, 0) AS lag_7,
       coalesce(lag(unit_sales, 14) OVER series, 0) AS lag_14,
       coalesce(lag(unit_sales, 28) OVER series, 0) AS lag_28,
       coalesce(avg(unit_sales) OVER previous_7, 0) AS rolling_mean_7,
       coalesce(avg(unit_sales) OVER previous_28, 0) AS rolling_mean_28,
       coalesce(stddev_samp(unit_sales) OVER previous_7, 0) AS rolling_std_7,
       coalesce(max(onpromotion) OVER previous_7, 0) AS promo_lag_7
FROM ({CLEANED_SALES})
WINDOW series AS (PARTITION BY store_nbr, item_nbr ORDER BY date, id),
       previous_7 AS (PARTITION BY store_nbr, item_nbr ORDER BY date, id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       previous_28 AS (PARTITION BY store_nbr, item_nbr ORDER BY date, id ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
"""

LAG_FEATURES = f"SELECT {_SALE}, lag_1, lag_7, lag_14, lag_28 FROM ({HISTORY_FEATURES})"

ROLLING_MEANS = (
    f"SELECT {_SALE}, rolling_mean_7, rolling_mean_28 FROM ({HISTORY_FEATURES})"
)

ROLLING_DEVIATION = f"SELECT {_SALE}, rolling_std_7 FROM ({HISTORY_FEATURES})"

RECENT_PROMOTION = f"SELECT s.*, promo_lag_7 FROM ({CLEANED_SALES}) s JOIN ({HISTORY_FEATURES}) USING (id)"

CALENDAR_DAY_FEATURES = f"""
SELECT store_nbr, item_nbr, date, unit_sales, past[1] AS lag_1, past[7] AS lag_7, past[14] AS lag_14,
       past[28] AS lag_28, list_sum(past[1:7]) / 7 AS rolling_mean_7, list_sum(past) / 28 AS rolling_mean_28,
       list_stddev_samp(past[1:7]) AS rolling_std_7, promo_lag_7
FROM (
    SELECT *, [{", ".join(f"lag(unit_sales, {days}, 0) OVER series" for days in range(1, 29))}] AS past,
           coalesce(max(onpromotion) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS promo_lag_7
    FROM ({DENSE_DAILY_PANEL})
    WINDOW series AS (PARTITION BY store_nbr, item_nbr ORDER BY date)
) WHERE n_rows > 0
"""

_CATEGORY_COLUMNS = ["family", "city", "state", "type"]


def _category_code_sql(column: str) -> str:
    return f"CASE WHEN {column} IS NULL THEN -1 ELSE dense_rank() OVER (ORDER BY {column} NULLS LAST) - 1 END::INT"


ENCODED_CATEGORIES = f"""
SELECT id, {", ".join(f"{_category_code_sql(name)} AS {name}" for name in _CATEGORY_COLUMNS)}, cluster FROM ({SALES_BY_SEGMENT})
"""

CATEGORY_CODES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {_category_code_sql(name)} AS code, {name} AS label, count(*) AS n_rows
    FROM ({SALES_BY_SEGMENT}) GROUP BY {name}
    """ for name in _CATEGORY_COLUMNS)

FEATURE_TABLE = f"""
SELECT e.* REPLACE ({", ".join(f"codes.{name} AS {name}" for name in _CATEGORY_COLUMNS)}),
       calendar.* EXCLUDE ({_SALE}), history.* EXCLUDE ({_SALE})
FROM ({ENRICHED_SALES}) e
JOIN ({ENCODED_CATEGORIES}) codes ON codes.id = e.id
JOIN ({CALENDAR_FEATURES}) calendar ON calendar.id = e.id
JOIN ({HISTORY_FEATURES}) history ON history.id = e.id
"""

ACTIVE_FEATURES = f"SELECT id, {', '.join(FEATURES)} FROM ({FEATURE_TABLE})"

COMPLETE_CASES = f"""
SELECT id, {", ".join(f"{name}::DOUBLE AS {name}" for name in FEATURES)}, unit_sales FROM ({FEATURE_TABLE})
WHERE {" AND ".join(f"{name} IS NOT NULL" for name in [*FEATURES, TARGET])}
"""

_SPLIT = f"CASE WHEN date > {CUTOFF} THEN 'validation' ELSE 'train' END"

TEMPORAL_SPLIT = f"SELECT *, {_SPLIT} AS split FROM ({CLEANED_SALES})"

SPLIT_PROFILE = f"""
SELECT split, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows FROM ({TEMPORAL_SPLIT}) GROUP BY split
"""

MODEL_INPUTS = f"""
SELECT id, {_SPLIT} AS split, {", ".join(f"coalesce({name}, 0)::DOUBLE AS {name}" for name in FEATURES)}, unit_sales
FROM ({FEATURE_TABLE})
"""

_TRAIN_FILTER = "split = 'train' AND unit_sales IS NOT NULL"


def _z_score_sql(name: str) -> str:
    mean, stddev, minimum, maximum = (
        f"{aggregate}({name}) FILTER ({_TRAIN_FILTER}) OVER ()"
        for aggregate in ("avg", "stddev_pop", "min", "max")
    )
    return f"({name} - {mean}) / CASE WHEN {minimum} = {maximum} THEN 1 ELSE {stddev} END AS {name}"


STANDARDIZED_FEATURES = (
    f"SELECT id, split, {', '.join(map(_z_score_sql, FEATURES))} FROM ({MODEL_INPUTS})"
)

FEATURE_CORRELATIONS = f"""
WITH variables AS (SELECT unnest(names) AS name, generate_subscripts(names, 1) AS i
                   FROM (SELECT {[*FEATURES, TARGET]} AS names)),
fitted AS (SELECT [{", ".join([*FEATURES, TARGET])}] AS v FROM ({MODEL_INPUTS}) WHERE {_TRAIN_FILTER})
SELECT a.name AS feature_a, b.name AS feature_b,
       CASE WHEN min(v[a.i]) < max(v[a.i]) AND min(v[b.i]) < max(v[b.i]) THEN corr(v[a.i], v[b.i]) END AS correlation,
       count(v) AS n_rows
FROM variables a JOIN variables b ON a.i < b.i LEFT JOIN fitted ON true
GROUP BY a.name, b.name
"""
