"""DuckDB SQL equivalents of the baseline queries, run against the raw tables."""

from tillcast.queries.preparation_sql import CLEANED_SALES, CUTOFF

_GLOBAL_MEAN = f"(SELECT avg(unit_sales) FROM ({CLEANED_SALES}) WHERE date <= {CUTOFF})"

BASELINE_MEANS = f"""
SELECT store_nbr, item_nbr, count(unit_sales) AS n_obs, avg(unit_sales) AS mean_sales, {_GLOBAL_MEAN} AS global_mean
FROM ({CLEANED_SALES}) WHERE date <= {CUTOFF} GROUP BY store_nbr, item_nbr
"""

BASELINE_FORECAST = f"""
SELECT id, date, store_nbr, item_nbr, unit_sales, coalesce(mean_sales, {_GLOBAL_MEAN}) AS prediction,
       mean_sales IS NULL AS used_fallback
FROM ({CLEANED_SALES}) LEFT JOIN ({BASELINE_MEANS}) USING (store_nbr, item_nbr)
WHERE date > {CUTOFF}
"""

BASELINE_ERRORS = f"""
SELECT 'MeanBaseline' AS model, count(unit_sales) AS n_obs, round(avg(abs(prediction - unit_sales)), 4) AS mae,
       round(sqrt(avg((prediction - unit_sales) ** 2)), 4) AS rmse
FROM ({BASELINE_FORECAST})
"""
