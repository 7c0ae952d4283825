"""DuckDB SQL equivalents of the elasticity and pricing queries, run against the raw tables."""

from tillcast.queries.exploration_sql import build_histogram_sql
from tillcast.queries.forecasting_sql import BASELINE_FORECAST
from tillcast.queries.preparation_sql import CUTOFF, SALES_BY_SEGMENT


def build_daily_demand_sql(product_key: str) -> str:
    """Build SQL that aggregates daily demand by ``product_key`` and cluster, keeping days with positive demand."""
    return f"""
    SELECT *, ln(total_demand) AS log_demand FROM (
        SELECT date, {product_key}, cluster, count(*) AS n_rows, sum(unit_sales) AS total_demand,
               sum(onpromotion)::DOUBLE / count(*) AS promo_rate
        FROM ({SALES_BY_SEGMENT}) WHERE {product_key} IS NOT NULL AND cluster IS NOT NULL
        GROUP BY ALL HAVING sum(unit_sales) > 0
    )
    """


_ENOUGH_DAYS = "count(*) >= 30 AND count(*) FILTER (promo_rate > 0) >= 5"
_IS_CONSTANT_DEMAND = "max(log_demand) - min(log_demand) <= 1e-12"
_IS_CONSTANT_RATE = "max(promo_rate) = min(promo_rate)"
_SLOPE = f"CASE WHEN {_IS_CONSTANT_DEMAND} OR {_IS_CONSTANT_RATE} THEN 0 ELSE regr_slope(log_demand, promo_rate) END"
_R_SQUARED = f"CASE WHEN {_IS_CONSTANT_DEMAND} THEN 1 WHEN {_IS_CONSTANT_RATE} THEN 0 ELSE regr_r2(log_demand, promo_rate) END"
_ESTIMATE = f"round({_SLOPE}, 4) AS elasticity, count(*) AS n_obs, round({_R_SQUARED}, 4) AS r_squared"

DAILY_SEGMENT_DEMAND = (
    f"SELECT * EXCLUDE (n_rows) FROM ({build_daily_demand_sql('family')})"
)

SEGMENT_REGRESSIONS = f"""
SELECT family, cluster, count(*) AS n_obs, count(*) FILTER (promo_rate > 0) AS promo_days,
       CASE WHEN {_ENOUGH_DAYS} THEN round({_SLOPE}, 4) END AS elasticity,
       CASE WHEN {_ENOUGH_DAYS} THEN round({_R_SQUARED}, 4) END AS r_squared
FROM ({DAILY_SEGMENT_DEMAND}) GROUP BY family, cluster
"""

SEGMENT_ELASTICITY = f"""
SELECT family, cluster, {_ESTIMATE} FROM ({DAILY_SEGMENT_DEMAND}) GROUP BY family, cluster HAVING {_ENOUGH_DAYS}
"""

ITEM_ELASTICITY = f"""
SELECT item_nbr, cluster, {_ESTIMATE} FROM ({build_daily_demand_sql("item_nbr")})
GROUP BY item_nbr, cluster HAVING {_ENOUGH_DAYS}
"""

ROLLING_ELASTICITY = f"""
WITH windows AS (
    SELECT unnest(generate_series(max(date), min(date) + 181, -INTERVAL 28 DAY))::DATE AS window_end FROM daily_sales
)
SELECT family, cluster, window_end, {_ESTIMATE}
FROM ({DAILY_SEGMENT_DEMAND}) JOIN windows ON date BETWEEN window_end - 181 AND window_end
GROUP BY family, cluster, window_end HAVING {_ENOUGH_DAYS}
"""

ELASTICITY_HOLDOUT = f"""
WITH days AS ({DAILY_SEGMENT_DEMAND}),
lines AS (
    SELECT family, cluster, count(*) AS n_train, {_SLOPE} AS slope, avg(log_demand) AS level,
           avg(log_demand) - slope * avg(promo_rate) AS intercept
    FROM days WHERE date <= {CUTOFF} GROUP BY family, cluster HAVING {_ENOUGH_DAYS}
)
SELECT family, cluster, n_train, count(*) AS n_validation, slope,
       avg(abs(intercept + slope * promo_rate - log_demand)) AS model_mae, avg(abs(level - log_demand)) AS flat_mae
FROM days JOIN lines USING (family, cluster) WHERE date > {CUTOFF} GROUP BY ALL
"""

ELASTICITY_INTERVALS = f"""
WITH days AS ({DAILY_SEGMENT_DEMAND}),
lines AS (
    SELECT family, cluster, {_SLOPE} AS slope, avg(promo_rate) AS x, avg(log_demand) AS y
    FROM days GROUP BY family, cluster HAVING {_ENOUGH_DAYS}
)
SELECT *, elasticity - 1.96 * std_error AS ci_low, elasticity + 1.96 * std_error AS ci_high,
       coalesce(ci_low > 0, false) AS clearly_positive
FROM (
    SELECT family, cluster, round(slope, 4) AS elasticity, count(*) AS n_obs,
           CASE WHEN NOT {_IS_CONSTANT_RATE} THEN sqrt(
               sum((log_demand - y - slope * (promo_rate - x)) ** 2) / (count(*) - 2) / sum((promo_rate - x) ** 2)
           ) END AS std_error
    FROM days JOIN lines USING (family, cluster) GROUP BY family, cluster, slope
)
"""

ELASTICITY_SUMMARY = f"""
SELECT count(*) AS n_segments, avg(elasticity) AS mean, stddev_samp(elasticity) AS std, min(elasticity) AS min,
       quantile_cont(elasticity, 0.25) AS q25, quantile_cont(elasticity, 0.5) AS median,
       quantile_cont(elasticity, 0.75) AS q75, max(elasticity) AS max,
       count(*) FILTER (elasticity > 0) AS n_positive, count(*) FILTER (elasticity < 0) AS n_negative
FROM ({SEGMENT_ELASTICITY})
"""

ELASTICITY_HISTOGRAM = build_histogram_sql(
    f"SELECT elasticity AS x FROM ({SEGMENT_ELASTICITY})", 40, "n_segments"
)

FAMILY_ELASTICITY = f"""
SELECT family, count(*) AS n_segments, avg(elasticity) AS mean_elasticity FROM ({SEGMENT_ELASTICITY}) GROUP BY family
"""

_RANKED_SEGMENTS = f"""
SELECT row_number() OVER (ORDER BY elasticity DESC, family, cluster) AS position, family, cluster, elasticity,
       r_squared, n_obs
FROM ({SEGMENT_ELASTICITY})
"""

MOST_ELASTIC = f"{_RANKED_SEGMENTS} QUALIFY position <= 10"

LEAST_ELASTIC = f"{_RANKED_SEGMENTS} QUALIFY position > count(*) OVER () - 5"

ELASTICITY_EXTREMES = f"""
SELECT 'most' AS side, * FROM ({MOST_ELASTIC}) UNION ALL SELECT 'least' AS side, * FROM ({LEAST_ELASTIC})
"""

DEMAND_LIFT = f"""
SELECT family, cluster, elasticity, round(exp(0.5 * elasticity), 4) AS demand_lift_x FROM ({SEGMENT_ELASTICITY})
"""

REVENUE_SCENARIOS = f"""
SELECT family, cluster, promo_change_pct, discount_pct, elasticity, 100000::DOUBLE AS base_revenue,
       round(100000 * (1 - discount_pct / 100) * lift, 2) AS promo_revenue, round(lift, 4) AS demand_lift_x,
       round(100 * ((1 - discount_pct / 100) * lift - 1), 2) AS revenue_delta_pct,
       (1 - discount_pct / 100) * lift >= 1 AS is_profitable
FROM (
    SELECT *, exp(elasticity * (promo_change_pct / 100)) AS lift, unnest([5, 10, 15, 20, 25, 30]) AS discount_pct
    FROM (SELECT *, unnest([10, 50, 100]) AS promo_change_pct FROM ({SEGMENT_ELASTICITY}))
)
"""


def _best_discount_sql(promo_change: float, discount_pcts: range) -> str:
    return f"""
    SELECT family, cluster, elasticity, deepest IS NOT NULL AS promote,
           coalesce(deepest, 0)::DOUBLE AS recommended_discount_pct, round(lift, 4) AS demand_lift_x,
           coalesce(round(100 * ((1 - deepest / 100) * lift - 1), 2), 0) AS revenue_delta_pct
    FROM (
        SELECT family, cluster, elasticity, lift,
               max(pct) FILTER ((1 - pct / 100) * lift >= 1 AND round(lift, 4) >= 1.05) AS deepest
        FROM (
            SELECT *, exp({promo_change} * elasticity) AS lift, unnest({list(discount_pcts)}) AS pct
            FROM ({SEGMENT_ELASTICITY})
        ) GROUP BY ALL
    )
    """


BEST_DISCOUNT = _best_discount_sql(0.5, range(5, 31, 5))

BEST_DISCOUNT_ON_FINE_GRID = _best_discount_sql(0.25, range(1, 41))

RECOMMENDATIONS = f"""
SELECT *, CASE WHEN promote THEN printf(
              'A %.0f%% discount is projected to lift demand by %.1f%% and grow revenue by %.1f%%.',
              recommended_discount_pct, (demand_lift_x - 1) * 100, revenue_delta_pct)
          ELSE 'No tested discount rate produces a revenue gain for this segment. Promotion not recommended.'
          END AS reasoning
FROM ({BEST_DISCOUNT})
"""

RECOMMENDATION_REASONING = (
    f"SELECT family, cluster, promote, reasoning FROM ({RECOMMENDATIONS})"
)

PROMOTED_SEGMENTS = f"""
SELECT family, cluster, elasticity, recommended_discount_pct, revenue_delta_pct FROM ({BEST_DISCOUNT}) WHERE promote
"""

TOP_RECOMMENDATIONS = f"""
SELECT row_number() OVER (ORDER BY revenue_delta_pct DESC, family, cluster)::INT AS position, *
FROM ({PROMOTED_SEGMENTS}) QUALIFY position <= 15
"""

PRICING_SUMMARY = f"""
SELECT count(*) AS n_segments, count(*) FILTER (promote) AS n_promoted, count(*) FILTER (NOT promote) AS n_skipped,
       100 * n_promoted / nullif(n_segments, 0) AS promoted_pct, 100 * n_skipped / nullif(n_segments, 0) AS skipped_pct,
       avg(demand_lift_x) FILTER (promote) AS mean_lift, avg(revenue_delta_pct) FILTER (promote) AS mean_delta_pct,
       avg(recommended_discount_pct) FILTER (promote) AS mean_discount_pct
FROM ({BEST_DISCOUNT})
"""

DISCOUNT_DISTRIBUTION = f"""
SELECT recommended_discount_pct, count(*) AS n_segments FROM ({PROMOTED_SEGMENTS}) GROUP BY recommended_discount_pct
"""

PROMOTION_DEMAND_PLAN = f"""
SELECT store_nbr, item_nbr, family, cluster, recommended_discount_pct, base_units,
       base_units * demand_lift_x AS promo_units, base_units * demand_lift_x - base_units AS extra_units
FROM (SELECT store_nbr, item_nbr, any_value(prediction) AS base_units FROM ({BASELINE_FORECAST}) GROUP BY ALL)
JOIN stores USING (store_nbr) JOIN products USING (item_nbr) JOIN ({BEST_DISCOUNT}) USING (family, cluster)
WHERE promote
"""

PROMOTION_ANALYSIS = f"""
SELECT section, position::INTEGER AS position, label, x::DOUBLE AS x, value::DOUBLE AS value FROM (
    SELECT 'summary' AS section, unnest(range(1, 9)) AS position,
           unnest(['n_segments', 'mean', 'std', 'min', 'q25', 'median', 'q75', 'max']) AS label, NULL AS x,
           unnest([n_segments, mean, std, min, q25, median, q75, max]) AS value
    FROM ({ELASTICITY_SUMMARY})
    UNION ALL SELECT 'histogram', row_number() OVER (ORDER BY bin_low), NULL, bin_low, n_segments
    FROM ({ELASTICITY_HISTOGRAM})
    UNION ALL SELECT 'families', row_number() OVER (ORDER BY mean_elasticity DESC, family),
                     family, NULL, mean_elasticity
    FROM ({FAMILY_ELASTICITY})
    UNION ALL SELECT 'discounts', row_number() OVER (ORDER BY recommended_discount_pct), NULL,
                     recommended_discount_pct, n_segments
    FROM ({DISCOUNT_DISTRIBUTION})
    UNION ALL SELECT 'uplift', row_number() OVER (ORDER BY revenue_delta_pct DESC, family, cluster),
                     family || '|' || cluster, elasticity, revenue_delta_pct
    FROM ({PROMOTED_SEGMENTS})
)
"""
