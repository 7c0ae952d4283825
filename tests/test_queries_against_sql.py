"""Compare every query that has a SQL equivalent with DuckDB's result for that SQL.

Also check that no query plan contains a cross join or a row-at-a-time Python UDF.
"""

import re

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from tillcast.queries import (
    exploration,
    exploration_sql,
    features,
    features_sql,
    forecasting,
    forecasting_sql,
    preparation,
    preparation_sql,
    promotions,
    promotions_sql,
)

SQL_BY_QUERY = {
    preparation.sales_file_load: preparation_sql.GOOD_UPLOADED_LINES,
    preparation.sales_file_validation: preparation_sql.UPLOAD_VERDICTS,
    preparation.cleaned_sales: preparation_sql.CLEANED_SALES,
    preparation.sales_with_stores: preparation_sql.SALES_WITH_STORES,
    preparation.sales_with_products: preparation_sql.SALES_WITH_PRODUCTS,
    preparation.sales_with_holidays: preparation_sql.SALES_WITH_HOLIDAYS,
    preparation.sales_with_traffic: preparation_sql.SALES_WITH_TRAFFIC,
    preparation.sales_with_oil: preparation_sql.SALES_WITH_OIL,
    preparation.enriched_sales: preparation_sql.ENRICHED_SALES,
    preparation.holiday_flags: preparation_sql.HOLIDAY_FLAGS,
    preparation.oil_price_fill: preparation_sql.FILLED_OIL_PRICES,
    preparation.oil_price_by_sales_date: preparation_sql.OIL_PRICE_BY_SALES_DATE,
    preparation.traffic_gap_fill: preparation_sql.FILLED_TRAFFIC,
    preparation.dense_daily_panel: preparation_sql.DENSE_DAILY_PANEL,
    preparation.sales_quality_audit: preparation_sql.SALES_FAULTS_BY_STORE,
    features.feature_table: features_sql.FEATURE_TABLE,
    features.calendar_features: features_sql.CALENDAR_FEATURES,
    features.lag_features: features_sql.LAG_FEATURES,
    features.rolling_means: features_sql.ROLLING_MEANS,
    features.rolling_deviation: features_sql.ROLLING_DEVIATION,
    features.recent_promotion: features_sql.RECENT_PROMOTION,
    features.calendar_day_features: features_sql.CALENDAR_DAY_FEATURES,
    features.encoded_categories: features_sql.ENCODED_CATEGORIES,
    features.category_codes: features_sql.CATEGORY_CODES,
    features.active_features: features_sql.ACTIVE_FEATURES,
    features.feature_matrix: features_sql.COMPLETE_CASES,
    features.temporal_split: features_sql.TEMPORAL_SPLIT,
    features.split_profile: features_sql.SPLIT_PROFILE,
    features.model_inputs: features_sql.MODEL_INPUTS,
    features.standardized_features: features_sql.STANDARDIZED_FEATURES,
    features.feature_correlations: features_sql.FEATURE_CORRELATIONS,
    exploration.dataset_profile: exploration_sql.DATASET_PROFILE,
    exploration.sales_histogram: exploration_sql.SALES_HISTOGRAM,
    exploration.log_sales_histogram: exploration_sql.LOG_SALES_HISTOGRAM,
    exploration.sales_skewness: exploration_sql.SALES_SKEWNESS,
    exploration.daily_trend: exploration_sql.DAILY_TREND,
    exploration.weekday_seasonality: exploration_sql.WEEKDAY_SEASONALITY,
    exploration.month_seasonality: exploration_sql.MONTH_SEASONALITY,
    exploration.promo_effect: exploration_sql.PROMO_EFFECT,
    exploration.promo_lift: exploration_sql.PROMO_LIFT,
    exploration.family_promo_lift: exploration_sql.FAMILY_PROMO_LIFT,
    exploration.holiday_effect: exploration_sql.HOLIDAY_EFFECT,
    exploration.local_holiday_effect: exploration_sql.LOCAL_HOLIDAY_EFFECT,
    forecasting.baseline_fit: forecasting_sql.BASELINE_MEANS,
    forecasting.baseline_forecast: forecasting_sql.BASELINE_FORECAST,
    forecasting.baseline_errors: forecasting_sql.BASELINE_ERRORS,
    promotions.stored_elasticity: promotions_sql.SEGMENT_ELASTICITY,
    promotions.stored_recommendations: promotions_sql.RECOMMENDATIONS,
    promotions.daily_segment_demand: promotions_sql.DAILY_SEGMENT_DEMAND,
    promotions.segment_regression: promotions_sql.SEGMENT_REGRESSIONS,
    promotions.segment_elasticity: promotions_sql.SEGMENT_ELASTICITY,
    promotions.item_elasticity: promotions_sql.ITEM_ELASTICITY,
    promotions.rolling_elasticity: promotions_sql.ROLLING_ELASTICITY,
    promotions.elasticity_holdout: promotions_sql.ELASTICITY_HOLDOUT,
    promotions.elasticity_intervals: promotions_sql.ELASTICITY_INTERVALS,
    promotions.elasticity_summary: promotions_sql.ELASTICITY_SUMMARY,
    promotions.elasticity_histogram: promotions_sql.ELASTICITY_HISTOGRAM,
    promotions.family_elasticity: promotions_sql.FAMILY_ELASTICITY,
    promotions.most_elastic: promotions_sql.MOST_ELASTIC,
    promotions.least_elastic: promotions_sql.LEAST_ELASTIC,
    promotions.elasticity_extremes: promotions_sql.ELASTICITY_EXTREMES,
    promotions.demand_lift: promotions_sql.DEMAND_LIFT,
    promotions.revenue_scenarios: promotions_sql.REVENUE_SCENARIOS,
    promotions.best_discount: promotions_sql.BEST_DISCOUNT,
    promotions.best_discount_custom_grid: promotions_sql.BEST_DISCOUNT_ON_FINE_GRID,
    promotions.recommendation_reasoning: promotions_sql.RECOMMENDATION_REASONING,
    promotions.pricing_recommendations: promotions_sql.RECOMMENDATIONS,
    promotions.promoted_segments: promotions_sql.PROMOTED_SEGMENTS,
    promotions.top_recommendations: promotions_sql.TOP_RECOMMENDATIONS,
    promotions.pricing_summary: promotions_sql.PRICING_SUMMARY,
    promotions.discount_distribution: promotions_sql.DISCOUNT_DISTRIBUTION,
    promotions.promotion_demand_plan: promotions_sql.PROMOTION_DEMAND_PLAN,
}


@pytest.mark.parametrize("chain", ["small_chain", "awkward_chain", "empty_chain"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, chain):
    data_dir = request.getfixturevalue(chain)
    actual_df = query(spark, data_dir)
    assert_matches_sql(actual_df, SQL_BY_QUERY[query], data_dir)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(actual_df),
    )
