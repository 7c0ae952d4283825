"""Queries that estimate promotion elasticity and recommend discounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillcast.columns import SEGMENT_KEY, SERIES_KEY
from tillcast.models.baseline import MeanBaseline
from tillcast.operators import (
    elasticity,
    fixed_effects,
    pricing,
    response_curves,
    summaries,
)
from tillcast.operators.holdout import Holdout
from tillcast.operators.sampling import sample_days
from tillcast.plans.promotions import run_elasticity, run_pricing
from tillcast.queries.preparation import (
    cleaned_sales,
    sales_by_segment,
    sales_with_stores,
    with_segment,
)
from tillcast.sources.inputs import read_raw
from tillcast.sources.storage import materialize, scratch_path

FINE_GRID_POLICY = pricing.PricingPolicy(
    discounts=[percent / 100 for percent in range(1, 41)], promo_change=0.25
)
DAY_SAMPLE_FRACTION = 0.15


def daily_segment_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily demand and promotion rate by product family and store cluster."""
    return elasticity.daily_demand(sales_by_segment(spark, data_dir)).drop("n_rows")


def segment_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regression results for all segments, including those with insufficient data for an estimate."""
    return elasticity.segment_regressions(daily_segment_demand(spark, data_dir))


def segment_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate elasticity for each segment with sufficient data."""
    return elasticity.estimate_elasticity(daily_segment_demand(spark, data_dir))


def stored_elasticity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write elasticity estimates in descending order and log a summary."""
    return run_elasticity(
        sales_by_segment(spark, data_dir),
        output_dir or scratch_path(spark, "elasticity"),
    )


def item_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate elasticity per item and store cluster, using the full history to support the finer grain."""
    keys = ["item_nbr", "cluster"]
    return elasticity.estimate_elasticity(
        elasticity.daily_demand(sales_with_stores(spark, data_dir), keys), keys
    )


def rolling_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each segment's elasticity over sliding half-year windows to track drift."""
    date_range = elasticity.date_span(cleaned_sales(spark, data_dir))
    return elasticity.rolling_elasticity(
        daily_segment_demand(spark, data_dir), date_range
    )


def elasticity_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each segment's elasticity on the training set and evaluate it on the last eight weeks of demand."""
    cutoff = Holdout.last_weeks(cleaned_sales(spark, data_dir)).cutoff
    return elasticity.elasticity_holdout(
        Holdout(daily_segment_demand(spark, data_dir), cutoff)
    )


def elasticity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each elasticity and flag significantly positive lift."""
    return elasticity.elasticity_intervals(daily_segment_demand(spark, data_dir))


def fixed_effects_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each family's promotion effect, controlling for series and date fixed effects."""
    return fixed_effects.fixed_effects_elasticity(
        cleaned_sales(spark, data_dir), read_raw(spark, data_dir, "products")
    )


def isotonic_promo_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each segment's demand as a non-decreasing function of its promotion rate."""
    return response_curves.isotonic_response(daily_segment_demand(spark, data_dir))


def elasticity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for elasticity across all estimated segments."""
    return summaries.elasticity_summary(segment_elasticity(spark, data_dir))


def elasticity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of elasticities with 40 equal-width bins."""
    return summaries.elasticity_histogram(
        materialize(segment_elasticity(spark, data_dir), "elasticity")
    )


def family_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product families by mean elasticity."""
    return summaries.family_elasticity(segment_elasticity(spark, data_dir))


def most_elastic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most elastic segments."""
    return summaries.most_elastic(segment_elasticity(spark, data_dir))


def least_elastic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five least elastic segments."""
    return summaries.least_elastic(
        materialize(segment_elasticity(spark, data_dir), "elasticity")
    )


def elasticity_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most and five least elastic segments with their goodness of fit."""
    return summaries.elasticity_extremes(
        materialize(segment_elasticity(spark, data_dir), "elasticity")
    )


def demand_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each segment's demand multiplier under the default promotion."""
    return pricing.add_demand_lift(
        segment_elasticity(spark, data_dir).select(*SEGMENT_KEY, "elasticity")
    )


def revenue_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project demand and revenue per segment for each discount and promotion intensity."""
    pct_columns = {"promo_change": "promo_change_pct", "discount": "discount_pct"}
    return (
        pricing.revenue_scenarios(segment_elasticity(spark, data_dir))
        .withColumns(
            {name: F.round(100 * col(name)).cast("int") for name in pct_columns}
        )
        .withColumnsRenamed(pct_columns)
    )


def best_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each segment's largest feasible discount under the default pricing policy."""
    return pricing.best_discount(segment_elasticity(spark, data_dir))


def best_discount_custom_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each segment's largest feasible discount from 1% to 40%, in steps of one percentage point.

    This policy uses a lower promotion intensity, at which the minimum lift threshold affects the result.
    """
    return pricing.best_discount(segment_elasticity(spark, data_dir), FINE_GRID_POLICY)


def recommendation_reasoning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-sentence explanation of each segment's recommendation."""
    return pricing.add_reasoning(best_discount(spark, data_dir)).select(
        *SEGMENT_KEY, "promote", "reasoning"
    )


def pricing_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's promotion decision, discount and reasoning, sorted by descending revenue change."""
    recommendations = pricing.recommend_discounts(segment_elasticity(spark, data_dir))
    return recommendations.orderBy(
        summaries.descending_segment_order("revenue_delta_pct")
    )


def stored_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write recommendations sorted by descending revenue change and log a summary."""
    return run_pricing(
        segment_elasticity(spark, data_dir),
        output_dir or scratch_path(spark, "pricing"),
    )


def sampled_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast, approximate recommendations with standard errors from a 15% random sample of days.

    Sample whole days because row-level sampling would add noise to the daily promotion rates and bias
    elasticities towards zero. Each sampled day yields the same observation as in the full regression. The minimum
    number of days scales with the sample fraction, and segments still below it are returned with nulls.
    """
    sales = sample_days(cleaned_sales(spark, data_dir), DAY_SAMPLE_FRACTION)
    thresholds = elasticity.DEFAULT_EVIDENCE.scaled(DAY_SAMPLE_FRACTION)
    estimates = elasticity.rounded_estimates(
        elasticity.daily_demand(with_segment(sales, data_dir)), SEGMENT_KEY, thresholds
    )
    estimates = estimates.withColumn(
        "std_error", when(thresholds.suffices, col("std_error"))
    )
    recommendations = pricing.recommend_discounts(
        estimates, keep=[*SEGMENT_KEY, "n_obs", "std_error"]
    )
    return pricing.mask_unestimated_recommendations(recommendations)


def promoted_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments recommended for promotion, with elasticity and projected revenue change."""
    return summaries.promoted_segments(best_discount(spark, data_dir))


def top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 promotions by projected revenue change."""
    return summaries.top_recommendations(best_discount(spark, data_dir))


def pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of promoted segments and their mean lift, revenue change and discount."""
    return summaries.pricing_summary(best_discount(spark, data_dir))


def discount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count promoted segments by recommended discount."""
    return summaries.discount_distribution(best_discount(spark, data_dir))


def promotion_demand_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project daily unit demand under the recommended promotion for each store and item in the last eight weeks."""
    sales = Holdout.last_weeks(cleaned_sales(spark, data_dir))
    baseline_df = MeanBaseline.fit(sales.train).predict(
        sales.validation.select(*SERIES_KEY).distinct(), "base_units"
    )
    return pricing.plan_promotion_demand(
        with_segment(baseline_df, data_dir), best_discount(spark, data_dir)
    )
