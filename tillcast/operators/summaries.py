"""Summaries and rankings of the elasticity and recommendation tables. Ties are broken by family, then cluster."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    percentile,
    stddev_samp,
    try_divide,
    when,
)

from tillcast.columns import SEGMENT_KEY
from tillcast.operators.statistics import histogram, leading_rows

ELASTICITY_BINS = 40


def descending_segment_order(metric_col: str) -> list[Column]:
    """Return sort expressions for ``metric_col`` descending, with the segment key as the tiebreaker."""
    return [desc(metric_col), *map(asc, SEGMENT_KEY)]


def elasticity_summary(elasticities: DataFrame) -> DataFrame:
    """Return one row with the count, mean, standard deviation, range, quartiles and sign counts of the elasticities.

    Exact quartiles need one counter per distinct value; rounding to four decimal places keeps the cardinality low.
    """
    elasticity = col("elasticity")
    quartiles = percentile(elasticity, [0.25, 0.5, 0.75])
    return elasticities.agg(
        count(elasticity).alias("n_segments"),
        avg(elasticity).alias("mean"),
        stddev_samp(elasticity).alias("std"),
        F.min(elasticity).alias("min"),
        quartiles[0].alias("q25"),
        quartiles[1].alias("median"),
        quartiles[2].alias("q75"),
        F.max(elasticity).alias("max"),
        count_if(elasticity > 0).alias("n_positive"),
        count_if(elasticity < 0).alias("n_negative"),
    )


def elasticity_histogram(
    elasticities: DataFrame, bins: int = ELASTICITY_BINS
) -> DataFrame:
    """Count segments in equal-width elasticity bins."""
    return histogram(elasticities, col("elasticity"), bins, count_name="n_segments")


def family_elasticity(elasticities: DataFrame) -> DataFrame:
    """Return the unweighted mean segment elasticity per family, in descending order."""
    return (
        elasticities.groupBy("family")
        .agg(count("*").alias("n_segments"), avg("elasticity").alias("mean_elasticity"))
        .orderBy(desc("mean_elasticity"), "family")
    )


def most_elastic(elasticities: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` most elastic segments, with their overall rank as ``position``."""
    top = leading_rows(elasticities, descending_segment_order("elasticity"), limit)
    return top.select(
        col("position").cast("bigint"), *SEGMENT_KEY, "elasticity", "r_squared", "n_obs"
    )


def least_elastic(elasticities: DataFrame, limit: int = 5) -> DataFrame:
    """Return the ``limit`` least elastic segments, with their overall rank as ``position`` (1 = most elastic)."""
    bottom = leading_rows(
        elasticities, [asc("elasticity"), *map(desc, SEGMENT_KEY)], limit
    )
    position = lit(elasticities.count() + 1).cast("bigint") - col("position")
    return bottom.select(
        position.alias("position"), *SEGMENT_KEY, "elasticity", "r_squared", "n_obs"
    ).orderBy("position")


def elasticity_extremes(elasticities: DataFrame) -> DataFrame:
    """Return the union of the most and least elastic segments, labeled by ``side``."""
    top = most_elastic(elasticities).select(lit("most").alias("side"), "*")
    return top.unionByName(least_elastic(elasticities).withColumn("side", lit("least")))


def promoted_segments(recommendations: DataFrame) -> DataFrame:
    """Return the segments recommended for promotion, with elasticity, discount and projected revenue change."""
    return recommendations.where("promote").select(
        *SEGMENT_KEY, "elasticity", "recommended_discount_pct", "revenue_delta_pct"
    )


def top_recommendations(recommendations: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top ``limit`` promotions by projected revenue change."""
    return leading_rows(
        promoted_segments(recommendations),
        descending_segment_order("revenue_delta_pct"),
        limit,
    )


def pricing_summary(recommendations: DataFrame) -> DataFrame:
    """Return one row with promoted and skipped segment counts and shares, and means over the promoted segments."""
    is_promoted = col("promote")
    return recommendations.agg(
        count("*").alias("n_segments"),
        count_if(is_promoted).alias("n_promoted"),
        count_if(~is_promoted).alias("n_skipped"),
        try_divide(100 * count_if(is_promoted), count("*")).alias("promoted_pct"),
        try_divide(100 * count_if(~is_promoted), count("*")).alias("skipped_pct"),
        avg(when(is_promoted, col("demand_lift_x"))).alias("mean_lift"),
        avg(when(is_promoted, col("revenue_delta_pct"))).alias("mean_delta_pct"),
        avg(when(is_promoted, col("recommended_discount_pct"))).alias(
            "mean_discount_pct"
        ),
    )


def discount_distribution(recommendations: DataFrame) -> DataFrame:
    """Count promoted segments per discount, ordered by ascending discount."""
    return (
        promoted_segments(recommendations)
        .groupBy("recommended_discount_pct")
        .agg(count("*").alias("n_segments"))
        .orderBy("recommended_discount_pct")
    )
