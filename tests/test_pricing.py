"""Test discount recommendations on elasticities with known expected results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from tests.support import column
from tillcast.functions.revenue import format_half_even
from tillcast.operators import summaries
from tillcast.operators.pricing import (
    PricingPolicy,
    add_demand_lift,
    recommend_discounts,
    revenue_scenarios,
)
from tillcast.sources.storage import local_table


def make_segments(spark, *elasticities):
    rows = [
        ("BREAD", cluster, elasticity, 30, 0.5)
        for cluster, elasticity in enumerate(elasticities)
    ]
    return local_table(
        spark,
        rows,
        "family string, cluster int, elasticity double, n_obs bigint, r_squared double",
    )


def collect_recommendations(segments_df, policy=PricingPolicy()):
    return [
        row[3:7]
        for row in recommend_discounts(segments_df, policy).orderBy("cluster").collect()
    ]


def test_lift_follows_elasticity_sign_and_is_one_without_promo_change(spark):
    segments_df = make_segments(spark, 0.5, -0.5)
    assert [row.demand_lift_x for row in add_demand_lift(segments_df).collect()] == [
        1.284,
        0.7788,
    ]
    assert [
        row.demand_lift_x
        for row in add_demand_lift(segments_df, promo_change=0).collect()
    ] == [1, 1]


def test_revenue_scenarios_with_custom_base_price_and_demand(spark):
    scenarios = revenue_scenarios(
        make_segments(spark, 2.0, 0.0), [0.5], [0.2], base_price=50, base_demand=200
    )
    assert [row[5:] for row in scenarios.orderBy("cluster").collect()] == [
        (10_000, 21_746.25, 2.7183, 117.46, True),
        (10_000, 8_000, 1, -20, False),
    ]


def test_recommends_largest_discount_that_breaks_even(spark):
    assert collect_recommendations(make_segments(spark, -0.5, 0.01, 0.5, 0.8, 2.0)) == [
        (False, 0, 0.7788, 0),
        (False, 0, 1.005, 0),
        (True, 20, 1.284, 2.72),
        (True, 30, 1.4918, 4.43),
        (True, 30, 2.7183, 90.28),
    ]


def test_discounts_at_break_even_boundary(spark):
    actual = collect_recommendations(
        make_segments(spark, 0.1025, 0.1026, 0.7133, 0.7134)
    )
    assert [(discount, change) for _, discount, _, change in actual] == [
        (0, 0),
        (5, 0),
        (25, 7.14),
        (30, 0),
    ]


def test_profitable_discount_is_not_recommended_below_minimum_lift(spark):
    assert collect_recommendations(
        make_segments(spark, 0.06), PricingPolicy(discounts=[0.01])
    ) == [(False, 0, 1.0305, 0)]


def test_discount_grid_may_be_unsorted_or_empty_but_rejects_percentages(spark):
    assert (
        collect_recommendations(
            make_segments(spark, 0.5), PricingPolicy(discounts=[0.1, 0.3, 0.215, 0.05])
        )[0][1]
        == 21.5
    )
    assert collect_recommendations(
        make_segments(spark, 0.5), PricingPolicy(discounts=[])
    ) == [(False, 0, 1.284, 0)]
    with pytest.raises(ValueError, match="fractions"):
        PricingPolicy(discounts=[5, 10])


def test_recommendation_reasoning_text(spark):
    reasons = column(
        recommend_discounts(make_segments(spark, 0.5, 6.0, 0.0)),
        "reasoning",
        by="cluster",
    )
    assert reasons == [
        "A 20% discount is projected to lift demand by 28.4% and grow revenue by 2.7%.",
        "A 30% discount is projected to lift demand by 1908.5% and grow revenue by 1306.0%.",
        "No tested discount rate produces a revenue gain for this segment. Promotion not recommended.",
    ]


def test_format_half_even_matches_python_float_formatting(spark):
    values_df = spark.range(30_000).select(
        explode(
            array(col("id") / 100, (F.round(1 + col("id") / 10_000, 4) - 1) * 100)
        ).alias("value")
    )
    formatted_rows = values_df.select(
        "value", format_half_even(col("value"), "0.0")
    ).collect()
    assert [value for value, text in formatted_rows if text != f"{value:.1f}"] == []


def test_segment_can_rank_among_both_most_and_least_elastic(spark):
    extremes = (
        summaries.elasticity_extremes(make_segments(spark, 0.2, 0.9, 0.2))
        .orderBy("side", "position")
        .collect()
    )
    ranking = [(1, 1), (2, 0), (3, 2)]
    assert [(row.position, row.cluster) for row in extremes] == ranking + ranking
