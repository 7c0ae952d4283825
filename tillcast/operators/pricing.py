"""Discount recommendations from elasticity estimates. Each segment's row is evaluated independently, without a shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    format_string,
    lit,
    when,
)

from tillcast.columns import SEGMENT_KEY, SERIES_KEY
from tillcast.functions.revenue import (
    breaks_even,
    demand_lift,
    format_half_even,
    revenue_change_pct,
    revenue_factor,
)

LIFT_DECIMAL_PLACES = 4

# Messages for the ``reasoning`` column.
PROMOTE_REASON = (
    "A %s%% discount is projected to lift demand by %s%% and grow revenue by %s%%."
)
SKIP_REASON = "No tested discount rate produces a revenue gain for this segment. Promotion not recommended."


@dataclass(frozen=True)
class PricingPolicy:
    """Promotion assumptions and the threshold for recommending one.

    ``discounts`` are the candidate discount rates, as fractions in any order. ``promo_change`` is the increase
    in a segment's promoted share during a promotion. ``min_lift`` is the minimum demand multiplier
    that justifies the risk of promoting.
    """

    discounts: Sequence[float] = (0.05, 0.10, 0.15, 0.20, 0.25, 0.30)
    promo_change: float = 0.5
    min_lift: float = 1.05

    def __post_init__(self) -> None:
        if not all(0 <= discount < 1 for discount in self.discounts):
            raise ValueError(
                f"Discounts are fractions from 0 to below 1, not {list(self.discounts)}."
            )


DEFAULT_POLICY = PricingPolicy()


def _double_array(values: Sequence[float]) -> Column:
    return lit([float(value) for value in values]).cast("array<double>")


def add_demand_lift(
    elasticities: DataFrame, promo_change: float = DEFAULT_POLICY.promo_change
) -> DataFrame:
    """Add ``demand_lift_x``, the projected demand multiplier during a promotion."""
    lift = demand_lift(col("elasticity"), promo_change)
    return elasticities.withColumn("demand_lift_x", F.round(lift, LIFT_DECIMAL_PLACES))


def revenue_scenarios(
    elasticities: DataFrame,
    promo_changes: Sequence[float] = (0.1, 0.5, 1.0),
    discounts: Sequence[float] = DEFAULT_POLICY.discounts,
    base_price: float = 100.0,
    base_demand: float = 1000.0,
    keys: Sequence[str] = SEGMENT_KEY,
) -> DataFrame:
    """Project demand and revenue per segment for each combination of ``promo_change`` and ``discount``."""
    lift = demand_lift(col("elasticity"), col("promo_change"))
    discount = col("discount")
    base_revenue = lit(float(base_price * base_demand))
    return (
        elasticities.withColumn("promo_change", explode(_double_array(promo_changes)))
        .withColumn("discount", explode(_double_array(discounts)))
        .select(
            *keys,
            "promo_change",
            "discount",
            "elasticity",
            F.round(base_revenue, 2).alias("base_revenue"),
            F.round(base_revenue * revenue_factor(lift, discount), 2).alias(
                "promo_revenue"
            ),
            F.round(lift, LIFT_DECIMAL_PLACES).alias("demand_lift_x"),
            revenue_change_pct(lift, discount).alias("revenue_delta_pct"),
            breaks_even(lift, discount).alias("is_profitable"),
        )
    )


def best_discount(
    elasticities: DataFrame,
    policy: PricingPolicy = DEFAULT_POLICY,
    keep: Sequence[str] = SEGMENT_KEY,
) -> DataFrame:
    """Select the largest discount that does not reduce revenue, for each segment that meets ``policy.min_lift``.

    Lift does not depend on the discount, so this is the largest discount that breaks even, not the one that
    maximises revenue. Segments that are not promoted get a discount and revenue change of 0. ``keep`` lists the
    segment identifier columns to include in the output.
    """
    lift = demand_lift(col("elasticity"), policy.promo_change)
    max_discount = col("deepest")
    viable_discounts = F.filter(
        _double_array(policy.discounts), lambda discount: breaks_even(lift, discount)
    )
    return (
        add_demand_lift(elasticities, policy.promo_change)
        .withColumn(
            "deepest",
            when(col("demand_lift_x") >= policy.min_lift, array_max(viable_discounts)),
        )
        .select(
            *keep,
            "elasticity",
            max_discount.isNotNull().alias("promote"),
            coalesce(F.round(100 * max_discount, 1), lit(0.0)).alias(
                "recommended_discount_pct"
            ),
            "demand_lift_x",
            coalesce(revenue_change_pct(lift, max_discount), lit(0.0)).alias(
                "revenue_delta_pct"
            ),
        )
    )


def add_reasoning(recommendations: DataFrame) -> DataFrame:
    """Add a ``reasoning`` column with a short explanation of each recommendation."""
    promote_reason = format_string(
        PROMOTE_REASON,
        format_half_even(col("recommended_discount_pct"), "0"),
        format_half_even((col("demand_lift_x") - 1) * 100, "0.0"),
        format_half_even(col("revenue_delta_pct"), "0.0"),
    )
    return recommendations.withColumn(
        "reasoning", when(col("promote"), promote_reason).otherwise(SKIP_REASON)
    )


def recommend_discounts(
    elasticities: DataFrame,
    policy: PricingPolicy = DEFAULT_POLICY,
    keep: Sequence[str] = SEGMENT_KEY,
) -> DataFrame:
    """Return the result of ``best_discount`` with a ``reasoning`` column."""
    return add_reasoning(best_discount(elasticities, policy, keep))


def mask_unestimated_recommendations(recommendations: DataFrame) -> DataFrame:
    """Null out recommendations for segments with no elasticity estimate, so they are not read as "do not promote"."""
    has_estimate = col("elasticity").isNotNull()
    cols_to_mask = [
        "promote",
        "recommended_discount_pct",
        "revenue_delta_pct",
        "reasoning",
    ]
    masked_df = recommendations.withColumns(
        {name: when(has_estimate, col(name)) for name in cols_to_mask}
    )
    return masked_df.fillna(
        "Too few days, or days with a promotion, to estimate this segment.",
        ["reasoning"],
    )


def plan_promotion_demand(
    baseline_df: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Project daily units for each series in a promoted segment.

    ``baseline_df`` has one row per store and item, with its segment and its non-promoted ``base_units``.
    """
    promo_units = col("base_units") * col("demand_lift_x")
    return baseline_df.join(recommendations.where("promote"), SEGMENT_KEY).select(
        *SERIES_KEY,
        *SEGMENT_KEY,
        "recommended_discount_pct",
        "base_units",
        promo_units.alias("promo_units"),
        (promo_units - col("base_units")).alias("extra_units"),
    )
