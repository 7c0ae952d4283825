"""Promotion elasticity: the slope of a segment's log daily demand regressed on its fraction of promoted rows.

The sales data has no prices, so the promotion flag is a proxy for a price cut. Both the daily rollup and the
regression use partial aggregation before the shuffle, so a skewed segment does not become a bottleneck.
"""

import datetime
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tillcast.columns import SEGMENT_KEY
from tillcast.functions.dates import date_literal
from tillcast.functions.sales import total_units
from tillcast.operators.holdout import Holdout

DECIMAL_PLACES = 4
Z_SCORE_95 = 1.96
# The logs of equal demand totals can differ by this much due to floating-point summation order.
FLOAT_TOLERANCE = 1e-12

DateSpan = tuple[datetime.date | None, datetime.date | None]


@dataclass(frozen=True)
class Evidence:
    """Minimum sample size for an estimate: days with demand, and how many of those must have a promotion."""

    min_days: int = 30
    min_promo_days: int = 5

    @property
    def suffices(self) -> Column:
        """Whether ``n_obs`` and ``promo_days`` both meet their thresholds."""
        return (col("n_obs") >= self.min_days) & (
            col("promo_days") >= self.min_promo_days
        )

    def scaled(self, fraction: float) -> "Evidence":
        """Scale the thresholds for a sample containing ``fraction`` of the days, rounding up."""
        return Evidence(
            math.ceil(fraction * self.min_days),
            math.ceil(fraction * self.min_promo_days),
        )


DEFAULT_EVIDENCE = Evidence()


def daily_demand(sales: DataFrame, keys: Sequence[str] = SEGMENT_KEY) -> DataFrame:
    """Compute ``n_rows, total_demand, promo_rate, log_demand`` for each date and segment with positive demand.

    Expects cleaned sales that include the ``keys`` columns. Rows with a null key are dropped.
    """
    for key in keys:
        sales = sales.where(col(key).isNotNull())
    return (
        sales.groupBy("date", *keys)
        .agg(
            count("*").alias("n_rows"),
            total_units().alias("total_demand"),
            avg("onpromotion").alias("promo_rate"),
        )
        .where(col("total_demand") > 0)
        .withColumn("log_demand", log("total_demand"))
    )


def fit_linear_regressions(
    daily_df: DataFrame, keys: Sequence[str] = SEGMENT_KEY
) -> DataFrame:
    """Fit a least-squares regression of ``log_demand`` on ``promo_rate`` per group, without rounding.

    The fitted line passes through ``mean_rate, mean_log_demand``. Constant demand gives a slope of 0 and a ``fit``
    (R-squared) of 1. Otherwise, a constant rate gives 0 for both. The standard error is null for a constant rate.
    """
    rate = col("promo_rate")
    demand = col("log_demand")
    rate_varies = F.max(rate) > F.min(rate)
    demand_varies = F.max(demand) - F.min(demand) > FLOAT_TOLERANCE
    slope = when(
        rate_varies & demand_varies, try_divide(covar_pop(rate, demand), var_pop(rate))
    ).otherwise(0.0)
    explained_variance = slope * covar_pop(rate, demand)
    residual_variance = greatest(var_pop(demand) - explained_variance, lit(0.0))
    slope_variance = try_divide(residual_variance, (count("*") - 2) * var_pop(rate))
    return daily_df.groupBy(*keys).agg(
        count("*").alias("n_obs"),
        count_if(rate > 0).alias("promo_days"),
        avg(rate).alias("mean_rate"),
        avg(demand).alias("mean_log_demand"),
        slope.alias("slope"),
        when(demand_varies, try_divide(explained_variance, var_pop(demand)))
        .otherwise(1.0)
        .alias("fit"),
        when(rate_varies, sqrt(slope_variance)).alias("std_error"),
    )


def rounded_estimates(
    daily_df: DataFrame, keys: Sequence[str], thresholds: Evidence
) -> DataFrame:
    """Run ``fit_linear_regressions`` and add rounded ``elasticity`` and ``r_squared``, null below ``thresholds``."""
    return fit_linear_regressions(daily_df, keys).withColumns(
        {
            "elasticity": when(thresholds.suffices, F.round("slope", DECIMAL_PLACES)),
            "r_squared": when(thresholds.suffices, F.round("fit", DECIMAL_PLACES)),
        }
    )


def segment_regressions(
    daily_df: DataFrame,
    keys: Sequence[str] = SEGMENT_KEY,
    thresholds: Evidence = DEFAULT_EVIDENCE,
) -> DataFrame:
    """Return day counts and estimates for every group. Groups below ``thresholds`` have null estimates."""
    return rounded_estimates(daily_df, keys, thresholds).select(
        *keys, "n_obs", "promo_days", "elasticity", "r_squared"
    )


def estimate_elasticity(
    daily_df: DataFrame,
    keys: Sequence[str] = SEGMENT_KEY,
    thresholds: Evidence = DEFAULT_EVIDENCE,
) -> DataFrame:
    """Return ``elasticity, n_obs, r_squared`` for each group that meets the sample size thresholds."""
    estimates = rounded_estimates(daily_df, keys, thresholds).where(thresholds.suffices)
    return estimates.select(*keys, "elasticity", "n_obs", "r_squared")


def elasticity_intervals(
    daily_df: DataFrame,
    keys: Sequence[str] = SEGMENT_KEY,
    thresholds: Evidence = DEFAULT_EVIDENCE,
) -> DataFrame:
    """Return each elasticity with its standard error, 95% confidence interval and a flag for ``ci_low > 0``."""
    margin = Z_SCORE_95 * col("std_error")
    low = col("elasticity") - margin
    high = col("elasticity") + margin
    estimates = rounded_estimates(daily_df, keys, thresholds).where(thresholds.suffices)
    return estimates.select(*keys, "elasticity", "n_obs", "std_error").withColumns(
        {
            "ci_low": low,
            "ci_high": high,
            "clearly_positive": coalesce(low > 0, lit(False)),
        }
    )


def date_span(df: DataFrame) -> DateSpan:
    """Return the earliest and latest dates in ``df``, or ``(None, None)`` if it has no dates."""
    return tuple(df.agg(F.min("date"), F.max("date")).first())


def rolling_elasticity(
    daily_df: DataFrame,
    date_range: DateSpan,
    window_days: int = 182,
    step_days: int = 28,
    keys: Sequence[str] = SEGMENT_KEY,
    thresholds: Evidence = DEFAULT_EVIDENCE,
) -> DataFrame:
    """Estimate elasticity over sliding windows fully within ``date_range``, stepping back from its end date.

    Each segment-day row is exploded into the few windows that contain it, which avoids a range join.
    """
    start, end = map(date_literal, date_range)
    age_days = datediff(end, "date")
    min_step = greatest(ceil((age_days - window_days + 1) / step_days), lit(0))
    max_step = floor(
        least(age_days, datediff(end, start) - window_days + 1) / step_days
    )
    exploded = daily_df.withColumn(
        "steps_back", explode(when(min_step <= max_step, sequence(min_step, max_step)))
    )
    windowed = exploded.withColumn(
        "window_end", date_sub(end, (col("steps_back") * step_days).cast("int"))
    )
    return estimate_elasticity(windowed, [*keys, "window_end"], thresholds)


def elasticity_holdout(
    daily_holdout: Holdout,
    keys: Sequence[str] = SEGMENT_KEY,
    thresholds: Evidence = DEFAULT_EVIDENCE,
) -> DataFrame:
    """Fit each segment on the training days and compare its validation MAE with a training-mean baseline."""
    regressions = fit_linear_regressions(daily_holdout.train, keys).where(
        thresholds.suffices
    )
    baseline_error = col("mean_log_demand") - col("log_demand")
    model_error = baseline_error + col("slope") * (col("promo_rate") - col("mean_rate"))
    return (
        daily_holdout.validation.join(regressions, list(keys))
        .groupBy(*keys)
        .agg(
            F.max("n_obs").alias("n_train"),
            count("*").alias("n_validation"),
            F.max("slope").alias("slope"),
            avg(F.abs(model_error)).alias("model_mae"),
            avg(F.abs(baseline_error)).alias("flat_mae"),
        )
    )
