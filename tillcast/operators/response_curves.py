"""Isotonic regression of demand on promotion rate, for segments where a linear model fits poorly."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    exp,
    get,
    posexplode,
    sort_array,
    struct,
    when,
)

from tillcast.columns import SEGMENT_KEY
from tillcast.operators.elasticity import DEFAULT_EVIDENCE, Evidence


def isotonic_fit(values: Sequence[float], weights: Sequence[float]) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit to ``values``, using pool adjacent violators (PAVA)."""
    block_means = []
    block_weights = []
    block_sizes = []
    for mean, weight in zip(values, weights, strict=True):
        size = 1
        while block_means and block_means[-1] > mean:
            prev_weight = block_weights.pop()
            mean = (block_means.pop() * prev_weight + mean * weight) / (
                prev_weight + weight
            )
            weight += prev_weight
            size += block_sizes.pop()
        block_means.append(mean)
        block_weights.append(weight)
        block_sizes.append(size)
    return np.repeat(block_means, block_sizes)


def _fit_curves(values: pa.Array, weights: pa.Array) -> pa.Array:
    return pa.array(
        map(isotonic_fit, values.to_pylist(), weights.to_pylist()),
        pa.list_(pa.float64()),
    )


def isotonic_response(
    daily_demand: DataFrame,
    keys: Sequence[str] = SEGMENT_KEY,
    evidence: Evidence = DEFAULT_EVIDENCE,
) -> DataFrame:
    """Return fitted log demand and lift over the lowest promotion rate, per segment and distinct rate.

    MLlib's isotonic regression fits one curve per job. This instead aggregates each segment to one point per
    rate (at most one per calendar day) and fits all curves in a single stage.
    """
    points = daily_demand.groupBy(*keys, "promo_rate").agg(
        count("*").alias("n_days"), avg("log_demand").alias("log_demand")
    )
    curves = (
        points.groupBy(*keys)
        .agg(
            F.sum("n_days").alias("n_obs"),
            F.sum(when(col("promo_rate") > 0, col("n_days")).otherwise(0)).alias(
                "promo_days"
            ),
            sort_array(
                collect_list(struct("promo_rate", "n_days", "log_demand"))
            ).alias("points"),
        )
        .where(evidence.suffices)
        .withColumn(
            "fitted",
            arrow_udf(_fit_curves, "array<double>")(
                "points.log_demand", "points.n_days"
            ),
        )
    )
    fitted = get("fitted", col("index"))
    return curves.select(
        *keys, "fitted", posexplode("points").alias("index", "point")
    ).select(
        *keys,
        (col("index") + 1).alias("position"),
        "point.promo_rate",
        "point.n_days",
        fitted.alias("fitted_log_demand"),
        exp(fitted - get("fitted", 0)).alias("lift_x"),
    )
