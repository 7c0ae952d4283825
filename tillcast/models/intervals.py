"""Prediction intervals, so that inventory planning can account for forecast uncertainty."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    log2,
    percentile_approx,
)

from tillcast.columns import TARGET
from tillcast.functions.sales import clip_at_zero
from tillcast.models.base import with_known_sales
from tillcast.models.ridge import Ridge
from tillcast.operators.enrich import look_up
from tillcast.sources.storage import materialize

COVERAGE = 0.8
BANDS_PER_DOUBLING = 4
MIN_BAND_ROWS = 100
QUANTILE_ACCURACY = 1_000
BAND_KEYS = ["_band", "onpromotion"]


def _with_band(df: DataFrame, ridge: Ridge) -> DataFrame:
    level = 1 + col("_expected")
    predictions = ridge.predict(df, "_expected").fillna(0, ["_expected"])
    return predictions.withColumns(
        {"_level": level, "_band": floor(log2(level) * BANDS_PER_DOUBLING)}
    )


@dataclass(frozen=True)
class IntervalModel:
    """Conditional sales quantiles estimated from the residuals of a ridge forecast.

    Sales have higher variance and skewness for best sellers and promoted items, so training rows are binned into
    bands by forecast level and promotion flag, and relative error quantiles are computed per band. Sparse or
    unseen bands fall back to the overall quantiles. If there are no known sales to train on, both bounds are 0.
    """

    ridge: Ridge
    bands: DataFrame
    overall: Sequence[float]

    @classmethod
    def fit(
        cls, train: DataFrame, features: Sequence[str], coverage: float = COVERAGE
    ) -> "IntervalModel":
        """Fit equal-tailed intervals that contain a ``coverage`` fraction of the known sales."""
        if not 0 < coverage < 1:
            raise ValueError(f"Coverage lies strictly between 0 and 1, not {coverage}.")
        ridge = Ridge.fit(train, features)
        tail_prob = (1 - coverage) / 2
        quantiles = materialize(
            _with_band(with_known_sales(train), ridge)
            .select(
                *BAND_KEYS,
                ((col(TARGET) - col("_expected")) / col("_level")).alias("error"),
            )
            .groupingSets([BAND_KEYS, []], *BAND_KEYS)
            .agg(
                count("*").alias("n"),
                percentile_approx(
                    "error", [tail_prob, 1 - tail_prob], QUANTILE_ACCURACY
                ).alias("_errors"),
            ),
            "interval-bands",
        )
        overall = quantiles.where(col("_band").isNull()).first()
        bands = quantiles.where(col("n") >= MIN_BAND_ROWS).drop("n")
        return cls(ridge, bands, overall["_errors"] if overall else [0.0, 0.0])

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``low`` and ``high`` bounds of each row's prediction interval."""
        bounds = {
            name: col("_expected")
            + col("_level") * coalesce(get("_errors", i), lit(self.overall[i]))
            for i, name in enumerate(["low", "high"])
        }
        banded = look_up(_with_band(df, self.ridge), self.bands, BAND_KEYS)
        return banded.select(
            *df.columns,
            *(clip_at_zero(bound).alias(name) for name, bound in bounds.items()),
        )
