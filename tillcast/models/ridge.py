"""Ridge regression on standardised features, solved in closed form from a single pass over the data."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.columns import TARGET
from tillcast.functions.linear import linear_predictor
from tillcast.functions.sales import clip_at_zero
from tillcast.models.base import PREDICTION, Forecaster, with_known_sales
from tillcast.models.moments import Moments, table_moments
from tillcast.sources.storage import local_table

ALPHA = 1.0


class Term(NamedTuple):
    """A feature's contribution to the forecast: ``weight * (value - mean) / scale``."""

    feature: str
    mean: float
    scale: float
    weight: float

    @property
    def slope(self) -> float:
        """The change in the forecast per unit of the raw feature."""
        return self.weight / self.scale


@dataclass(frozen=True)
class Ridge(Forecaster):
    """Linear model that minimises the sum of squared errors plus ``alpha`` times the sum of squared weights.

    The intercept is not penalised, and is None if there was no training data. The penalty stabilises the weights
    of the lag and rolling features, which are highly collinear.
    """

    intercept: float | None
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls, train: DataFrame, features: Sequence[str], alpha: float = ALPHA
    ) -> "Ridge":
        """Fit on all rows with known sales."""
        return cls.solve(
            table_moments(with_known_sales(train), [*features, TARGET]), features, alpha
        )

    @classmethod
    def solve(
        cls, moments: Moments | None, features: Sequence[str], alpha: float = ALPHA
    ) -> "Ridge":
        """Fit from precomputed moments whose columns are the features followed by the target."""
        if alpha <= 0:
            raise ValueError(f"The ridge penalty must be positive, not {alpha}.")
        if moments is None:
            return cls(None, ())
        mean = moments.mean[:-1]
        scale = moments.scale[:-1]
        gram = moments.scatter[:-1, :-1] / np.outer(scale, scale)
        weights = np.linalg.solve(
            gram + alpha * np.eye(len(scale)), moments.scatter[:-1, -1] / scale
        )
        return cls(
            float(moments.mean[-1]),
            tuple(map(Term, features, mean.tolist(), scale.tolist(), weights.tolist())),
        )

    def adapted_to(
        self,
        moments: Moments | None,
        trainable_features: Collection[str],
        prior_rows: float,
    ) -> "Ridge":
        """Refit the intercept and ``trainable_features`` weights on new data, with an L2 penalty on the changes.

        With standardised features each row contributes a weight of about 1, so ``prior_rows`` is the effective
        sample size of the prior. This model's means and scales are reused.
        """
        if moments is None:
            return self
        mean, scale, weights = np.array(
            [(term.mean, term.scale, term.weight) for term in self.terms]
        ).T
        weights = np.append(weights, self.intercept)
        offset = np.append((moments.mean[:-1] - mean) / scale, 1.0)
        gram = np.pad(
            moments.scatter[:-1, :-1] / np.outer(scale, scale), (0, 1)
        ) + moments.n * np.outer(offset, offset)
        xty = (
            np.append(moments.scatter[:-1, -1] / scale, 0.0)
            + moments.n * offset * moments.mean[-1]
        )

        is_trainable = np.array(
            [*(term.feature in trainable_features for term in self.terms), True]
        )
        penalised_gram = gram[np.ix_(is_trainable, is_trainable)] + prior_rows * np.eye(
            is_trainable.sum()
        )
        weights[is_trainable] += np.linalg.solve(
            penalised_gram, (xty - gram @ weights)[is_trainable]
        )
        *new_weights, intercept = weights.tolist()
        return Ridge(
            intercept,
            tuple(
                term._replace(weight=w)
                for term, w in zip(self.terms, new_weights, strict=True)
            ),
        )

    def linear_part(self, without: Collection[str] = ()) -> Column:
        """Return the linear predictor, excluding the features in ``without``. The result can be negative."""
        terms = [
            (term.feature, term.mean, term.slope)
            for term in self.terms
            if term.feature not in without
        ]
        return linear_predictor(self.intercept, terms)

    def predict(self, df: DataFrame, column: str = PREDICTION) -> DataFrame:
        return df.withColumn(column, self.linear_part()).withColumn(
            column, clip_at_zero(col(column))
        )

    @classmethod
    def from_description(cls, weights_df: DataFrame) -> "Ridge":
        """Reconstruct a model from the output of ``describe``."""
        rows = sorted(
            weights_df.select("term", "mean", "scale", "weight").collect(),
            key=lambda row: row.term,
        )
        intercept = next((row.weight for row in rows if row.scale is None), None)
        return cls(
            intercept, tuple(Term(*row) for row in rows if row.scale is not None)
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one ``term, mean, scale, weight`` row per feature, plus one for the intercept."""
        rows = (
            []
            if self.intercept is None
            else [*self.terms, ("intercept", None, None, self.intercept)]
        )
        return local_table(
            spark, rows, "term string, mean double, scale double, weight double"
        )
