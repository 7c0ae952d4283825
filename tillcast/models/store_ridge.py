"""Per-store linear demand models.

Training rows are never shuffled by store, since the data can be heavily skewed towards one store. A single scan
computes each store's moments, the small linear systems are solved on the executors, and the models are kept in
a DataFrame that is joined to the input at prediction time.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillcast.columns import TARGET
from tillcast.functions.linear import linear_predictor
from tillcast.functions.sales import clip_at_zero
from tillcast.models.base import PREDICTION, Forecaster, with_known_sales
from tillcast.models.moments import Moments, grouped_moments, merge_group_moments
from tillcast.models.ridge import ALPHA, Ridge
from tillcast.operators.enrich import look_up
from tillcast.sources.storage import materialize

MIN_STORE_ROWS = 100

# A store's forecast is intercept + sum(slopes[i] * (feature[i] - centre[i])).
MODEL_SCHEMA = "store_nbr bigint, model string, intercept double, centre array<double>, slopes array<double>"


def summarise_stores(
    train: DataFrame, features: Sequence[str], alpha: float = ALPHA
) -> tuple[DataFrame, Ridge]:
    """Return per-store moments of the rows with known sales, and the chain-wide model fitted on their total."""
    by_store = grouped_moments(
        with_known_sales(train), [*features, TARGET], col("store_nbr")
    )
    by_store = materialize(by_store, "store-moments")
    return by_store, Ridge.solve(
        Moments.from_row(merge_group_moments(by_store, lit(0)).first()), features, alpha
    )


def solve_group_models(
    moments_df: DataFrame, solve: Callable[[Mapping], Mapping]
) -> DataFrame:
    """Apply ``solve`` to each row of moments on the executors, producing ``MODEL_SCHEMA`` rows."""

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.RecordBatch.from_pylist([solve(row) for row in batch.to_pylist()])

    return materialize(
        moments_df.mapInArrow(solve_batches, MODEL_SCHEMA), "store-models"
    )


def model_row(store_nbr: int, level: str, model: Ridge) -> dict:
    """Serialise a model as a ``MODEL_SCHEMA`` row."""
    return {
        "store_nbr": store_nbr,
        "model": level,
        "intercept": model.intercept,
        "centre": [term.mean for term in model.terms],
        "slopes": [term.slope for term in model.terms],
    }


@dataclass(frozen=True)
class StoreModels(Forecaster):
    """Per-store models, with a chain-wide fallback for stores that have none.

    ``predict`` also adds a ``model`` column with the level of the model used: "store", "cluster" or "chain".
    """

    chain: Ridge
    by_store: DataFrame

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str],
        alpha: float = ALPHA,
        min_rows: int = MIN_STORE_ROWS,
    ) -> "StoreModels":
        """Fit a ridge model for each store with at least ``min_rows`` rows, standardising features per store."""
        moments_df, chain_model = summarise_stores(train, features, alpha)

        def solve_store(row: Mapping) -> dict:
            return model_row(
                row["group"],
                "store",
                Ridge.solve(Moments.from_row(row), features, alpha),
            )

        return cls(
            chain_model,
            solve_group_models(moments_df.where(col("n") >= min_rows), solve_store),
        )

    def predict(self, df: DataFrame, column: str = PREDICTION) -> DataFrame:
        terms = [
            (term.feature, f"centre[{i}]", f"slopes[{i}]")
            for i, term in enumerate(self.chain.terms)
        ]
        return (
            look_up(df, self.by_store, ["store_nbr"])
            .fillna("chain", ["model"])
            .withColumn(
                column,
                coalesce(
                    linear_predictor("intercept", terms), self.chain.linear_part()
                ),
            )
            .withColumn(column, clip_at_zero(col(column)))
            .drop("intercept", "centre", "slopes")
        )
