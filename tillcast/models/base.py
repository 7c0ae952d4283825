"""Base class and shared helpers for forecasters."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillcast.columns import TARGET

PREDICTION = "prediction"


def with_known_sales(df: DataFrame) -> DataFrame:
    """Filter to rows with a non-null target, which can be used for training or evaluation."""
    return df.where(col(TARGET).isNotNull())


class Forecaster(ABC):
    """A fitted demand model."""

    uses_features = True

    @abstractmethod
    def predict(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add predicted units as ``output_col``: never negative, and never null unless there was no training data."""

    def importances(self) -> dict[str, float] | None:
        """Return normalized feature importances, or None if the model does not provide them."""
        return None
