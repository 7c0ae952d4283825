"""Time-based train/validation splits. A random split would leak validation dates into training."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, when

from tillcast.functions.dates import date_literal

VALIDATION_WEEKS = 8


@dataclass(frozen=True)
class Holdout:
    """A train/validation split by date. ``cutoff`` is the last training date, and is None only for empty input."""

    rows: DataFrame
    cutoff: datetime.date | None

    @classmethod
    def last_weeks(cls, df: DataFrame, weeks: int = VALIDATION_WEEKS) -> "Holdout":
        """Hold out the last ``weeks`` weeks of the DataFrame, using the same cutoff for every series."""
        if weeks < 1:
            raise ValueError(f"At least one week must be held out, not {weeks}.")
        return cls(df, df.agg(date_sub(F.max("date"), 7 * weeks)).first()[0])

    @property
    def is_train(self) -> Column:
        """Whether a row is dated on or before the cutoff."""
        return col("date") <= date_literal(self.cutoff)

    @property
    def train(self) -> DataFrame:
        """The rows up to and including the cutoff."""
        return self.rows.where(self.is_train)

    @property
    def validation(self) -> DataFrame:
        """The rows after the cutoff."""
        return self.rows.where(~self.is_train)

    def nested(self, weeks: int = VALIDATION_WEEKS) -> "Holdout":
        """Split the training set again, so that tuning does not use the validation set."""
        return Holdout(
            self.train, self.cutoff and self.cutoff - datetime.timedelta(weeks=weeks)
        )

    def labelled(self) -> DataFrame:
        """Return all rows with a ``split`` column set to "train" or "validation"."""
        return self.rows.withColumn(
            "split", when(self.is_train, "train").otherwise("validation")
        )

    def profile(self) -> DataFrame:
        """Return the first date, last date and row count of each non-empty split."""
        return (
            self.labelled()
            .groupBy("split")
            .agg(
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
                count("*").alias("n_rows"),
            )
        )
