"""Null imputation for daily time series.

Both operators expect at most one row per key and date, so window size is bounded by the number of calendar
days. They look ahead using a second running window in descending order, because Spark would recompute an
unbounded following frame for every row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    last,
    row_number,
    struct,
    try_divide,
    when,
)


def _nearest_non_null(value: Column, keys: Sequence[str]) -> tuple[Column, Column]:
    """Return the last non-null ``value`` at or before each row, and the first at or after it."""
    window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_non_null = last(value, ignorenulls=True)
    return last_non_null.over(window.orderBy("date")), last_non_null.over(
        window.orderBy(desc("date"))
    )


def forward_backward_fill(
    df: DataFrame, column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill nulls, then backward-fill any leading nulls."""
    return df.withColumn(column, coalesce(*_nearest_non_null(col(column), keys)))


def interpolate_gaps(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolate nulls by row position, not date. Leading and trailing nulls take the nearest value.

    Adds a ``was_missing`` flag. An all-null series stays null.
    """
    value = col(column).cast("double")
    position = col("_position")
    point = when(value.isNotNull(), struct(position.alias("at"), value.alias("value")))
    prev_point, next_point = _nearest_non_null(point, keys)
    windowed_df = df.withColumn(
        "_position", row_number().over(Window.partitionBy(*keys).orderBy("date"))
    ).withColumns({"_before": prev_point, "_after": next_point})

    before, after = col("_before"), col("_after")
    delta = try_divide(
        (after["value"] - before["value"]) * (position - before["at"]),
        after["at"] - before["at"],
    )
    filled = coalesce(value, before["value"] + delta, before["value"], after["value"])
    return windowed_df.withColumns(
        {column: filled, "was_missing": value.isNull()}
    ).drop("_position", "_before", "_after")
