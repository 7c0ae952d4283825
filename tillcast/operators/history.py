"""Lag and rolling features per store and item. The current row is always excluded to prevent target leakage."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    dense_rank,
    desc,
    explode,
    get,
    lead,
    lit,
    sequence,
    size,
    sqrt,
    stddev_samp,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from tillcast.columns import SERIES_KEY, SERIES_ORDER, TARGET
from tillcast.functions.sales import total_units
from tillcast.operators.ordered import with_trailing_columns


def _or_zero(value: Column) -> Column:
    return coalesce(value, lit(0))


@dataclass(frozen=True)
class Lookback:
    """Lag offsets and rolling window sizes. Each value is also a column suffix, as in ``rolling_mean_28``."""

    lags: tuple[int, ...] = (1, 7, 14, 28)
    means: tuple[int, ...] = (7, 28)
    deviations: tuple[int, ...] = (7,)
    promotions: tuple[int, ...] = (7,)

    @property
    def reach(self) -> int:
        """The maximum lookback across all features."""
        return max(self.lags + self.means + self.deviations + self.promotions)

    def by_rows(self, window: WindowSpec) -> dict[str, Column]:
        """Build feature expressions over the preceding rows of ``window``, using 0 where history is insufficient."""

        def trailing_window(n: int) -> WindowSpec:
            return window.rowsBetween(-n, -1)

        features = {f"lag_{n}": F.lag(TARGET, n).over(window) for n in self.lags}
        features |= {
            f"rolling_mean_{n}": avg(TARGET).over(trailing_window(n))
            for n in self.means
        }
        features |= {
            f"rolling_std_{n}": stddev_samp(TARGET).over(trailing_window(n))
            for n in self.deviations
        }
        features |= {
            f"promo_lag_{n}": F.max("onpromotion").over(trailing_window(n))
            for n in self.promotions
        }
        return {name: _or_zero(value) for name, value in features.items()}

    def by_arrays(self, table: pa.Table, row_idx: np.ndarray) -> dict[str, np.ndarray]:
        """Compute ``by_rows`` with NumPy on a sorted table. ``row_idx`` is each row's zero-based index in its series.

        Sums accumulate from the oldest row and standard deviations use Welford's algorithm, to match Spark's rounding.
        """

        def build_lags(name: str, max_lag: int) -> list[tuple[np.ndarray, np.ndarray]]:
            """Return (values, mask) for lags ``max_lag`` down to 0. Masks select non-null values in the same series."""
            values = np.pad(table[name].fill_null(0).to_numpy(), (max_lag, 0))
            is_valid = np.pad(table[name].is_valid().to_numpy(), (max_lag, 0))
            spans = (slice(start, start + len(table)) for start in range(max_lag + 1))
            return [
                (values[span], is_valid[span] & (row_idx >= max_lag - span.start))
                for span in spans
            ]

        sales_lags = build_lags(TARGET, self.reach)
        promo_lags = build_lags("onpromotion", max(self.promotions, default=0))

        def lag(n: int) -> np.ndarray:
            units, is_valid = sales_lags[-n - 1]
            return np.where(is_valid, units, 0.0)

        def rolling_mean(n: int) -> np.ndarray:
            total = np.zeros(len(table))
            count = np.zeros(len(table), np.int32)
            for units, is_valid in sales_lags[-n - 1 : -1]:
                np.add(total, units, out=total, where=is_valid)
                count += is_valid
            return total / count.clip(1)

        def rolling_std(n: int) -> np.ndarray:
            count, mean, m2 = np.zeros((3, len(table)))
            for units, is_valid in sales_lags[-n - 1 : -1]:
                count += is_valid
                delta = np.where(is_valid, units - mean, 0.0)
                mean_update = delta / count.clip(1)
                mean += mean_update
                m2 += delta * (delta - mean_update)
            return np.where(count > 1, np.sqrt(m2 / (count - 1).clip(1)), 0.0)

        def rolling_promo_max(n: int) -> np.ndarray:
            max_flag = np.full(len(table), np.iinfo(np.int32).min, np.int32)
            has_value = np.zeros(len(table), bool)
            for flag, is_valid in promo_lags[-n - 1 : -1]:
                np.maximum(max_flag, flag, out=max_flag, where=is_valid)
                has_value |= is_valid
            return max_flag * has_value

        with np.errstate(invalid="ignore", over="ignore"):
            features = {f"lag_{n}": lag(n) for n in self.lags}
            features |= {f"rolling_mean_{n}": rolling_mean(n) for n in self.means}
            features |= {f"rolling_std_{n}": rolling_std(n) for n in self.deviations}
            return features | {
                f"promo_lag_{n}": rolling_promo_max(n) for n in self.promotions
            }

    def by_days(self, window: WindowSpec) -> dict[str, Column]:
        """Build feature expressions over the preceding calendar days. ``window`` must be ordered by day number.

        Missing days count as zero sales.
        """

        def trailing_window(n: int) -> WindowSpec:
            return window.rangeBetween(-n, -1)

        def rolling_std(n: int) -> Column:
            n_observed, mean, variance = (
                agg(TARGET).over(trailing_window(n)) for agg in (F.count, avg, var_pop)
            )
            # Sum of squares within the observed days, plus the between-group term for observed and zero-filled days.
            return sqrt(
                n_observed * (variance + mean * mean * (n - n_observed) / n) / (n - 1)
            )

        features = {
            f"lag_{n}": F.sum(TARGET).over(window.rangeBetween(-n, -n))
            for n in self.lags
        }
        features |= {
            f"rolling_mean_{n}": F.sum(TARGET).over(trailing_window(n)) / n
            for n in self.means
        }
        features |= {f"rolling_std_{n}": rolling_std(n) for n in self.deviations}
        features |= {
            f"promo_lag_{n}": F.max("onpromotion").over(trailing_window(n))
            for n in self.promotions
        }
        return {name: _or_zero(value) for name, value in features.items()}

    def for_next_row(self, recent_rows: Column) -> dict[str, Column]:
        """Build feature expressions for the next row of a series from an array of its latest rows, newest first."""

        def get_units(n: int) -> Column:
            return array_compact(F.slice(recent_rows[TARGET], 1, n))

        def rolling_mean(n: int) -> Column:
            return try_divide(
                aggregate(get_units(n), lit(0.0), lambda acc, x: acc + x),
                size(get_units(n)),
            )

        def rolling_std(n: int) -> Column:
            m2 = aggregate(
                get_units(n), lit(0.0), lambda acc, x: acc + (x - rolling_mean(n)) ** 2
            )
            return when(
                array_max(get_units(n)) > array_min(get_units(n)),
                sqrt(m2 / (size(get_units(n)) - 1)),
            )

        features = {f"lag_{n}": get(recent_rows[TARGET], n - 1) for n in self.lags}
        features |= {f"rolling_mean_{n}": rolling_mean(n) for n in self.means}
        features |= {f"rolling_std_{n}": rolling_std(n) for n in self.deviations}
        features |= {
            f"promo_lag_{n}": array_max(F.slice(recent_rows["onpromotion"], 1, n))
            for n in self.promotions
        }
        return {name: _or_zero(value) for name, value in features.items()}


DEFAULT_LOOKBACK = Lookback()


def add_history_features(
    sales: DataFrame,
    lookback: Lookback = DEFAULT_LOOKBACK,
    keys: Sequence[str] = SERIES_KEY,
    order: Sequence[str] = SERIES_ORDER,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add row-based lags and rolling statistics, without filling date gaps or merging duplicate dates.

    All features share one shuffle and one sort. ``order`` must be unique within a series. ``sizes`` optionally
    provides the estimated row count of each series in an ``n_rows`` column.
    """
    has_cleaned_schema = {(TARGET, "double"), ("onpromotion", "int")} <= set(
        sales.dtypes
    )
    arrays = lookback.by_arrays if has_cleaned_schema else None
    return with_trailing_columns(
        sales, keys, order, lookback.reach, lookback.by_rows, sizes=sizes, arrays=arrays
    )


def latest_rows(
    sales: DataFrame, count: int, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the latest ``count`` sales per series. Multiple versions of the same sale count as one.

    Spark applies the limit within each partition first, so large series are truncated before the shuffle.
    """
    recency_rank = dense_rank().over(
        Window.partitionBy(*keys).orderBy(*map(desc, SERIES_ORDER))
    )
    return (
        sales.withColumn("_age", recency_rank).where(col("_age") <= count).drop("_age")
    )


def aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate cleaned sales to one row per store, item and date.

    This bounds the length of a series by the number of calendar days, regardless of duplicates in the input.
    """
    return sales.groupBy(*SERIES_KEY, "date").agg(
        total_units().alias(TARGET),
        F.max("onpromotion").alias("onpromotion"),
        F.count("*").alias("n_rows"),
    )


def calendar_day_features(
    sales: DataFrame, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return daily totals with features over calendar days, so ``lag_7`` is the same weekday even with date gaps."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("_day")
    daily_df = aggregate_daily_sales(sales).withColumn("_day", unix_date("date"))
    return daily_df.withColumns(lookback.by_days(window)).drop(
        "_day", "onpromotion", "n_rows"
    )


def dense_daily_panel(sales: DataFrame) -> DataFrame:
    """Return one row per series and calendar day from its first date to its last, zero-filling missing days."""
    next_date = lead("date").over(Window.partitionBy(*SERIES_KEY).orderBy("date"))
    daily_df = aggregate_daily_sales(sales).withColumn(
        "_gap", _or_zero(datediff(next_date, "date") - 1)
    )
    exploded_df = daily_df.withColumn("_offset", explode(sequence(lit(0), "_gap")))
    is_observed = col("_offset") == 0
    return exploded_df.select(
        *SERIES_KEY,
        date_add("date", "_offset").alias("date"),
        *(
            when(is_observed, col(name)).otherwise(0).alias(name)
            for name in (TARGET, "onpromotion", "n_rows")
        ),
    )
