"""Estimate the promotion effect per product family with two-way (series and date) fixed effects.

The model is ``ln(units) = effect * promoted + a(series) + b(date)``. There can be billions of series but
relatively few dates, so the series fixed effects are eliminated locally by demeaning each series. This leaves
normal equations in the date fixed effects only, which are additive over any partitioning of the series.
Blocks of series are reduced in parallel, their equations are summed by tree aggregation, and one small
system per family is solved exactly. No iterative passes over the sales are needed.

Each task holds one block of daily aggregates and a few square matrices over the family's trading days in memory.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    log,
    pmod,
    unix_date,
    xxhash64,
)

from tillcast.columns import SERIES_KEY, TARGET
from tillcast.sources.storage import materialize

BLOCKS_PER_CORE = 4
MIN_BLOCK_ROWS = 100_000
MAX_BLOCK_ROWS = 2_000_000
FAN_IN = 16
SERIES_PER_MATRIX = 2048
# Below this residual variation the promotion flag is nearly collinear with the fixed effects, so no effect is reported.
MIN_FLAG_VARIATION = 0.01

EQUATIONS_SCHEMA = (
    "family string, block bigint, n_obs bigint, n_series bigint, "
    "within array<double>, days array<int>, by_day binary, links binary"
)
EFFECT_SCHEMA = (
    "family string, n_obs bigint, n_series bigint, n_dates bigint, effect double"
)


@dataclass(frozen=True)
class DateEquations:
    """Normal equations for a set of complete series, with promotion flag x and log units y demeaned per series.

    ``within`` holds the sums of x*x and x*y, and ``by_day`` the sums of x and y for each of the sorted ``days``.
    ``links`` is the weighted adjacency matrix of days connected by shared series.
    """

    n_obs: int
    n_series: int
    within: np.ndarray
    days: np.ndarray
    by_day: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, cells: pa.Table) -> "DateEquations":
        """Build the equations from series-day aggregates with row count ``n`` and sums ``x``, ``y`` and ``xy``."""
        cells = cells.sort_by([(name, "ascending") for name in SERIES_KEY])
        store, item = (cells[name].to_numpy() for name in SERIES_KEY)
        n, x, y, xy = (cells[name].to_numpy() for name in ("n", "x", "y", "xy"))
        # Zero-based series and day indices for each cell.
        series_idx = np.cumsum(
            np.append(False, (store[1:] != store[:-1]) | (item[1:] != item[:-1]))
        )
        days, day_idx = np.unique(cells["day"].to_numpy(), return_inverse=True)

        series_sizes = np.bincount(series_idx, n)
        mean_x, mean_y = (
            (np.bincount(series_idx, total) / series_sizes)[series_idx]
            for total in (x, y)
        )
        within = np.array([np.sum(x - x * mean_x), np.sum(xy - x * mean_y)])
        by_day = np.column_stack(
            [np.bincount(day_idx, x - n * mean_x), np.bincount(day_idx, y - n * mean_y)]
        )

        # For each pair of days, a series contributes the product of its row counts on them, divided by its size.
        links = np.zeros((len(days), len(days)))
        for start in range(0, len(series_sizes), SERIES_PER_MATRIX):
            batch = slice(
                *np.searchsorted(series_idx, [start, start + SERIES_PER_MATRIX])
            )
            weights = np.zeros(
                (min(SERIES_PER_MATRIX, len(series_sizes) - start), len(days))
            )
            weights[series_idx[batch] - start, day_idx[batch]] = n[batch] / np.sqrt(
                series_sizes[series_idx[batch]]
            )
            links += weights.T @ weights
        return cls(int(n.sum()), len(series_sizes), within, days, by_day, links)

    def __add__(self, other: "DateEquations") -> "DateEquations":
        days = np.union1d(self.days, other.days)
        by_day = np.zeros((len(days), 2))
        links = np.zeros((len(days), len(days)))
        for equations in (self, other):
            day_idx = np.searchsorted(days, equations.days)
            by_day[day_idx] += equations.by_day
            links[np.ix_(day_idx, day_idx)] += equations.links
        return DateEquations(
            self.n_obs + other.n_obs,
            self.n_series + other.n_series,
            self.within + other.within,
            days,
            by_day,
            links,
        )

    def effect(self) -> float | None:
        """Return the coefficient of x after partialling out the date fixed effects."""
        adjacency = self.links - np.diag(self.links.diagonal())
        laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
        # Date effects are identified only up to a constant per connected component, so fix one day in each at 0.
        is_free = ~_mark_component_roots(adjacency > 0)
        date_effects = np.linalg.solve(
            laplacian[np.ix_(is_free, is_free)], self.by_day[is_free, 0]
        )
        xx, xy = self.within - date_effects @ self.by_day[is_free]
        return float(xy / xx) if xx >= MIN_FLAG_VARIATION else None

    def to_table(self, family: str, block: int) -> pa.Table:
        """Serialise the equations to a single-row table matching ``EQUATIONS_SCHEMA``."""
        scalars = {
            "family": family,
            "block": block,
            "n_obs": self.n_obs,
            "n_series": self.n_series,
        }
        matrices = {"by_day": self.by_day.tobytes(), "links": self.links.tobytes()}
        return pa.Table.from_pylist(
            [{**scalars, "within": self.within, "days": self.days, **matrices}]
        )

    @classmethod
    def total(cls, table: pa.Table) -> "DateEquations":
        """Deserialise and sum the equations in a table matching ``EQUATIONS_SCHEMA``."""

        def parse_row(index: int) -> "DateEquations":
            row = table.slice(index, 1).to_pylist()[0]
            by_day, links = (
                np.frombuffer(row[name]).reshape(len(row["days"]), -1)
                for name in ("by_day", "links")
            )
            days = np.array(row["days"], dtype=np.int32)
            return cls(
                row["n_obs"],
                row["n_series"],
                np.array(row["within"]),
                days,
                by_day,
                links,
            )

        return reduce(cls.__add__, map(parse_row, range(len(table))))


def _mark_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return a boolean mask that selects one root node per connected component."""
    is_root = np.zeros(len(adjacency), dtype=bool)
    unvisited = np.ones(len(adjacency), dtype=bool)
    while unvisited.any():
        frontier = [unvisited.argmax()]
        is_root[frontier] = True
        while len(frontier):
            unvisited[frontier] = False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return is_root


def _reduce_block(key: tuple[pa.Scalar, ...], cells: pa.Table) -> pa.Table:
    return DateEquations.of(cells).to_table(*(scalar.as_py() for scalar in key))


def _sum_blocks(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
    return DateEquations.total(blocks).to_table(*(scalar.as_py() for scalar in key))


def _solve_family(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
    equations = DateEquations.total(blocks)
    return pa.table(
        {
            "family": [key[0].as_py()],
            "n_obs": [equations.n_obs],
            "n_series": [equations.n_series],
            "n_dates": [len(equations.days)],
            "effect": pa.array([equations.effect()], pa.float64()),
        }
    )


def fixed_effects_elasticity(
    sales: DataFrame, products: DataFrame, block_rows: int | None = None
) -> DataFrame:
    """Return the promotion ``effect`` and sample sizes per product family, using cleaned sales with positive units.

    By default, blocks are sized for ``BLOCKS_PER_CORE`` blocks per core, within fixed row limits.
    """
    df = sales.where(col(TARGET) > 0)
    items = products.select("item_nbr", "family").dropna()
    sizes = (
        df.groupBy("item_nbr")
        .count()
        .join(items, "item_nbr")
        .groupBy("family")
        .agg(F.sum("count").alias("size"))
    )
    sizes = materialize(sizes, "family-sizes")
    total_rows, max_family_rows = (
        size or 0 for size in sizes.agg(F.sum("size"), F.max("size")).first()
    )
    if block_rows is None:
        target_rows = total_rows // (
            BLOCKS_PER_CORE * sales.sparkSession.sparkContext.defaultParallelism
        )
        block_rows = min(max(target_rows, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS)

    promo_flag = col("onpromotion")
    log_units = log(TARGET)
    cells = (
        df.groupBy(*SERIES_KEY, unix_date("date").alias("day"))
        .agg(
            count("*").alias("n"),
            F.sum(promo_flag).alias("x"),
            F.sum(log_units).alias("y"),
            F.sum(promo_flag * log_units).alias("xy"),
        )
        .join(items, "item_nbr")
        .join(sizes, "family")
        .withColumn(
            "block", pmod(xxhash64(*SERIES_KEY), ceil(col("size") / block_rows))
        )
        .drop("size")
    )
    equations = cells.groupBy("family", "block").applyInArrow(
        _reduce_block, EQUATIONS_SCHEMA
    )

    n_blocks = math.ceil(max_family_rows / block_rows)
    while n_blocks > FAN_IN:
        n_blocks = math.ceil(n_blocks / FAN_IN)
        grouped_blocks = equations.withColumn(
            "block", floor(col("block") / FAN_IN)
        ).groupBy("family", "block")
        equations = grouped_blocks.applyInArrow(_sum_blocks, EQUATIONS_SCHEMA)
    return equations.groupBy("family").applyInArrow(_solve_family, EFFECT_SCHEMA)
