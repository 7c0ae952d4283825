"""Single-pass computation of column means and co-moments.

These are sufficient statistics for linear models and correlations, and they can be merged across groups, so
one scan covers every penalty, backtest fold and store. Each task pre-aggregates its rows one Arrow batch at a
time, so only a small matrix per task and group is shuffled, regardless of group size.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, spark_partition_id

from tillcast.functions.linear import feature_array, z_score
from tillcast.sources.storage import local_table

MOMENTS_SCHEMA = "group bigint, n bigint, mean array<double>, scatter array<double>"
MAX_OPEN_GROUPS = 4096
MERGE_BUCKETS = 256


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (sums of products of deviations from the means)."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        """Compute a matrix's moments. Shifting by the first row gives constant columns a scatter of exactly 0."""
        deviations = matrix - matrix[0]
        offset = deviations.mean(axis=0)
        deviations -= offset
        return cls(len(matrix), matrix[0] + offset, deviations.T @ deviations)

    @classmethod
    def from_row(cls, row: Mapping | None) -> "Moments | None":
        """Deserialise a ``MOMENTS_SCHEMA`` row, or return None if ``row`` is None."""
        if row is None:
            return None
        mean = np.array(row["mean"])
        return cls(row["n"], mean, np.reshape(row["scatter"], (len(mean), len(mean))))

    def __add__(self, other: "Moments") -> "Moments":
        """Merge moments using the Chan-Golub-LeVeque update, which avoids catastrophic cancellation."""
        n = self.n + other.n
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + between_scatter,
        )

    @property
    def scale(self) -> np.ndarray:
        """The population standard deviations, with 1 for a constant column."""
        stddev = np.sqrt(self.scatter.diagonal() / self.n)
        return np.where(stddev > 0, stddev, 1.0)


def _merge_moments_by_group(
    partials: Iterable[tuple[int, Moments]],
) -> Iterator[pa.RecordBatch]:
    """Merge partial moments by group, flushing early if the buffer would exceed ``MAX_OPEN_GROUPS``."""
    totals: dict[int, Moments] = {}

    def flush() -> pa.RecordBatch:
        rows = [
            {"group": g, "n": m.n, "mean": m.mean, "scatter": m.scatter.ravel()}
            for g, m in totals.items()
        ]
        totals.clear()
        return pa.RecordBatch.from_pylist(rows)

    for group, partial in partials:
        if group not in totals and len(totals) == MAX_OPEN_GROUPS:
            yield flush()
        totals[group] = totals[group] + partial if group in totals else partial
    if totals:
        yield flush()


def _as_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _summarise_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_partials() -> Iterator[tuple[int, Moments]]:
        for batch in filter(len, batches):
            groups = batch["group"].to_numpy()
            values = _as_matrix(batch["values"])
            order = np.argsort(groups, kind="stable")
            for row_indices in np.split(
                order, np.flatnonzero(np.diff(groups[order])) + 1
            ):
                yield int(groups[row_indices[0]]), Moments.of(values[row_indices])

    return _merge_moments_by_group(iter_partials())


def _merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_partials() -> Iterator[tuple[int, Moments]]:
        for batch in filter(len, batches):
            means = _as_matrix(batch["mean"])
            scatters = _as_matrix(batch["scatter"]).reshape(*means.shape, -1)
            moments = map(Moments, batch["n"].to_pylist(), means, scatters)
            yield from zip(batch["group"].to_pylist(), moments, strict=True)

    return _merge_moments_by_group(iter_partials())


def merge_group_moments(moments_df: DataFrame, group: Column) -> DataFrame:
    """Merge ``MOMENTS_SCHEMA`` rows into one row per ``group`` value, e.g. to roll stores up to clusters."""
    regrouped = moments_df.select(
        group.cast("bigint").alias("group"), "n", "mean", "scatter"
    )
    partitioned = regrouped.repartition("group").sortWithinPartitions("group")
    return partitioned.mapInArrow(_merge_summaries, MOMENTS_SCHEMA)


def _partial_moments(df: DataFrame, columns: Sequence[str], group: Column) -> DataFrame:
    """Compute per-task moments and merge them in ``MERGE_BUCKETS`` buckets to limit downstream fan-in."""
    return (
        df.select(
            group.cast("bigint").alias("group"), feature_array(columns).alias("values")
        )
        .mapInArrow(_summarise_rows, MOMENTS_SCHEMA)
        .repartition("group", pmod(spark_partition_id(), lit(MERGE_BUCKETS)))
        .mapInArrow(_merge_summaries, MOMENTS_SCHEMA)
    )


def grouped_moments(df: DataFrame, columns: Sequence[str], group: Column) -> DataFrame:
    """Return one ``MOMENTS_SCHEMA`` row per ``group``, a non-null integer key. Nulls in ``columns`` count as 0."""
    return merge_group_moments(_partial_moments(df, columns, group), col("group"))


def collect_grouped_moments(
    df: DataFrame, columns: Sequence[str], group: Column
) -> dict[int, Moments]:
    """Collect moments by ``group`` to the driver. Intended for a small, fixed number of groups, such as folds."""
    totals: dict[int, Moments] = {}
    for row in _partial_moments(df, columns, group).collect():
        partial = Moments.from_row(row)
        totals[row.group] = (
            totals[row.group] + partial if row.group in totals else partial
        )
    return totals


def table_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Return the moments of the whole DataFrame, or None if it is empty."""
    return collect_grouped_moments(df, columns, lit(0)).get(0)


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair, or null if either column is constant."""
    moments = table_moments(df, columns)

    def correlate(a: int, b: int) -> float | None:
        denominator = (
            np.sqrt(moments.scatter[a, a] * moments.scatter[b, b]) if moments else 0
        )
        return (
            float(np.clip(moments.scatter[a, b] / denominator, -1, 1))
            if denominator
            else None
        )

    n_rows = moments.n if moments else 0
    pairs = [
        (columns[a], columns[b], correlate(a, b), n_rows)
        for a, b in combinations(range(len(columns)), 2)
    ]
    schema = "feature_a string, feature_b string, correlation double, n_rows bigint"
    return local_table(df.sparkSession, pairs, schema)


def standardize(
    df: DataFrame, columns: Sequence[str], reference_df: DataFrame
) -> DataFrame:
    """Replace ``columns`` with z-scores using the mean and population standard deviation of ``reference_df``.

    The z-scores are null if ``reference_df`` is empty.
    """
    moments = table_moments(reference_df, columns)
    if moments is None:
        return df.withColumns(dict.fromkeys(columns, lit(None).cast("double")))
    statistics = zip(
        columns, moments.mean.tolist(), moments.scale.tolist(), strict=True
    )
    return df.withColumns(
        {name: z_score(name, mean, scale) for name, mean, scale in statistics}
    )
