"""Repartitioning helpers that scale partition count with row count, so each task's sort or aggregation fits in memory."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

TASK_ROWS = 1_000_000
SAMPLES_PER_TASK = 1_000
SAMPLE_SEED = 17


def task_count(n_rows: float, multiple_of: int) -> int:
    """Return the smallest task count divisible by ``multiple_of`` that gives at most ``TASK_ROWS`` rows per task."""
    return multiple_of * max(1, math.ceil(n_rows / (multiple_of * TASK_ROWS)))


def fits_one_task(n_rows: float) -> bool:
    """Return whether the row count is small enough for a single task."""
    return n_rows <= TASK_ROWS


def estimate_key_sizes(
    df: DataFrame, keys: Sequence[str], fraction: float
) -> DataFrame:
    """Estimate ``n_rows`` per key by sampling ``fraction`` of the rows. Keys absent from the sample are omitted."""
    return (
        df.select(*keys)
        .sample(fraction, SAMPLE_SEED)
        .groupBy(*keys)
        .agg((count("*") / fraction).alias("n_rows"))
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key's estimated row count exceeds a quarter of ``TASK_ROWS``."""
    sizes = estimate_key_sizes(df, keys, min(1.0, SAMPLES_PER_TASK / TASK_ROWS))
    return not sizes.where(col("n_rows") > TASK_ROWS / 4).isEmpty()


def repartition_by_size(df: DataFrame, keys: Sequence[str], n_rows: float) -> DataFrame:
    """Repartition by ``keys``, sized for about ``n_rows`` rows. Windows or groupings on them need no further shuffle.

    Input that fits in one task is returned unchanged.
    """
    if fits_one_task(n_rows):
        return df
    return df.repartition(
        task_count(n_rows, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def repartition_for_grouping(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``repartition_by_size`` before a grouping or per-key limit with too many keys to combine map-side.

    If there is a hot key, partition by all columns instead, so its rows are partially aggregated across tasks first.
    """
    n_rows = df.count()
    return repartition_by_size(
        df, df.columns if n_rows > TASK_ROWS and has_hot_key(df, keys) else keys, n_rows
    )
