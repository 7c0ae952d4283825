"""Recursive multi-step forecasting, where each ridge prediction is fed back as the sales input to later steps.

Spark computes the part of each forecast that is independent of earlier sales, trims each series' history to the
lookback window, and sorts the series. The remaining recurrence cannot be expressed as a window function because
it clips at zero and uses a standard deviation. It runs in NumPy, vectorised across all series in an Arrow batch.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit

from tillcast.columns import (
    SALE_COLUMNS,
    SALE_SCHEMA,
    SALES_FEATURES,
    SERIES_KEY,
    SERIES_ORDER,
    TARGET,
)
from tillcast.models.base import PREDICTION
from tillcast.models.ridge import Ridge
from tillcast.operators.history import DEFAULT_LOOKBACK, latest_rows
from tillcast.operators.holdout import Holdout
from tillcast.operators.ordered import (
    CHUNK,
    CHUNK_ROWS,
    split_skewed_keys,
    with_running_total,
)
from tillcast.sources.storage import materialize, scratch_scope

LOOKBACK_ROWS = DEFAULT_LOOKBACK.reach
# Identifies a run: a whole series, or one chunk of a very long one, that a single task forecasts sequentially.
CHUNK_KEYS = [*SERIES_KEY, CHUNK]
FORECAST_SCHEMA = f"{SALE_SCHEMA}, step int, {CHUNK} int, {PREDICTION} double"
# Forecast differences within this relative tolerance are treated as floating-point noise.
CONVERGENCE_TOLERANCE = 1e-12


def _sales_features(recent_sales: np.ndarray) -> np.ndarray:
    """Compute ``SALES_FEATURES`` per row of ``recent_sales`` (newest first, NaN for unknown or missing sales)."""
    is_known = ~np.isnan(recent_sales)
    units = np.where(is_known, recent_sales, 0.0)
    counts = is_known.cumsum(axis=1)
    means = units.cumsum(axis=1) / np.maximum(counts, 1)

    def compute_stddev(n: int) -> np.ndarray:
        sum_squares = ((units[:, :n] - means[:, n - 1 : n]) ** 2).sum(
            axis=1, where=is_known[:, :n]
        )
        return np.sqrt(sum_squares / np.maximum(counts[:, n - 1] - 1, 1))

    return np.array(
        [
            *(units[:, n - 1] for n in DEFAULT_LOOKBACK.lags),
            *(means[:, n - 1] for n in DEFAULT_LOOKBACK.means),
            *map(compute_stddev, DEFAULT_LOOKBACK.deviations),
        ]
    )


def _forecast_pending_rows(rows: np.ndarray, slopes: Sequence[float]) -> None:
    """Overwrite the sales of the pending rows with their forecasts, in place.

    ``rows`` must be sorted by run and time, and the first ``LOOKBACK_ROWS`` rows must not be pending.
    """
    units, pending = rows[TARGET], rows["pending"]
    continues_run = np.append(False, rows[CHUNK_KEYS][1:] == rows[CHUNK_KEYS][:-1])
    run_ids = np.cumsum(~continues_run)
    follows_pending = continues_run & np.roll(pending, 1)
    has_next = np.roll(continues_run, -1)

    # Start at the first pending row of each run, then advance all runs by one row per iteration.
    row_idx = np.flatnonzero(pending & ~follows_pending)
    while len(row_idx):
        lag_idx = row_idx[:, None] - np.arange(1, LOOKBACK_ROWS + 1)
        recent_sales = np.where(
            run_ids[lag_idx] == run_ids[row_idx, None], units[lag_idx], np.nan
        )
        units[row_idx] = np.maximum(
            rows["fixed_part"][row_idx] + np.dot(slopes, _sales_features(recent_sales)),
            0,
        )
        row_idx = row_idx[has_next[row_idx]] + 1
    pending[:] = False


def _forecast_partition(
    batches: Iterator[pa.RecordBatch], slopes: Sequence[float]
) -> Iterator[pa.RecordBatch]:
    """Forecast each batch in order, carrying over lookback rows for runs that cross a batch boundary."""
    columns = [*CHUNK_KEYS, TARGET, "fixed_part", "pending"]
    lookback_buffer = None
    for batch in filter(len, batches):
        batch_rows = np.rec.fromarrays(
            [batch[name].to_numpy(zero_copy_only=False) for name in columns],
            names=columns,
        )
        if lookback_buffer is None:
            lookback_buffer = np.zeros(LOOKBACK_ROWS, batch_rows.dtype)
            lookback_buffer[TARGET] = np.nan
        rows = np.concatenate([lookback_buffer, batch_rows])
        _forecast_pending_rows(rows, slopes)
        lookback_buffer = rows[-LOOKBACK_ROWS:]
        forecasts = pa.array(rows[TARGET][LOOKBACK_ROWS:], from_pandas=True)
        yield batch.select([*SALE_COLUMNS, "step", CHUNK]).append_column(
            PREDICTION, forecasts
        ).filter(batch["pending"])


def _forecast_runs(
    pending: DataFrame, known: DataFrame, slopes: Sequence[float]
) -> DataFrame:
    """Forecast the ``pending`` rows of each run from the preceding ``known`` rows."""
    return (
        pending.withColumn("pending", lit(True))
        .unionByName(known.withColumn("pending", lit(False)), allowMissingColumns=True)
        .repartition(*CHUNK_KEYS)
        .sortWithinPartitions(*CHUNK_KEYS, *SERIES_ORDER)
        .mapInArrow(
            lambda batches: _forecast_partition(batches, slopes), FORECAST_SCHEMA
        )
    )


def _converge_chunk_boundaries(
    pending: DataFrame, history: DataFrame, slopes: Sequence[float]
) -> DataFrame:
    """Compute the seed rows for each chunk after the first: the last forecasts of the preceding chunk.

    Each iteration recomputes only the chunks whose seeds changed and stores only their trailing rows. After n
    iterations the first n chunks are exact, so the loop always converges to the sequential result. Two iterations
    are usually enough, because the effect of the seeds decays long before the end of a chunk.
    """
    new, old = col(TARGET), col("assumed")
    has_converged = new.eqNullSafe(old) | (
        F.abs(new - old) <= CONVERGENCE_TOLERANCE * (1 + least(new, old))
    )
    with scratch_scope(pending.sparkSession) as materialize_result:
        pending = materialize(pending, "long-series")
        chunks = stale = materialize(pending.select(*CHUNK_KEYS).distinct(), "chunks")
        seeds = materialize(history.join(chunks, CHUNK_KEYS, "left_semi"), "seams")
        while not stale.isEmpty():
            forecasts = _forecast_runs(
                pending.join(stale, CHUNK_KEYS, "left_semi"), seeds, slopes
            )
            shifted = forecasts.withColumns(
                {TARGET: col(PREDICTION), CHUNK: col(CHUNK) + 1}
            ).select(*SALE_COLUMNS, CHUNK)
            tails = materialize(
                latest_rows(shifted, LOOKBACK_ROWS, CHUNK_KEYS).join(
                    chunks, CHUNK_KEYS, "left_semi"
                ),
                "ends",
            )
            compared = tails.join(
                seeds.select("id", new.alias("assumed")), "id", "left"
            )
            stale = materialize(
                compared.where(~coalesce(has_converged, lit(False)))
                .select(*CHUNK_KEYS)
                .distinct(),
                "stale",
            )
            updated_seeds = tails.join(stale, CHUNK_KEYS, "left_semi")
            seeds = materialize(
                seeds.join(stale, CHUNK_KEYS, "left_anti").unionByName(updated_seeds),
                "seams",
            )
        return materialize_result(seeds.where(col(CHUNK) > 0), "seams")


def recursive_forecast(
    holdout: Holdout, ridge: Ridge, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Forecast all validation rows without using their actual sales. ``step`` numbers each series' rows from 1.

    All rows are forecast in one pass. Only the seed rows for the chunks of very long series are precomputed.
    """
    terms = {
        term.feature: term for term in ridge.terms if term.feature in SALES_FEATURES
    }
    slopes = [terms[name].slope if name in terms else 0.0 for name in SALES_FEATURES]
    fixed_part = ridge.linear_part(without=terms) - sum(
        term.slope * term.mean for term in terms.values()
    )

    pending = holdout.validation.select(*SALE_COLUMNS, fixed_part.alias("fixed_part"))
    pending = with_running_total(
        pending, SERIES_KEY, SERIES_ORDER, lit(1), "step", chunk_rows
    )
    pending = pending.withColumn("step", col("step").cast("int"))
    history = latest_rows(
        holdout.train.select(*SALE_COLUMNS), LOOKBACK_ROWS
    ).withColumn(CHUNK, lit(0))

    chunked = split_skewed_keys(
        pending, SERIES_KEY, SERIES_ORDER, LOOKBACK_ROWS, chunk_rows
    )
    if chunked is None:
        return _forecast_runs(pending.withColumn(CHUNK, lit(0)), history, slopes).drop(
            CHUNK
        )
    seeds = _converge_chunk_boundaries(chunked.dropna(subset=CHUNK), history, slopes)
    return _forecast_runs(
        chunked.fillna(0, [CHUNK]), history.unionByName(seeds), slopes
    ).drop(CHUNK)
