"""Ordered window operations that stay parallel under key skew.

A standard window sorts all rows of a key in one task. These operators use a small sample to detect skewed keys
and split each into consecutive chunks, which become separate window partitions. The sample only determines
the chunk boundaries and does not affect the results. Without skewed keys, the plan falls back to a standard
window.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillcast.operators.partitions import (
    SAMPLE_SEED,
    fits_one_task,
    repartition_by_size,
    estimate_key_sizes,
)
from tillcast.sources.storage import materialize

CHUNK_ROWS = 25_000
MAX_CUTS = 100_000
MIN_SAMPLES_PER_CHUNK = 32
# Each key's chunk boundaries form a search tree with up to 2 ** NODE_BITS children per node.
NODE_BITS = 6

CHUNK = "_chunk"
KEY_HASH = "_key_hash"

KEY_TYPES = {"boolean", "tinyint", "smallint", "int", "bigint", "date", "string"}
ARROW_SAFE_TYPES = KEY_TYPES | {"float", "double"}
# With more columns, the cost of serialising to and from Python cancels out the gain from vectorisation.
MAX_ARROW_COLUMNS = 15
TrailingArrays = Callable[[pa.Table, np.ndarray], Mapping[str, np.ndarray]]


def split_skewed_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    min_rows: int = 0,
    chunk_rows: int = CHUNK_ROWS,
    sizes: DataFrame | None = None,
) -> DataFrame | None:
    """Split skewed keys by ``order`` into chunks of about ``chunk_rows`` rows, adding a zero-based ``_chunk`` index.

    The index is null for other keys. Returns None if no key fills two chunks. Every chunk except a key's last
    has at least ``min_rows`` rows. Chunks grow as needed to stay within about ``MAX_CUTS`` boundaries, which limits
    both the sample ranked by a single task and the broadcast boundary table. Pass ``sizes``, with the estimated
    ``n_rows`` per key, to avoid a scan.
    """
    return _split_and_count(df, keys, order, min_rows, chunk_rows, sizes)[0]


def _split_and_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    min_rows: int,
    chunk_rows: int,
    sizes: DataFrame | None,
) -> tuple[DataFrame | None, float]:
    """Return the result of ``split_skewed_keys`` and the estimated total row count."""
    samples_per_chunk = max(min_rows + 1, MIN_SAMPLES_PER_CHUNK)
    fraction = min(1.0, samples_per_chunk / chunk_rows)
    if sizes is None:
        sizes = estimate_key_sizes(df, keys, fraction)
    key_samples = F.round(col("n_rows") * fraction)
    skewed_key_samples = when(key_samples >= samples_per_chunk, key_samples)
    n_samples, max_key_samples, n_rows = sizes.agg(
        F.sum(skewed_key_samples), F.max(key_samples), F.sum("n_rows")
    ).first()
    if not n_samples or max_key_samples < 2 * samples_per_chunk:
        return None, n_rows or 0

    sample_df = df.select(*keys, *order).sample(
        fraction * min(1.0, MAX_CUTS * samples_per_chunk / n_samples), SAMPLE_SEED
    )
    boundaries = (
        sample_df.distinct()
        .withColumn(
            "_rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .where(col("_rank") % samples_per_chunk == 0)
        .select(
            *keys,
            (col("_rank") / samples_per_chunk).cast("int").alias("_number"),
            struct(*order).alias("_cut"),
        )
    )
    boundaries = materialize(boundaries, "cuts")
    max_boundaries = boundaries.agg(F.max("_number")).first()[0] or 1
    chunked_df = df.withColumn(CHUNK, lit(None).cast("int"))
    for low_bit in reversed(range(0, max_boundaries.bit_length(), NODE_BITS)):
        chunked_df = _refine_chunk_index(
            chunked_df, boundaries, keys, struct(*order), 1 << low_bit
        )
    return chunked_df, n_rows


def _refine_chunk_index(
    df: DataFrame,
    boundaries: DataFrame,
    keys: Sequence[str],
    value: Column,
    stride: int,
) -> DataFrame:
    """Resolve each row's chunk index to a multiple of ``stride`` by binary search in one node of the boundary tree."""
    boundary_idx = col("_number")
    node_width = stride << NODE_BITS
    n_passed = col("_passed")
    nodes = (
        boundaries.where(
            (boundary_idx % stride == 0) & (boundary_idx % node_width != 0)
        )
        .groupBy(*keys, (boundary_idx - boundary_idx % node_width).alias("_node"))
        .agg(sort_array(collect_list("_cut")).alias("_cuts"))
    )
    initial_state = {"_node": coalesce(CHUNK, lit(0)), "_passed": lit(0)}
    joined_df = df.withColumns(initial_state).join(
        broadcast(nodes), [*keys, "_node"], "left"
    )
    for step in (1 << bit for bit in reversed(range(NODE_BITS))):
        reaches_boundary = get("_cuts", n_passed + step - 1) <= value
        joined_df = joined_df.withColumn(
            "_passed", when(reaches_boundary, n_passed + step).otherwise(n_passed)
        )
    chunk_idx = when(col("_cuts").isNull(), col(CHUNK)).otherwise(
        col("_node") + stride * n_passed
    )
    return joined_df.withColumn(CHUNK, chunk_idx).select(*df.columns)


def _window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Build a window led by a key hash, since Spark sorts fastest when the first column distinguishes the keys."""
    return Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order)


def _supports_arrow_path(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether Arrow can transfer all columns cheaply and losslessly, and compares keys the same way as Spark."""
    simple_names = {name.lower() for name in df.columns if name.isidentifier()}
    if not len(simple_names) == len(df.columns) <= MAX_ARROW_COLUMNS or not set(
        keys
    ) <= set(df.columns):
        return False
    return all(
        dtype in (KEY_TYPES if name in keys else ARROW_SAFE_TYPES)
        for name, dtype in df.dtypes
    )


def _row_index_within_key(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return each row's zero-based index within its key, for a table sorted by key. Null is a regular key value."""
    positions = np.arange(len(table))
    is_key_start = np.zeros(len(table), bool)
    for key in keys:
        codes = (
            table[key]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        is_key_start[1:] |= codes[1:] != codes[:-1]
    return positions - np.maximum.accumulate(positions * is_key_start)


def _add_trailing_arrays(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    reach: int,
    arrays: TrailingArrays,
    names: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Add the columns from ``arrays`` to each batch, carrying over the last ``reach`` rows for keys that span batches."""
    overlap_batches = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*overlap_batches, batch])
        new_cols = {
            name: values[-len(batch) :]
            for name, values in arrays(
                table, _row_index_within_key(table, keys)
            ).items()
        }
        overlap_batches = table.slice(max(len(table) - reach, 0)).to_batches()
        yield pa.record_batch(
            {
                name: new_cols[name] if name in new_cols else batch[name]
                for name in names
            }
        )


def with_trailing_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    reach: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    chunk_rows: int = CHUNK_ROWS,
    sizes: DataFrame | None = None,
    arrays: TrailingArrays | None = None,
) -> DataFrame:
    """Add the window expressions from ``columns(window)``, which may look back at most ``reach`` rows within a key.

    Each chunk of a skewed key overlaps the previous chunk by ``reach`` rows. Spark selects the overlap rows within
    each input partition first, so only those are shuffled a second time.

    Spark re-aggregates the whole window frame for every row, so multi-task inputs use ``arrays`` if provided. It is
    a vectorised equivalent of ``columns`` that takes a sorted batch and each row's index within its key.
    """
    chunked_df, n_rows = _split_and_count(df, keys, order, reach, chunk_rows, sizes)

    def add_columns(input_df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        input_df = repartition_by_size(input_df, partition_keys, n_rows)
        windowed_df = input_df.withColumns(
            dict(columns(_window(partition_keys, order)))
        )
        if (
            arrays is None
            or fits_one_task(n_rows)
            or not _supports_arrow_path(input_df, partition_keys)
        ):
            return windowed_df
        map_batches = partial(
            _add_trailing_arrays,
            keys=partition_keys,
            reach=reach,
            arrays=arrays,
            names=windowed_df.columns,
        )
        sorted_df = input_df.withColumn(
            KEY_HASH, xxhash64(*partition_keys)
        ).sortWithinPartitions(KEY_HASH, *partition_keys, *order)
        return sorted_df.drop(KEY_HASH).mapInArrow(map_batches, windowed_df.schema)

    if chunked_df is None:
        return add_columns(df, keys)

    chunk_window = Window.partitionBy(*keys, CHUNK)
    overlap_df = (
        chunked_df.where(col(CHUNK).isNotNull())
        .withColumn(
            "_from_end", row_number().over(chunk_window.orderBy(*map(desc, order)))
        )
        .where(col("_from_end") <= reach)
        .withColumn(CHUNK, col(CHUNK) + 1)
    )
    return (
        add_columns(
            chunked_df.unionByName(overlap_df, allowMissingColumns=True), [*keys, CHUNK]
        )
        .where(col("_from_end").isNull())
        .drop(CHUNK, "_from_end")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amount: Column,
    name: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add column ``name`` with the cumulative sum of the non-null ``amount`` per key, including the current row.

    Chunks of a skewed key are summed independently, then offset by the totals of the preceding chunks.
    """
    running_window = Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    chunked_df = split_skewed_keys(df, keys, order, chunk_rows=chunk_rows)
    if chunked_df is None:
        return df.withColumn(
            name, F.sum(amount).over(running_window.partitionBy(*keys))
        )

    offset_window = (
        Window.partitionBy(*keys)
        .orderBy(CHUNK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        chunked_df.where(col(CHUNK).isNotNull())
        .groupBy(*keys, CHUNK)
        .agg(F.sum(amount).alias("_total"))
        .select(*keys, CHUNK, F.sum("_total").over(offset_window).alias("_offset"))
    )
    return (
        chunked_df.withColumn(
            name, F.sum(amount).over(running_window.partitionBy(*keys, CHUNK))
        )
        .join(offsets, [*keys, CHUNK], "left")
        .select(*df.columns, (col(name) + coalesce("_offset", lit(0))).alias(name))
    )
