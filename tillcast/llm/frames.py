"""Spark helpers for the text operators: Arrow batch transforms, corpus-wide sums and bounded sampling."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillcast.llm.arrays import find_run_offsets

SLICE_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_BYTES
CELLS_SCHEMA = "cell long, amount double"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at ``BATCH_BYTES``, unless the user has configured a size.

    By default a batch of texts takes tens of megabytes, and the executor and its Python workers each keep several
    off-heap buffers of that size. The setting is not restored, because Spark only reads it when an action runs.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def release_freed_memory() -> None:
    """Release memory freed by Arrow and NumPy to the OS. Reused Python workers would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitize_text(name: str) -> Column:
    """Return the column as valid UTF-8 text, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each slice's last column holds about ``size`` text bytes or list elements.

    A struct column is measured by its first field.
    """
    for batch in batches:
        values = batch.column(batch.num_columns - 1)
        values = values.field(0) if pa.types.is_struct(values.type) else values
        lengths = (
            values.value_lengths()
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        offsets = find_run_offsets(np.cumsum(lengths.fill_null(0).to_numpy()) // size)
        for start, end in zip(offsets[:-1], offsets[1:]):
            yield batch.slice(start, end - start)
    release_freed_memory()


def with_computed(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in ``schema`` to ``df`` by applying ``compute`` to Arrow slices of ``source``.

    Existing columns with the same names are replaced. Columns in ``drop`` are removed and never sent back from Python.
    """
    added_schema = StructType.fromDDL(schema)
    source_col = get_unique_column_name(df, "_source")
    input_df = df.withColumn(source_col, source).drop(*added_schema.names, *drop)
    output_schema = StructType([*input_df.schema.fields[:-1], *added_schema.fields])
    output_names = output_schema.names

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            *passthrough_columns, values = batch.columns
            yield pa.record_batch(
                [*passthrough_columns, *compute(values)], output_names
            )

    return input_df.mapInArrow(append_columns, output_schema)


def filter_texts(
    docs: DataFrame, text_col: str, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, with their columns unchanged."""
    flag_col = get_unique_column_name(docs, "_accepted")
    return (
        with_computed(
            docs,
            sanitize_text(text_col),
            lambda texts: [predicate(texts)],
            f"{flag_col} boolean",
        )
        .where(flag_col)
        .drop(flag_col)
    )


def to_sparse_cells(partial_sums: np.ndarray) -> pa.RecordBatch:
    """Return the non-zero entries of one task's partial sums as ``CELLS_SCHEMA`` rows."""
    indices = np.flatnonzero(partial_sums)
    return pa.record_batch(
        {"cell": indices, "amount": partial_sums.ravel()[indices].astype(np.float64)}
    )


def sum_cells(cells: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Aggregate the partial sums on the executors and collect only the totals, whose size is bounded by ``shape``."""
    totals = cells.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    dense_totals = np.zeros(shape)
    dense_totals.ravel()[totals["cell"].to_numpy()] = totals["amount"].to_numpy()
    return dense_totals


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random number in [0, 1), so task retries get the same value."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def take_bounded_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Return up to ``limit`` rows with the lowest key hashes, pre-filtering by threshold before the single-task limit."""
    fraction = (1.2 * limit + 100) / max(df.count(), 1)
    return (
        df.where(uniform(*keys) < fraction).orderBy(uniform(*keys), *keys).limit(limit)
    )


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limit: int,
    key: str,
    text_col: str,
) -> DataFrame:
    """Sample up to ``limit`` document ids labelled 0 or 1 and return their ``example``, ``label`` and ``text``.

    The ids are sampled from the labels and broadcast, so the corpus is scanned but not shuffled. An id with both
    labels counts as 1, and an id with several rows is deduplicated to one text. ``example`` is a hash of the id.
    """
    valid_labels = labels.select(
        col(key).alias("id"), col(label_col).cast("int").alias("label")
    )
    valid_labels = valid_labels.where(col("id").isNotNull() & col("label").isin(0, 1))
    sampled_labels = take_bounded_sample(
        valid_labels.groupBy("id").agg(F.max("label").alias("label")), limit, "id"
    )
    texts = docs.select(col(key).alias("id"), col(text_col).alias("text")).join(
        broadcast(sampled_labels), "id"
    )
    return texts.groupBy(xxhash64("id", lit(1)).alias("example"), "label").agg(
        F.max(sanitize_text("text")).alias("text")
    )
