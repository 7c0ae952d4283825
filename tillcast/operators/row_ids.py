"""Deterministic surrogate keys for tables without an id column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    to_json,
    xxhash64,
)

COPIES_PER_BLOCK = 10_000


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add an ``id`` column, if missing, by hashing each row's values and its index among duplicates.

    The ids, and the samples and models built on them, are therefore independent of input partitioning and order.
    Duplicates are counted rather than sorted, and large groups are regenerated in blocks across multiple tasks.
    """
    if "id" in df.columns:
        return df
    last_index = col("_copies") - 1
    block_start = col("_first_copy")
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    blocks = row_counts.withColumn(
        "_first_copy", explode(sequence(lit(0), last_index, lit(COPIES_PER_BLOCK)))
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        blocks.where(block_start == 0)
        .union(
            blocks.where(block_start > 0).repartition(
                n_partitions, *df.columns, block_start
            )
        )
        .withColumn(
            "_copy",
            explode(
                sequence(
                    block_start, least(block_start + COPIES_PER_BLOCK - 1, last_index)
                )
            ),
        )
        .select(
            xxhash64(to_json(struct(*df.columns)), "_copy").alias("id"), *df.columns
        )
    )
