"""Incrementally refresh stored lag and rolling features with new and late-arriving sales."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, min_by, xxhash64

from tillcast.columns import (
    HISTORY_FEATURES,
    HISTORY_SCHEMA,
    SALE_COLUMNS,
    SALE_SCHEMA,
    SERIES_KEY,
    SERIES_ORDER,
    TARGET,
)
from tillcast.operators.enrich import clean_sales
from tillcast.operators.history import DEFAULT_LOOKBACK, latest_rows
from tillcast.operators.ordered import with_trailing_columns
from tillcast.operators.partitions import has_hot_key, task_count
from tillcast.sources.storage import cached
from tillcast.sources.upsert_table import (
    SERIES_BUCKETS,
    UpsertTable,
    partition_by_series,
)

LOOKBACK_ROWS = DEFAULT_LOOKBACK.reach
ROW_KEY = [*SERIES_KEY, *SERIES_ORDER]
# Once a batch reaches this row count and share of stored rows, selecting only its history costs more than it saves.
BULK_ROWS, BULK_SHARE = 100_000, 0.25


def _deduplicate_sales(sales: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate sales by row key, preferring existing rows over incoming ones."""
    agg_exprs = (
        min_by(name, "is_new").alias(name) for name in (TARGET, "onpromotion", "is_new")
    )
    return sales.groupBy(*ROW_KEY, *extra_keys).agg(*agg_exprs)


def _feature_columns(series: WindowSpec) -> dict[str, Column]:
    n_new_cumulative, n_new_before_lookback = (
        count_if("is_new").over(series.rowsBetween(Window.unboundedPreceding, end))
        for end in (0, -LOOKBACK_ROWS - 1)
    )
    return {
        **DEFAULT_LOOKBACK.by_rows(series),
        "is_changed": n_new_cumulative > n_new_before_lookback,
    }


class IncrementalFeatureTable:
    """An incrementally updated feature table, with one row per sale, that always matches a full rebuild.

    Each batch recomputes only the affected series, starting one lookback window before its earliest date in each.
    It writes only the new rows and the existing rows whose lookback window contains a new row. Only the buckets
    containing the affected series are read; set ``buckets`` so that each holds a few gigabytes.
    A bulk batch recomputes those buckets in full with a single shuffle and writes the same rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = SERIES_BUCKETS
    ) -> None:
        schema = f"{SALE_SCHEMA}, onpromotion int, {HISTORY_SCHEMA}"
        self.buckets = buckets
        self.table = UpsertTable(
            spark, path, schema, keys=ROW_KEY, partition=partition_by_series(buckets)
        )

    def apply(self, batch: DataFrame) -> None:
        """Add a batch of raw sales. Rows that already exist are ignored, so this is idempotent."""
        incoming = clean_sales(batch).select(
            *SALE_COLUMNS, "onpromotion", lit(True).alias("is_new")
        )
        existing = self.table.versions(near=incoming).select(
            *SALE_COLUMNS, "onpromotion", lit(False).alias("is_new")
        )
        combined = incoming.unionByName(existing)
        n_incoming = incoming.count()
        if n_incoming >= BULK_ROWS:
            n_existing = existing.count()
            if n_incoming >= BULK_SHARE * n_existing and not has_hot_key(
                combined, SERIES_KEY
            ):
                self._apply_in_bulk(combined, n_incoming + n_existing)
                return

        with cached(
            _deduplicate_sales(incoming.unionByName(self._context(existing, incoming)))
        ) as sales:
            recomputed = with_trailing_columns(
                sales, SERIES_KEY, SERIES_ORDER, LOOKBACK_ROWS, _feature_columns
            )
            self.table.upsert(recomputed.where("is_changed"))

    def read(self) -> DataFrame:
        """Return all ingested sales with their features."""
        return self.table.read().select(*SALE_COLUMNS, *HISTORY_FEATURES)

    def _apply_in_bulk(self, sales: DataFrame, n_rows: int) -> None:
        """Repartition so each task deduplicates, computes features and writes for complete series from one bucket."""
        n_tasks = task_count(n_rows, self.buckets)
        partitioned = sales.withColumn(
            "_lane", expr(partition_by_series(n_tasks)).cast("int")
        ).repartitionById(n_tasks, "_lane")
        series_window = Window.partitionBy(
            xxhash64(*SERIES_KEY), *SERIES_KEY, "_lane"
        ).orderBy(*SERIES_ORDER)
        recomputed = _deduplicate_sales(partitioned, "_lane").withColumns(
            _feature_columns(series_window)
        )
        self.table.upsert(recomputed.where("is_changed"), arranged=True)

    @staticmethod
    def _context(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return the existing sales that the batch may affect, plus their lookback rows.

        Row versions differ only in their feature columns, which are not read here, so they need no merging.
        """
        affected_series = (
            incoming.groupBy(*SERIES_KEY)
            .agg(F.min("date").alias("since"))
            .hint("rebalance")
        )
        existing = existing.join(affected_series, SERIES_KEY)
        is_earlier = col("date") < col("since")
        return (
            latest_rows(existing.where(is_earlier), LOOKBACK_ROWS)
            .unionByName(existing.where(~is_earlier))
            .drop("since")
        )
