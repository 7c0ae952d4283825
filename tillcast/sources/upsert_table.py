"""Merge-on-read upserts on plain Parquet, for jobs that update a table incrementally."""

import json
import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, max_by, struct
from pyspark.sql.types import StructType

from tillcast.operators.partitions import repartition_by_size
from tillcast.sources.storage import (
    is_complete,
    join_path,
    list_directory,
    local_table,
    read_text,
    create_folder_with_cleanup,
    write_table,
    write_text,
)

BATCH, PART = "_batch", "_part"
DEFINITION_FILE = "_definition.json"
MERGE_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
MAX_BROADCAST_KEYS = 100_000
FOLDER_NAME = re.compile(r"batches-(\d+)-(\d+)")

SERIES_BUCKETS = 16
PARTITION_BY_MONTH = "100 * year(date) + month(date)"


def partition_by_series(n_buckets: int = SERIES_BUCKETS) -> str:
    """Return a SQL partition expression that hashes each store-item pair into one of ``n_buckets`` buckets."""
    return f"pmod(xxhash64(bigint(store_nbr), bigint(item_nbr)), {n_buckets})"


class _Span(NamedTuple):
    """Inclusive range of batch IDs stored in one directory."""

    first: int
    last: int


@dataclass(frozen=True)
class UpsertTable:
    """A single-writer Parquet table with one row per non-null key, updated in numbered batches.

    Each batch writes only its own rows to a separate directory and becomes visible once that write commits. A
    failed write leaves the previous snapshot readable, and replaying a batch overwrites its output.

    Versions of each key are merged on read. Values come from the version with the highest ``precedence`` (the
    latest by default), except for the ``combined`` columns, which are aggregated across all versions. Tiered
    compaction limits the directory count: every ``fan_in`` batches are compacted into one directory, every
    ``fan_in`` of those into one, and so on. Each row is therefore rewritten a logarithmic number of times.

    ``partition`` is an integer SQL expression over the key columns that partitions each directory. Lookups and
    merges then scan only the partitions affected by a change.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    precedence: Sequence[str] = (BATCH,)
    combined: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    fan_in: int = 16
    partition: str = "0"
    _removers: dict[str, Callable[[], None]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "UpsertTable":
        """Open the table at ``path`` as defined by its first batch. Raises FileNotFoundError if it does not exist."""
        definition_json = read_text(spark, join_path(path, DEFINITION_FILE))
        if definition_json is None:
            raise FileNotFoundError(f"There is no upserted table at {path}.")
        definition = json.loads(definition_json)
        combined = {
            name: MERGE_AGGREGATES[agg_name]
            for name, agg_name in definition.pop("combined").items()
        }
        return cls(spark, path, combined=combined, **definition)

    def upsert(
        self, df: DataFrame, batch_id: int | None = None, arranged: bool = False
    ) -> None:
        """Upsert ``df``, which must have at most one row per key, as ``batch_id`` (the next ID by default).

        Only the latest batch can be replayed. An older ID, e.g. from a stream that lost its checkpoint, raises
        ValueError. Set ``arranged`` to skip the shuffle when each task's rows already belong to one table partition.
        """
        latest_batch_id = self._newest_batch()
        if batch_id is None:
            batch_id = latest_batch_id + 1
        elif batch_id < latest_batch_id:
            raise ValueError(
                f"Batch {batch_id} is older than batch {latest_batch_id}, which {self.path} already holds."
            )
        current_range = _Span(batch_id, batch_id)
        self._write(df, current_range, arranged)

        n_to_compact = 1
        while (batch_id + 1) % (n_to_compact * self.fan_in) == 0:
            n_to_compact *= self.fan_in
        if n_to_compact > 1:
            ranges = [
                current_range,
                *(
                    r
                    for r in self._live(before=batch_id)
                    if r.last > batch_id - n_to_compact
                ),
            ]
            self._write(
                self.merge(self._read(ranges)),
                _Span(min(batch_id + 1 - n_to_compact, ranges[-1].first), batch_id),
            )

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``df`` as of ``batch_id``. Readers see the previous snapshot until it commits."""
        self._write(df, _Span(0, batch_id))

    def read(self) -> DataFrame:
        """Return the current row for each key.

        Unchanged partitions of the base (oldest) directory skip the merge. For the rest, the keys of a small change
        set are broadcast so that only changed rows are shuffled. Large change sets are merged in tasks of bounded
        size.
        """
        live_ranges = self._live()
        base_df = self._read(live_ranges[-1:])
        changes_df = self._read(live_ranges[:-1])
        if len(live_ranges) <= 1:
            return base_df.drop(BATCH, PART)
        change_counts = dict(changes_df.groupBy(PART).count().collect())
        in_changed_partition = col(PART).isin(list(change_counts))
        affected_df = base_df.where(in_changed_partition)
        unchanged_df = base_df.where(~in_changed_partition)
        if sum(change_counts.values()) > MAX_BROADCAST_KEYS:
            return self._merge_many(changes_df.unionByName(affected_df)).unionByName(
                unchanged_df.drop(BATCH, PART)
            )
        join_keys = list(self.keys)
        changed_keys_df = broadcast(changes_df.select(*self.keys))
        unchanged_df = unchanged_df.unionByName(
            affected_df.join(changed_keys_df, join_keys, "left_anti")
        )
        affected_df = affected_df.join(changed_keys_df, join_keys, "left_semi")
        return self.merge(changes_df.unionByName(affected_df)).unionByName(
            unchanged_df.drop(BATCH, PART)
        )

    def versions(
        self, before: float = math.inf, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the unmerged row versions from batches with an ID less than ``before``.

        If ``near`` is given, prune the scan to the partitions that its rows map to.
        """
        versions_df = self._read(self._live(before))
        if near is None:
            return versions_df
        return versions_df.where(
            col(PART).isin(
                [row[0] for row in near.select(self._part()).distinct().collect()]
            )
        )

    def merge(self, versions_df: DataFrame) -> DataFrame:
        """Merge row versions into one row per key, using partial aggregation before the shuffle.

        Table columns missing from ``versions_df`` are omitted from the result and become null when written.
        """
        precedence_cols = [
            name for name in self.precedence if name in versions_df.columns
        ]
        ordering = (
            col(precedence_cols[0])
            if len(precedence_cols) == 1
            else struct(*precedence_cols)
        )
        columns = [
            name
            for name in StructType.fromDDL(self.schema).names
            if name in versions_df.columns
        ]
        agg_exprs = [
            (
                self.combined[name](name)
                if name in self.combined
                else max_by(name, ordering)
            ).alias(name)
            for name in columns
            if name not in self.keys
        ]
        return versions_df.groupBy(*self.keys).agg(*agg_exprs).select(*columns)

    def superseded(self) -> list[str]:
        """List the directories no longer needed by new readers or by a replay of the latest batch."""
        latest_batch_id = self._newest_batch()
        retained_ranges = self._live(before=latest_batch_id)
        return sorted(
            self._folder(r)
            for r in self._spans()
            if r.last < latest_batch_id and r not in retained_ranges
        )

    def clean_up(self) -> None:
        """Delete superseded directories created by this instance. Those from earlier runs remain in ``superseded``.

        A reader that started more than one batch ago may still need the deleted directories.
        """
        for batch_dir in self.superseded():
            if delete_dir := self._removers.pop(batch_dir, None):
                delete_dir()

    def _merge_many(self, versions_df: DataFrame) -> DataFrame:
        """Merge many stored versions. If the key includes a date, dates found in only one directory skip the merge."""
        if "date" not in self.keys or dict(versions_df.dtypes)["date"] != "date":
            return self.merge(
                repartition_by_size(versions_df, self.keys, versions_df.count())
            )
        date_stats_df = versions_df.groupBy("date").agg(
            count("*").alias("n"), (F.min(BATCH) < F.max(BATCH)).alias("is_shared")
        )
        overlap_counts = dict(
            date_stats_df.where("is_shared").select("date", "n").collect()
        )
        needs_merge = col("date").isNull() | col("date").isin(
            [date for date in overlap_counts if date]
        )
        merged_df = self.merge(
            repartition_by_size(
                versions_df.where(needs_merge), self.keys, sum(overlap_counts.values())
            )
        )
        return merged_df.unionByName(versions_df.where(~needs_merge).drop(BATCH, PART))

    def _part(self) -> Column:
        return expr(self.partition).cast("int")

    def _define(self) -> None:
        definition = {
            name: getattr(self, name)
            for name in ("schema", "keys", "precedence", "fan_in", "partition")
        }
        combined = {name: agg_func.__name__ for name, agg_func in self.combined.items()}
        path = join_path(self.path, DEFINITION_FILE)
        expected_json = json.dumps(definition | {"combined": combined})
        stored_json = read_text(self.spark, path)
        if stored_json is None:
            write_text(self.spark, path, expected_json)
        elif stored_json != expected_json:
            raise ValueError(
                f"{self.path} holds a table with another definition: {stored_json}"
            )

    def _newest_batch(self) -> int:
        return max((batch_range.last for batch_range in self._live()), default=-1)

    def _folder(self, batch_range: _Span) -> str:
        return join_path(
            self.path, f"batches-{batch_range.first:08d}-{batch_range.last:08d}"
        )

    def _spans(self) -> list[_Span]:
        matches = map(FOLDER_NAME.fullmatch, list_directory(self.spark, self.path))
        return [_Span(int(match[1]), int(match[2])) for match in matches if match]

    def _live(self, before: float = math.inf) -> list[_Span]:
        """Return the widest committed ranges that cover each batch ID below ``before`` exactly once, newest first."""
        live_ranges = []
        for batch_range in sorted(self._spans(), key=lambda r: (-r.last, r.first)):
            if batch_range.last < before and is_complete(
                self.spark, self._folder(batch_range)
            ):
                live_ranges.append(batch_range)
                before = batch_range.first
        return live_ranges

    def _read(self, ranges: Sequence[_Span]) -> DataFrame:
        schema = f"{self.schema}, {BATCH} bigint, {PART} int"
        if not ranges:
            return local_table(self.spark, [], schema)
        return reduce(
            DataFrame.union,
            (self.spark.read.schema(schema).parquet(self._folder(r)) for r in ranges),
        )

    def _write(self, df: DataFrame, batch_range: _Span, arranged: bool = False) -> None:
        self._define()
        batch_dir = self._folder(batch_range)
        if delete_dir := create_folder_with_cleanup(self.spark, batch_dir):
            self._removers[batch_dir] = delete_dir
        metadata_cols = {
            BATCH: lit(batch_range.last).cast("bigint"),
            PART: self._part(),
        }
        output_df = df.to(StructType.fromDDL(self.schema)).withColumns(metadata_cols)
        write_table(
            output_df if arranged else output_df.hint("rebalance", PART),
            batch_dir,
            [PART],
        )
