"""Approximate nearest neighbour search by inner product, using multiprobe LSH candidates and exact reranking.

Vectors and queries are cogrouped by cell (a group of adjacent buckets), so a query is shuffled once per cell rather
than once per probe. Skewed cells are split into blocks on both sides. Each block returns only its top k per query, and
these partial results are merged.

Hash tables are searched sequentially, so only one copy of the vectors is in a shuffle at any time. Each query's current
k-th best score is used as a threshold to prune candidates in the next table.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    flatten,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillcast.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    to_list_array,
    matrix_to_list_array,
    concat_ranges,
    find_run_offsets,
)
from tillcast.llm.frames import take_bounded_sample, with_computed
from tillcast.llm.stable_hash import SearchSettings, StableHash, tune_lsh
from tillcast.session import eager_shuffle_cleanup
from tillcast.sources.storage import materialize, scratch_scope

QUERY_BATCH_SIZE = 128
MERGE_FAN_IN = 64
# Sorting these structs puts the nearest neighbour first and breaks ties by the smaller id.
TOP_K_SCHEMA = "array<struct<negated: double, id: long>>"


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values, _ = flatten_lists(vectors)
    return values.astype(np.float64).reshape(
        len(vectors), len(values) // max(len(vectors), 1)
    )


def _filter_valid_vectors(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return ``id``, ``vector`` and ``length`` (L2 norm) for rows with a non-null id and a finite, non-zero vector."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    rows = df.select(
        col(key).cast("long").alias("id"), col(column).alias("vector")
    ).dropna()
    return rows.withColumn("length", sqrt(squared_norm)).where(
        (col("length") > 0) & (col("length") < float("inf"))
    )


def _get_top_k_indices(
    query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` pairs, ordered by query and then by rank."""
    order = np.lexsort((ids, -scores, query_indices))
    offsets = find_run_offsets(query_indices[order])
    return order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]


def _rerank(rows: pa.Table, probes: pa.Table, k: int) -> pa.ListArray:
    """Return the top ``k`` rows in each probe's buckets that score at least its ``floor``, excluding self-matches."""
    rows = rows.sort_by("bucket")
    ids = rows["id"].to_numpy()
    buckets = rows["bucket"].to_numpy()
    vectors = _to_matrix(rows["vector"])
    query_ids = probes["id"].to_numpy()
    queries = _to_matrix(probes["vector"])
    probe_buckets, offsets = flatten_lists(probes["buckets"])
    order = np.argsort(probe_buckets)
    probe_buckets = probe_buckets[order]
    probe_indices = np.repeat(np.arange(len(queries)), np.diff(offsets))[order]
    # Matrix product rounding varies between blocks, so use it only to select candidates, with an error tolerance.
    tolerance = (
        1e-9
        * np.linalg.norm(queries, axis=1)
        * np.linalg.norm(vectors, axis=1).max(initial=0)
    )
    top_scores = np.repeat(probes["floor"].to_numpy()[:, None], k, axis=1)

    def select_exact_top_k(
        pair_batches: list[np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.hstack(pair_batches)
        scores = np.zeros(pairs.shape[1])
        for query_components, vector_components in zip(queries.T, vectors.T):
            scores += query_components[pairs[0]] * vector_components[pairs[1]]
        top_indices = _get_top_k_indices(pairs[0], ids[pairs[1]], scores, k)
        return pairs[:, top_indices], scores[top_indices]

    candidates = [np.zeros((2, 0), np.int64)]
    n_candidates = 0
    bucket_offsets = find_run_offsets(buckets)
    for start, end in zip(bucket_offsets[:-1], bucket_offsets[1:]):
        probe_end = probe_buckets.searchsorted(buckets[start], "right")
        for batch_start in range(
            probe_buckets.searchsorted(buckets[start]), probe_end, QUERY_BATCH_SIZE
        ):
            query_indices = probe_indices[
                batch_start : min(batch_start + QUERY_BATCH_SIZE, probe_end)
            ]
            products = queries[query_indices] @ vectors[start:end].T
            products[query_ids[query_indices, None] == ids[start:end]] = -np.inf
            top_scores[query_indices] = np.partition(
                np.hstack([top_scores[query_indices], products]), -k, axis=1
            )[:, -k:]
            hit_queries, hit_rows = np.nonzero(
                products
                > (top_scores[query_indices, 0] - tolerance[query_indices])[:, None]
            )
            candidates.append(np.stack([query_indices[hit_queries], start + hit_rows]))
            if (n_candidates := n_candidates + len(hit_rows)) > 8 * top_scores.size:
                candidates = [select_exact_top_k(candidates)[0]]
                n_candidates = 0
    (query_indices, row_indices), scores = select_exact_top_k(candidates)
    entries = pa.StructArray.from_arrays([-scores, ids[row_indices]], ["negated", "id"])
    return to_list_array(
        entries, lengths_to_offsets(np.bincount(query_indices, minlength=len(queries)))
    )


def _placed(rows: DataFrame, tables: StableHash) -> DataFrame:
    def assign_buckets(vectors: pa.Array) -> list[pa.Array]:
        return [
            matrix_to_list_array(keys) for keys in tables.place(_to_matrix(vectors))
        ]

    return with_computed(
        rows.select("id", "vector"),
        col("vector"),
        assign_buckets,
        "cell array<long>, bucket array<long>",
    )


def _init_query_results(queries: DataFrame) -> DataFrame:
    return queries.select("id", "vector", array().cast(TOP_K_SCHEMA).alias("best"))


def _build_probes(queries: DataFrame, table: StableHash, k: int) -> DataFrame:
    """Return one row per query and cell, with the ``buckets`` to probe and the minimum candidate score, ``floor``."""

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(QUERY_BATCH_SIZE):
                cells, buckets = table.probe(_to_matrix(chunk["vector"])).reshape(
                    2, len(chunk), -1
                )
                order, probes_per_query = (
                    np.argsort(cells, axis=1, kind="stable"),
                    cells.shape[1],
                )
                cells, buckets = (
                    np.take_along_axis(keys, order, axis=1).ravel()
                    for keys in (cells, buckets)
                )
                offsets = np.union1d(
                    find_run_offsets(cells), np.arange(len(chunk)) * probes_per_query
                )
                probes = chunk.take(offsets[:-1] // probes_per_query).append_column(
                    "cell", pa.array(cells[offsets[:-1]])
                )
                yield probes.append_column("buckets", to_list_array(buckets, offsets))

    min_score = coalesce(-get("best", k - 1)["negated"], lit(-np.inf)).alias("floor")
    queries = queries.select("id", "vector", min_score)
    probe_fields = StructType.fromDDL("cell long, buckets array<long>")
    return queries.mapInArrow(
        generate_probes, StructType([*queries.schema, *probe_fields])
    )


def _update_top_k(
    queries: DataFrame,
    entries: DataFrame,
    table: StableHash,
    k: int,
    settings: SearchSettings,
) -> DataFrame:
    """Search the ``entries`` of one hash table and merge the results into the ``best`` column of ``queries``."""

    def count_blocks(df: DataFrame, block_size: int, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(count("*") / block_size).alias(output_col))

    def salt_and_group(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        df = df.join(block_counts, "cell").withColumn(
            salt_col, pmod(xxhash64("id"), col(salt_col))
        )
        return df.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        ).groupBy("cell", "lane", "wave")

    def rerank_block(key: tuple, rows: pa.Table, block_probes: pa.Table) -> pa.Table:
        block_ids = np.full(len(block_probes), key[1].as_py())
        return pa.table(
            {
                "id": block_probes["id"],
                "lane": block_ids,
                "best": _rerank(rows, block_probes, k),
            }
        )

    probes = materialize(_build_probes(queries, table, k), "probes")
    block_counts = count_blocks(entries, settings.block_rows, "lane").join(
        count_blocks(probes, settings.block_queries, "wave"), "cell"
    )
    block_counts = materialize(block_counts, "grid")
    cogrouped = salt_and_group(entries, "lane", "wave").cogroup(
        salt_and_group(probes, "wave", "lane")
    )
    top_k = cogrouped.applyInArrow(
        rerank_block, f"id long, lane long, best {TOP_K_SCHEMA}"
    ).where(size("best") > 0)
    top_k = queries.withColumn("lane", lit(0)).unionByName(
        top_k, allowMissingColumns=True
    )
    # A candidate appears at most twice: once from this table and once from the earlier ones.
    candidates = F.slice(sort_array(flatten(collect_list("best"))), 1, 2 * k)
    merge_exprs = first("vector", ignorenulls=True).alias("vector"), F.slice(
        array_distinct(candidates), 1, k
    ).alias("best")
    max_block_id = (block_counts.agg(F.max("lane")).first()[0] or 1) - 1
    while True:
        top_k = top_k.groupBy("id", expr(f"lane div {MERGE_FAN_IN}").alias("lane")).agg(
            *merge_exprs
        )
        if not (max_block_id := max_block_id // MERGE_FAN_IN):
            return top_k.drop("lane")


def _ranked(queries: DataFrame) -> DataFrame:
    entries = queries.select(
        col("id").alias("query_id"), posexplode("best").alias("place", "entry")
    )
    rank = col("place") + 1
    score = 0.0 - col("entry.negated")
    return entries.select(
        "query_id",
        rank.alias("rank"),
        col("entry.id").alias("vec_id"),
        score.alias("score"),
    )


def _make_single_bucket_hash(max_norm: float, dimensions: int) -> StableHash:
    return StableHash.draw(max_norm, dimensions, tables=1, hashes=0, width=1.0, seed=0)


def _assign_single_bucket(rows: DataFrame) -> DataFrame:
    # Plain literals would be constant-folded into the join condition, leaving no join key.
    return rows.selectExpr(
        "id", "vector", "inline(array(struct(0L AS cell, 0L AS bucket)))"
    )


def _find_exact_neighbour_pairs(
    rows: DataFrame,
    queries: DataFrame,
    single_bucket_hash: StableHash,
    k: int,
    settings: SearchSettings,
) -> list:
    """Return row-aligned query and neighbour matrices for the exact top ``k`` of a small set of queries."""
    ground_truth = _ranked(
        _update_top_k(
            _init_query_results(queries),
            _assign_single_bucket(rows),
            single_bucket_hash,
            k,
            settings,
        )
    )
    ground_truth = ground_truth.join(
        queries.select(col("id").alias("query_id"), col("vector").alias("query")),
        "query_id",
    )
    pairs = (
        rows.join(broadcast(ground_truth), col("id") == col("vec_id"))
        .select("query", "vector")
        .toArrow()
    )
    return [_to_matrix(column) for column in pairs.columns]


@dataclass(frozen=True)
class NeighbourIndex:
    """An LSH index of all valid vectors and their buckets, with its recall measured against an exact search."""

    placed: DataFrame
    tables: StableHash
    n_rows: int
    k: int
    settings: SearchSettings
    recall: float = 1.0

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int,
        settings: SearchSettings = SearchSettings(),
        key: str = "vec_id",
        column: str = "embedding",
    ) -> "NeighbourIndex":
        """Build an index for ``k``-nearest-neighbour search, tuning the hash tables on a sample.

        Rows are dropped if the id or vector is null, the vector is zero or has a null or non-finite component, or
        its dimension is not the most common one. Rows are deduplicated by id, keeping the greatest vector.
        """
        with scratch_scope(
            vectors.sparkSession
        ) as persist_result, eager_shuffle_cleanup(vectors.sparkSession):
            rows = (
                _filter_valid_vectors(vectors, key, column)
                .groupBy("id")
                .agg(F.max(struct("vector", "length")).alias("row"))
            )
            rows = materialize(
                rows.select("id", "row.*").withColumn("dimensions", size("vector")),
                "vectors",
            )
            dimension_stats = rows.groupBy("dimensions").agg(
                count("*").alias("n"), F.max("length")
            )
            dimensions, n_rows, max_norm = dimension_stats.orderBy(
                desc("n"), "dimensions"
            ).first() or (1, 0, 1.0)
            rows = rows.where(col("dimensions") == dimensions)
            tables, recall = _make_single_bucket_hash(max_norm, dimensions), 1.0
            if n_rows > 1:
                sample = materialize(
                    take_bounded_sample(rows, settings.tuning_rows, "id"), "sample"
                )
                pairs = _find_exact_neighbour_pairs(
                    rows,
                    take_bounded_sample(sample, settings.tuning_queries, "id"),
                    tables,
                    k,
                    settings,
                )
                sample_vectors = _to_matrix(sample.toArrow().sort_by("id")["vector"])
                tables, recall = tune_lsh(
                    *pairs, sample_vectors, n_rows, max_norm, settings
                )
            return cls(
                persist_result(_placed(rows, tables), "neighbour-index"),
                tables,
                n_rows,
                k,
                settings,
                recall,
            )

    def search(
        self, queries: DataFrame, key: str = "vec_id", column: str = "embedding"
    ) -> DataFrame:
        """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each valid query's top ``k`` matches.

        ``score`` is the double-precision inner product, and ties are broken by the smaller id. The row with the query's
        own id is excluded. Queries with too few candidates in their buckets fall back to a blockwise exact search.
        """
        dimensions = len(self.tables.directions) - 1
        k = self.k
        valid_queries = (
            _filter_valid_vectors(queries, key, column)
            .groupBy("id")
            .agg(F.max("vector").alias("vector"))
        )
        with scratch_scope(
            queries.sparkSession
        ) as persist_result, eager_shuffle_cleanup(queries.sparkSession):
            valid_queries = materialize(
                _init_query_results(valid_queries.where(size("vector") == dimensions)),
                "queries",
            )
            results = self._searched(valid_queries, len(self.tables))
            complete, incomplete = results.where(size("best") == k), results.where(
                size("best") < k
            )
            if not incomplete.isEmpty():
                single_bucket_hash = _make_single_bucket_hash(
                    self.tables.longest, dimensions
                )
                complete = complete.unionByName(
                    _update_top_k(
                        incomplete,
                        _assign_single_bucket(self.placed),
                        single_bucket_hash,
                        k,
                        self.settings,
                    )
                )
            return persist_result(_ranked(complete), "neighbours")

    def _searched(self, queries: DataFrame, n_tables: int) -> DataFrame:
        """Search the first ``n_tables`` hash tables, releasing each one's scratch data once its result is stored."""
        if not n_tables:
            return queries
        table_index = n_tables - 1
        entries = self.placed.withColumns(
            {name: col(name)[table_index] for name in ("cell", "bucket")}
        )
        with scratch_scope(queries.sparkSession) as persist_result:
            results = _update_top_k(
                self._searched(queries, table_index),
                entries,
                self.tables.table(table_index),
                self.k,
                self.settings,
            )
            return persist_result(results, "shortlists")
