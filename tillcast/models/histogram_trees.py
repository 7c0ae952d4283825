"""Histogram-based regression trees, grown level by level, for tables that are too large for MLlib's trainer.

The algorithm matches MLlib's: features are binned, each tree gives each row a Poisson bootstrap weight, and each node
picks the split that most reduces squared error. Only the cost differs. Rows are stored once, at one byte per feature,
and never shuffled. Weights are derived from the row ID instead of being stored. A histogram is built only for the
smaller of two sibling nodes, and the other is obtained by subtracting it from the parent's.

Each level is one Spark job: tasks build partial histograms, which are then aggregated by tree. Each histogram cell is a
complex number whose real part is the sum of weights and whose imaginary part is the weighted sum of labels.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, lit, rint, xxhash64

from tillcast.functions.linear import feature_array
from tillcast.operators.sampling import sample_fraction
from tillcast.session import eager_shuffle_cleanup, setting
from tillcast.sources.storage import (
    COMPACT_WRITE_OPTIONS,
    join_path,
    materialize,
    scratch_path,
    scratch_scope,
)

MAX_DEPTH = 16
# As in MLlib, bin edges are estimated from a sample. All rows are then binned and counted.
EDGE_SAMPLE_ROWS = 50_000
PIECE_ROWS = 200
PIECES_PER_BATCH = 1_250
ROW_GROUP_BYTES = 4 << 20
TASK_HISTOGRAM_BYTES = 192 << 20
COLLECTED_HISTOGRAM_BYTES = 4 << 20
TASK_ROWS = 16_000_000
# Maximum number of cells in a multi-feature joint histogram across all nodes, chosen to fit in the CPU cache.
MAX_JOINT_CELLS = 1 << 14
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Up to this depth, evaluating every node on a bitmap of all rows is faster than traversing the tree per row.
VISITED_LEVELS = 8
LEAF = -1
# Inverse CDF of Poisson(1): maps a uniform 16-bit integer to a row's bootstrap weight.
POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)

# Node n has children 2n and 2n + 1. The second is the smaller, and "above" says whether it is above the threshold.
# A leaf routes all its rows to its first child.
SPLIT_DTYPE = np.dtype(
    [("feature", "i4"), ("cut", "i4"), ("above", "?"), ("gain", "f8")]
)
HISTOGRAMS_SCHEMA = "tree long, of_parents boolean, histograms binary"


@dataclass(frozen=True)
class Tree:
    """A regression tree, stored as the splits at each level and the leaf values below the last level."""

    levels: tuple[np.ndarray, ...] = ()
    values: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def places(
        self,
        get_split_mask: Callable[[int, int, bool], np.ndarray],
        n_rows: int,
        max_depth: int | None = None,
    ) -> np.ndarray:
        """Return each row's node index after ``max_depth`` levels, or after all levels by default.

        ``get_split_mask`` returns a packed bitmap of the rows on one side of a split.
        """
        splits = [
            level[["feature", "cut", "above"]].tolist()
            for level in self.levels[:max_depth]
        ]
        branch_masks = [np.zeros(n_rows // 8, np.uint8) for _ in splits]
        stack = [(0, 0, ~branch_masks[0])] if splits else []
        while stack:
            depth, node, row_mask = stack.pop()
            if splits[depth][node][0] != LEAF:
                smaller_child_mask = row_mask & get_split_mask(*splits[depth][node])
                branch_masks[depth] |= smaller_child_mask
                if depth + 1 < len(splits):
                    row_mask ^= smaller_child_mask
                    stack += (depth + 1, 2 * node, row_mask), (
                        depth + 1,
                        2 * node + 1,
                        smaller_child_mask,
                    )
        nodes = np.zeros(n_rows, np.uint16)
        for branch_mask in branch_masks:
            nodes += nodes
            nodes += np.unpackbits(branch_mask)
        return nodes

    def follow(
        self,
        bins: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        start_depth: int = 0,
    ) -> np.ndarray:
        """Traverse from ``nodes`` at ``start_depth`` and return the leaf indices. ``rows`` indexes ``bins`` columns."""
        for level in self.levels[start_depth:]:
            nodes = nodes.astype(np.intp, copy=False)
            is_leaf = level["feature"] == LEAF
            # No bin exceeds a leaf's threshold, so all its rows go to the first child.
            thresholds = np.where(
                is_leaf, np.iinfo(bins.dtype).max, level["cut"].astype(bins.dtype)
            )
            flat_indices = (
                level["feature"].clip(0).astype(np.intp) * bins.shape[1]
            ).take(nodes)
            flat_indices += rows
            nodes = 2 * nodes + (
                (bins.take(flat_indices) > thresholds.take(nodes))
                == (level["above"] | is_leaf).take(nodes)
            )
        return nodes

    def forecast(self, bins: np.ndarray) -> np.ndarray:
        """Predict a value for each column of ``bins``. For small batches this is faster than evaluating every node."""
        return self.values[
            self.follow(
                bins, np.arange(bins.shape[1]), np.zeros(bins.shape[1], np.intp)
            )
        ]

    def gains(self, n_features: int) -> np.ndarray:
        """Return the total split gain (reduction in squared error) for each feature."""
        splits = np.concatenate([np.zeros(0, SPLIT_DTYPE), *self.levels])
        return np.bincount(splits["feature"].clip(0), splits["gain"], n_features)


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at quantiles only if there are over ``max_bins`` values."""
    distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    lower_indices = np.arange(len(distinct) - 1)
    if len(distinct) > max_bins:
        quantiles = np.searchsorted(
            counts.cumsum(), np.arange(1, max_bins) * counts.sum() / max_bins
        )
        lower_indices = np.unique(quantiles.clip(max=len(distinct) - 2))
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _bin_features(feature_vectors: pa.Array, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Convert feature vectors to a matrix of bin indices with one row per feature."""
    columns = feature_vectors.flatten().to_numpy().reshape(-1, len(edges)).T
    return np.array(
        [
            feature_edges.searchsorted(values)
            for feature_edges, values in zip(edges, columns)
        ],
        _get_bin_dtype(edges),
    )


def _get_bin_dtype(edges: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, edges)))


def _get_block_dtype(edges: Sequence[np.ndarray]) -> np.dtype:
    """Return the dtype of a columnar block of ``PIECE_ROWS`` rows. A NaN label marks a padding row."""
    bins_field = ("bins", _get_bin_dtype(edges), (len(edges), PIECE_ROWS))
    return np.dtype(
        [bins_field, ("label", "f8", PIECE_ROWS), ("draw", "u4", PIECE_ROWS)]
    )


def _get_bin_offsets(edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return the start offset of each feature's bins in a node's histogram, followed by the total length."""
    return np.cumsum([0, *(len(feature_edges) + 1 for feature_edges in edges)])


def _compress_histograms(histograms: np.ndarray) -> bytes:
    return pa.compress(histograms.ravel().view(np.uint8), "zstd", asbytes=True)


def _bundle_features(n_bins: np.ndarray, n_nodes: int) -> list[list[int]]:
    """Group features into bundles whose joint histograms fit in ``MAX_JOINT_CELLS``, given ``n_bins`` per feature."""
    bundles = []
    for feature in np.argsort(-n_bins, kind="stable").tolist():
        candidates = [
            bundle
            for bundle in bundles
            if n_bins[[*bundle, feature]].prod() * n_nodes <= MAX_JOINT_CELLS
        ]
        if candidates:
            min(candidates, key=lambda bundle: n_bins[bundle].prod()).append(feature)
        else:
            bundles.append([feature])
    return bundles


def _accumulate_histograms(
    histograms: Sequence[np.ndarray], cell_indices: np.ndarray, row_stats: np.ndarray
) -> None:
    """Update a bundle's per-feature histograms, each shaped (bins, nodes), in one pass over joint ``cell_indices``."""
    if len(histograms) == 1:
        np.add.at(histograms[0].reshape(-1), cell_indices, row_stats)
        return
    joint = np.zeros((*map(len, histograms), histograms[0].shape[1]), complex)
    np.add.at(joint.reshape(-1), cell_indices, row_stats)
    for histogram in histograms:
        histogram += joint.reshape(len(histogram), -1, histogram.shape[1]).sum(axis=1)
        joint = joint.sum(axis=0)


def _rows_in_smaller_children(
    tree: Tree, bins: np.ndarray, start_nodes: np.ndarray, in_bag: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``in_bag`` rows that reach a smaller child, and their parent nodes.

    ``start_nodes`` holds each row's node after at most ``VISITED_LEVELS`` levels.
    """
    if len(tree.levels) <= VISITED_LEVELS:
        rows = np.flatnonzero(in_bag & ((start_nodes & 1) == min(len(tree.levels), 1)))
        return rows, start_nodes.take(rows) >> 1
    rows = np.flatnonzero(in_bag)
    nodes = tree.follow(bins, rows, start_nodes.take(rows), VISITED_LEVELS).astype(
        start_nodes.dtype
    )
    smaller_indices = np.flatnonzero((nodes & 1) == 1)
    return rows.take(smaller_indices), nodes.take(smaller_indices) >> 1


def _make_histogram_builder(
    edges: Sequence[np.ndarray],
    quantization_step: float,
    trees: dict[int, Tree],
    fitted_trees: Sequence[Tree],
    bootstrap: bool,
):
    """Return a function that builds a partition's histograms for the trees' smaller children (roots at depth 0)."""
    bin_offsets = _get_bin_offsets(edges)
    depth = len(next(iter(trees.values())).levels)
    n_bins = np.diff(bin_offsets)
    n_nodes = 1 << max(depth - 1, 0)
    bundles = _bundle_features(n_bins, n_nodes)

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = {
            tree_id: np.zeros((bin_offsets[-1], n_nodes), complex) for tree_id in trees
        }
        hash_multipliers = {
            tree_id: np.random.default_rng(tree_id).integers(1 << 32, dtype=np.uint32)
            | 1
            for tree_id in trees
        }
        for batch in batches:
            blocks = np.frombuffer(
                b"".join(batch["piece"].to_numpy(zero_copy_only=False)),
                _get_block_dtype(edges),
            )
            bins = blocks["bins"].transpose(1, 0, 2).reshape(len(edges), -1)
            labels = blocks["label"].ravel()
            row_hashes = blocks["draw"].ravel()
            get_split_mask = cache(
                lambda feature, threshold, above, bins=bins: np.packbits(
                    bins[feature] > threshold if above else bins[feature] <= threshold
                )
            )
            for tree in fitted_trees:
                labels = labels - tree.values.take(
                    tree.places(get_split_mask, len(labels))
                )
            is_valid = ~np.isnan(labels)
            row_stats = 1 + 1j * (
                np.rint(labels / quantization_step) * quantization_step
            )
            bundle_offsets = [
                np.ravel_multi_index(bins[bundle], n_bins[bundle]) * n_nodes
                for bundle in bundles
            ]
            bundle_offsets = [
                offsets.astype(np.min_scalar_type(offsets.max() + n_nodes))
                for offsets in bundle_offsets
            ]
            for tree_id, tree in trees.items():
                start_nodes = tree.places(get_split_mask, len(labels), VISITED_LEVELS)
                in_bag = is_valid
                if bootstrap:
                    uniform_draws = (
                        row_hashes * np.uint32(hash_multipliers[tree_id]) >> 16
                    )
                    in_bag = is_valid & (
                        uniform_draws >= int(POISSON_LOOKUP.searchsorted(np.uint8(1)))
                    )
                rows, nodes = _rows_in_smaller_children(tree, bins, start_nodes, in_bag)
                weighted_stats = (
                    row_stats.take(rows) * POISSON_LOOKUP.take(uniform_draws.take(rows))
                    if bootstrap
                    else row_stats.take(rows)
                )
                feature_histograms = np.split(histograms[tree_id], bin_offsets[1:-1])
                for bundle, offsets in zip(bundles, bundle_offsets):
                    _accumulate_histograms(
                        [feature_histograms[feature] for feature in bundle],
                        (offsets.take(rows) + nodes).astype(np.intp),
                        weighted_stats,
                    )
        for tree_id, tree_histograms in histograms.items():
            yield pa.record_batch(
                {
                    "tree": [tree_id],
                    "of_parents": [False],
                    "histograms": [_compress_histograms(tree_histograms.T)],
                }
            )

    return build_histograms


def _find_best_splits(
    histograms: np.ndarray, bin_offsets: np.ndarray, min_leaf_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split for each node and the mean label of each child."""
    below = np.hstack(
        [
            histogram.cumsum(axis=1)
            for histogram in np.split(histograms, bin_offsets[1:-1], axis=1)
        ]
    )
    totals = below[:, -1]
    above = totals[:, None] - below
    mean_diffs = below.imag / below.real.clip(1) - above.imag / above.real.clip(1)
    gains = (
        mean_diffs
        * mean_diffs
        * below.real
        * above.real
        * (np.minimum(below.real, above.real) >= min_leaf_rows)
    )
    best = np.arange(len(gains)), gains.argmax(axis=1)
    features = bin_offsets.searchsorted(best[1], "right") - 1
    is_split = gains[best] > 0

    splits = np.zeros(len(gains), SPLIT_DTYPE)
    splits["feature"], splits["cut"] = (
        np.where(is_split, features, LEAF),
        best[1] - bin_offsets[features],
    )
    splits["above"], splits["gain"] = above[best].real < below[best].real, gains[
        best
    ] / totals.real.clip(1)
    smaller_child_stats = np.where(splits["above"], above[best], below[best]) * is_split
    child_stats = np.column_stack(
        [totals - smaller_child_stats, smaller_child_stats]
    ).ravel()
    return splits, child_stats.imag / child_stats.real.clip(1)


def _make_node_splitter(
    edges: Sequence[np.ndarray], depth: int, min_leaf_rows: int, is_last_level: bool
):
    """Return a function that merges one tree's partial histograms and splits its nodes at ``depth``."""
    bin_offsets = _get_bin_offsets(edges)

    def split_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged_histograms, parent_histograms = np.zeros(
            (2, 1 << max(depth - 1, 0), bin_offsets[-1]), complex
        )
        for row in (row for batch in batches for row in batch.to_pylist()):
            total = parent_histograms if row["of_parents"] else merged_histograms
            tree_id = row["tree"]
            total += np.frombuffer(
                pa.decompress(row["histograms"], total.nbytes, "zstd"), complex
            ).reshape(total.shape)
        histograms = (
            np.hstack(
                [parent_histograms - merged_histograms, merged_histograms]
            ).reshape(-1, bin_offsets[-1])
            if depth
            else merged_histograms
        )
        splits, values = _find_best_splits(histograms, bin_offsets, min_leaf_rows)
        parent_columns = {
            "tree": [tree_id],
            "of_parents": [True],
            "histograms": [b"" if is_last_level else _compress_histograms(histograms)],
        }
        yield pa.record_batch(
            parent_columns
            | {"splits": [splits.tobytes()], "values": [values.tobytes()]}
        )

    return split_nodes


@dataclass(frozen=True)
class BinnedRows:
    """Materialized, binned training rows. Labels are quantized to multiples of ``unit`` for order-independent sums."""

    pieces: DataFrame
    edges: Sequence[np.ndarray]
    n_rows: int
    unit: float
    label_range: tuple[float, float]

    def grow(
        self,
        n_trees: int,
        max_depth: int,
        min_leaf_rows: int,
        fitted_trees: Sequence[Tree] = (),
    ) -> list[Tree]:
        """Fit trees to the residuals of the summed ``fitted_trees``. If ``n_trees > 1``, each uses a bootstrap sample."""
        spark = self.pieces.sparkSession
        trees = [Tree()] * n_trees
        parent_dfs = []
        with scratch_scope(spark), eager_shuffle_cleanup(spark), setting(
            spark, ARROW_BATCH_SIZE_KEY, str(PIECES_PER_BATCH)
        ):
            for depth in range(max_depth):
                histogram_bytes = 16 * n_trees * int(
                    _get_bin_offsets(self.edges)[-1]
                ) << max(depth - 1, 0)
                n_groups = min(
                    n_trees, math.ceil(histogram_bytes / TASK_HISTOGRAM_BYTES)
                )
                blocks_df = self.pieces.coalesce(self._share_count(n_groups))
                tree_groups = (
                    dict(list(enumerate(trees))[group_id::n_groups])
                    for group_id in range(n_groups)
                )
                builders = (
                    _make_histogram_builder(
                        self.edges, self.unit, group, fitted_trees, n_trees > 1
                    )
                    for group in tree_groups
                )
                histograms_df = reduce(
                    DataFrame.union,
                    [
                        *(
                            blocks_df.mapInArrow(builder, HISTOGRAMS_SCHEMA)
                            for builder in builders
                        ),
                        *parent_dfs,
                    ],
                )

                split_nodes = _make_node_splitter(
                    self.edges, depth, min_leaf_rows, depth + 1 == max_depth
                )
                level_df = histograms_df.groupBy("tree").applyInArrow(
                    split_nodes, f"{HISTOGRAMS_SCHEMA}, splits binary, values binary"
                )
                if histogram_bytes <= COLLECTED_HISTOGRAM_BYTES:
                    level_df = spark.createDataFrame(best_splits := level_df.toArrow())
                else:
                    level_df = materialize(level_df, "level")
                    best_splits = level_df.drop("histograms").toArrow()
                parent_dfs = [level_df.drop("splits", "values")]
                for row in best_splits.to_pylist():
                    levels = (
                        *trees[row["tree"]].levels,
                        np.frombuffer(row["splits"], SPLIT_DTYPE),
                    )
                    trees[row["tree"]] = Tree(levels, np.frombuffer(row["values"]))
        return trees

    def _share_count(self, n_groups: int) -> int:
        """Return the number of partitions per tree group.

        Every task emits full histograms regardless of its row count, so use few tasks while keeping all cores busy.
        """
        tasks_per_wave = math.ceil(
            self.pieces.sparkSession.sparkContext.defaultParallelism / n_groups
        )
        return tasks_per_wave * math.ceil(self.n_rows / (tasks_per_wave * TASK_ROWS))


@contextmanager
def binned_rows(
    rows: DataFrame, features: Sequence[str], label: Column, max_bins: int, seed: int
) -> Iterator[BinnedRows]:
    """Bin ``rows`` and write them to scratch storage for training trees inside the ``with`` block.

    ``rows`` must be non-empty, and every row must have an ``id`` and a label.
    """
    spark = rows.sparkSession
    features_col = feature_array(features).alias("values")
    n_rows, label_sum_bound, *label_range = rows.agg(
        count("*"), F.sum(rint(F.abs(label)) + 1), F.min(label), F.max(label)
    ).first()
    sample = (
        sample_fraction(rows, min(1.0, EDGE_SAMPLE_ROWS / n_rows), seed=seed)
        .select(features_col)
        .toArrow()
    )
    columns = (
        sample["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(features))
        .T
    )
    edges = [_compute_bin_edges(column, max_bins) for column in columns]

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            blocks, n_padding = (
                np.zeros(math.ceil(len(batch) / PIECE_ROWS), _get_block_dtype(edges)),
                -len(batch) % PIECE_ROWS,
            )
            bins = np.pad(
                _bin_features(batch["values"], edges), ((0, 0), (0, n_padding))
            )
            blocks["bins"] = bins.reshape(len(edges), -1, PIECE_ROWS).transpose(1, 0, 2)
            blocks["label"] = np.append(
                batch["label"].to_numpy(), [np.nan] * n_padding
            ).reshape(-1, PIECE_ROWS)
            blocks["draw"] = np.pad(batch["draw"].to_numpy(), (0, n_padding)).reshape(
                -1, PIECE_ROWS
            )
            yield pa.record_batch({"piece": [block.tobytes() for block in blocks]})

    examples = rows.select(
        features_col,
        label.cast("double").alias("label"),
        xxhash64("id", lit(seed)).alias("draw"),
    )
    with scratch_scope(spark):
        path = join_path(scratch_path(spark, "binned"), "rows")
        writer = examples.mapInArrow(encode_blocks, "piece binary").write
        writer.option("parquet.block.size", ROW_GROUP_BYTES).options(
            **COMPACT_WRITE_OPTIONS
        ).parquet(path)
        # A double has 53 bits of precision, four of which are reserved for the bootstrap weights.
        quantization_step = 2.0 ** (math.frexp(label_sum_bound)[1] - 49)
        yield BinnedRows(
            spark.read.schema("piece binary").parquet(path),
            edges,
            n_rows,
            quantization_step,
            tuple(label_range),
        )


def sum_tree_predictions(
    trees: Sequence[Tree], edges: Sequence[np.ndarray], features: Sequence[str]
) -> Column:
    """Return a column with the sum of the trees' predictions for each row."""

    @arrow_udf("double")
    def forecast(feature_vectors: pa.Array) -> pa.Array:
        bins = _bin_features(feature_vectors, edges)
        return pa.array(sum(tree.forecast(bins) for tree in trees))

    return forecast(feature_array(features))
