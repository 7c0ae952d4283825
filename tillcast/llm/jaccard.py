"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with too many corpus-unique shingles cannot match any other document and are pruned.
2. Documents with identical sets are deduplicated, and sets that differ only in unique shingles are grouped into
   equivalence classes. Each class has one representative, so a template filled in a million times is joined once.
3. Shingles are sorted by ascending frequency, and each prefix shingle's posting list is assigned to its minimum class
   id, the anchor. A class is shuffled once per anchor instead of once per shingle.
4. Each anchor's classes are split into blocks of bounded size. ``SetIndex`` joins each pair of blocks (a tile), and
   only link counts and a spanning forest are emitted, never the matching pairs.
5. If only components are needed, the classes of a skewed anchor are first compared against a single block. This
   connects most of them, so comparisons among those classes can be skipped.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillcast.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    to_list_array,
    splitmix64,
    segment_sums,
)
from tillcast.llm.components import connected_components
from tillcast.llm.frames import sanitize_text, get_unique_column_name, with_computed
from tillcast.llm.membership import IdSet
from tillcast.llm.set_index import SetIndex
from tillcast.llm.words import Words, build_shingle_sets
from tillcast.session import eager_shuffle_cleanup
from tillcast.sources.storage import materialize, scratch_scope

SET_KEY = ["size", "set_high", "set_low"]
CLASS_KEY = ["class_high", "class_low"]


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking documents whose ``shingle_words``-word shingle sets have at least ``percent`` similarity.

    ``block_sets`` and ``block_shingles`` bound the memory used by each tile join. They do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    block_sets: int = 256
    block_shingles: int = 250_000

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "The similarity must lie in 1 to 100 percent, and a shingle needs a word."
            )


def _compute_shingles(
    texts: pa.Array, settings: JoinSettings
) -> tuple[np.ndarray, np.ndarray]:
    return build_shingle_sets(Words.of(pc.ascii_lower(texts)), settings.shingle_words)


def _text_sort_key(text_col: str) -> Column:
    """Build a (byte length, hash) sort key. Among texts with the same id, the one with the largest key is used."""
    return struct(octet_length(text_col), xxhash64(text_col))


def _find_singletons(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the ``id`` and ``size`` of documents that are guaranteed to have no match.

    Counting the shingles in one hash range across the corpus is enough to identify most of them. This does not
    reduce recall, because any document not ruled out here still goes through the join.
    """
    max_unique_percent = 100 - settings.percent
    max_hash = np.uint64(min(2**64 * 3 * max_unique_percent // 200, 2**64 - 1))

    def sample_shingles(batch: pa.Array) -> list:
        hashes, offsets = _compute_shingles(batch, settings)
        in_range = hashes <= max_hash
        return [
            np.diff(offsets),
            to_list_array(
                hashes[in_range].view(np.int64),
                lengths_to_offsets(segment_sums(in_range, offsets)),
            ),
        ]

    shingled = with_computed(
        texts,
        sanitize_text("text"),
        sample_shingles,
        "size long, shingles array<long>",
        drop=["text"],
    )
    by_shingle = shingled.select(
        "id", "size", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("id").alias("id"), F.min("size").alias("size"), count("*").alias("n")
    ).where("n = 1")
    singletons = (
        unique_shingles.groupBy("id", "size")
        .count()
        .where(100 * col("count") > max_unique_percent * col("size"))
    )
    duplicate_ids = texts.groupBy("id").count().where(col("count") > 1)
    return singletons.join(duplicate_ids, "id", "left_anti").select("id", "size")


def _deduplicate_sets(
    texts: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each id's set key, and the distinct sets with ``shingles``, ``copies`` and ``set_id`` (minimum id)."""

    def fingerprint_sets(batch: pa.Array) -> list:
        hashes, offsets = _compute_shingles(batch, settings)
        high, low = (
            segment_sums(values, offsets).view(np.int64)
            for values in (hashes, splitmix64(hashes))
        )
        return [
            np.diff(offsets),
            high,
            low,
            to_list_array(hashes.view(np.int64), offsets),
        ]

    schema = "size long, set_high long, set_low long, shingles array<long>"
    with scratch_scope(texts.sparkSession) as materialize_output:
        texts = texts.withColumn("preference", _text_sort_key("text"))
        shingled = materialize(
            with_computed(
                texts, sanitize_text("text"), fingerprint_sets, schema, drop=["text"]
            ),
            "shingled",
        )
        preferred_sets = shingled.groupBy("id").agg(
            max_by(struct(*SET_KEY), "preference").alias("set")
        )
        members = materialize_output(preferred_sets.select("id", "set.*"), "members")
        sets = members.groupBy(*SET_KEY).agg(
            F.min("id").alias("set_id"), count("*").alias("copies")
        )
        distinct_sets = (
            shingled.where(col("size") > 0)
            .drop("id", "preference")
            .dropDuplicates(SET_KEY)
        )
        return members, materialize_output(distinct_sets.join(sets, SET_KEY), "sets")


def _build_candidate_profiles(sets: DataFrame, percent: int) -> DataFrame:
    """Return the sets with enough shared shingles to match, listing those shingles in ``tokens``, rarest first."""
    postings = sets.select("set_id", explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        postings.groupBy("shingle").count().where(col("count") > 1), "shared-shingles"
    )
    tokens = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    profiles = (
        postings.join(shared_shingles, "shingle")
        .groupBy("set_id")
        .agg(tokens.alias("tokens"))
    )
    profiles = profiles.join(sets.select("set_id", "size", "copies"), "set_id")
    class_keys = {name: xxhash64(lit(name), "size", "tokens") for name in CLASS_KEY}
    profiles = profiles.withColumns(
        {"n_tokens": size("tokens").cast("long"), **class_keys}
    )
    return profiles.where(100 * col("n_tokens") >= percent * col("size"))


def _assign_anchors(classes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per (class, anchor), with the class's prefix tokens whose posting lists that anchor owns."""
    prefix = F.slice(
        "tokens",
        1,
        expr(f"int(n_tokens - ({settings.percent} * size + 99) div 100 + 1)"),
    )
    postings = classes.select("class_id", "n_tokens", explode(prefix).alias("token"))
    anchors = (
        postings.groupBy("token")
        .agg(F.min("class_id").alias("anchor"), count("*").alias("n"))
        .where("n > 1")
    )
    assignments = postings.join(
        materialize(anchors.drop("n"), "anchors"), "token"
    ).groupBy("class_id", "n_tokens", "anchor")
    return materialize(assignments.agg(collect_list("token").alias("owned")), "visits")


def _count_blocks(condition: Column, settings: JoinSettings) -> Column:
    """Build an aggregate expression for the number of blocks needed by the rows matching ``condition``."""
    n_sets = count_if(condition)
    n_tokens = F.sum(when(condition, col("n_tokens")))
    return least(
        ceil(
            greatest(n_sets / settings.block_sets, n_tokens / settings.block_shingles)
        ),
        n_sets,
    )


def _assign_tiles(
    assignments: DataFrame, classes: DataFrame, is_core: Column, settings: JoinSettings
) -> DataFrame:
    """Return one row per (class, tile). Any two classes of an anchor share a tile unless both satisfy ``is_core``."""
    assignments = assignments.withColumn("core", is_core)
    in_core = col("core")
    block_counts = assignments.groupBy("anchor").agg(
        _count_blocks(~in_core, settings), _count_blocks(in_core, settings)
    )
    block_counts = materialize(
        block_counts.toDF("anchor", "n_outer", "n_core").where(
            "n_outer > 1 OR n_core > 0"
        ),
        "blocks",
    )
    n_outer = coalesce("n_outer", lit(1))
    n_core = coalesce("n_core", lit(0))
    class_hash = xxhash64("class_id")
    n_paired_blocks = when(in_core, n_outer).otherwise(n_outer + n_core)
    return (
        assignments.join(block_counts, "anchor", "left")
        .where(n_outer > 0)
        .join(classes.select("class_id", "size", "weight", "tokens"), "class_id")
        .withColumn(
            "block",
            when(in_core, n_outer + pmod(class_hash, n_core)).otherwise(
                pmod(class_hash, n_outer)
            ),
        )
        .withColumn("facing", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumns(
            {"left": least("block", "facing"), "right": greatest("block", "facing")}
        )
        .select(
            "anchor",
            "left",
            "right",
            "block",
            "class_id",
            "size",
            "weight",
            "tokens",
            "owned",
        )
    )


def _join_tiles(tiles: DataFrame, percent: int) -> DataFrame:
    """Return the ``linked`` document count and minimum reachable class id for each matched class in each tile."""

    def join_tile(key: tuple, tile: pa.Table) -> pa.Table:
        _, left, right = (part.as_py() for part in key)
        tile = tile.sort_by([("block", "ascending"), ("class_id", "ascending")])
        ids = tile["class_id"].to_numpy()
        weights = tile["weight"].to_numpy()
        roots = ids.copy()
        n_links = np.zeros_like(weights)
        n_left = int(np.count_nonzero(tile["block"].to_numpy() < right))
        if left == right or 0 < n_left < len(tile):
            index = SetIndex(
                tile["size"].to_numpy(), *flatten_lists(tile["tokens"]), percent
            )
            for probe, matches in index.join(flatten_lists(tile["owned"])[0], n_left):
                n_links[probe] += weights[matches].sum()
                n_links[matches] += weights[probe]
                if len(roots_to_merge := {roots[probe], *roots[matches].tolist()}) > 1:
                    roots[np.isin(roots, list(roots_to_merge))] = min(roots_to_merge)
        return pa.table(
            {
                "class_id": ids[n_links > 0],
                "reaches": roots[n_links > 0],
                "linked": n_links[n_links > 0],
            }
        )

    links = tiles.groupBy("anchor", "left", "right").applyInArrow(
        join_tile, "class_id long, reaches long, linked long"
    )
    return materialize(links, "links")


def _find_component_roots(links: DataFrame) -> DataFrame:
    return connected_components(links, "class_id", "reaches").withColumnRenamed(
        "node", "class_id"
    )


def _find_spanning_links(
    assignments: DataFrame, classes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return links that yield the same components as the full join, skipping only pairs already connected."""
    skewed_anchors = (
        assignments.groupBy("anchor")
        .agg(_count_blocks(lit(True), settings).alias("n_blocks"))
        .where("n_blocks > 1")
    )
    skewed_anchors = materialize(skewed_anchors, "crowded")
    beyond_first_block = pmod(F.hash("class_id"), coalesce("n_blocks", lit(1))) > 0
    tiles = _assign_tiles(
        assignments.join(skewed_anchors, "anchor", "left"),
        classes,
        beyond_first_block,
        settings,
    )
    links = _join_tiles(tiles, settings.percent)
    if skewed_anchors.isEmpty():
        return links
    skewed_rows = assignments.join(skewed_anchors, "anchor", "left_semi").join(
        _find_component_roots(links), "class_id", "left"
    )
    skewed_rows = skewed_rows.withColumn("root", coalesce("root", "class_id"))
    largest_components = (
        skewed_rows.groupBy("anchor", "root")
        .count()
        .groupBy("anchor")
        .agg(max_by("root", "count").alias("main"))
    )
    skewed_rows = skewed_rows.join(materialize(largest_components, "cores"), "anchor")
    return links.union(
        _join_tiles(
            _assign_tiles(skewed_rows, classes, col("root") == col("main"), settings),
            settings.percent,
        )
    )


def _link_sets(sets: DataFrame, settings: JoinSettings, count_links: bool) -> DataFrame:
    """Return ``set_id``, ``component_id`` and ``linked`` (matching documents in other sets) for sets with matches."""
    profiles = materialize(
        _build_candidate_profiles(sets, settings.percent), "profiles"
    )
    classes = profiles.groupBy(*CLASS_KEY, "size", "n_tokens", "tokens")
    classes = materialize(
        classes.agg(F.min("set_id").alias("class_id"), F.sum("copies").alias("weight")),
        "classes",
    )
    assignments = _assign_anchors(classes, settings)
    if count_links:
        links = _join_tiles(
            _assign_tiles(assignments, classes, lit(False), settings), settings.percent
        )
    else:
        links = _find_spanning_links(assignments, classes, settings)
    cross_class_counts = links.groupBy("class_id").agg(F.sum("linked").alias("outside"))
    class_results = classes.select(*CLASS_KEY, "class_id", "weight").join(
        cross_class_counts, "class_id", "left"
    )
    class_results = materialize(
        class_results.join(_find_component_roots(links), "class_id", "left"), "answers"
    )

    matches_within_class = 100 * col("n_tokens") >= settings.percent * (
        2 * col("size") - col("n_tokens")
    )
    n_links = coalesce("outside", lit(0)) + when(
        matches_within_class, col("weight") - col("copies")
    ).otherwise(0)
    component = coalesce("root", "class_id").alias("component_id")
    return (
        profiles.join(class_results, CLASS_KEY)
        .select("set_id", component, n_links.alias("linked"))
        .where("linked > 0")
    )


def jaccard_classes(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    key: str = "doc_id",
    text: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (minimum reachable id) and ``n_links`` to other ids per integer id.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle forms a single shingle;
    a null or blank text has no shingles and no links. Rows with a null id are dropped. Rows that share an id are
    treated as one document, using the longest text.

    Counting links requires comparing every pair of near-duplicates. With ``count_links=False``, ``n_links`` is omitted
    and the same components are computed at a cost roughly linear in their number of documents.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col(key).cast("long").alias("id"), col(text).alias("text")
    ).dropna(subset="id")
    with scratch_scope(spark) as materialize_output, eager_shuffle_cleanup(spark):
        singletons = materialize(_find_singletons(texts, settings), "loners")
        members, sets = _deduplicate_sets(
            IdSet.of(singletons, "id").outside(texts, "id"), settings
        )
        linked_sets = _link_sets(sets, settings, count_links)
        sets = materialize(
            sets.drop("shingles").join(linked_sets, "set_id", "left"), "linked-sets"
        )
        all_docs = members.join(sets, SET_KEY, "left").unionByName(
            singletons, allowMissingColumns=True
        )
        result = all_docs.select(
            col("id").alias(key),
            col("size").alias("n_shingles"),
            coalesce("component_id", "set_id", "id").alias("component_id"),
            (coalesce(col("copies") - 1, lit(0)) + coalesce("linked", lit(0))).alias(
                "n_links"
            ),
        )
        return materialize_output(
            result if count_links else result.drop("n_links"), "jaccard-classes"
        )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each ``jaccard_classes`` component, plus all rows with a null id.

    If several rows share that id, the one with the longest text is kept. Only those rows are ranked with a window;
    the rest are filtered with ``IdSet`` to avoid a shuffle.
    """
    components = jaccard_classes(docs, settings, key, text, count_links=False)
    canonical_docs = IdSet.of(
        components.where(col(key) != col("component_id")), key
    ).outside(docs, key)
    rank_col = get_unique_column_name(docs, "_rank")
    duplicate_ids = IdSet.of(
        canonical_docs.groupBy(key)
        .agg(count("*").alias(rank_col))
        .where(col(rank_col) > 1),
        key,
    )
    if duplicate_ids.is_empty:
        return canonical_docs
    window = Window.partitionBy(key).orderBy(_text_sort_key(text).desc())
    ranked = duplicate_ids.inside(canonical_docs, key).withColumn(
        rank_col, row_number().over(window)
    )
    return duplicate_ids.outside(canonical_docs, key).unionByName(
        ranked.where(col(rank_col) == 1).drop(rank_col)
    )
