"""Finding benchmark text in training documents by spaced seeds, with built-in functions only.

A seed is the hash of the words that a mask keeps. Masks skip places, so some seed of a copied passage survives when
words are swapped. Equal seeds align a document with a benchmark item, and the words along that alignment decide.
Bloom filters stand before the joins, so that the seeds and texts of clean documents stay out of the shuffles.
"""

import warnings
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_remove,
    col,
    count_distinct,
    count_if,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    sequence,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from tillcast.llm.frames import sanitize_text
from tillcast.llm.membership import BloomFilter
from tillcast.sources.storage import materialize, scratch_scope


@dataclass(frozen=True)
class SeedSettings:
    """What counts as an overlap: ``window`` aligned words, of which at most ``substitutions`` differ.

    An item shorter than the window must occur whole. From ``tolerant_item_words`` on, one of its words may differ, for
    which ``short_masks`` are added. An item under ``min_item_words`` is no evidence.
    The masks must find every such overlap, wherever its substitutions fall; otherwise ValueError is raised.
    """

    masks: tuple[str, ...] = ("1111101", "1011000111")
    window: int = 13
    substitutions: int = 2
    min_item_words: int = 8
    tolerant_item_words: int = 10
    short_masks: tuple[str, ...] = ("1110111",)

    def __post_init__(self):
        if min(map(len, self.masks)) > self.min_item_words:
            raise ValueError(
                f"No mask fits into an item of {self.min_item_words} words."
            )
        _validate_mask_coverage(self.masks, self.window, self.substitutions)
        if self.substitutions and self.tolerant_item_words < self.window:
            _validate_mask_coverage(
                (*self.masks, *self.short_masks), self.tolerant_item_words, 1
            )

    def tolerates_one(self, item_size: Column) -> Column:
        """Whether an item is shorter than the window and may still have a word substituted."""
        return item_size.between(self.tolerant_item_words, self.window - 1) & lit(
            self.substitutions > 0
        )


def _validate_mask_coverage(
    masks: tuple[str, ...], n_words: int, substitutions: int
) -> None:
    placed = [
        {shift + place for place in _get_mask_positions(mask)}
        for mask in masks
        for shift in range(n_words - len(mask) + 1)
    ]
    for swapped in combinations(range(n_words), substitutions):
        if not any(seed.isdisjoint(swapped) for seed in placed):
            raise ValueError(
                f"These masks miss an overlap of {n_words} words whose words {swapped} are substituted."
            )


def _get_mask_positions(mask: str) -> list[int]:
    return [place for place, kept in enumerate(mask) if kept == "1"]


def _split_words(text: str) -> Column:
    return array_remove(split(lower(sanitize_text(text)), r"[^\p{L}\p{M}\p{N}]+"), "")


def _extract_seeds(table: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """One row per place ``at`` of the ``words`` and mask that fits there, with its ``seed`` instead of the words."""
    words, at = col("words"), col("at")
    keys = [name for name in table.columns if name != "words"]

    def seed(mask: str) -> Column:
        kept = [get(words, at + place) for place in _get_mask_positions(mask)]
        return when(at + len(mask) <= F.size(words), xxhash64(lit(mask), *kept))

    # An outer explode adds no filter of its own, which would split every text a second time.
    places = table.select(
        *keys, words, explode_outer(sequence(lit(0), F.size(words))).alias("at")
    )
    return places.select(
        *keys, at, stack(lit(len(masks)), *map(seed, masks)).alias("seed")
    ).dropna(subset="seed")


def _verify_alignments(aligned: DataFrame, settings: SeedSettings) -> DataFrame:
    """The overlap of each alignment, or nulls. Word ``i`` of ``passage`` faces word ``i + shift`` of ``words``."""
    shift = col("shift")
    item_size = F.size("passage")
    origin = greatest(shift, lit(0))
    skipped = greatest(-shift, lit(0))
    facing = F.slice("words", origin + 1, item_size - skipped)
    equal = transform(
        facing, lambda word, at: when(word == get("passage", at + skipped), at)
    )
    whole = item_size - settings.tolerates_one(item_size).cast("int")
    need = when(item_size < settings.window, whole).otherwise(
        settings.window - settings.substitutions
    )
    compared = aligned.withColumns(
        {
            "origin": origin,
            "item_words": item_size,
            "need": need,
            "equal": array_compact(equal),
        }
    )

    def opens_window(place: Column, rank: Column) -> Column:
        return when(
            get("equal", rank + col("need") - 1) - place < settings.window, rank
        )

    opened = compared.withColumn(
        "opening", array_compact(transform("equal", opens_window))
    )
    first = array_min("opening")
    last = array_max("opening") + col("need") - 1
    return opened.select(
        "id",
        "item_id",
        (col("origin") + get("equal", first)).alias("first_word"),
        (col("origin") + get("equal", last)).alias("last_word"),
        (last - first + 1).alias("matched_words"),
        "item_words",
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: SeedSettings = SeedSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Every passage that a document shares with a ``benchmark`` row of ``item_id`` and ``text``.

    Words are lower-cased runs of letters and digits. A result row has the document's key, ``item_id``, the passage's
    ``first_word`` and ``last_word`` in the document (from 0), its ``matched_words`` and the item's ``item_words``.
    Null and empty texts overlap with nothing, a null id is an id like any other, and repeated rows are reported once.
    A warning says how many items have words, but too few to be searched.
    """
    texts = docs.select(col(key).alias("id"), col(text).alias("text")).withColumn(
        "doc", xxhash64("id", "text")
    )
    items = benchmark.select(
        xxhash64("item_id", "text").alias("item"),
        "item_id",
        _split_words("text").alias("words"),
    )
    with scratch_scope(docs.sparkSession) as keep:
        items, size = materialize(items.distinct(), "items"), F.size("words")
        too_short = size.between(1, settings.min_item_words - 1)
        n_skipped, n_tolerant = items.agg(
            count_if(too_short), count_if(settings.tolerates_one(size))
        ).first()
        if n_skipped:
            message = f"{n_skipped} benchmark item(s) of under {settings.min_item_words} words were not searched."
            warnings.warn(message, stacklevel=2)
        items = items.where(size >= settings.min_item_words)
        masks = (
            (*settings.masks, *settings.short_masks) if n_tolerant else settings.masks
        )
        item_seeds = _extract_seeds(
            items.select("item", "words"), masks
        ).withColumnRenamed("at", "item_at")
        seeds = _extract_seeds(
            texts.select("doc", _split_words("text").alias("words")), masks
        )
        seeds = BloomFilter.of(item_seeds, col("seed")).maybe_inside(seeds, col("seed"))
        hits = seeds.join(item_seeds, "seed").select(
            "doc", "item", (col("at") - col("item_at")).alias("shift")
        )
        alignments = materialize(hits.distinct(), "alignments")

        suspects = BloomFilter.of(alignments, col("doc")).maybe_inside(
            texts, col("doc")
        )
        suspects = suspects.join(alignments, "doc", "left_semi").select(
            "doc", "id", _split_words("text").alias("words")
        )
        aligned = suspects.join(
            alignments.join(items.withColumnRenamed("words", "passage"), "item"), "doc"
        )
        verdicts = materialize(_verify_alignments(aligned, settings), "verdicts")
        return keep(
            verdicts.dropna(subset="matched_words")
            .distinct()
            .withColumnRenamed("id", key),
            "overlaps",
        )


def flag_contaminated(
    docs: DataFrame, overlaps: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """``docs`` with what ``find_overlaps`` found for their id.

    Adds ``contaminated``, the number ``n_items`` of items, and the ``item_id`` and ``matched_words`` of the longest
    overlap, where the smaller item id wins a tie. A clean document has false, 0, null and 0.
    """
    longest = F.min(struct(-col("matched_words"), "item_id"))["item_id"]
    found = overlaps.groupBy(col(key).alias("contaminated")).agg(
        count_distinct(struct("item_id")).alias("n_items"),
        longest.alias("item_id"),
        F.max("matched_words").alias("matched_words"),
    )
    joined = docs.drop(*found.columns).join(
        found, col(key).eqNullSafe(col("contaminated")), "left"
    )
    return joined.withColumn("contaminated", col("n_items").isNotNull()).fillna(
        0, ["n_items", "matched_words"]
    )


def drop_contaminated(
    docs: DataFrame, overlaps: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """The rows of ``docs`` whose id has no overlap."""
    hashed = xxhash64(col(key).cast(docs.select(key).schema[0].dataType))
    listed = BloomFilter.of(overlaps, hashed)
    suspects = listed.maybe_inside(docs, hashed)
    cleared = suspects.join(
        overlaps, suspects[key].eqNullSafe(overlaps[key]), "left_anti"
    )
    return listed.surely_outside(docs, hashed).union(cleared)
