"""Tests for bitmap ID sets and Bloom filters, using Python sets as the reference."""

import pytest
from pyspark.sql.functions import xxhash64

from tests.support import get_physical_plan
from tillcast.llm import membership
from tillcast.llm.membership import BloomFilter, IdSet
from tillcast.sources.storage import local_table

MEMBERS = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
NON_MEMBERS = [-64, -2, 1, 62, 127, 2**63 - 65]


@pytest.mark.parametrize(
    "bitmap_rows", [0, membership.MAX_BITMAP_ROWS], ids=["too large", "broadcast"]
)
def test_id_set_is_exact_and_shuffles_only_when_too_large_to_broadcast(
    spark, configure, monkeypatch, bitmap_rows
):
    monkeypatch.setattr(membership, "MAX_BITMAP_ROWS", bitmap_rows)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    id_set = IdSet.of(
        local_table(spark, [[key] for key in [*MEMBERS, 0, None]], "id long"), "id"
    )
    df = local_table(
        spark,
        [(key, "mine") for key in [*MEMBERS, *NON_MEMBERS, None]],
        "_row long, _bits string",
    )
    assert sorted(row[0] for row in id_set.inside(df, "_row").collect()) == MEMBERS
    assert {row[0] for row in id_set.outside(df, "_row").collect()} == {
        *NON_MEMBERS,
        None,
    }
    assert ("hashpartitioning" in get_physical_plan(id_set.outside(df, "_row"))) == (
        bitmap_rows == 0
    )


@pytest.mark.parametrize(
    ("filter_rows", "most"),
    [(1, 3000), (membership.FILTER_ROWS, 1010)],
    ids=["full", "usual"],
)
def test_bloom_filter_splits_rows_without_false_negatives(
    spark, monkeypatch, filter_rows, most
):
    monkeypatch.setattr(membership, "FILTER_ROWS", filter_rows)
    df, hash_col = spark.range(3000), xxhash64("id")
    bloom_filter = BloomFilter.of(df.where("id % 3 = 0"), hash_col)
    candidate_ids = [
        row.id for row in bloom_filter.maybe_inside(df, hash_col).collect()
    ]
    assert set(range(0, 3000, 3)) <= set(candidate_ids) and len(candidate_ids) <= most
    assert sorted(
        candidate_ids
        + [row.id for row in bloom_filter.surely_outside(df, hash_col).collect()]
    ) == list(range(3000))
