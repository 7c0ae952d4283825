"""Windows over skewed keys are split across tasks and match the results of standard windows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tests.support import assert_same_rows, make_skewed_sales, get_physical_plan
from tillcast.columns import SERIES_KEY, SERIES_ORDER
from tillcast.operators import ordered
from tillcast.operators.history import DEFAULT_LOOKBACK, Lookback, add_history_features


def make_series_window():
    return Window.partitionBy(*SERIES_KEY).orderBy(*SERIES_ORDER)


def get_chunk_sizes(chunked_df, item_nbr):
    counts = (
        chunked_df.where(col("item_nbr") == item_nbr)
        .groupBy(ordered.CHUNK)
        .count()
        .orderBy(ordered.CHUNK)
    )
    return [row["count"] for row in counts.collect()]


def test_skewed_keys_are_split_into_balanced_chunks_even_within_one_date(spark):
    chunked_df = ordered.split_skewed_keys(
        make_skewed_sales(spark, 30_000), SERIES_KEY, SERIES_ORDER, 28, chunk_rows=500
    )
    for item_nbr in (0, 1):
        sizes = get_chunk_sizes(chunked_df, item_nbr)
        assert sum(sizes) == 10_000
        assert 28 <= min(sizes[:-1]) and max(sizes) < 1_000


def test_split_point_count_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_CUTS", 10)
    chunked_df = ordered.split_skewed_keys(
        make_skewed_sales(spark, 30_000), SERIES_KEY, SERIES_ORDER, chunk_rows=200
    )
    assert 3 <= len(get_chunk_sizes(chunked_df, 0)) <= 8


def test_chunk_lookup_compares_each_row_with_few_split_points(spark, monkeypatch):
    sales = make_skewed_sales(spark, 9_000)
    tree_levels = []
    broadcast = F.broadcast
    monkeypatch.setattr(ordered, "NODE_BITS", 7)
    single_level_df = ordered.split_skewed_keys(
        sales, SERIES_KEY, SERIES_ORDER, chunk_rows=1
    )
    monkeypatch.setattr(ordered, "NODE_BITS", 2)
    monkeypatch.setattr(
        F, "broadcast", lambda df: tree_levels.append(df) or broadcast(df)
    )
    chunked_df = ordered.split_skewed_keys(
        sales, SERIES_KEY, SERIES_ORDER, chunk_rows=1
    )
    assert get_chunk_sizes(chunked_df, 1) == [31, *[32] * 92, 25]
    assert [level.agg(F.max(size("_cuts"))).first()[0] for level in tree_levels] == [
        1,
        3,
        3,
        3,
    ]
    assert_same_rows(chunked_df, single_level_df)


@pytest.mark.parametrize(
    ("lookback", "chunk_rows"),
    [(DEFAULT_LOOKBACK, 1), (DEFAULT_LOOKBACK, 300), (Lookback(lags=(1, 91)), 100)],
)
def test_chunked_series_features_match_standard_window(spark, lookback, chunk_rows):
    sales = make_skewed_sales(spark, 9_000)
    actual = ordered.with_trailing_columns(
        sales, SERIES_KEY, SERIES_ORDER, lookback.reach, lookback.by_rows, chunk_rows
    )
    assert ordered.CHUNK in get_physical_plan(actual)
    assert_same_rows(actual, sales.withColumns(lookback.by_rows(make_series_window())))


def test_skewed_series_is_split_by_default(spark):
    sales = make_skewed_sales(spark, 240_000)
    actual = add_history_features(sales)
    assert ordered.CHUNK in get_physical_plan(actual)
    assert_same_rows(
        actual, sales.withColumns(DEFAULT_LOOKBACK.by_rows(make_series_window()))
    )


def test_short_series_use_one_shuffle_one_sort_and_one_window(spark):
    plan = get_physical_plan(add_history_features(make_skewed_sales(spark, 3_000)))
    assert [plan.count(operator) for operator in ("Exchange ", "Sort ", "Window ")] == [
        1,
        1,
        1,
    ]


def test_running_totals_accumulate_across_chunks(spark):
    sales = make_skewed_sales(spark, 9_000)
    actual = ordered.with_running_total(
        sales, SERIES_KEY, SERIES_ORDER, col("onpromotion"), "so_far", chunk_rows=200
    )
    assert ordered.CHUNK in get_physical_plan(actual)
    assert_same_rows(
        actual,
        sales.withColumn("so_far", F.sum("onpromotion").over(make_series_window())),
    )
