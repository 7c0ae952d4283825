"""Scalability tests for query plans: skew handling, shuffle and scan counts, and pushdown."""

import datetime
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    rand,
    spark_partition_id,
    when,
)

from tests.support import get_physical_plan
from tillcast.operators.enrich import join_products, join_traffic
from tillcast.operators.features import build_features_from_sales
from tillcast.queries import features, forecasting, promotions
from tillcast.queries.preparation import cleaned_sales
from tillcast.sources.inputs import read_side_tables
from tillcast.sources.upsert_table import UpsertTable
from tillcast.streaming.demand import SegmentDemandStream
from tillcast.streaming.job import read_inbox_stream

N_ROWS = 60_000


@pytest.fixture
def hot_sales(spark, configure):
    """Build skewed sales where a third of the rows share one date, store and item, and disable auto-broadcast."""
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1_000)
    return spark.range(0, N_ROWS, numPartitions=8).select(
        "id",
        date_from_unix_date(key.cast("int")).alias("date"),
        key.alias("store_nbr"),
        key.alias("item_nbr"),
        rand(1).alias("unit_sales"),
    )


def with_products(sales):
    return join_products(
        sales,
        sales.sparkSession.range(1_000).selectExpr(
            "id AS item_nbr", "'BREAD' AS family"
        ),
    )


def with_traffic(sales):
    return join_traffic(
        sales,
        sales.where("id < 3000").selectExpr("date", "store_nbr", "500 AS transactions"),
    )


@pytest.mark.parametrize("join", [with_products, with_traffic])
def test_shuffle_join_splits_skewed_key(hot_sales, join):
    partition_ids = (
        join(hot_sales)
        .withColumn("task", spark_partition_id())
        .toArrow()
        .to_pandas()
        .task
    )
    assert len(partition_ids) == N_ROWS
    assert partition_ids.value_counts().max() < N_ROWS / 10


def demand_stream(sales, folder):
    ids_df = sales.sparkSession.range(1_000)
    stores = ids_df.selectExpr("id AS store_nbr", "1 AS cluster")
    products = ids_df.selectExpr("id AS item_nbr", "'BREAD' AS family")
    return SegmentDemandStream(sales.sparkSession, folder, stores, products)


@pytest.mark.parametrize(("stream", "count"), [(demand_stream, "n_rows")])
def test_streaming_joins_split_skewed_key(
    spark, hot_sales, tmp_path, monkeypatch, stream, count
):
    inbox = str(tmp_path / "inbox")
    max_partition_sizes = []
    original_merge = UpsertTable.merge
    hot_sales.write.parquet(inbox)

    def merge_spy(table, joined_df):
        partition_ids = (
            joined_df.withColumn("task", spark_partition_id())
            .toArrow()
            .to_pandas()
            .task
        )
        max_partition_sizes.append(partition_ids.value_counts().max())
        return original_merge(table, joined_df)

    monkeypatch.setattr(UpsertTable, "merge", merge_spy)
    actual_df = stream(hot_sales, str(tmp_path / "output")).catch_up(
        read_inbox_stream(spark, inbox, "daily_sales")
    )
    assert actual_df.agg(F.sum(count)).first()[0] == N_ROWS
    assert 0 < max(max_partition_sizes) < N_ROWS / 10


def test_feature_table_shuffles_sales_once(spark, medium_chain):
    plan = get_physical_plan(features.feature_table(spark, medium_chain))
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*item_nbr", plan)) == 1
    assert "SortMergeJoin" not in plan


def test_feature_table_reads_sales_twice(spark, small_chain):
    sales = cleaned_sales(spark, small_chain)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = build_features_from_sales(
        sales.mapInArrow(count_rows, sales.schema), read_side_tables(spark, small_chain)
    )
    assert 2 * len(df.toArrow()) == rows_read.value


def test_pricing_scans_sales_once_with_column_pruning(spark, medium_chain):
    plan = get_physical_plan(promotions.pricing_recommendations(spark, medium_chain))
    scans = [
        re.sub(r"#\w+", "", columns)
        for columns in re.findall(r"FileScan parquet \[([^]]*)]", plan)
    ]
    assert scans == [
        "date,store_nbr,item_nbr,unit_sales,onpromotion",
        "store_nbr,cluster",
        "item_nbr,family",
    ]


def test_temporal_split_filter_is_pushed_down(spark, medium_chain):
    assert "GreaterThan(date," in get_physical_plan(
        forecasting.baseline_forecast(spark, medium_chain)
    )
