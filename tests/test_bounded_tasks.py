"""Large tables are sorted, grouped and merged in bounded partitions, with the same results as the standard plans."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    lit,
    raise_error,
    spark_partition_id,
    when,
)

from tests.support import assert_matches_sql, assert_same_rows, day, get_physical_plan
from tillcast.columns import SERIES_KEY, SERIES_ORDER
from tillcast.models.backtest import walk_forward_backtest
from tillcast.models.comparison import split_model_inputs
from tillcast.operators import partitions
from tillcast.operators.features import build_features
from tillcast.operators.history import DEFAULT_LOOKBACK, add_history_features
from tillcast.plans import feature_refresh, next_day
from tillcast.queries import features_sql
from tillcast.sources import upsert_table
from tillcast.sources.inputs import read_raw
from tillcast.streaming.demand import SegmentDemandStream
from tillcast.streaming.sales import LatestSalesStream

N_ROWS, TASK_ROWS = 6_000, 400


@pytest.fixture
def sales(spark, monkeypatch):
    """Return 600 series of 10 rows each, with the task size lowered so that a task holds only a few series."""
    monkeypatch.setattr(partitions, "TASK_ROWS", TASK_ROWS)
    return spark.range(0, N_ROWS, numPartitions=2).select(
        "id",
        date_add(lit(day(0)), expr("int(id DIV 600 * 14)")).alias("date"),
        expr("id % 3 AS store_nbr"),
        expr("id % 200 AS item_nbr"),
        expr("double(id % 13) AS unit_sales"),
        expr("int(id % 7 = 0) AS onpromotion"),
    )


def largest_task(table):
    return (
        table.withColumn("task", spark_partition_id())
        .toArrow()
        .to_pandas()
        .task.value_counts()
        .max()
    )


def test_history_features_are_sorted_in_bounded_tasks(sales):
    actual = add_history_features(
        sales, sizes=partitions.estimate_key_sizes(sales, SERIES_KEY, 1.0)
    )
    assert get_physical_plan(actual).count("Exchange ") == 1
    assert largest_task(actual) < 2 * TASK_ROWS
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(*SERIES_ORDER)
    assert_same_rows(actual, sales.withColumns(DEFAULT_LOOKBACK.by_rows(series_window)))


def test_model_inputs_are_computed_once_and_written_unpartitioned(spark, sales):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    inputs = split_model_inputs(sales.mapInArrow(count_rows, sales.schema))
    assert rows_read.value == N_ROWS
    assert len({path.rpartition("/")[0] for path in inputs.rows.inputFiles()}) == 1
    assert (inputs.cutoff, inputs.validation.count()) == (day(70), 2_400)


def test_backtest_does_not_shuffle_feature_columns(sales, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(
        walk_forward_backtest(split_model_inputs(sales), ["onpromotion"])
    )
    after_join, _, before_join = plan.partition("SortMergeJoin [store_nbr")
    assert "onpromotion" in before_join and "onpromotion" not in after_join


def test_estimating_series_sizes_does_not_compute_row_ids(sales, monkeypatch):
    def fail_on_evaluation(df):
        return df.where(raise_error("Ids were derived.").cast("boolean")).withColumn(
            "id", lit(0)
        )

    monkeypatch.setattr("tillcast.operators.features.with_row_ids", fail_on_evaluation)
    assert "lag_1" in build_features(sales.drop("id")).columns


def test_bulk_batches_use_one_shuffle_and_match_sql_features(
    spark, awkward_chain, tmp_path, monkeypatch
):
    written_dfs, write = [], upsert_table.write_table
    monkeypatch.setattr(feature_refresh, "BULK_ROWS", 1)
    monkeypatch.setattr(upsert_table, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(
        upsert_table,
        "write_table",
        lambda df, *args: written_dfs.append(df) or write(df, *args),
    )
    sales = read_raw(spark, awkward_chain, "daily_sales")
    table = feature_refresh.IncrementalFeatureTable(spark, str(tmp_path), 3)
    for batch_df in (
        sales.where("day(date) % 5 > 0 AND month(date) < 4"),
        sales.union(sales),
        sales,
    ):
        table.apply(batch_df)
    assert [get_physical_plan(df).count("Exchange ") for df in written_dfs] == [1, 1, 1]
    assert not list((tmp_path / "batches-00000002-00000002").rglob("*.parquet"))
    assert_matches_sql(table.read(), features_sql.HISTORY_FEATURES, awkward_chain)


@pytest.mark.parametrize("copies", [0, 3_000], ids=["even keys", "a hot key"])
def test_latest_sales_are_merged_in_bounded_tasks(
    spark, sales, tmp_path, monkeypatch, copies
):
    merge_inputs = []
    merge = upsert_table.UpsertTable.merge
    monkeypatch.setattr(upsert_table, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(
        upsert_table.UpsertTable,
        "merge",
        lambda self, df: merge_inputs.append(df) or merge(self, df),
    )
    duplicates = sales.where("id = 0").drop("id").crossJoin(spark.range(-copies, 0))
    updates = sales.where("id >= 3000").withColumn("id", col("id") + N_ROWS)
    stream = LatestSalesStream(spark, str(tmp_path))
    stream.apply(sales.unionByName(duplicates), 0)
    stream.apply(updates, 1)
    n_versions = (
        when(col("id") == 0, 1 + copies)
        .when(col("id") < 3_000, 1)
        .otherwise(2)
        .cast("long")
    )
    expected = (
        sales.where("id < 3000")
        .union(updates)
        .select("date", *SERIES_KEY, "id", "unit_sales", "onpromotion")
    )
    assert_same_rows(stream.read(), expected.withColumn("n_versions", n_versions))
    assert max(map(largest_task, merge_inputs)) < 2 * TASK_ROWS


def test_next_day_forecast_selects_latest_rows_in_bounded_tasks(
    spark, sales, awkward_chain, tmp_path, monkeypatch
):
    input_dfs, latest_rows = [], next_day.latest_rows
    monkeypatch.setattr(
        next_day,
        "latest_rows",
        lambda df, count: input_dfs.append(df) or latest_rows(df, count),
    )
    enriched = sales.withColumn("family", lit("BREAD"))
    next_day.train_next_day_model(enriched.where("id < 50"), str(tmp_path))
    forecast = next_day.forecast_next_day(
        enriched, read_raw(spark, awkward_chain, "holiday_events"), str(tmp_path)
    )
    assert forecast.count() == 2 * 600
    assert largest_task(input_dfs[0]) < 2 * TASK_ROWS


def test_streamed_demand_is_never_grouped_by_item(spark, sales, tmp_path, monkeypatch):
    upserted_dfs = []
    monkeypatch.setattr(
        upsert_table.UpsertTable,
        "upsert",
        lambda table, df, batch: upserted_dfs.append(df),
    )
    stores = spark.range(3).selectExpr("id AS store_nbr", "int(id) AS cluster")
    products = spark.range(200).selectExpr("id AS item_nbr", "string(id % 2) AS family")
    SegmentDemandStream(spark, str(tmp_path), stores, products).apply(sales, 0)
    assert not re.search(
        r"Aggregate\(keys?=\[[^]]*item_nbr", get_physical_plan(upserted_dfs[0])
    )
    assert tuple(upserted_dfs[0].agg(F.count("*"), F.sum("n_rows")).first()) == (
        10 * 3 * 2,
        N_ROWS,
    )
