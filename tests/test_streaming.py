"""Check that streaming results match batch results despite out-of-order data, restarts and a replayed batch."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tests.support import assert_matches_sql, assert_same_rows, day
from tillcast.columns import HISTORY_FEATURES, SALE_KEY, SERIES_KEY
from tillcast.operators.enrich import enrich_sales
from tillcast.operators.history import add_history_features
from tillcast.queries import preparation_sql, promotions_sql
from tillcast.queries.preparation import cleaned_sales
from tillcast.sources.inputs import read_raw, read_side_tables
from tillcast.sources.upsert_table import UpsertTable
from tillcast.streaming.demand import PricingStream, SegmentDemandStream
from tillcast.streaming.forecasting import SeriesStateStream
from tillcast.streaming.job import PARTITIONS_SETTING, read_inbox_stream
from tillcast.streaming.sales import EnrichedSalesStream, LatestSalesStream
from tillcast.streaming.uploads import UploadTotalsStream


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def sales(spark, awkward_chain):
    return cleaned_sales(spark, awkward_chain)


@pytest.fixture
def run_with_a_stop(spark, awkward_chain, tmp_path):
    """Return a runner that feeds a job three files of out-of-order rows.

    It simulates a crash after the second micro-batch is written but before it is committed, then restarts the job.
    """

    def run(job, table_name="daily_sales"):
        table = pq.read_table(Path(awkward_chain, f"{table_name}.parquet"))
        inbox = tmp_path / "inbox"
        first, second, third = (
            table.take(indices) for indices in np.array_split(np.arange(len(table)), 3)
        )
        inbox.mkdir()
        pq.write_table(first, inbox / "first.parquet")
        pq.write_table(second, inbox / "second.parquet")
        job.catch_up(
            read_inbox_stream(spark, str(inbox), table_name, files_per_batch=1)
        )

        commits_dir = Path(job.path("checkpoint"), "commits")
        (commits_dir / "1").unlink()
        (commits_dir / ".1.crc").unlink(missing_ok=True)
        pq.write_table(third, inbox / "third.parquet")
        return job.catch_up(
            read_inbox_stream(spark, str(inbox), table_name, files_per_batch=1)
        )

    return run


def test_enriched_sales(spark, awkward_chain, sales, output_dir, run_with_a_stop):
    side_tables = read_side_tables(spark, awkward_chain)
    actual_df = run_with_a_stop(EnrichedSalesStream(spark, output_dir, side_tables))
    assert_same_rows(actual_df, enrich_sales(sales, side_tables, oil_as_of=True))
    assert_matches_sql(
        actual_df.drop("oil_price"),
        preparation_sql.SALES_WITH_ALL_BUT_OIL,
        awkward_chain,
    )


def test_latest_sales(spark, sales, output_dir, run_with_a_stop):
    actual_df = run_with_a_stop(LatestSalesStream(spark, output_dir))
    key_window = Window.partitionBy(*SALE_KEY)
    versions = sales.withColumns(
        {
            "n_versions": count("*").over(key_window),
            "newest": F.max("id").over(key_window),
        }
    )
    assert_same_rows(actual_df, versions.where("id = newest").select(actual_df.columns))


def test_segment_demand_and_pricing(spark, awkward_chain, output_dir, run_with_a_stop):
    side_tables = read_side_tables(spark, awkward_chain)
    job = PricingStream(spark, output_dir, side_tables.stores, side_tables.products)
    job.cleans_up = True
    assert_matches_sql(
        run_with_a_stop(job), promotions_sql.BEST_DISCOUNT, awkward_chain
    )
    assert_matches_sql(
        job.read_days(), promotions_sql.build_daily_demand_sql("family"), awkward_chain
    )
    assert_same_rows(
        UpsertTable.open(spark, job.path("recommendations")).read(), job.read()
    )
    assert job.recommendations.superseded() == []


def test_series_state_matches_next_row_history_features(
    spark, sales, output_dir, run_with_a_stop
):
    actual_df = run_with_a_stop(SeriesStateStream(spark, output_dir))
    series_df = sales.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_rows"), F.max("date").alias("last_date")
    )
    next_rows_df = series_df.withColumns({"id": lit(-1), "date": lit(day(1000))})
    expected_df = add_history_features(
        sales.unionByName(next_rows_df, allowMissingColumns=True)
    ).where("id = -1")
    assert_same_rows(
        actual_df, expected_df.select(*series_df.columns, *HISTORY_FEATURES)
    )


def test_upload_totals_deduplicate_redelivered_files_and_quarantine_malformed_input(
    spark, output_dir, run_with_a_stop
):
    job = UploadTotalsStream(spark, output_dir)
    assert {
        row[:2]: row[2:] for row in run_with_a_stop(job, "sales_files").collect()
    } == {
        (1, day(0)): (3, 5, 2, 32),
        (1, day(1)): (2, 2, 1, 3),
        (1, day(4)): (1, 1, 0, 0.5),
        (1, day(900)): (2, 2, 0, 0),
        (2, day(2)): (1, 2, 1, 2.25),
    }
    rejected_files = sorted(row.file_name for row in job.refused.read().collect())
    assert rejected_files == ["empty.csv", "late_header.csv", "null.csv", "refused.csv"]
    assert job.quarantine.read().count() == 18


def test_running_stream_processes_new_files(
    spark, awkward_chain, sales, output_dir, tmp_path
):
    job = LatestSalesStream(spark, output_dir)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    query = job.start(
        read_inbox_stream(spark, str(inbox), "daily_sales"), interval="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert job.read().isEmpty()
        read_raw(spark, awkward_chain, "daily_sales").write.parquet(
            str(inbox / "today")
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().agg(F.sum("n_versions")).first()[0] == sales.count()


def test_stream_overrides_partition_count_without_changing_session(
    spark, awkward_chain, output_dir, tmp_path
):
    session_partitions = spark.conf.get(PARTITIONS_SETTING)
    inbox = str(tmp_path / "inbox")
    read_raw(spark, awkward_chain, "daily_sales").write.parquet(inbox)
    side_tables = read_side_tables(spark, awkward_chain)
    job = SegmentDemandStream(
        spark, output_dir, side_tables.stores, side_tables.products
    )
    batch_partitions = []
    job.apply = lambda batch_df, batch_id: batch_partitions.append(
        batch_df.sparkSession.conf.get(PARTITIONS_SETTING)
    )
    job.catch_up(read_inbox_stream(spark, inbox, "daily_sales"), partitions=2)
    assert batch_partitions == ["2"]
    assert spark.conf.get(PARTITIONS_SETTING) == session_partitions
