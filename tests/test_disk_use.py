"""Jobs compress their large tables and clean up shuffle files once a step is materialized."""

import re
import time
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.awkward_chain import write_tables
from tests.support import (
    assert_same_rows,
    make_skewed_sales,
    get_physical_plan,
    make_raw_table,
)
from tillcast.models.comparison import split_model_inputs
from tillcast.operators import features
from tillcast.queries.preparation import with_segment
from tillcast.sources.inputs import SideTables


def get_compression_codecs(df):
    footers = (pq.read_metadata(urlparse(uri).path) for uri in df.inputFiles())
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }


@pytest.fixture
def new_shuffle_files(spark):
    """Return a function listing the shuffle files created by the test, after waiting briefly for Spark's cleanup."""
    local_dirs = [
        Path(path)
        for path in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def poll_remaining_files():
        deadline = time.monotonic() + 3
        while list_shuffle_files() - initial_files and time.monotonic() < deadline:
            time.sleep(0.05)
        return list_shuffle_files() - initial_files

    initial_files = list_shuffle_files()
    return poll_remaining_files


def test_shuffle_files_are_removed_after_model_inputs_are_materialized(
    spark, new_shuffle_files, monkeypatch
):
    monkeypatch.setattr(
        "tillcast.models.comparison.Holdout.last_weeks", lambda df, weeks: df
    )
    materialized_df = split_model_inputs(
        make_skewed_sales(spark, 600).repartition(3, "id")
    )
    assert not new_shuffle_files()
    assert materialized_df.count() == 600


def test_model_inputs_are_compressed_with_zstd(spark):
    sales = make_skewed_sales(spark, 600)
    materialized_df = split_model_inputs(sales).rows
    assert get_compression_codecs(materialized_df) == {"ZSTD"}
    assert_same_rows(materialized_df, sales, tolerance=0)


def test_large_products_table_is_broadcast_to_avoid_second_sales_shuffle(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "2k")
    # Synthetic stores and products for this test.
    stores = make_raw_table(spark, "stores", [(1, "Town", "North", "A", 4)])
    products = make_raw_table(
        spark,
        "products",
        [(item, f"FAMILY {item % 3}", 1, item % 2) for item in range(2, 2_000)],
    )
    sales = make_skewed_sales(spark, 600)
    side_tables = SideTables(
        stores, products, make_raw_table(spark, "holiday_events", [])
    )
    item_shuffle_pattern = re.compile(r"hashpartitioning\(item_nbr")

    broadcast_df = features.build_features_from_sales(sales, side_tables)
    assert not item_shuffle_pattern.search(get_physical_plan(broadcast_df))

    monkeypatch.setattr(features, "MAX_BROADCAST_VALUES", 1_000)
    shuffled_df = features.build_features_from_sales(sales, side_tables)
    assert item_shuffle_pattern.search(get_physical_plan(shuffled_df))
    assert_same_rows(broadcast_df, shuffled_df, tolerance=0)


def test_segment_join_avoids_shuffle_when_products_fit_broadcast_limit(
    spark, configure, monkeypatch, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", "4k")
    # Synthetic stores and products for this test.
    products = [
        (item, f"FAMILY {item % 3}" * 9 if item % 5 else None, 1, item % 2)
        for item in range(2, 2_002)
    ]
    data_dir = write_tables(
        tmp_path, {"stores": [(1, "Town", "North", "A", 4)], "products": products}
    )
    sales = make_skewed_sales(spark, 600)
    n_values = 2_000 * 3 + 1_600 * 9

    monkeypatch.setattr(features, "MAX_BROADCAST_VALUES", n_values)
    broadcast_df = with_segment(sales, data_dir)
    assert "Exchange hashpartitioning" not in get_physical_plan(broadcast_df)

    monkeypatch.setattr(features, "MAX_BROADCAST_VALUES", n_values - 1)
    shuffled_df = with_segment(sales, data_dir)
    assert "Exchange hashpartitioning(item_nbr" in get_physical_plan(shuffled_df)
    assert_same_rows(broadcast_df, shuffled_df, tolerance=0)
