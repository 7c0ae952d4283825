"""Queries that validate, clean, sample and enrich sales data."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import enrich, history, quality, sampling
from tillcast.operators.features import broadcast_if_small
from tillcast.operators.holdout import Holdout
from tillcast.plans.uploads import load_uploads
from tillcast.sources.inputs import read_raw, read_side_tables
from tillcast.sources.storage import scratch_path
from tillcast.sources.uploads import validate_files

TRIAL_FRACTION = 0.1
TRAINING_SAMPLE_ROWS = 500_000


def cleaned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales, clipping negative quantities (returns) to zero and normalizing the promotion flag to 0 or 1."""
    return enrich.clean_sales(read_raw(spark, data_dir, "daily_sales"))


def sales_with_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich sales with the store's city, state, type and cluster."""
    return enrich.join_stores(
        cleaned_sales(spark, data_dir), read_raw(spark, data_dir, "stores")
    )


def sales_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich sales with the product family and perishable flag."""
    return enrich.join_products(
        cleaned_sales(spark, data_dir), read_raw(spark, data_dir, "products")
    )


def with_segment(df: DataFrame, data_dir: str) -> DataFrame:
    """Join store and product attributes, including family and cluster.

    Broadcast the products table when it fits in memory, to avoid shuffling and sorting all rows by item.
    """
    stores, products = (
        read_raw(df.sparkSession, data_dir, name) for name in ("stores", "products")
    )
    return enrich.join_products(
        enrich.join_stores(df, stores), broadcast_if_small(products.drop("class"))
    )


def sales_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich sales with store and product attributes."""
    return with_segment(cleaned_sales(spark, data_dir), data_dir)


def sales_with_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich sales with the four holiday flags, joined on date."""
    return enrich.join_holidays(
        cleaned_sales(spark, data_dir), read_raw(spark, data_dir, "holiday_events")
    )


def sales_with_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich sales with the store's daily transaction count."""
    return enrich.join_traffic(
        cleaned_sales(spark, data_dir), read_raw(spark, data_dir, "store_traffic")
    )


def sales_with_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich sales with the daily oil price."""
    return enrich.join_oil(
        cleaned_sales(spark, data_dir), read_raw(spark, data_dir, "oil_prices")
    )


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to all side tables."""
    return enrich.enrich_sales(
        cleaned_sales(spark, data_dir), read_side_tables(spark, data_dir)
    )


def holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate holiday events into one row per date with four flags."""
    return enrich.holiday_flags(read_raw(spark, data_dir, "holiday_events"))


def oil_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return oil prices with missing values interpolated."""
    return enrich.fill_oil_prices(read_raw(spark, data_dir, "oil_prices"))


def oil_price_by_sales_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oil price for each sales date, forward-filling dates without a quote."""
    return enrich.oil_by_sales_date(
        cleaned_sales(spark, data_dir), read_raw(spark, data_dir, "oil_prices")
    )


def traffic_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store traffic, interpolating days that have sales but no transaction count."""
    return enrich.fill_traffic(
        cleaned_sales(spark, data_dir), read_raw(spark, data_dir, "store_traffic")
    )


def dense_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per series and calendar day, filling days without sales with zero demand."""
    return history.dense_daily_panel(cleaned_sales(spark, data_dir))


def trial_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 10% random sample of sales."""
    return sampling.sample_fraction(cleaned_sales(spark, data_dir), TRIAL_FRACTION)


def training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of exactly 500,000 training rows, to speed up fitting expensive models."""
    return sampling.sample_exact(
        Holdout.last_weeks(cleaned_sales(spark, data_dir)).train, TRAINING_SAMPLE_ROWS
    )


def sales_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returns, nulls, duplicates, late-arriving rows and unmatched keys in each store's raw sales."""
    table_names = ("daily_sales", "stores", "products", "store_traffic")
    return quality.audit_sales(
        *(read_raw(spark, data_dir, name) for name in table_names)
    )


def sales_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each uploaded file for the required columns and count its valid lines."""
    return validate_files(read_raw(spark, data_dir, "sales_files"))


def sales_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid lines from all uploaded files into one typed table and quarantine the rest."""
    return load_uploads(
        read_raw(spark, data_dir, "sales_files"),
        output_dir or scratch_path(spark, "uploads"),
    )
