"""Exploratory analysis queries for the sales data."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import profile
from tillcast.queries.preparation import (
    cleaned_sales,
    sales_with_holidays,
    sales_with_products,
)
from tillcast.sources.inputs import read_raw


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range, store and item counts, promotion rate and share of zero sales."""
    return profile.dataset_profile(cleaned_sales(spark, data_dir))


def approximate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of active stores, items and series, per month and overall."""
    return profile.approximate_profile(cleaned_sales(spark, data_dir))


def sales_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of unit sales, clipped at 100, with 60 equal-width bins."""
    return profile.sales_histogram(cleaned_sales(spark, data_dir))


def log_sales_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of log unit sales with 60 equal-width bins."""
    return profile.log_sales_histogram(cleaned_sales(spark, data_dir))


def sales_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skewness of unit sales."""
    return profile.sales_skewness(cleaned_sales(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales and the promotion rate per day."""
    return profile.daily_trend(cleaned_sales(spark, data_dir))


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales by day of week."""
    return profile.weekday_seasonality(cleaned_sales(spark, data_dir))


def month_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales by calendar month."""
    return profile.month_seasonality(cleaned_sales(spark, data_dir))


def promo_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and exact median sales with and without promotion."""
    return profile.promo_effect(cleaned_sales(spark, data_dir))


def promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage lift of promoted over non-promoted sales across all stores."""
    return profile.promo_lift(cleaned_sales(spark, data_dir))


def family_promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family's observed lift over non-promoted sales of the same stores and items."""
    return profile.family_promo_lift(
        cleaned_sales(spark, data_dir), read_raw(spark, data_dir, "products")
    )


def approximate_promo_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate sales quartiles and the 99th percentile per family, with and without promotion."""
    return profile.approximate_promo_quantiles(sales_with_products(spark, data_dir))


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales on national holidays and on regular days."""
    return profile.holiday_effect(sales_with_holidays(spark, data_dir))


def local_holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales on holidays in a store's city or state versus holidays elsewhere."""
    stores = read_raw(spark, data_dir, "stores")
    events = read_raw(spark, data_dir, "holiday_events")
    return profile.local_holiday_effect(cleaned_sales(spark, data_dir), stores, events)
