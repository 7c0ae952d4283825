"""Profiling of cleaned sales: size, distribution, seasonality, and promotion and holiday effects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    get,
    lit,
    log,
    month,
    percentile_approx,
    sqrt,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    try_divide,
    weekday,
    when,
    xxhash64,
)

from tillcast.columns import SERIES_KEY, STORE_DAY_KEY, TARGET
from tillcast.functions.sales import total_units
from tillcast.operators.enrich import join_holidays, join_products, join_stores, look_up
from tillcast.operators.statistics import describe_groups, histogram

SALES_BINS = 60
SALES_CLIP = 100.0
WEEKDAY_LABELS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
MONTH_LABELS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]

# Theta sketches are exact up to 2^14 distinct values and have a standard error of 0.8% beyond that.
SKETCH_SIZE_LOG2 = 14
# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 5_000


def _sales_where(promo_flag: int) -> Column:
    return when(col("onpromotion") == promo_flag, col(TARGET))


def _percent_above(value_col: str, baseline_col: str) -> Column:
    return 100 * (try_divide(value_col, baseline_col) - 1)


def dataset_profile(sales: DataFrame) -> DataFrame:
    """Return one row with the row count, date range, distinct store and item counts, and promo and zero-sale rates."""
    series_stats = sales.groupBy(*SERIES_KEY).agg(
        count("*").alias("n"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
        F.sum("onpromotion").alias("promoted"),
        count_if(col(TARGET) == 0).alias("zero"),
    )
    return series_stats.agg(
        coalesce(F.sum("n"), lit(0)).alias("n_rows"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        count_distinct("store_nbr").alias("n_stores"),
        count_distinct("item_nbr").alias("n_items"),
        (F.sum("promoted") / F.sum("n")).alias("promo_rate"),
        (F.sum("zero") / F.sum("n")).alias("zero_share"),
    )


def approximate_profile(sales: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct store, item and series counts per month and overall (period "all").

    A single scan builds monthly theta sketches, which are unioned for the overall estimates. A sketch retains
    the smallest hashes, so duplicates and row order do not affect the estimates.
    """
    sketch_inputs = {
        "approx_stores": col("store_nbr"),
        "approx_items": col("item_nbr"),
        "approx_series": xxhash64(*SERIES_KEY),
    }
    monthly_sketches = sales.groupBy(trunc("date", "month").alias("month")).agg(
        count("*").alias("n_rows"),
        *(
            theta_sketch_agg(column, SKETCH_SIZE_LOG2).alias(name)
            for name, column in sketch_inputs.items()
        ),
    )
    agg_exprs = [
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *(
            theta_sketch_estimate(theta_union_agg(name, SKETCH_SIZE_LOG2)).alias(name)
            for name in sketch_inputs
        ),
    ]
    monthly_stats = monthly_sketches.groupBy(
        date_format("month", "yyyy-MM").alias("period")
    ).agg(*agg_exprs)
    return monthly_stats.unionByName(
        monthly_sketches.agg(lit("all").alias("period"), *agg_exprs)
    )


def sales_histogram(
    sales: DataFrame, bins: int = SALES_BINS, clip: float = SALES_CLIP
) -> DataFrame:
    """Return a histogram of unit sales, with values capped at ``clip``."""
    return histogram(sales, when(col(TARGET) > clip, clip).otherwise(col(TARGET)), bins)


def log_sales_histogram(sales: DataFrame, bins: int = SALES_BINS) -> DataFrame:
    """Return a histogram of ``ln(1 + unit_sales)``."""
    return histogram(sales, log(1 + col(TARGET)), bins)


def sales_skewness(sales: DataFrame) -> DataFrame:
    """Return one row with the bias-corrected skewness of unit sales (null for under three values, 0 if constant)."""
    n = count(TARGET).cast("double")
    bias_corrected = F.skewness(TARGET) * sqrt(n * (n - 1)) / (n - 2)
    skewness = (
        when(n < 3, None)
        .when(F.min(TARGET) == F.max(TARGET), 0.0)
        .otherwise(bias_corrected)
    )
    return sales.agg(count(TARGET).alias("n_obs"), skewness.alias("skewness"))


def daily_trend(sales: DataFrame) -> DataFrame:
    """Return total sales and the share of promoted rows per date."""
    return sales.groupBy("date").agg(
        total_units().alias("total_sales"), avg("onpromotion").alias("promo_rate")
    )


def _seasonality(
    sales: DataFrame, period_col: str, date_part: Column, labels: list[str], first: int
) -> DataFrame:
    means = sales.groupBy(date_part.alias(period_col)).agg(
        avg(TARGET).alias("mean_sales")
    )
    return means.select(
        period_col,
        get(lit(labels), col(period_col) - first).alias("label"),
        "mean_sales",
    )


def weekday_seasonality(sales: DataFrame) -> DataFrame:
    """Return mean sales per row by day of week (Monday = 0)."""
    return _seasonality(sales, "day_of_week", weekday("date"), WEEKDAY_LABELS, first=0)


def month_seasonality(sales: DataFrame) -> DataFrame:
    """Return mean sales per row by calendar month, across all years."""
    return _seasonality(sales, "month", month("date"), MONTH_LABELS, first=1)


def promo_effect(sales: DataFrame) -> DataFrame:
    """Return the mean, exact median and count of non-null sales, with and without promotion."""
    return describe_groups(
        sales, ["onpromotion"], TARGET, {"median_sales": 0.5}
    ).select(
        when(col("onpromotion") == 1, "On Promotion")
        .otherwise("Not Promoted")
        .alias("label"),
        col("mean").alias("mean_sales"),
        "median_sales",
        "n_obs",
    )


def promo_lift(sales: DataFrame) -> DataFrame:
    """Return one row with the percentage lift of mean promoted sales over mean non-promoted sales."""
    means = sales.agg(
        avg(_sales_where(1)).alias("promoted_mean"),
        avg(_sales_where(0)).alias("regular_mean"),
    )
    return means.withColumn("lift_pct", _percent_above("promoted_mean", "regular_mean"))


def family_promo_lift(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return promotion lift per family, using non-promoted sales of the same stores and items as the baseline.

    Comparing within a series removes the selection bias from promoting best sellers more often. Lift is
    undefined for series without both promoted and non-promoted days, so they are excluded.
    """
    series_stats = sales.groupBy(*SERIES_KEY).agg(
        count(_sales_where(1)).alias("n_promoted"),
        F.sum(_sales_where(1)).alias("promoted_units"),
        avg(_sales_where(0)).alias("regular_mean"),
    )
    return (
        join_products(series_stats, products)
        .dropna(subset=["family", "promoted_units", "regular_mean"])
        .groupBy("family")
        .agg(
            count("*").alias("n_series"),
            F.sum("n_promoted").alias("n_promoted"),
            F.sum("promoted_units").alias("promoted_units"),
            F.sum(col("n_promoted") * col("regular_mean")).alias("expected_units"),
        )
        .withColumn("lift_pct", _percent_above("promoted_units", "expected_units"))
    )


def approximate_promo_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate sales quartiles and the 99th percentile per ``family`` and promotion flag, in bounded memory."""
    quantiles = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}
    estimates = percentile_approx(TARGET, list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        sales.where(col("family").isNotNull() & col(TARGET).isNotNull())
        .groupBy("family", "onpromotion")
        .agg(
            count("*").alias("n_obs"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def holiday_effect(sales: DataFrame) -> DataFrame:
    """Return mean sales on national holidays and on other days. ``sales`` must include the holiday flags."""
    label = when(col("is_national_holiday") == 1, "National Holiday").otherwise(
        "Regular Day"
    )
    means = sales.groupBy("is_national_holiday").agg(avg(TARGET).alias("mean_sales"))
    return means.select(label.alias("label"), "mean_sales")


def local_holiday_effect(
    sales: DataFrame, stores: DataFrame, events: DataFrame
) -> DataFrame:
    """Return mean sales by holiday scope: national, in the store's city or state, elsewhere, or no holiday."""

    def build_holiday_lookup(locale: str, geo_col: str) -> DataFrame:
        observed = events.where((col("locale") == locale) & ~col("transferred"))
        return observed.select(
            "date", col("locale_name").alias(geo_col), lit(True).alias(f"in_{geo_col}")
        ).distinct()

    store_days = sales.groupBy(*STORE_DAY_KEY).agg(
        count(TARGET).alias("n_obs"), F.sum(TARGET).alias("units")
    )
    store_days = join_holidays(join_stores(store_days, stores), events)
    store_days = look_up(
        store_days, build_holiday_lookup("Local", "city"), ["date", "city"]
    )
    store_days = look_up(
        store_days, build_holiday_lookup("Regional", "state"), ["date", "state"]
    )
    label = (
        when(col("is_national_holiday") == 1, "National Holiday")
        .when(col("in_city") | col("in_state"), "Own Holiday")
        .when(col("is_local_holiday") == 1, "Holiday Elsewhere")
        .otherwise("Regular Day")
    )
    return store_days.groupBy(label.alias("label")).agg(
        F.sum("n_obs").alias("n_obs"),
        try_divide(F.sum("units"), F.sum("n_obs")).alias("mean_sales"),
    )
