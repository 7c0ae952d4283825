"""Data quality metrics for issues in raw sales that ingestion silently fixes or passes through."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, when

from tillcast.columns import SALE_KEY, STORE_DAY_KEY, TARGET
from tillcast.operators.enrich import daily_traffic, look_up
from tillcast.sources.storage import materialize


def _store_day_audit_lookup(sales: DataFrame, traffic: DataFrame) -> DataFrame:
    """Return traffic and ``overtaken_at`` (the store's minimum id on any later date) per store and date.

    A row is late-arriving if and only if its id exceeds ``overtaken_at``. Windowing over daily aggregates avoids
    sorting each store's rows by id, which would put a large store in a single task.
    """
    later_dates = (
        Window.partitionBy("store_nbr")
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    store_days = sales.groupBy(*STORE_DAY_KEY).agg(F.min("id").alias("first_id"))
    store_days = store_days.select(
        *STORE_DAY_KEY, F.min("first_id").over(later_dates).alias("overtaken_at")
    )
    return look_up(store_days, daily_traffic(traffic), STORE_DAY_KEY)


def audit_sales(
    sales: DataFrame, stores: DataFrame, products: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Count the total, negative (returns), null, duplicate, late-arriving and unmatched raw rows per store."""
    quality_checks = {
        "n_negative": col(TARGET) < 0,
        "n_null_sales": col(TARGET).isNull(),
        "n_null_flag": col("onpromotion").isNull(),
        "n_late": col("id") > col("overtaken_at"),
        "n_no_traffic": col("transactions").isNull(),
    }
    counts_by_key = (
        look_up(
            sales,
            materialize(_store_day_audit_lookup(sales, traffic), "store-days"),
            STORE_DAY_KEY,
        )
        .groupBy(*SALE_KEY)
        .agg(
            count("*").alias("n"),
            *(
                count_if(condition).alias(name)
                for name, condition in quality_checks.items()
            ),
        )
    )
    counts_by_store = (
        look_up(
            counts_by_key,
            products.select("item_nbr", lit(True).alias("item_listed")),
            ["item_nbr"],
        )
        .groupBy("store_nbr")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(col("n") - 1).alias("n_repeated"),
            F.sum(when(col("item_listed"), 0).otherwise(col("n"))).alias(
                "n_unlisted_item"
            ),
            *(F.sum(name).alias(name) for name in quality_checks),
        )
    )
    return look_up(
        counts_by_store,
        stores.select("store_nbr", lit(True).alias("listed")),
        ["store_nbr"],
    ).select(
        "store_nbr",
        col("listed").isNotNull().alias("store_listed"),
        "n_rows",
        "n_negative",
        "n_null_sales",
        "n_null_flag",
        "n_repeated",
        "n_late",
        "n_unlisted_item",
        "n_no_traffic",
    )
