"""Streaming jobs that maintain segment demand and the pricing recommendations derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log

from tillcast.columns import SEGMENT_KEY, TARGET
from tillcast.operators.elasticity import estimate_elasticity
from tillcast.operators.enrich import clean_sales, join_products, join_stores
from tillcast.operators.pricing import DEFAULT_POLICY, PricingPolicy, best_discount
from tillcast.sources.upsert_table import UpsertTable
from tillcast.streaming.job import UpsertJob


class SegmentDemandStream(UpsertJob):
    """Maintains daily demand and promotion rate per segment. Late rows update their event date, however late.

    The table stores running sums that each batch adds to. Rates are derived on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        stores: DataFrame,
        products: DataFrame,
    ) -> None:
        super().__init__(spark, output_dir)
        self.stores = stores
        self.products = products
        self.daily = UpsertTable(
            spark,
            self.path("daily_demand"),
            schema="date date, family string, cluster int, n_rows bigint, total_demand double, n_promoted bigint",
            keys=["date", *SEGMENT_KEY],
            combined=dict.fromkeys(["n_rows", "total_demand", "n_promoted"], F.sum),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        sales_df = clean_sales(batch_df).withColumns(
            {
                "n_rows": lit(1),
                "total_demand": coalesce(TARGET, lit(0.0)),
                "n_promoted": col("onpromotion"),
            }
        )
        enriched_df = join_products(
            join_stores(sales_df, self.stores), self.products
        ).dropna(subset=SEGMENT_KEY)
        self.daily.upsert(self.daily.merge(enriched_df), batch_id)

    def read_days(self) -> DataFrame:
        """Return the daily segment aggregates with positive demand, matching the output of ``daily_demand``."""
        derived_cols = {
            "promo_rate": col("n_promoted") / col("n_rows"),
            "log_demand": log("total_demand"),
        }
        return (
            self.daily.read()
            .where(col("total_demand") > 0)
            .withColumns(derived_cols)
            .drop("n_promoted")
        )

    def read(self) -> DataFrame:
        return self.read_days()


class PricingStream(SegmentDemandStream):
    """Also recomputes discount recommendations after each batch, from the daily aggregates rather than raw sales."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        stores: DataFrame,
        products: DataFrame,
        policy: PricingPolicy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(spark, output_dir, stores, products)
        self.policy = policy
        self.recommendations = UpsertTable(
            spark,
            self.path("recommendations"),
            schema=(
                "family string, cluster int, elasticity double, promote boolean, recommended_discount_pct double, "
                "demand_lift_x double, revenue_delta_pct double"
            ),
            keys=SEGMENT_KEY,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        self.recommendations.replace(
            best_discount(estimate_elasticity(self.read_days()), self.policy), batch_id
        )

    def read(self) -> DataFrame:
        return self.recommendations.read()
