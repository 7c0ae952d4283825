"""Hierarchical per-store models with partial pooling towards the cluster and chain models."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillcast.models.moments import Moments, merge_group_moments
from tillcast.models.store_ridge import (
    StoreModels,
    model_row,
    solve_group_models,
    summarise_stores,
)
from tillcast.operators.enrich import look_up

PRIOR_ROWS = 1000.0
# Only the intercept and these coefficients vary by store. Letting the others vary mostly overfits store-level noise.
LOCAL_FEATURES = ("rolling_mean_28", "onpromotion", "transactions", "is_weekend")


def _pack_moments_by_key(
    moments: DataFrame, key_col: str, struct_col: str
) -> DataFrame:
    return moments.select(
        col("group").alias(key_col), struct("n", "mean", "scatter").alias(struct_col)
    )


def fit_hierarchy(
    train_df: DataFrame,
    features: Sequence[str],
    stores: DataFrame,
    prior_rows: float = PRIOR_ROWS,
    local_features: Collection[str] = LOCAL_FEATURES,
) -> StoreModels:
    """Fit store models, shrinking each cluster's model towards the chain's and each store's towards its cluster's.

    The parent level acts as a prior worth ``prior_rows`` observations. A large store is therefore driven by its own
    sales, a small one stays close to its cluster, and a store in ``stores`` with no history uses its cluster's model.
    """
    store_moments, chain_model = summarise_stores(train_df, features)
    store_clusters = stores.select("store_nbr", "cluster")
    cluster_moments = merge_group_moments(
        store_moments.join(store_clusters, col("group") == col("store_nbr")),
        col("cluster"),
    )
    hierarchy_df = store_clusters.join(
        _pack_moments_by_key(store_moments, "store_nbr", "own"), "store_nbr", "full"
    )
    hierarchy_df = look_up(
        hierarchy_df,
        _pack_moments_by_key(cluster_moments, "cluster", "peers"),
        ["cluster"],
    )

    def fit_store_model(store: Mapping) -> dict:
        model = chain_model
        for level in ("peers", "own"):
            model = model.adapted_to(
                Moments.from_row(store[level]), local_features, prior_rows
            )
        return model_row(
            store["store_nbr"], "store" if store["own"] else "cluster", model
        )

    return StoreModels(
        chain_model,
        solve_group_models(
            hierarchy_df.dropna("all", subset=["own", "peers"]), fit_store_model
        ),
    )
