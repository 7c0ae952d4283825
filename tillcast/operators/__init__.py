"""DataFrame transformations for enrichment, feature engineering, statistics and pricing."""
