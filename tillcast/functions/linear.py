"""Column expressions over lists of features. Each feature is cast to double, with nulls replaced by 0.

Expressions are built as SQL strings and parsed once, because building them with the Column API takes thousands
of JVM calls.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

Coefficient = float | str | None


def _feature_to_sql(feature: str) -> str:
    return f"coalesce(double(`{feature.replace('`', '``')}`), 0D)"


def _coefficient_to_sql(value: Coefficient) -> str:
    if isinstance(value, str):
        return value
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the features into an array column."""
    return expr(f"array({', '.join(map(_feature_to_sql, features))})")


def z_score(feature: str, mean: Coefficient, scale: Coefficient) -> Column:
    """Standardize a feature as ``(feature - mean) / scale``."""
    return expr(
        f"({_feature_to_sql(feature)} - {_coefficient_to_sql(mean)}) / {_coefficient_to_sql(scale)}"
    )


def linear_predictor(
    intercept: Coefficient, terms: Iterable[tuple[str, Coefficient, Coefficient]]
) -> Column:
    """Compute ``intercept + sum(slope * (feature - centre))`` over ``(feature, centre, slope)`` terms.

    Each coefficient is either a number or a SQL column reference.
    """
    products = (
        f"{_coefficient_to_sql(slope)} * ({_feature_to_sql(name)} - {_coefficient_to_sql(centre)})"
        for name, centre, slope in terms
    )
    return expr(" + ".join([_coefficient_to_sql(intercept), *products]))
