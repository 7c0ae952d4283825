"""Column expressions for the log-linear demand model used in pricing recommendations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, exp, lit


def demand_lift(elasticity: Column, promo_change: Column | float) -> Column:
    """Return the demand multiplier when a segment's promotion rate increases by ``promo_change``."""
    return exp(elasticity * promo_change)


def revenue_factor(lift: Column, discount: Column) -> Column:
    """Return the ratio of discounted to undiscounted revenue. ``discount`` is a fraction."""
    return (1 - discount) * lift


def breaks_even(lift: Column, discount: Column) -> Column:
    """Return whether the demand lift offsets the discount. Only revenue is considered, as costs are unknown."""
    return revenue_factor(lift, discount) >= 1


def revenue_change_pct(lift: Column, discount: Column) -> Column:
    """Return the percentage change in revenue, rounded to two decimal places."""
    return F.round(100 * (revenue_factor(lift, discount) - 1), 2)


def format_half_even(value: Column, pattern: str) -> Column:
    """Format a number with a pattern such as "0.0", applying half-even rounding to its exact binary value.

    ``format_string`` would round the shortest decimal representation instead and print 0.35 as 0.4.
    """
    return call_function("format_number", value, lit(pattern))
