"""Small statistical expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelgauge.rubric import LEVELS


def is_valid_rating(column: str) -> Column:
    """Check whether a rating is within the rubric's range. Return null for a null rating."""
    return F.expr(f"{column} BETWEEN {LEVELS[0]} AND {LEVELS[-1]}")


def log_count(column: str) -> Column:
    """Compute ``ln(1 + count)`` to reduce the effect of viral outliers. Return null for a negative count."""
    return F.expr(f"IF({column} >= 0, log1p({column}), NULL)")


def log_bucket(column: str, width: float = 0.01) -> Column:
    """Assign an order-preserving bucket of relative ``width``. At 1%, under 9,000 buckets cover all 64-bit values."""
    return F.expr(f"floor(signum({column}) * log1p(abs(double({column}))) / {width})")


def varies(column: str) -> Column:
    """Check whether a group has at least two distinct values in a column. Unlike a variance check, this is exact."""
    return F.expr(f"min({column}) < max({column})")


def weighted_mean(value: str, weight: str = "weight") -> Column:
    """Aggregate an expression's non-null values into a mean weighted by ``weight``."""
    return F.expr(
        f"try_divide(sum(double({value}) * {weight}), sum(IF(({value}) IS NULL, 0, {weight})))"
    )
