"""Column expressions for outcome counts, confidence intervals and significance tests."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def outcome_counts(
    total_alias: str = "runs", wins_alias: str = "wins"
) -> tuple[Column, Column]:
    """Return aggregate expressions that count all rows and the rows where `victory` is true."""
    return F.count("*").alias(total_alias), F.count_if("victory").alias(wins_alias)


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def wilson_interval(
    wins: Column, total: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the Wilson score interval.

    The lower bound is exactly 0 with no wins, and the upper bound is exactly 1 with no losses.
    """
    centre = (wins + z * z / 2) / (total + z * z)
    half_width = z * F.sqrt(wins / total * (total - wins) + z * z / 4) / (total + z * z)
    return (
        F.when(wins == 0, 0.0).otherwise(centre - half_width),
        F.when(wins == total, 1.0).otherwise(centre + half_width),
    )


def two_proportion_z(
    wins: Column, total: Column, other_wins: Column, other_total: Column
) -> Column:
    """Return the pooled two-proportion z-score (first rate minus second), or null if all outcomes are identical."""
    pooled_rate = F.try_divide(wins + other_wins, total + other_total)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (F.try_divide(F.lit(1), total) + F.try_divide(F.lit(1), other_total))
    )
    return F.try_divide(
        F.try_divide(wins, total) - F.try_divide(other_wins, other_total),
        F.sqrt(variance),
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability strictly between 0 and 1."""
    return 1 / (1 + F.exp(-F.greatest(F.least(log_odds, F.lit(30.0)), F.lit(-30.0))))
