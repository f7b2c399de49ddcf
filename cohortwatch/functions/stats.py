"""Ratios and aggregates that return null instead of raising an error when undefined."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return F.try_divide(numerator, denominator) * 100


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(column: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def percent_null(column: str) -> Column:
    """Aggregate function: return the percentage of rows where ``column`` is null."""
    return percent(F.count_if(F.isnull(column)), F.count("*"))


def listed(column: Column | str) -> Column:
    """Aggregate function: join the sorted distinct values of a low-cardinality column (e.g. year) with commas."""
    return F.array_join(F.sort_array(F.collect_set(column)).cast("array<string>"), ", ")


def is_non_constant(column: Column | str) -> Column:
    """Aggregate function: return whether the column has more than one distinct value.

    Variance is unreliable here: merging across partitions often leaves it slightly above 0 for a constant column.
    """
    return F.min(column) < F.max(column)


def correlation(left: str, right: str) -> Column:
    """Aggregate function: return the Pearson correlation of non-null pairs, or null if either side is constant."""
    x = F.when(F.isnotnull(right), F.col(left))
    y = F.when(F.isnotnull(left), F.col(right))
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        is_non_constant(x) & is_non_constant(y),
        F.greatest(F.least(pearson, F.lit(1.0)), F.lit(-1.0)),
    )


def assign_band(column: str, upper_bounds: Mapping[str, float]) -> Column:
    """Return the label of the first band whose upper bound is at least the value. Nulls stay null."""
    return F.coalesce(
        *[
            F.when(F.col(column) <= bound, label)
            for label, bound in upper_bounds.items()
        ]
    )
