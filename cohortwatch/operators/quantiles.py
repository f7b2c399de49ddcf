"""Exact quantiles, median imputation and equal-frequency buckets for tables of any size."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.operators.ranking import (
    contains_positions,
    keys_at_ranks,
    running_totals,
)
from cohortwatch.operators.reshape import drop_null_rows, melt
from cohortwatch.runtime import checkpoint
from cohortwatch.schema import KEY

QUARTILES = {"q1": 0.25, "mediana": 0.5, "q3": 0.75}

# Spark's built-in exact percentile holds all distinct values of a group in a single task's memory.
MAX_VALUES_IN_ONE_TASK = 100_000


def quantiles(
    rows: DataFrame, by: Sequence[str], value: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles for each group with non-null values, with one column per named level.

    Quantile p lies at position p * (n - 1) of the sorted non-null values, interpolated linearly. Rows
    are pre-aggregated to a count per distinct value. Grades have low cardinality, so these counts
    usually fit in one task; otherwise this falls back to distributed ranking.
    """
    counts = checkpoint(
        drop_null_rows(rows, [value]).groupBy(*by, value).agg(F.count("*").alias("_n"))
    )
    fast_path_result = (
        counts.limit(MAX_VALUES_IN_ONE_TASK + 1)
        .groupBy(*by)
        .agg(
            F.count("*").alias("_values"),
            F.percentile(value, [*levels.values()], F.col("_n")).alias("_at"),
        )
        .toArrow()
    )
    if (
        pc.sum(fast_path_result["_values"], min_count=0).as_py()
        > MAX_VALUES_IN_ONE_TASK
    ):
        return checkpoint(_quantiles_by_rank(counts, by, value, levels))
    quantile_cols = [
        F.get("_at", index).alias(name) for index, name in enumerate(levels)
    ]
    return rows.sparkSession.createDataFrame(fast_path_result).select(
        *by, *quantile_cols
    )


def _quantiles_by_rank(
    counts: DataFrame, by: Sequence[str], value: str, levels: Mapping[str, float]
) -> DataFrame:
    positions = {
        name: (F.col("_n_total") - 1) * level for name, level in levels.items()
    }
    adjacent_positions = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]

    def interpolate(position: Column) -> Column:
        lower = F.max(
            F.when(contains_positions("_n", [F.floor(position)]), F.col(value))
        )
        upper = F.max(
            F.when(contains_positions("_n", [F.ceil(position)]), F.col(value))
        )
        fraction = F.max(position - F.floor(position))
        return F.when(lower == upper, lower).otherwise(
            (1 - fraction) * lower + fraction * upper
        )

    return (
        running_totals(
            counts,
            by,
            [value],
            ["_n"],
            keep=contains_positions("_n", adjacent_positions),
        )
        .groupBy(*by)
        .agg(
            *[interpolate(position).alias(name) for name, position in positions.items()]
        )
    )


def medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column with non-null values, in a single pass over ``rows``."""
    if not columns:
        return {}
    median_by_column = dict(
        quantiles(
            melt(rows, columns), ["indicador"], "valor", {"median": 0.5}
        ).collect()
    )
    return {
        name: median_by_column[name] for name in columns if name in median_by_column
    }


def fill_with_medians(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls with each column's global median. All-null columns stay null."""
    return rows.fillna(medians(rows, columns))


def with_rank_buckets(
    rows: DataFrame,
    columns: Sequence[str],
    buckets: int = 4,
    tie_break: Sequence[str] = KEY,
) -> DataFrame:
    """Add ``<column>_bucket``, a 1-based equal-frequency bucket number that is null for null values.

    Values are ranked with ties broken by ``tie_break``, so equal values can fall on both sides of a
    boundary. Rank r of m lies in bucket max(1, ceil((r - 1) * k / (m - 1))), where k is ``buckets`` or the
    number of distinct values if that is smaller. Only the boundary keys are looked up: ``rows``
    is scanned several times, but never fully shuffled.
    """
    ties = _find_boundary_values(rows, columns, buckets)
    boundary_keys = _find_boundary_keys(rows, ties, tie_break)

    def assign_bucket(name: str) -> Column:
        value, bucket_number = F.col(name), F.lit(1)
        for tie, last_key in boundary_keys:
            if tie.column == name:
                is_past_boundary = (value > tie.value) | (
                    (value == tie.value) & (F.struct(*tie_break) > last_key)
                )
                bucket_number += is_past_boundary.cast("int")
        return F.when(value.isNotNull(), bucket_number)

    return rows.withColumns({f"{name}_bucket": assign_bucket(name) for name in columns})


class _TieGroup(NamedTuple):
    """A group of rows with the same value, and the ranks within it at which a bucket ends."""

    column: str
    value: float
    size: int
    ranks: list[int]


def _find_boundary_values(
    rows: DataFrame, columns: Sequence[str], buckets: int
) -> list[_TieGroup]:
    """Find the values at the bucket boundaries using the counts per distinct value."""
    values = drop_null_rows(melt(rows, columns), ["valor"])
    counts = values.groupBy("indicador", "valor").agg(
        F.count("*").alias("n"), F.lit(1).alias("values")
    )
    n_buckets_sql = f"least({buckets}, values_total)"
    ends = [
        F.expr(
            f"if({i} < {n_buckets_sql}, {i} * (n_total - 1) div {n_buckets_sql}, -1)"
        )
        for i in range(1, buckets)
    ]
    ranks = F.array(
        *[
            F.when(contains_positions("n", [end]), end - F.col("n_before") + 1)
            for end in ends
        ]
    )
    bounds = running_totals(
        checkpoint(counts),
        ["indicador"],
        ["valor"],
        ["n", "values"],
        contains_positions("n", ends),
    )
    return [
        _TieGroup(*row)
        for row in bounds.select(
            "indicador", "valor", "n", F.array_compact(ranks)
        ).collect()
    ]


def _find_boundary_keys(
    rows: DataFrame, ties: list[_TieGroup], tie_break: Sequence[str]
) -> list[tuple[_TieGroup, Column]]:
    """Return each boundary's tie group and the last key before the boundary. Only tied rows are ranked."""
    if not ties:
        return []
    cases_by_column = defaultdict(list)
    for index, tie in enumerate(ties):
        cases_by_column[tie.column].append(
            F.when(F.col(tie.column) == tie.value, index)
        )
    indexed = rows.withColumns(
        {column: F.coalesce(*cases) for column, cases in cases_by_column.items()}
    )
    tied_rows = drop_null_rows(
        melt(indexed, list(cases_by_column), tie_break, value="tie"), ["tie"]
    )
    ranks = {index: tie.ranks for index, tie in enumerate(ties)}
    keys = keys_at_ranks(tied_rows, "tie", tie_break, ranks, [tie.size for tie in ties])
    return [(ties[index], key) for (index, _), key in keys.items()]
