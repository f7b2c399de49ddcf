"""Exact ranks and running totals that avoid processing a large group in a single task.

A window partitioned by year, class or model would sort billions of rows on one core. Instead, rows are
range-partitioned into slices of similar size. Each slice is windowed independently, then offset by the
total of the preceding slices. Boundaries are sampled, which affects slice balance but never the result.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cohortwatch.functions.literals import nested_literal
from cohortwatch.operators.joins import broadcast_if_small

# Up to this size, sorting each group in a single task is faster than range-partitioning it.
MAX_UNSLICED_ROWS = 250_000
ROWS_PER_SLICE = 25_000
MAX_SLICES = 2**14
SAMPLES_PER_SLICE = 16


def deduplicate_keep_last(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``order_by`` values."""
    return top_per_group(
        rows, key, [F.desc(name) for name in order_by], 1, "_place"
    ).drop("_place")


def top_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "posicao",
) -> DataFrame:
    """Return the first ``limit`` rows of each group with a 1-based rank.

    For limits below 1,000, Spark applies the per-group limit in every map task before the shuffle,
    which reduces skewed groups early. Use ``running_totals`` for larger limits.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def top(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "posicao",
) -> DataFrame:
    """Return the first ``limit`` rows overall with a 1-based rank. The limit is applied before the window."""
    top_rows = rows.orderBy(*order_by).limit(limit)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
    keep: Column | None = None,
    group_sizes: Collection[int] | None = None,
) -> DataFrame:
    """Add ``<col>_before`` (sum of the group's preceding rows) and ``<col>_total`` for each of ``sum_cols``.

    ``order_by`` sorts ascending and must be unique within a group. ``rows`` is scanned several times, so
    pass a stored or checkpointed table, and the ``group_sizes`` if they are known.

    ``keep`` is a predicate on the grouping columns, ``sum_cols`` and the added columns. It is first
    evaluated on each slice's aggregate row, to prune slices without a match before the shuffle. It must
    therefore be true for a contiguous range of rows whenever it is true for any row in that range.
    """
    keep = F.lit(True) if keep is None else keep
    group_sizes = [rows.count()] if group_sizes is None else group_sizes
    if max(group_sizes, default=0) <= MAX_UNSLICED_ROWS:
        return _window_running_totals(rows, by, order_by, sum_cols).filter(keep)

    slice_key = [*by, "_slice"]
    sliced = _with_slice(rows, [*by, *order_by], sum(group_sizes))
    slice_sums = sliced.groupBy(*slice_key).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    offsets = (
        _window_running_totals(slice_sums, by, ["_slice"], sum_cols)
        .filter(keep)
        .drop(*sum_cols)
    )
    offsets = broadcast_if_small(
        offsets.withColumnsRenamed({name: f"_of_{name}" for name in slice_key})
    )

    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in slice_key
    ]
    prefix_sums = {
        f"{name}_before": F.col(f"{name}_before")
        + _sum_before(name, slice_key, order_by)
        for name in sum_cols
    }
    return (
        sliced.join(offsets, join_conditions)
        .withColumns(prefix_sums)
        .filter(keep)
        .drop("_slice", *[f"_of_{name}" for name in slice_key])
    )


def contains_positions(sum_col: str, positions: Sequence[Column | int]) -> Column:
    """Build a ``keep`` predicate for rows whose cumulative range contains any of the 0-based ``positions``."""
    start = F.col(f"{sum_col}_before")
    end = start + F.col(sum_col)
    return reduce(
        Column.__or__,
        [(start <= position) & (end > position) for position in positions],
        F.lit(False),
    )


def keys_at_ranks(
    rows: DataFrame,
    by: str,
    order_by: Sequence[str],
    ranks: Mapping[Any, Sequence[int]],
    group_sizes: Collection[int],
) -> dict[tuple[Any, int], Column]:
    """Return the sort keys at a few 1-based ranks of each group, as struct literals keyed by group and rank.

    Comparing rows with these keys splits a table at exact ranks without sorting or shuffling it.
    ``group_sizes`` holds the row count of each group.
    """
    filters = [
        (F.col(by) == group)
        & contains_positions("_row", [rank - 1 for rank in ranks[group]])
        for group in ranks
    ]
    keep = reduce(Column.__or__, filters, F.lit(False))
    sort_keys = rows.select(by, *order_by, F.lit(1).alias("_row"))
    matched = running_totals(sort_keys, [by], order_by, ["_row"], keep, group_sizes)
    matched = matched.select(by, "_row_before", F.struct(*order_by).alias("key"))
    key_type = matched.schema["key"].dataType
    return {
        (group, index + 1): nested_literal(key.asDict(), key_type)
        for group, index, key in matched.collect()
    }


def _sum_before(sum_col: str, by: Sequence[str], order_by: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(sum_col).over(window) - F.col(sum_col)


def _window_running_totals(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Compute running totals with standard window functions, for groups known to be small."""
    prefix_sums = {
        f"{name}_before": _sum_before(name, by, order_by) for name in sum_cols
    }
    group_totals = {
        f"{name}_total": F.sum(name).over(Window.partitionBy(*by)) for name in sum_cols
    }
    return rows.withColumns(prefix_sums | group_totals)


def _with_slice(rows: DataFrame, order_by: Sequence[str], row_count: int) -> DataFrame:
    """Add ``_slice``, a range partition id that is non-decreasing along ``order_by``.

    The boundaries are literals, so slice assignment is deterministic across task retries.
    """
    n_slices = min(math.ceil(row_count / ROWS_PER_SLICE), MAX_SLICES)
    keys = rows.select(*order_by)
    sample = keys.sample(
        fraction=min(1.0, n_slices * SAMPLES_PER_SLICE / row_count), seed=0
    ).collect()
    boundaries = [
        key.asDict()
        for key in sorted(sample, key=_nulls_first_key)[
            :: max(1, len(sample) // n_slices)
        ]
    ]
    boundary_array = F.sort_array(nested_literal(boundaries, ArrayType(keys.schema)))

    # Unroll the binary search into one projection per step so that it is compiled by codegen.
    key = F.struct(*order_by)
    slice_id = F.col("_slice")
    sliced = rows.withColumn("_slice", F.lit(0))
    for power in reversed(range(len(boundaries).bit_length())):
        step = 2**power
        is_at_or_past_boundary = F.get(boundary_array, slice_id + (step - 1)) <= key
        sliced = sliced.withColumn(
            "_slice", slice_id + F.when(is_at_or_past_boundary, step).otherwise(0)
        )
    return sliced


def _nulls_first_key(key: Sequence[Any]) -> list[tuple[bool, Any]]:
    return [(value is not None, value) for value in key]
