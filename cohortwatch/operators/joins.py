"""Join helpers for size-checked broadcasts and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20


def materialize_if_small(rows: DataFrame) -> DataFrame | None:
    """Materialize ``rows`` in memory, or return None if the data is too large to broadcast.

    The size check runs in Spark and nulls all values if a limit is exceeded, so oversized data
    never reaches the driver.
    """
    global_window = Window.partitionBy()
    row_bytes = F.octet_length(F.struct(*rows.columns).cast("string"))
    exceeds_row_limit = F.count("*").over(global_window) > MAX_BROADCAST_ROWS
    exceeds_byte_limit = F.sum(row_bytes).over(global_window) > MAX_BROADCAST_BYTES
    size_checked_df = rows.limit(MAX_BROADCAST_ROWS + 1).withColumn(
        "_small", ~exceeds_row_limit & ~exceeds_byte_limit
    )
    arrow_table = size_checked_df.select(
        *[F.when(F.col("_small"), F.col(c)).alias(c) for c in size_checked_df.columns]
    ).toArrow()
    if arrow_table["_small"].null_count:
        return None
    return rows.sparkSession.createDataFrame(
        arrow_table.drop_columns("_small"), rows.schema
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Mark ``lookup_df`` for broadcast if it is within the size limits; otherwise prepare it for a shuffle join.

    Use this for aggregated or filtered tables, which the planner estimates to be as large as their input.
    """
    materialized_df = materialize_if_small(lookup_df)
    return (
        prepare_for_skew_join(lookup_df)
        if materialized_df is None
        else F.broadcast(materialized_df)
    )


def prepare_for_skew_join(lookup_df: DataFrame) -> DataFrame:
    """Rebalance an aggregated join side so that skewed partitions on the other side can be split.

    Adaptive query execution (AQE) splits a skewed partition only if both sides read directly from a
    shuffle. A side grouped by the join key would skip that shuffle, so its partitioning is discarded.
    """
    return lookup_df.hint("rebalance")


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left-join a possibly skewed ``fact_df`` to a lookup table aggregated by the join key."""
    return fact_df.join(prepare_for_skew_join(lookup_df), list(on), "left")
