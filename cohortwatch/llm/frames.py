"""DataFrame helpers shared by the corpus operators.

Operators compute their decisions on a projection of only the columns they need, and ``join_decisions`` joins
the results back to the documents. A caller's other columns therefore never collide with intermediate columns.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortwatch.llm.arrays import SLICE_BYTES, slice_batches

Batches = Iterator[pa.RecordBatch]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def sanitise_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def cast_id_to_long(column: str = "doc_id") -> Column:
    """Cast an id column of any integer type to long."""
    return F.col(column).cast("long").alias(column)


def select_ids_and_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a sanitised, non-null ``text``."""
    return documents.select(cast_id_to_long(), sanitise_text().alias("text"))


def join_decisions(
    documents: DataFrame, decisions: DataFrame, content_hash: Column
) -> DataFrame:
    """Pack each document into the struct ``row`` and left join it to ``decisions``.

    ``decisions`` has at most one row per ``doc_id`` and ``content``, a hash that distinguishes different rows
    with the same id. It is the build side of a shuffle hash join, so texts are never sorted, and adaptive query
    execution handles skew from heavily duplicated rows.
    """
    packed = documents.select(
        F.struct("*").alias("row"),
        cast_id_to_long().alias("row_id"),
        content_hash.alias("row_hash"),
    )
    join_condition = F.col("row_id").eqNullSafe(F.col("doc_id")) & (
        F.col("row_hash") == F.col("content")
    )
    return packed.join(decisions.hint("shuffle_hash"), join_condition, "left")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Stream each partition's Arrow batches through ``func``."""
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: pa.Schema,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to about a megabyte of ``column`` at a time, to bound the size of its arrays."""
    return map_batches(
        df, lambda batches: map(func, slice_batches(batches, column)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Batches],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that every group fits in memory."""

    def apply_to_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(func(group), schema)

    return df.groupBy(*keys).applyInArrow(apply_to_group, from_arrow_schema(schema))


def score_text(score_fn: Callable[[pa.Array], np.ndarray]) -> Column:
    """Score each untruncated ``text`` with ``score_fn``, in batches of a few megabytes."""

    @F.arrow_udf("double")
    def compute_scores(texts: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"text": texts})], max_bytes=2 * SLICE_BYTES
        )
        return pa.array(
            np.concatenate(
                [np.empty(0), *(score_fn(batch["text"]) for batch in batches)]
            )
        )

    # Spark copies filters on deterministic functions into other plan branches, which would score texts twice.
    return compute_scores.asNondeterministic()(sanitise_text())
