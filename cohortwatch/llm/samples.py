"""Select bounded training samples and holdout folds for the classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def sample_ids(ids: DataFrame, rows: int, seed: int) -> DataFrame:
    """Sample up to ``rows`` distinct values from a one-column DataFrame, independent of row order and partitioning."""
    return (
        ids.dropna()
        .distinct()
        .orderBy(F.xxhash64(F.lit(seed), *ids.columns), *ids.columns)
        .limit(rows)
    )


def collect_texts(texts: DataFrame, rows: int, max_bytes: int) -> list[str]:
    """Collect distinct, untruncated texts from a one-column DataFrame, up to ``rows`` texts and ``max_bytes`` in total.

    Both limits are applied before collecting to the driver. The longest texts are dropped first.
    """
    byte_length = F.octet_length("text")
    text = F.col("text")
    shortest_texts = (
        texts.toDF("text").distinct().orderBy(byte_length, text).limit(rows)
    )
    running_window = (
        Window.partitionBy(F.lit(0))
        .orderBy(byte_length, text)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_limit = shortest_texts.withColumn(
        "bytes", F.sum(byte_length).over(running_window)
    ).filter(F.col("bytes") <= max_bytes)
    return sorted(row.text for row in within_limit.collect())
