"""Weighted, partitioned training examples for iterative solvers."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.ml.dataset import balanced_weight
from cohortwatch.ml.preparation import FEATURES_COLUMN, Preprocessor
from cohortwatch.runtime import checkpoint
from cohortwatch.schema import KEY, LABEL

TARGET, WEIGHT = "_target", "_weight"

# Column name arguments for an MLlib estimator.
EXAMPLE_COLUMNS = {
    "featuresCol": FEATURES_COLUMN,
    "labelCol": TARGET,
    "weightCol": WEIGHT,
}

# Every training iteration has per-partition overhead, so small tables use few partitions.
BASE_PARTITIONS = 4
MIN_ROWS_PER_PARTITION = 25_000
MAX_ROWS_PER_PARTITION = 200_000

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def build_balanced_examples(
    preprocessor: Preprocessor, training_df: DataFrame, counts: Mapping[int, int]
) -> DataFrame:
    """Build training examples for the risk label, weighted to balance the classes in ``counts``."""
    labelled_df = preprocessor.transform(training_df.filter(F.col(LABEL).isin(0, 1)))
    target = F.col(LABEL).cast("double").alias(TARGET, metadata=_BINARY_LABEL_METADATA)
    return _partition_examples(
        labelled_df, target, balanced_weight(counts), sum(counts.values())
    )


def _partition_examples(
    features_df: DataFrame, target: Column, weight: Column, row_count: int
) -> DataFrame:
    """Repartition the examples by key, sort within partitions and checkpoint the result.

    A deterministic layout makes each partition's sums independent of input order and cluster size.
    """
    min_partitions = min(BASE_PARTITIONS, math.ceil(row_count / MIN_ROWS_PER_PARTITION))
    num_partitions = max(min_partitions, math.ceil(row_count / MAX_ROWS_PER_PARTITION))
    examples_df = features_df.select(
        *KEY, FEATURES_COLUMN, target, weight.alias(WEIGHT)
    )
    return checkpoint(
        examples_df.repartition(num_partitions, *KEY)
        .sortWithinPartitions(*KEY)
        .drop(*KEY)
    )
