"""Cohort selection, class weighting and train/test splits for model training."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cohortwatch.errors import require_columns
from cohortwatch.functions.literals import create_small_dataframe
from cohortwatch.operators.phases import with_phase_parts
from cohortwatch.operators.ranking import keys_at_ranks
from cohortwatch.operators.reshape import conform_to_schema, filter_years, union_by_name
from cohortwatch.runtime import checkpoint
from cohortwatch.schema import (
    COHORT,
    CURRENT_COHORT,
    FEATURE_TYPES,
    INT,
    KEY,
    LABEL,
    LABELLED_COHORT,
    LOOK_AHEAD,
    SCORING_YEAR,
    STUDENT,
    TEXT,
    TRAINING_YEARS,
    YEAR,
    build_schema,
)

SEED = 42
SIDE, TRAIN, TEST = "amostra", "treino", "teste"
TEST_FRACTION = 0.25

_MODEL_COLUMNS = {STUDENT: TEXT, "nome": TEXT, **FEATURE_TYPES, LABEL: INT}


def look_ahead_columns(gold_df: DataFrame) -> DataFrame:
    """List the columns of ``gold_df`` that are derived from the next observation and would leak the label."""
    leakage_rows = [[name] for name in LOOK_AHEAD if name in gold_df.columns]
    return create_small_dataframe(
        gold_df.sparkSession, leakage_rows, build_schema(coluna=TEXT)
    ).coalesce(1)


def select_labelled_cohort(gold_df: DataFrame) -> DataFrame:
    """Select the key, name, features and label of the labelled gold rows in the training years."""
    labelled_df = filter_years(gold_df, TRAINING_YEARS).filter(F.isnotnull(LABEL))
    return conform_to_schema(with_phase_parts(labelled_df), _MODEL_COLUMNS).withColumn(
        COHORT, F.lit(LABELLED_COHORT)
    )


def select_current_cohort(
    silver_df: DataFrame, carry: Mapping[str, DataType] | None = None
) -> DataFrame:
    """Select the rows to score, with the model columns plus ``carry``. The label and missing features are null."""
    scoring_df = with_phase_parts(filter_years(silver_df, [SCORING_YEAR]).drop(LABEL))
    return conform_to_schema(
        scoring_df, {**_MODEL_COLUMNS, **(carry or {})}
    ).withColumn(COHORT, F.lit(CURRENT_COHORT))


def union_cohorts(silver_df: DataFrame, gold_df: DataFrame) -> DataFrame:
    """Union the labelled and current cohorts."""
    return union_by_name(
        [select_labelled_cohort(gold_df), select_current_cohort(silver_df)]
    )


def build_training_filter(df: DataFrame) -> Column:
    """Build a filter for labelled rows, restricted to the training years if those contain both classes."""
    require_columns(df.columns, [LABEL], "the table to learn from")
    is_labelled = F.isnotnull(LABEL)
    is_training_year = F.col(YEAR).isin(TRAINING_YEARS)
    has_both_classes = {0, 1} <= class_counts(df.filter(is_training_year)).keys()
    return is_labelled & is_training_year if has_both_classes else is_labelled


def class_counts(df: DataFrame) -> dict[int, int]:
    """Count the rows labelled 0 and 1, omitting classes with no rows."""
    return dict(
        sorted(df.filter(F.col(LABEL).isin(0, 1)).groupBy(LABEL).count().collect())
    )


def balanced_weight(counts: Mapping[int, int]) -> Column:
    """Return a sample weight column with a mean of 1 that gives every class the same total weight."""
    weight_per_class = sum(counts.values()) / max(len(counts), 1)
    weights = [
        F.when(F.col(LABEL) == label, weight_per_class / count)
        for label, count in counts.items()
    ]
    return F.coalesce(*weights, F.lit(None).cast("double"))


def with_stratified_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``amostra``: ``teste`` for exactly ``test_fraction`` of the rows, rounded up, else ``treino``.

    The split is stratified by label. Rows are sampled in the order of a seeded hash of their key,
    so the result is independent of row order and partitioning, and deterministic across task retries.
    ``df`` is scanned several times, but never fully shuffled.
    """
    return _assign_splits(df, KEY, LABEL, class_counts(df), test_fraction, seed)


def with_student_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a stricter, grouped train/test split that keeps all years of a student in the same set.

    Students are stratified by their total and at-risk row counts, so rows and classes are also split
    in approximately the requested proportion.
    """
    stratum = F.concat_ws("/", F.sum(LABEL), F.count("*")).alias("_alike")
    students_df = checkpoint(df.groupBy(STUDENT).agg(stratum))
    counts = dict(sorted(students_df.groupBy("_alike").count().collect()))
    assignments_df = _assign_splits(
        students_df, [STUDENT], "_alike", counts, test_fraction, seed
    )
    return checkpoint(df.join(assignments_df.drop("_alike"), STUDENT))


def split_summary(split_df: DataFrame) -> DataFrame:
    """Return the student count, row count and risk rate of the train and test sets."""
    return split_df.groupBy(SIDE).agg(
        F.count_distinct(STUDENT).alias("alunos"),
        F.count("*").alias("registros"),
        (F.avg(LABEL) * 100).alias("taxa_risco"),
    )


def _assign_splits(
    df: DataFrame,
    key_cols: Sequence[str],
    stratum_col: str,
    counts: Mapping,
    test_fraction: float,
    seed: int,
) -> DataFrame:
    cutoff_ranks = {
        value: [quota]
        for value, quota in _allocate_test_quotas(counts, test_fraction).items()
        if quota
    }
    order_cols = ["_draw", *key_cols]
    hashed_df = df.withColumn("_draw", F.xxhash64(F.lit(seed), *key_cols))
    cutoffs = keys_at_ranks(
        hashed_df, stratum_col, order_cols, cutoff_ranks, counts.values()
    )
    sort_key = F.struct(*order_cols)
    in_test = [
        F.when((F.col(stratum_col) == value) & (sort_key <= cutoff), TEST)
        for (value, _), cutoff in cutoffs.items()
    ]
    return hashed_df.withColumn(SIDE, F.coalesce(*in_test, F.lit(TRAIN))).drop("_draw")


def _allocate_test_quotas(counts: Mapping, test_fraction: float) -> dict:
    """Allocate test rows in proportion to stratum size, using the largest remainder method."""
    total = sum(counts.values())
    test_size = math.ceil(total * test_fraction)
    quotas = {stratum: count * test_size // total for stratum, count in counts.items()}
    by_remainder = sorted(
        counts, key=lambda stratum: -(counts[stratum] * test_size % total)
    )
    for stratum in by_remainder[: test_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas
