"""Feature drift between the training data and the scoring cohort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.stats import sum_or_zero
from cohortwatch.operators.ranking import running_totals
from cohortwatch.operators.reshape import explode_records, with_placeholder_rows
from cohortwatch.schema import LABEL, SCORING_YEAR

TRAINING = "n_treino"
CURRENT = f"n_{SCORING_YEAR}"


def unpivot_features(
    cohorts: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and ``feature``, with a ``number`` or ``text`` value and a ``training`` flag."""
    null_double = F.lit(None).cast("double")
    null_string = F.lit(None).cast("string")
    records = [
        {"feature": F.lit(name), "number": F.col(name), "text": null_string}
        for name in numeric
    ]
    records += [
        {"feature": F.lit(name), "number": null_double, "text": F.col(name)}
        for name in categorical
    ]
    return cohorts.select(
        F.isnotnull(LABEL).alias("training"), explode_records(records)
    )


def feature_type(numeric: Sequence[str]) -> Column:
    """Return a column that classifies ``feature`` as numeric or categorical."""
    return (
        F.when(F.col("feature").isin(list(numeric)), "numerica")
        .otherwise("categorica")
        .alias("tipo")
    )


def value_counts(
    cohorts: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Count the labelled and unlabelled rows for each non-null value of each feature."""
    long_df = unpivot_features(cohorts, numeric, categorical).dropna(
        how="all", subset=["number", "text"]
    )
    return long_df.groupBy("feature", "number", "text").agg(
        F.count_if("training").alias(TRAINING),
        F.count_if(~F.col("training")).alias(CURRENT),
    )


def compute_drift_distances(
    counts: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Compute each feature's exact training-to-scoring distance, from 0 to 1, using materialized ``value_counts``.

    Numeric features use the Kolmogorov-Smirnov distance and categorical features use total variation distance.
    ``fora_do_treino`` counts scoring rows outside the training range or in an unseen category. Both metrics are
    null unless the feature has values in both datasets.
    """
    cumulative_counts = running_totals(
        counts, ["feature"], ["number", "text"], [TRAINING, CURRENT]
    )
    is_numeric = F.isnotnull("number")

    def compute_proportion(count_col: str) -> Column:
        return F.try_divide(
            F.col(count_col)
            + F.when(is_numeric, F.col(f"{count_col}_before")).otherwise(0),
            f"{count_col}_total",
        )

    abs_diff = F.abs(compute_proportion(TRAINING) - compute_proportion(CURRENT))
    is_at_boundary = F.col(f"{TRAINING}_before").isin(0, F.col(f"{TRAINING}_total"))
    unseen_count = sum_or_zero(
        F.when((F.col(TRAINING) == 0) & (is_at_boundary | ~is_numeric), F.col(CURRENT))
    )
    distance = F.coalesce(F.max(F.when(is_numeric, abs_diff)), F.sum(abs_diff) / 2)
    return (
        with_placeholder_rows(cumulative_counts, "feature", [*numeric, *categorical])
        .groupBy("feature", feature_type(numeric))
        .agg(
            sum_or_zero(TRAINING).alias(TRAINING),
            sum_or_zero(CURRENT).alias(CURRENT),
            F.when(distance > 1, 1.0).otherwise(distance).alias("distancia"),
            F.when(distance.isNotNull(), unseen_count).alias("fora_do_treino"),
        )
    )


def find_unmatched_categories(counts: DataFrame) -> DataFrame:
    """Return the categories in ``value_counts`` that appear only in the training data or only in the scoring data."""
    unmatched_df = counts.filter(
        F.isnotnull("text") & (F.least(TRAINING, CURRENT) == 0)
    )
    return unmatched_df.select(
        "feature", F.col("text").alias("categoria"), TRAINING, CURRENT
    )
