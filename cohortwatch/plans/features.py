"""Feature preparation steps from the panel to model input, each exposed as a table for inspection."""

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.ml import dataset
from cohortwatch.ml.preparation import Encoder, Imputer, Scaler
from cohortwatch.operators import drift, labels, profile
from cohortwatch.operators.reshape import (
    drop_null_rows,
    conform_to_schema,
    filter_years,
)
from cohortwatch.runtime import checkpoint
from cohortwatch.schema import (
    CATEGORICAL_FEATURES,
    COHORT,
    INT,
    KEY,
    LABEL,
    NUMBER,
    NUMERIC_FEATURES,
    STUDENT,
    TEXT,
    TRAINING_YEARS,
    YEAR,
)
from cohortwatch.sources.inputs import read_panel
from cohortwatch.sources.layers import Layers


def model_input(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the 18 features for the labelled years and the scoring year.

    Columns excluded to prevent target leakage are listed in the ``look_ahead_columns`` report.
    """
    leakage_columns_df = dataset.look_ahead_columns(
        labels.labelled_rows(read_panel(spark, data_dir))
    )
    Layers(spark, out_dir).report("look_ahead_columns").replace(leakage_columns_df)
    return read_cohorts(spark, data_dir)


def feature_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each feature's null rate between the training and scoring cohorts."""
    cohorts_df = model_input(spark, data_dir, out_dir)
    return profile.feature_audit(cohorts_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES)


def stratified_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the labelled rows 75/25, stratified by class, and write the ``split_summary`` report."""
    split_df = dataset.with_stratified_split(_training_labels(spark, data_dir))
    Layers(spark, out_dir).report("split_summary").replace(
        dataset.split_summary(split_df)
    )
    return split_df


def student_level_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the labelled rows 75/25 with no student in both sets, and write the ``split_summary`` report."""
    split_df = dataset.with_student_split(_training_labels(spark, data_dir))
    Layers(spark, out_dir).report("split_summary").replace(
        dataset.split_summary(split_df)
    )
    return split_df


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows with weights that balance the two risk classes."""
    training_df = _training_labels(spark, data_dir)
    return training_df.withColumn(
        "peso", dataset.balanced_weight(dataset.class_counts(training_df))
    )


def impute_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute nulls in both cohorts with the training medians and modes, which are saved as ``fill_values``."""
    df = checkpoint(read_cohorts(spark, data_dir))
    imputer = Imputer.fit(
        _filter_training_rows(df), NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
    imputer.save(spark, Layers(spark, out_dir).path("fill_values"))
    return imputer.transform(df).drop(LABEL)


def feature_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure the drift of each imputed feature between the training and scoring cohorts.

    The ``one_sided_categories`` report lists categories present in only one cohort, such as renamed ones.
    """
    df = checkpoint(read_cohorts(spark, data_dir))
    numeric_features = [name for name in NUMERIC_FEATURES if name != YEAR]
    imputed_df = Imputer.fit(
        _filter_training_rows(df), numeric_features, CATEGORICAL_FEATURES
    ).transform(df)
    counts_df = checkpoint(
        drift.value_counts(imputed_df, numeric_features, CATEGORICAL_FEATURES)
    )
    Layers(spark, out_dir).report("one_sided_categories").replace(
        drift.find_unmatched_categories(counts_df)
    )
    return drift.compute_drift_distances(
        counts_df, numeric_features, CATEGORICAL_FEATURES
    )


def standard_scale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scale both cohorts' imputed numeric features to z-scores using training statistics, saved as ``moments``."""
    df = checkpoint(read_cohorts(spark, data_dir).drop(*CATEGORICAL_FEATURES))
    imputed_df = Imputer.fit(_filter_training_rows(df), NUMERIC_FEATURES).transform(df)
    scaler = Scaler.fit(_filter_training_rows(imputed_df), NUMERIC_FEATURES)
    scaler.save(spark, Layers(spark, out_dir).path("moments"))
    z_score_types = {f"z_{name}": NUMBER for name in NUMERIC_FEATURES}
    return conform_to_schema(
        scaler.transform(imputed_df, prefix="z_"),
        {STUDENT: TEXT, YEAR: INT, COHORT: TEXT, **z_score_types},
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the one-hot vector index for each row and categorical feature, and save the fitted ``vocabulary``."""
    panel_df = read_panel(spark, data_dir)
    cohorts_df = dataset.union_cohorts(panel_df, labels.labelled_rows(panel_df))
    df = checkpoint(cohorts_df.select(*KEY, LABEL, *CATEGORICAL_FEATURES))
    imputed_df = Imputer.fit(
        _filter_training_rows(df), [], CATEGORICAL_FEATURES
    ).transform(df)
    encoder = Encoder.fit(
        _filter_training_rows(df), NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
    encoder.save(spark, Layers(spark, out_dir).path("vocabulary"))
    return encoder.hot_inputs(imputed_df, KEY, CATEGORICAL_FEATURES).selectExpr(
        *KEY,
        "feature",
        "name AS coluna",
        "position AS posicao",
        f"{encoder.width} AS largura",
    )


def read_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the panel and return the key, features and label for the training and scoring cohorts."""
    panel_df = read_panel(spark, data_dir)
    return dataset.union_cohorts(panel_df, labels.build_gold_rows(panel_df)).drop(
        "nome"
    )


def _filter_training_rows(rows: DataFrame) -> DataFrame:
    return drop_null_rows(rows, [LABEL])


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_df = labels.labelled_rows(read_panel(spark, data_dir))
    return checkpoint(filter_years(labelled_df, TRAINING_YEARS).select(*KEY, LABEL))
