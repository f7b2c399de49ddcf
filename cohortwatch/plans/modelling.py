"""Training, evaluation and scoring jobs for the risk models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.ml import dataset
from cohortwatch.ml.baseline import fit_baseline
from cohortwatch.ml.dataset import SIDE, TEST, TRAIN
from cohortwatch.ml.forest import RISK_FOREST, Forest, ForestSettings, fit_forest
from cohortwatch.operators import labels, metrics, profile, triage
from cohortwatch.operators.labels import DEFAULT_RULE, RiskRule
from cohortwatch.operators.ranking import top
from cohortwatch.operators.reshape import drop_null_rows, filter_years
from cohortwatch.plans.features import read_cohorts
from cohortwatch.plans.panel import upsert_panel
from cohortwatch.runtime import checkpoint, run_concurrently, stage
from cohortwatch.schema import (
    CATEGORICAL_FEATURES,
    COHORT,
    FLAG,
    KEY,
    LABEL,
    NUMERIC_FEATURES,
    SCORE,
    SCORING_YEAR,
    STUDENT,
    TEXT,
    THRESHOLD,
    YEAR,
)
from cohortwatch.sources.inputs import read_panel
from cohortwatch.sources.layers import Layers

TOP_FEATURE_COUNT = 20


def logistic_baseline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score both cohorts with the logistic regression baseline and report convergence in ``baseline_fit``."""
    cohorts = checkpoint(read_cohorts(spark, data_dir))
    baseline = fit_baseline(drop_null_rows(cohorts, [LABEL]))
    Layers(spark, out_dir).report("baseline_fit").replace(baseline.fit_summary(spark))
    return baseline.score(cohorts).select(*KEY, LABEL, SCORE)


def forest_holdout_scores(
    spark: SparkSession,
    data_dir: str,
    forest: ForestSettings = RISK_FOREST,
    by_student: bool = False,
) -> DataFrame:
    """Score all labelled rows with a random forest fitted on the training set only."""
    df = _with_train_test_split(_load_labelled_cohort(spark, data_dir), by_student)
    return (
        fit_forest(_filter_split(df, TRAIN), settings=forest)
        .score(df)
        .select(*KEY, LABEL, SIDE, SCORE)
    )


def forest_feature_importances(
    spark: SparkSession,
    data_dir: str,
    forest: ForestSettings = RISK_FOREST,
    by_student: bool = False,
) -> DataFrame:
    """Return the 20 most important encoded features of a random forest fitted on the training set."""
    df = _with_train_test_split(_load_labelled_cohort(spark, data_dir), by_student)
    return _top_feature_importances(
        fit_forest(_filter_split(df, TRAIN), settings=forest)
    )


def compare_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forest: ForestSettings = RISK_FOREST,
    by_student: bool = False,
) -> DataFrame:
    """Return holdout metrics for the baseline and the random forest. The forest is always marked as selected.

    Per-class metrics are written to the ``classification_report`` report.
    """
    df = _with_train_test_split(_load_labelled_cohort(spark, data_dir), by_student)
    holdout_scores, _ = _score_holdout(df, forest)
    report = metrics.classification_report(metrics.unpivot_predictions(holdout_scores))
    Layers(spark, out_dir).report("classification_report").replace(report)
    return _compare_models(df, holdout_scores)


def train_and_score_cohorts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: RiskRule = DEFAULT_RULE,
    forest: ForestSettings = RISK_FOREST,
    by_student: bool = False,
) -> DataFrame:
    """Run the full modelling pipeline on the stored panel and return the saved scores without feature columns."""
    panel = read_panel(spark, data_dir)
    scored = train_and_score(
        panel,
        labels.build_gold_rows(panel, rule),
        Layers(spark, out_dir),
        forest,
        by_student,
    )
    student_columns = [STUDENT, "nome", YEAR, "fase_analitica", "pedra"]
    return scored.select(
        *student_columns, LABEL, COHORT, SCORE, THRESHOLD, FLAG, "score_risco_pct"
    )


def rescore_after_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forest: ForestSettings = RISK_FOREST,
) -> DataFrame:
    """Upsert a new batch, rescore the current cohort with the saved model, and report status changes.

    The model is never refitted, so any change is due to the batch alone. If the output directory has no
    model, one is fitted before the upsert. Returns the ``status_changes`` report as written.
    """
    layers = Layers(spark, out_dir)
    model = saved_forest(layers, data_dir, forest)
    previous_panel = (
        layers.panel.read() if layers.panel.exists() else read_panel(spark, data_dir)
    )
    merged_panel = stage(
        filter_years(upsert_panel(spark, data_dir, layers.root), [SCORING_YEAR])
    )
    # Unchanged rows have the same score before and after the upsert, so only replaced rows are scored twice.
    replaced_rows = previous_panel.join(
        merged_panel.filter(F.col("merge_action") == "replaced"), KEY, "left_semi"
    )
    current_scores = model.score(
        dataset.select_current_cohort(merged_panel, carry={"merge_action": TEXT})
    )
    previous_scores = model.score(
        checkpoint(dataset.select_current_cohort(replaced_rows))
    )
    return layers.report("status_changes").replace(
        triage.status_changes(current_scores, previous_scores)
    )


def saved_forest(
    layers: Layers, data_dir: str, settings: ForestSettings = RISK_FOREST
) -> Forest:
    """Load the model from the output directory. If none exists, fit one on the panel and save it first."""
    spark = layers.spark
    if not Forest.is_saved(spark, layers.model_path):
        fit_forest(_load_labelled_cohort(spark, data_dir), settings=settings).save(
            spark, layers.model_path
        )
    return Forest.load(spark, layers.model_path)


def train_and_score(
    silver: DataFrame,
    gold: DataFrame,
    layers: Layers,
    settings: ForestSettings = RISK_FOREST,
    by_student: bool = False,
) -> DataFrame:
    """Select a threshold on a holdout set, refit the forest on all labelled rows, and save the model and scores.

    Use the holdout reports to estimate model performance. The saved scores for the labelled cohort
    are in-sample, so they overstate it.
    """
    cohorts = stage(dataset.union_cohorts(silver, gold))
    labelled = drop_null_rows(cohorts, [LABEL])
    threshold, model = run_concurrently(
        layers.spark,
        lambda: _evaluate(
            _with_train_test_split(labelled, by_student), layers, settings
        ),
        lambda: fit_forest(labelled, settings=settings),
    )
    scored, _ = run_concurrently(
        layers.spark,
        lambda: layers.scored.replace(
            triage.with_threshold(model.score(cohorts), threshold)
        ),
        lambda: model.save(layers.spark, layers.model_path),
    )
    layers.write_reports(
        {
            "score_summary": lambda: triage.score_summary(scored),
            "feature_audit": lambda: profile.feature_audit(
                cohorts, NUMERIC_FEATURES, CATEGORICAL_FEATURES
            ),
            "look_ahead_columns": lambda: dataset.look_ahead_columns(gold),
        }
    )
    return scored


def _evaluate(df: DataFrame, layers: Layers, settings: ForestSettings) -> float:
    """Write the holdout evaluation reports and return the selected decision threshold."""
    holdout_scores, forest = _score_holdout(df, settings)
    predictions = metrics.unpivot_predictions(holdout_scores)
    sweep = metrics.threshold_sweep(holdout_scores)
    reports = layers.write_reports(
        {
            "split_summary": lambda: dataset.split_summary(df),
            "model_comparison": lambda: _compare_models(df, holdout_scores),
            "classification_report": lambda: metrics.classification_report(predictions),
            "roc_pr_curves": lambda: metrics.compute_roc_pr_curves(predictions),
            "forest_feature_importances": lambda: _top_feature_importances(forest),
            "threshold_sweep": lambda: sweep,
            "selected_threshold": lambda: metrics.select_threshold(sweep),
        }
    )
    return reports["selected_threshold"].first().threshold


def _score_holdout(df: DataFrame, settings: ForestSettings) -> tuple[DataFrame, Forest]:
    """Fit both models on the training set and return their test set scores and the fitted forest."""
    train_set = _filter_split(df, TRAIN)
    baseline, forest = run_concurrently(
        df.sparkSession,
        lambda: fit_baseline(train_set),
        lambda: fit_forest(train_set, settings=settings),
    )
    scored = baseline.score(
        forest.score(_filter_split(df, TEST)), output=metrics.BASELINE_SCORE
    )
    return checkpoint(scored.select(LABEL, *metrics.SCORE_COLUMNS.values())), forest


def _compare_models(df: DataFrame, holdout_scores: DataFrame) -> DataFrame:
    split_sizes = dict(df.groupBy(SIDE).count().collect())
    model_metrics = metrics.binary_metrics(metrics.unpivot_predictions(holdout_scores))
    return model_metrics.select(
        metrics.MODEL,
        (F.col(metrics.MODEL) == "principal").alias("escolhido"),
        *[
            F.lit(split_sizes[split]).cast("long").alias(f"n_{split}")
            for split in (TRAIN, TEST)
        ],
        *model_metrics.drop(metrics.MODEL).columns,
    )


def _top_feature_importances(forest: Forest) -> DataFrame:
    top_features = top(
        forest.importances(), [F.desc("importancia"), "feature"], TOP_FEATURE_COUNT
    )
    return top_features.select("posicao", "feature", "importancia")


def _load_labelled_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(
        dataset.select_labelled_cohort(
            labels.build_gold_rows(read_panel(spark, data_dir))
        )
    )


def _with_train_test_split(labelled: DataFrame, by_student: bool) -> DataFrame:
    return (
        dataset.with_student_split(labelled)
        if by_student
        else dataset.with_stratified_split(labelled)
    )


def _filter_split(df: DataFrame, side: str) -> DataFrame:
    return df.filter(F.col(SIDE) == side)
