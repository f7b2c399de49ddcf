"""Model evaluation metrics computed on the labelled rows of ``scored_students``."""

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.operators import metrics, triage
from cohortwatch.schema import LABEL, SCORE, YEAR
from cohortwatch.sources.inputs import read_scored


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and derived metrics at 0.5, exact ROC-AUC and average precision."""
    return metrics.binary_metrics(
        metrics.unpivot_predictions(_read_scores_and_labels(spark, data_dir))
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages."""
    return metrics.classification_report(
        metrics.unpivot_predictions(_read_scores_and_labels(spark, data_dir))
    )


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC and precision-recall curves, with one point per distinct score."""
    return metrics.compute_roc_pr_curves(
        metrics.unpivot_predictions(_read_scores_and_labels(spark, data_dir))
    )


def approx_ranking_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC per model and year in a single pass, to within 0.002."""
    predictions_df = metrics.unpivot_predictions(
        _read_scores_and_labels(spark, data_dir), keep=[YEAR]
    )
    return metrics.estimated_auc(predictions_df, [metrics.MODEL, YEAR])


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure probability calibration. Class balancing inflates scores above the observed risk rate."""
    return metrics.calibration(
        metrics.unpivot_predictions(_read_scores_and_labels(spark, data_dir))
    )


def flag_quality_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion metrics at the stored threshold to compare false negatives across tiers and phases."""
    scored_df = _read_scores_and_labels(spark, data_dir)
    return metrics.confusion_by_group(
        scored_df, ["pedra", "fase_analitica"], triage.get_stored_threshold(scored_df)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare false negatives and false positives at each of five candidate thresholds."""
    return metrics.threshold_sweep(_read_scores_and_labels(spark, data_dir))


def select_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold with the best F1 among those with at least 80% recall on at-risk students."""
    return metrics.select_threshold(threshold_sweep(spark, data_dir))


def _read_scores_and_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_scored(spark, data_dir, required=[SCORE, LABEL])
