"""Binary classification metrics for risk scores.

Unless noted otherwise, functions take a ``predictions_df`` with ``modelo``, ``score`` and a 0/1 label.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.functions.literals import nested_literal
from cohortwatch.functions.stats import ratio_or_zero, sum_or_zero
from cohortwatch.operators.ranking import running_totals
from cohortwatch.operators.reshape import explode_records, drop_null_rows, melt
from cohortwatch.runtime import checkpoint
from cohortwatch.schema import LABEL, SCORE

MODEL = "modelo"
BASELINE_SCORE = "score_baseline"
SCORE_COLUMNS = {"principal": SCORE, "baseline": BASELINE_SCORE}

DEFAULT_CUTOFF = 0.5
CANDIDATE_THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7)
RECALL_FLOOR = 0.80

# Number of quantiles per class in ``estimated_auc``, whose error is at most 3 / QUANTILE_POINTS.
QUANTILE_POINTS = 2000


def unpivot_predictions(
    scored_df: DataFrame,
    score_columns: Mapping[str, str] = SCORE_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot each labelled row into one row per model. ``score_columns`` maps model names to their columns."""
    labelled_df = scored_df.filter(F.col(LABEL).isin(0, 1))
    renamed_df = labelled_df.select(
        *keep,
        LABEL,
        *[F.col(column).alias(model) for model, column in score_columns.items()]
    )
    return drop_null_rows(
        melt(renamed_df, list(score_columns), [*keep, LABEL], MODEL, "score"), ["score"]
    )


def compute_roc_pr_curves(predictions_df: DataFrame) -> DataFrame:
    """Compute exact ROC and precision-recall curves, with one point per model and distinct score."""
    return _curve_points(predictions_df).select(
        MODEL,
        "score",
        "tp",
        "fp",
        F.try_divide("fp", "negatives_total").alias("fpr"),
        F.try_divide("tp", "positives_total").alias("recall_risco"),
        _precision().alias("precision_risco"),
    )


def binary_metrics(
    predictions_df: DataFrame, threshold: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute each model's confusion matrix and metrics at ``threshold``, exact ROC-AUC and average precision."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    is_predicted_positive = F.col("score") >= threshold
    midpoint_tpr = F.try_divide(
        F.col("positives_before") + positives / 2, "positives_total"
    )
    has_both_classes = (F.sum(positives) > 0) & (F.sum(negatives) > 0)
    totals_df = (
        _curve_points(predictions_df)
        .groupBy(MODEL)
        .agg(
            F.lit(threshold).alias("threshold"),
            sum_or_zero(F.when(is_predicted_positive, positives)).alias("tp"),
            sum_or_zero(F.when(is_predicted_positive, negatives)).alias("fp"),
            sum_or_zero(F.when(~is_predicted_positive, positives)).alias("fn"),
            sum_or_zero(F.when(~is_predicted_positive, negatives)).alias("tn"),
            F.when(
                has_both_classes, F.sum(negatives * midpoint_tpr) / F.sum(negatives)
            ).alias("roc_auc"),
            F.when(
                has_both_classes, F.sum(positives * _precision()) / F.sum(positives)
            ).alias("pr_auc"),
        )
    )
    return totals_df.select(
        MODEL, "threshold", *_confusion_metrics(), "roc_auc", "pr_auc"
    )


def classification_report(
    predictions_df: DataFrame, threshold: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Report per-class precision, recall, F1 and support, macro and weighted averages, and accuracy by model."""
    count_exprs = _confusion_counts("score", threshold)
    confusion_df = predictions_df.groupBy(MODEL).agg(
        *[count.alias(name) for name, count in count_exprs.items()]
    )
    tp, fp, fn, tn = map(F.col, count_exprs)
    total = tp + fp + fn + tn

    def compute_class_metrics(
        class_tp: Column, class_fp: Column, class_fn: Column
    ) -> list[Column]:
        f1 = ratio_or_zero(2 * class_tp, 2 * class_tp + class_fp + class_fn)
        return [
            ratio_or_zero(class_tp, class_tp + class_fp),
            ratio_or_zero(class_tp, class_tp + class_fn),
            f1,
        ]

    def build_report_row(
        name: str, metrics: Sequence[Column], support: Column
    ) -> dict[str, Column]:
        metrics_by_name = dict(zip(["precision", "recall", "f1_score"], metrics))
        return {"linha": F.lit(name), **metrics_by_name, "support": support}

    negative_metrics = compute_class_metrics(tn, fn, fp)
    positive_metrics = compute_class_metrics(tp, fp, fn)
    report_rows = [
        build_report_row("0", negative_metrics, tn + fp),
        build_report_row("1", positive_metrics, tp + fn),
        build_report_row("accuracy", [(tp + tn) / total] * 3, total),
        build_report_row(
            "macro avg",
            [(a + b) / 2 for a, b in zip(negative_metrics, positive_metrics)],
            total,
        ),
        build_report_row(
            "weighted avg",
            [
                (a * (tn + fp) + b * (tp + fn)) / total
                for a, b in zip(negative_metrics, positive_metrics)
            ],
            total,
        ),
    ]
    return confusion_df.select(MODEL, explode_records(report_rows))


def threshold_sweep(
    scored_df: DataFrame, thresholds: Sequence[float] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Compute the confusion matrix and derived metrics at each threshold in one pass over ``scored_df``."""
    confusion_matrices = [
        {"threshold": F.lit(threshold), **_confusion_counts(SCORE, threshold)}
        for threshold in thresholds
    ]
    labelled_df = scored_df.filter(F.col(LABEL).isin(0, 1))
    return labelled_df.agg(explode_records(confusion_matrices)).select(
        "threshold", *_confusion_metrics()
    )


def select_threshold(
    sweep_df: DataFrame, min_recall: float = RECALL_FLOOR
) -> DataFrame:
    """Select the sweep row with the highest F1, then precision, among those that meet ``min_recall``.

    If none qualifies, fall back to the highest F1 overall. Remaining ties go to the lowest threshold.
    """
    meets_min_recall = F.col("recall_atingido")
    sort_order = [
        meets_min_recall.desc(),
        F.desc("f1_risco"),
        F.when(meets_min_recall, F.col("precision_risco")).desc(),
    ]
    return (
        sweep_df.withColumn("recall_atingido", F.col("recall_risco") >= min_recall)
        .select(
            "threshold",
            meets_min_recall,
            "alunos_sinalizados",
            "precision_risco",
            "recall_risco",
            "f1_risco",
        )
        .orderBy(*sort_order, "threshold")
        .limit(1)
    )


def confusion_by_group(
    scored_df: DataFrame, dimensions: Sequence[str], threshold: float
) -> DataFrame:
    """Compute the confusion matrix and derived metrics for each value of each column in ``dimensions``."""
    unpivoted_df = melt(
        scored_df.filter(F.col(LABEL).isin(0, 1)),
        dimensions,
        [LABEL, SCORE],
        "dimensao",
        "grupo",
    )
    count_exprs = [
        count.alias(name) for name, count in _confusion_counts(SCORE, threshold).items()
    ]
    return (
        unpivoted_df.groupBy("dimensao", "grupo")
        .agg(*count_exprs)
        .select("dimensao", "grupo", *_confusion_metrics())
    )


def calibration(predictions_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the mean score and observed risk rate per model and equal-width score bin, numbered from 1."""
    score_bin = (
        F.least(F.floor(F.col("score") * num_bins) + 1, F.lit(num_bins))
        .cast("int")
        .alias("faixa")
    )
    return predictions_df.groupBy(MODEL, score_bin).agg(
        F.count("*").alias("n"),
        (F.avg("score") * 100).alias("score_medio_pct"),
        (F.avg(LABEL) * 100).alias("taxa_risco"),
    )


def estimated_auc(
    predictions_df: DataFrame,
    group_by: Sequence[str],
    num_quantiles: int = QUANTILE_POINTS,
) -> DataFrame:
    """Approximate ROC-AUC per group in one pass and fixed memory, with exact class counts.

    Each class is summarised by ``num_quantiles`` evenly spaced quantiles, and the AUC is computed from
    the two summaries. The approximation error is in rank, so the bound holds for any score distribution.
    """
    probabilities = nested_literal(
        [(index + 0.5) / num_quantiles for index in range(num_quantiles)],
        "array<double>",
    )
    quantiles_df = predictions_df.groupBy(*group_by, LABEL).agg(
        F.count("*").alias("rows"),
        F.percentile_approx("score", probabilities, num_quantiles).alias("scores"),
    )
    is_positive = F.col(LABEL) == 1
    row_count = F.col("rows")
    score_counts_df = (
        quantiles_df.withColumn("score", F.explode("scores"))
        .groupBy(*group_by, "score")
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
            F.max(F.when(is_positive, row_count).otherwise(0)).alias("positivos"),
            F.max(F.when(~is_positive, row_count).otherwise(0)).alias("negativos"),
        )
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*group_by).orderBy("score")
    )
    concordant_pairs_df = score_counts_df.withColumn(
        "wins", F.col("positives") * (cumulative_negatives - F.col("negatives") / 2)
    )
    return concordant_pairs_df.groupBy(*group_by).agg(
        F.max("positivos").alias("positivos"),
        F.max("negativos").alias("negativos"),
        F.try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives")).alias(
            "roc_auc"
        ),
    )


def _curve_points(predictions_df: DataFrame) -> DataFrame:
    """Count each class per model and distinct score, accumulating ``tp`` and ``fp`` by descending score."""
    score_counts_df = predictions_df.groupBy(MODEL, "score").agg(
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
    )
    with_sort_key_df = checkpoint(score_counts_df).withColumn("_rank", -F.col("score"))
    cumulative_df = running_totals(
        with_sort_key_df, [MODEL], ["_rank"], ["positives", "negatives"]
    )
    return cumulative_df.withColumns(
        {
            "tp": F.expr("positives_before + positives"),
            "fp": F.expr("negatives_before + negatives"),
        }
    )


def _confusion_counts(score_column: str, threshold: float) -> dict[str, Column]:
    is_predicted_positive = F.col(score_column) >= threshold
    is_positive = F.col(LABEL) == 1
    return {
        "tp": F.count_if(is_predicted_positive & is_positive),
        "fp": F.count_if(is_predicted_positive & ~is_positive),
        "fn": F.count_if(~is_predicted_positive & is_positive),
        "tn": F.count_if(~is_predicted_positive & ~is_positive),
    }


def _precision() -> Column:
    return ratio_or_zero("tp", F.expr("tp + fp"))


def _confusion_metrics() -> list[Column]:
    tp, fp, fn, tn = map(F.col, ["tp", "fp", "fn", "tn"])
    return [
        tp,
        fp,
        fn,
        tn,
        (tp + fp).alias("alunos_sinalizados"),
        ratio_or_zero(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _precision().alias("precision_risco"),
        ratio_or_zero(tp, tp + fn).alias("recall_risco"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1_risco"),
    ]
