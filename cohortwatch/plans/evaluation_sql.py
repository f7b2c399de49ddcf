"""DuckDB SQL for ``plans.evaluation``."""

from cohortwatch.plans.common_sql import expand_template
from cohortwatch.plans.triage_sql import STORED_THRESHOLD

_PREDICTIONS = """(
    SELECT * FROM (
        SELECT ano_referencia, target_risco AS label, unnest(['principal', 'baseline']) AS modelo,
               unnest([score_risco, score_baseline]) AS score
        FROM scored_students WHERE target_risco IN (0, 1))
    WHERE score IS NOT NULL)"""

_CONFUSION = """
    count(*) FILTER (score >= threshold AND label = 1) AS tp,
    count(*) FILTER (score >= threshold AND label = 0) AS fp,
    count(*) FILTER (score < threshold AND label = 1) AS fn,
    count(*) FILTER (score < threshold AND label = 0) AS tn,
    tp + fp AS alunos_sinalizados,
    coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_risco,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_risco,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_risco"""


def _ranked_predictions(partition_by: str) -> str:
    """Build a subquery with each prediction's mid-rank in its partition and the precision at its score threshold."""
    return f"""(
        SELECT *, 0.5::DOUBLE AS threshold, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
               avg(label) OVER (PARTITION BY {partition_by} ORDER BY score DESC) AS precision_here
        FROM {_PREDICTIONS} WINDOW rising AS (PARTITION BY {partition_by} ORDER BY score))"""


# ROC-AUC computed from the Mann-Whitney U statistic.
_ROC_AUC = """
    (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0)"""

BINARY_METRICS = f"""
    SELECT modelo, threshold, {_CONFUSION}, {_ROC_AUC} AS roc_auc,
           CASE WHEN min(label) = 0 THEN avg(precision_here) FILTER (label = 1) END AS pr_auc
    FROM {_ranked_predictions("modelo")} GROUP BY modelo, threshold"""

EXACT_YEARLY_AUC = f"""
    SELECT modelo, ano_referencia, sum(label)::BIGINT AS positivos, sum(1 - label)::BIGINT AS negativos,
           {_ROC_AUC} AS roc_auc
    FROM {_ranked_predictions("modelo, ano_referencia")} GROUP BY modelo, ano_referencia"""

_METRICS = ["precision", "recall", "f1_score"]
CLASSIFICATION_REPORT = f"""
    WITH calls AS (SELECT modelo, label, (score >= 0.5)::INT AS called FROM {_PREDICTIONS}),
    classes AS (
        SELECT modelo, class::VARCHAR AS linha,
               coalesce(avg((label = called)::INT) FILTER (called = class), 0) AS "precision",
               coalesce(avg((label = called)::INT) FILTER (label = class), 0) AS recall,
               coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1_score,
               count(*) FILTER (label = class) AS support
        FROM (SELECT *, unnest([0, 1]) AS class FROM calls) GROUP BY modelo, class)
    SELECT * FROM classes
    UNION ALL
    SELECT modelo, 'macro avg', {expand_template('avg("@")', _METRICS)}, sum(support)::BIGINT FROM classes GROUP BY 1
    UNION ALL
    SELECT modelo, 'weighted avg', {expand_template('sum("@" * support) / sum(support)', _METRICS)}, sum(support)::BIGINT
    FROM classes GROUP BY 1
    UNION ALL
    SELECT modelo, 'accuracy', {expand_template("avg((label = called)::INT)", _METRICS)}, count(*)
    FROM calls GROUP BY 1"""

CURVES = f"""
    SELECT DISTINCT modelo, score, (sum(label) OVER falling)::BIGINT AS tp,
           (sum(1 - label) OVER falling)::BIGINT AS fp,
           fp / nullif(sum(1 - label) OVER (PARTITION BY modelo), 0) AS fpr,
           tp / nullif(sum(label) OVER (PARTITION BY modelo), 0) AS recall_risco,
           tp / (tp + fp) AS precision_risco
    FROM {_PREDICTIONS} WINDOW falling AS (PARTITION BY modelo ORDER BY score DESC)"""

CALIBRATION = f"""
    SELECT modelo, (1 + least(9, floor(10 * score)))::INT AS faixa, count(*) AS n,
           100 * avg(score) AS score_medio_pct, 100 * avg(label) AS taxa_risco
    FROM {_PREDICTIONS} GROUP BY ALL"""

FLAG_QUALITY_BY_GROUP = f"""
    SELECT dimensao, grupo, {_CONFUSION}
    FROM (SELECT unnest(['pedra', 'fase_analitica']) AS dimensao, unnest([pedra, fase_analitica]) AS grupo,
                 score_risco AS score, target_risco AS label, {STORED_THRESHOLD} AS threshold
          FROM scored_students WHERE target_risco IN (0, 1))
    GROUP BY dimensao, grupo"""

THRESHOLD_SWEEP = expand_template(
    f"""SELECT @::DOUBLE AS threshold, {_CONFUSION.replace("threshold", "@::DOUBLE")}
        FROM {_PREDICTIONS} WHERE modelo = 'principal'""",
    [0.3, 0.4, 0.5, 0.6, 0.7],
    " UNION ALL ",
)

SELECTED_THRESHOLD = f"""
    SELECT threshold, recall_risco >= 0.8::DOUBLE AS recall_atingido, alunos_sinalizados,
           precision_risco, recall_risco, f1_risco
    FROM ({THRESHOLD_SWEEP})
    ORDER BY recall_atingido DESC, f1_risco DESC, recall_atingido::INT * precision_risco DESC, threshold
    LIMIT 1"""
