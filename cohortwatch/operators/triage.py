"""Triage statuses, KPIs, priority lists and student lookups derived from risk scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch import wording
from cohortwatch.functions.literals import translate
from cohortwatch.functions.text import one_decimal
from cohortwatch.operators.joins import lookup_join
from cohortwatch.operators.ranking import running_totals, top_per_group
from cohortwatch.schema import COHORT, FLAG, KEY, LABEL, SCORE, STUDENT, THRESHOLD, YEAR

DEFAULT_THRESHOLD = 0.4
PRIORITY_LIST_LENGTH = 20
LIST_LENGTHS = range(5, 51)

# High priority starts at this score, or at the threshold plus this margin if that is higher.
HIGH_PRIORITY_SCORE = 0.70
HIGH_PRIORITY_MARGIN = 0.20


def get_stored_threshold(scored: DataFrame) -> float:
    """Return the first non-null threshold, ordered by student and year, or the default if there is none."""
    if THRESHOLD not in scored.columns:
        return DEFAULT_THRESHOLD
    first_row = (
        scored.filter(F.isnotnull(THRESHOLD))
        .select(*KEY, THRESHOLD)
        .orderBy(*KEY)
        .first()
    )
    return first_row[THRESHOLD] if first_row else DEFAULT_THRESHOLD


def with_threshold(scored: DataFrame, threshold: float) -> DataFrame:
    """Set the threshold on all rows, flag scores at or above it, and add the score as a percentage."""
    score = F.col(SCORE)
    return scored.withColumns(
        {
            THRESHOLD: F.lit(threshold),
            FLAG: (score >= threshold).cast("int"),
            "score_risco_pct": score * 100,
        }
    )


def with_status(scored: DataFrame, threshold: float | None = None) -> DataFrame:
    """Apply ``with_threshold`` and add a status and suggested action. Defaults to the stored threshold."""
    threshold = get_stored_threshold(scored) if threshold is None else threshold
    status = triage_status(F.col(SCORE), threshold)
    flagged = with_threshold(scored, threshold)
    return flagged.withColumns(
        {"situacao": status, "acao_sugerida": translate(status, wording.ACTIONS)}
    )


def priority_level(score: Column, threshold: float) -> Column:
    """Return 0 below the threshold, 1 at or above it, 2 for high priority, or null for a null score."""
    high_priority_threshold = max(HIGH_PRIORITY_SCORE, threshold + HIGH_PRIORITY_MARGIN)
    return (score >= threshold).cast("int") + (score >= high_priority_threshold).cast(
        "int"
    )


def triage_status(score: Column, threshold: float) -> Column:
    """Return the status label for a score's ``priority_level``."""
    return F.get(
        F.lit([wording.MONITOR, wording.ATTENTION, wording.HIGH_PRIORITY]),
        priority_level(score, threshold),
    )


def status_changes(
    merged: DataFrame, replaced: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compare each row's score and status before and after a merge; ``replaced`` holds the scored old rows."""
    joined = merged.join(
        replaced.select(*KEY, F.col(SCORE).alias("score_antes")), KEY, "left"
    )
    current_score = F.col(SCORE)
    previous_score = F.when(F.col("merge_action") == "kept", current_score).otherwise(
        F.col("score_antes")
    )
    delta = priority_level(current_score, threshold) - priority_level(
        previous_score, threshold
    )
    change = (
        F.when(delta > 0, "subiu")
        .when(delta < 0, "desceu")
        .when(delta == 0, "igual")
        .otherwise("novo")
    )
    return joined.select(
        *KEY,
        "nome",
        "merge_action",
        previous_score.alias("score_antes"),
        SCORE,
        triage_status(previous_score, threshold).alias("situacao_antes"),
        triage_status(current_score, threshold).alias("situacao"),
        change.alias("mudanca"),
    )


def student_label() -> Column:
    """Build the display label (key and name) that staff use to select a student."""
    return F.concat(
        STUDENT, F.lit(" | "), F.coalesce("nome", F.lit(wording.NO_NAME))
    ).alias("aluno_label")


def outcome_known() -> Column:
    """Return whether the row's ground-truth label is available."""
    return F.isnotnull(LABEL).alias("tem_target_real")


def score_summary(flagged: DataFrame) -> DataFrame:
    """Summarize rows, students, mean score and flags per cohort and year. Input rows must have a threshold."""
    return flagged.groupBy(COHORT, YEAR).agg(
        F.count("*").alias("registros"),
        F.count_distinct(STUDENT).alias("alunos"),
        (F.avg(SCORE) * 100).alias("score_medio_pct"),
        F.sum(FLAG).alias("alunos_sinalizados"),
        (F.avg(FLAG) * 100).alias("pct_sinalizados"),
        F.max(THRESHOLD).alias(THRESHOLD),
    )


def yearly_kpis(triaged: DataFrame) -> DataFrame:
    """Compute triage workload KPIs per year. Input rows must have a status."""
    return triaged.groupBy(YEAR).agg(
        F.count_distinct(STUDENT).alias("alunos"),
        F.sum(FLAG).alias("sinalizados"),
        (F.avg(FLAG) * 100).alias("pct_sinalizados"),
        F.count_if(F.col("situacao") == wording.HIGH_PRIORITY).alias("prioridade_alta"),
        (F.avg(SCORE) * 100).alias("risco_medio_pct"),
        (F.count(LABEL) > 0).alias("tem_target_real"),
    )


def highest_risk(scored: DataFrame, limit: int = PRIORITY_LIST_LENGTH) -> DataFrame:
    """Return the ``limit`` highest-scoring rows per year with their rank, breaking ties by ascending student key."""
    return top_per_group(scored, [YEAR], [F.desc(SCORE), STUDENT], limit)


def priority_list(triaged: DataFrame, limit: int = PRIORITY_LIST_LENGTH) -> DataFrame:
    """Format the ``highest_risk`` rows for staff. Input rows must have a status."""
    return highest_risk(triaged, limit).select(
        YEAR,
        "posicao",
        STUDENT,
        "nome",
        "fase_analitica",
        "pedra",
        SCORE,
        F.concat(one_decimal(F.col(SCORE) * 100), F.lit("%")).alias("risco_estimado"),
        "situacao",
        "acao_sugerida",
    )


def top_risk_percent(scored: DataFrame, percent: int = 15) -> DataFrame:
    """Return the highest-scoring ``percent`` of each year's rows, rounded up, with exact ranks.

    The output grows with the data, so ranking uses range-partitioned slices and never sorts the lower ones.
    """
    candidates = scored.select(
        *KEY, "nome", SCORE, (-F.col(SCORE)).alias("_rank"), F.lit(1).alias("_row")
    )
    is_top_percent = F.col("_row_before") * 100 < F.col("_row_total") * percent
    top_rows = running_totals(
        candidates, [YEAR], ["_rank", STUDENT], ["_row"], keep=is_top_percent
    )
    rank = (F.col("_row_before") + 1).alias("posicao")
    year_count = F.col("_row_total").alias("alunos_no_ano")
    return top_rows.select(*KEY, "nome", SCORE, rank, year_count)


def lookup_requested_students(requests: DataFrame, triaged: DataFrame) -> DataFrame:
    """Look up each distinct request by year and exact student label, and flag whether it has a match."""
    join_key = [YEAR, "aluno_label"]
    result_cols = [STUDENT, SCORE, "situacao"]
    candidates = triaged.select(YEAR, student_label(), *result_cols, outcome_known())
    student_lookup = top_per_group(candidates, join_key, [STUDENT], 1)
    joined = lookup_join(
        requests.select("request_id", *join_key).distinct(), student_lookup, join_key
    )
    is_matched = F.isnotnull(STUDENT).alias("encontrado")
    return joined.select(
        "request_id", *join_key, is_matched, *result_cols, "tem_target_real"
    )
