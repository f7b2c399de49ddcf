"""Triage reports for a scored table: statuses, priority lists, student lookups and explanations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.errors import InputError
from cohortwatch.ml import dataset
from cohortwatch.ml.explainer import Explainer, require_triage_columns
from cohortwatch.ml.forest import RISK_FOREST, ForestSettings
from cohortwatch.operators import explain, labels, triage
from cohortwatch.operators.labels import DEFAULT_RULE, RiskRule
from cohortwatch.operators.ranking import top
from cohortwatch.operators.reshape import conform_to_schema, filter_years
from cohortwatch.operators.triage import LIST_LENGTHS, PRIORITY_LIST_LENGTH
from cohortwatch.plans.ingestion import ingest_bronze_to_gold
from cohortwatch.runtime import stage
from cohortwatch.schema import (
    FLAG,
    KEY,
    LABEL,
    NUMERIC_FEATURES,
    SCORE,
    SCORED,
    STUDENT,
    THRESHOLD,
    YEAR,
)
from cohortwatch.sources.inputs import (
    read_input,
    read_panel,
    read_scored,
    read_scored_or_gold,
)
from cohortwatch.sources.layers import Layers

STATUS_COLUMNS = [FLAG, "situacao", "acao_sugerida"]


def triage_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stored threshold to each score and add a status and suggested action."""
    return _read_scored_with_status(spark, data_dir).select(
        *KEY, SCORE, "score_risco_pct", THRESHOLD, *STATUS_COLUMNS
    )


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores and risk flags by cohort and year."""
    return triage.score_summary(_read_scored_with_status(spark, data_dir))


def cohort_kpis(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Compute yearly triage KPIs and workload, optionally filtered to ``year``."""
    return triage.yearly_kpis(
        _filter_by_year(_read_scored_with_status(spark, data_dir), year)
    )


def priority_list(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    list_length: int = PRIORITY_LIST_LENGTH,
) -> DataFrame:
    """Return the highest-risk students (20 by default) for each year or for ``year``, formatted for display."""
    _validate_list_length(list_length)
    return triage.priority_list(
        _filter_by_year(_read_scored_with_status(spark, data_dir), year), list_length
    )


def top_share_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 15% of each year by risk: the students who should get an individual plan."""
    return triage.top_risk_percent(read_scored(spark, data_dir))


def student_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the student's score and status for each staff request in ``lookup_requests``."""
    return triage.lookup_requested_students(
        read_input(spark, data_dir, "lookup_requests"),
        _read_scored_with_status(spark, data_dir),
    )


def feature_reference_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline for explanations: each feature's median, standard deviation and label correlation."""
    return _compute_group_statistics(read_scored(spark, data_dir, required=[LABEL]))


def top_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's top five features by deviation from the group, weighted by default importances."""
    scored = read_scored(spark, data_dir, required=[LABEL])
    return explain.top_factors(
        scored, explain.build_factors(_compute_group_statistics(scored))
    )


def factor_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six formatted factor cards per student-year, listing factors that need attention first."""
    scored = read_scored(spark, data_dir, required=[LABEL])
    return explain.factor_cards(
        scored, explain.build_factors(_compute_group_statistics(scored))
    )


def explanation_importances(
    spark: SparkSession, data_dir: str, forest: ForestSettings = RISK_FOREST
) -> DataFrame:
    """Fit a random forest on labelled rows and rank the numeric feature importances used in explanations."""
    importances = Explainer.fit(
        read_scored(spark, data_dir, required=[LABEL]), forest
    ).to_table(spark)
    return top(importances, [F.desc("importance"), "feature"], len(NUMERIC_FEATURES))


def score_unscored_gold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forest: ForestSettings = RISK_FOREST,
) -> DataFrame:
    """Score all gold rows with a random forest on numeric features only, for triage before a modelling run.

    If ``out_dir`` already contains a scored layer, its scores are reused and no model is fitted.
    """
    scored_table = Layers(spark, out_dir).scored
    if scored_table.exists() and SCORE in scored_table.stored_columns():
        scored = scored_table.read()
    else:
        gold = labels.build_gold_rows(read_panel(spark, data_dir))
        gold = stage(gold.select(STUDENT, *NUMERIC_FEATURES, LABEL))
        scored = Explainer.fit(gold, forest).ensure_scores(gold)
    used_in_training = dataset.build_training_filter(scored).alias("usado_no_treino")
    return triage.with_status(scored).select(
        *KEY, LABEL, used_in_training, SCORE, FLAG, "situacao"
    )


def triage_board(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int | None = None,
    list_length: int = PRIORITY_LIST_LENGTH,
    forest: ForestSettings = RISK_FOREST,
) -> DataFrame:
    """Run the full triage job on the scored table, falling back to stored gold, and return the board."""
    rows = read_scored_or_gold(spark, data_dir)
    return build_triage_board(
        rows, Layers(spark, out_dir), year, list_length, forest
    ).drop(LABEL)


def ingest_then_triage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int | None = None,
    list_length: int = PRIORITY_LIST_LENGTH,
    rule: RiskRule = DEFAULT_RULE,
    forest: ForestSettings = RISK_FOREST,
) -> DataFrame:
    """Ingest the raw sources, then run triage on the gold layer without a modelling run.

    Returns the board, where ``posicao`` is the rank in the priority list for ``year`` (the latest by default).
    If the output directory contains a scored layer, it is used instead of gold.
    """
    _validate_list_length(list_length)
    layers = Layers(spark, out_dir)
    ingest_bronze_to_gold(spark, data_dir, layers.root, rule)
    rows = read_scored_or_gold(spark, layers.root)
    board = build_triage_board(
        rows, layers, year or rows.agg(F.max(YEAR)).first()[0], list_length, forest
    )
    priority_ranks = layers.report("priority_list").read().select(*KEY, "posicao")
    return board.join(F.broadcast(priority_ranks), KEY, "left").drop(
        "score_risco_pct", "tem_target_real"
    )


def build_triage_board(
    rows: DataFrame,
    layers: Layers,
    year: int | None = None,
    list_length: int = PRIORITY_LIST_LENGTH,
    forest: ForestSettings = RISK_FOREST,
) -> DataFrame:
    """Add a status, suggested action and main factor to each row of a scored or labelled table.

    Also writes each student's factors and cards, plus the KPIs and priority list for ``year`` (all years by
    default). No explanations are generated for a table without labels.
    """
    _validate_list_length(list_length)
    require_triage_columns(rows)
    column_types = {
        field.name: field.dataType
        for field in SCORED
        if field.name != SCORE or SCORE in rows.columns
    }
    rows = conform_to_schema(rows, column_types)
    explainer = Explainer.fit(rows, forest)
    triaged = triage.with_status(explainer.ensure_scores(rows))
    factors = explain.build_factors(
        _compute_group_statistics(rows, explainer.medians()), explainer.importances()
    )
    board = triaged.select(
        *KEY,
        triage.student_label(),
        LABEL,
        SCORE,
        "score_risco_pct",
        *STATUS_COLUMNS,
        triage.outcome_known(),
        explain.attention_count(factors),
        explain.main_factor(factors),
    )
    reports = layers.write_reports(
        {
            "triage_board": lambda: board,
            "cohort_kpis": lambda: triage.yearly_kpis(_filter_by_year(triaged, year)),
            "priority_list": lambda: triage.priority_list(
                _filter_by_year(triaged, year), list_length
            ),
            "top_factors": lambda: explain.top_factors(
                triaged, factors, limit=len(factors)
            ),
            "factor_cards": lambda: explain.factor_cards(triaged, factors),
        }
    )
    return reports["triage_board"]


def _validate_list_length(list_length: int) -> None:
    if list_length not in LIST_LENGTHS:
        raise InputError(
            f"a priority list has {LIST_LENGTHS[0]} to {LIST_LENGTHS[-1]} students"
        )


def _filter_by_year(rows: DataFrame, year: int | None) -> DataFrame:
    return rows if year is None else filter_years(rows, [year])


def _compute_group_statistics(
    scored: DataFrame, medians: dict[str, float] | None = None
) -> DataFrame:
    return explain.group_statistics(
        scored.filter(dataset.build_training_filter(scored)), known_medians=medians
    )


def _read_scored_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.with_status(read_scored(spark, data_dir))
