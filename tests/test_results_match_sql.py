"""Every job whose result can be stated in SQL gives exactly that result."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cohortwatch.ml.forest import ForestSettings
from cohortwatch.plans import (
    evaluation,
    evaluation_sql,
    exchange,
    exchange_sql,
    exports,
    exports_sql,
    features,
    features_sql,
    inbox,
    inbox_sql,
    ingestion,
    ingestion_sql,
    modelling,
    panel,
    panel_sql,
    quality,
    quality_sql,
    questions,
    questions_sql,
    story,
    story_sql,
    triage,
    triage_sql,
)
from cohortwatch.streaming import deliveries, results_sql, risk, tallies
from tests.awkward_tables import make_edge_case_tables, make_constant_tables
from tests.support import assert_same_table, run_sql, spark_settings, write_tables

EXPECTED = {
    ingestion.normalize_sheets: ingestion_sql.SHEET_PANEL,
    ingestion.refused_sheets: ingestion_sql.REFUSED_SHEETS,
    ingestion.sheet_header_audit: ingestion_sql.HEADER_AUDIT,
    ingestion.unreadable_numbers: ingestion_sql.UNREADABLE_NUMBERS,
    ingestion.normalize_legacy: ingestion_sql.LEGACY_PANEL,
    ingestion.reconcile_sources: ingestion_sql.RECONCILED_PANEL,
    ingestion.source_conflicts: ingestion_sql.SOURCE_CONFLICTS,
    ingestion.lineage_counts: ingestion_sql.LINEAGE_COUNTS,
    ingestion.enrich_panel: ingestion_sql.ENRICHED_PANEL,
    ingestion.build_silver: ingestion_sql.SILVER,
    ingestion.quarantine_rows: ingestion_sql.QUARANTINE,
    ingestion.ingest_bronze_to_gold: ingestion_sql.GOLD_FROM_SOURCES,
    inbox.resolve_export_files: inbox_sql.CHOSEN_EXPORT_FILES,
    exports.student_key_map: exports_sql.STUDENT_KEYS,
    exports.attendance_features: exports_sql.ATTENDANCE_FEATURES,
    exports.phase_grade_features: exports_sql.TERM_GRADE_FEATURES,
    exports.grade_history_features: exports_sql.FINAL_GRADE_FEATURES,
    exports.relational_features: exports_sql.RELATIONAL_FEATURES,
    exports.export_loss_audit: exports_sql.EXPORT_LOSSES,
    exports.export_feature_contrast: exports_sql.EXPORT_FEATURE_CONTRAST,
    panel.next_period_deltas: panel_sql.NEXT_OBSERVATIONS,
    panel.build_gold: panel_sql.GOLD,
    panel.publish_panel_layer: panel_sql.PUBLISHED_PANEL,
    panel.upsert_panel: panel_sql.MERGED_PANEL,
    panel.refresh_risk_labels: panel_sql.LABEL_CHANGES,
    exchange.exchange_layers_csv: exchange_sql.ALL_LAYERS,
    quality.null_profile: quality_sql.NULL_PROFILE,
    quality.label_input_nulls: quality_sql.LABEL_INPUT_NULLS,
    quality.key_audit: quality_sql.KEY_AUDIT,
    quality.dataset_overview: quality_sql.OVERVIEW,
    quality.layer_coverage: quality_sql.LAYER_COVERAGE,
    quality.risk_rate: quality_sql.RISK_RATE,
    quality.risk_reasons: quality_sql.RISK_REASONS,
    quality.risk_rule_sensitivity: quality_sql.RULE_SENSITIVITY,
    quality.student_retention: quality_sql.RETENTION,
    quality.decompose_phase: quality_sql.PHASE_PARTS,
    quality.phase_quality: quality_sql.PHASE_QUALITY,
    quality.top_phase_values: quality_sql.TOP_PHASE_VALUES,
    quality.phase_values_by_year: quality_sql.PHASE_VALUES_BY_YEAR,
    quality.phase_presence: quality_sql.PHASE_PRESENCE,
    quality.phase_mapping_audit: quality_sql.PHASE_MAPPING,
    questions.ian_band_distribution: questions_sql.BAND_DISTRIBUTION,
    questions.yearly_trend: questions_sql.YEARLY_TREND,
    questions.ida_by_phase_year: questions_sql.RESULT_BY_PHASE_AND_YEAR,
    questions.phase_trend_series: questions_sql.PHASE_TREND_SERIES,
    questions.engagement_correlations: questions_sql.ENGAGEMENT_CORRELATIONS,
    questions.engagement_linear_fit: questions_sql.ENGAGEMENT_LINES,
    questions.iaa_quartile_profile: questions_sql.SELF_ASSESSMENT_QUARTILES,
    questions.ips_quartile_risk: questions_sql.PSYCHOSOCIAL_QUARTILE_RISK,
    questions.ipp_by_ian_band: questions_sql.IPP_BY_BAND,
    questions.ipp_box_stats: questions_sql.IPP_BOXES,
    questions.median_split_profiles: questions_sql.MEDIAN_SPLIT_PROFILES,
    questions.risk_class_contrast: questions_sql.CLASS_CONTRAST,
    questions.tier_trend: questions_sql.TIER_TREND,
    questions.risk_segments: questions_sql.RISK_SEGMENTS,
    questions.indicator_quartiles: questions_sql.INDICATOR_QUARTILES,
    questions.low_engagement_alerts: questions_sql.LOW_ENGAGEMENT_ALERTS,
    story.cohort_story_report: story_sql.HEADLINE_FACTS,
    features.model_input: features_sql.MODEL_INPUT,
    features.feature_audit: features_sql.FEATURE_AUDIT,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    features.class_weights: features_sql.CLASS_WEIGHTS,
    features.impute_features: features_sql.IMPUTED_FEATURES,
    features.standard_scale: features_sql.SCALED_FEATURES,
    features.one_hot_encode: features_sql.ONE_HOT_POSITIONS,
    evaluation.binary_metrics: evaluation_sql.BINARY_METRICS,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.roc_pr_curves: evaluation_sql.CURVES,
    evaluation.score_calibration: evaluation_sql.CALIBRATION,
    evaluation.flag_quality_by_group: evaluation_sql.FLAG_QUALITY_BY_GROUP,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.select_threshold: evaluation_sql.SELECTED_THRESHOLD,
    triage.triage_status: triage_sql.STATUSES,
    triage.score_summary: triage_sql.SCORE_SUMMARY,
    triage.cohort_kpis: triage_sql.YEARLY_KPIS,
    triage.priority_list: triage_sql.PRIORITY_LIST,
    triage.top_share_watchlist: triage_sql.WATCHLIST,
    triage.student_lookup: triage_sql.STUDENT_LOOKUP_RESULTS,
    triage.feature_reference_stats: triage_sql.GROUP_STATISTICS,
    triage.top_factors: triage_sql.TOP_FACTORS,
    triage.factor_cards: triage_sql.FACTOR_CARDS,
    deliveries.stream_sheets_to_silver: results_sql.SILVER_FROM_SHEETS,
    tallies.stream_delivery_quality: results_sql.DAILY_DELIVERY_QUALITY,
    tallies.stream_attendance_features: exports_sql.ATTENDANCE_FEATURES,
    risk.stream_risk_labels: results_sql.RISK_LABELS,
    risk.stream_priority_list: results_sql.HIGHEST_RISK,
}

# The jobs that rank, take quantiles or broadcast, and so work differently on very large tables.
SIZE_DEPENDENT = [
    ingestion.normalize_sheets,
    panel.build_gold,
    questions.ipp_box_stats,
    questions.ips_quartile_risk,
    questions.indicator_quartiles,
    questions.low_engagement_alerts,
    features.one_hot_encode,
    features.feature_drift,
    evaluation.binary_metrics,
    evaluation.roc_pr_curves,
    triage.top_share_watchlist,
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory, medium_dir) -> dict[str, str]:
    return {
        "sample": medium_dir,
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
        ),
        "flat": write_tables(tmp_path_factory.mktemp("flat"), **make_constant_tables()),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module", params=EXPECTED, ids=lambda job: job.__name__)
def comparisons(request, spark, folders) -> dict[str, Future]:
    """One job compared with its SQL on each set of tables. They are small, so they run side by side."""

    def compare(folder: str) -> None:
        assert_same_table(
            request.param(spark, folder), run_sql(folder, EXPECTED[request.param])
        )

    with ThreadPoolExecutor() as pool:
        return {name: pool.submit(compare, folder) for name, folder in folders.items()}


@pytest.mark.parametrize("tables", ["sample", "awkward", "flat", "empty"])
def test_result_matches_sql(comparisons, tables):
    comparisons[tables].result()


@pytest.mark.parametrize("job", SIZE_DEPENDENT, ids=lambda job: job.__name__)
def test_result_is_the_same_on_the_paths_for_huge_tables(
    spark, folders, as_if_huge, job
):
    assert_same_table(
        job(spark, folders["awkward"]), run_sql(folders["awkward"], EXPECTED[job])
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_top_lists_are_numbered_without_adaptive_execution(spark, folders, ansi):
    awkward = folders["awkward"]
    few_trees = ForestSettings(trees=3, max_depth=3)
    exact = [
        quality.null_profile,
        quality.top_phase_values,
        questions.risk_class_contrast,
    ]
    learned = [
        triage.explanation_importances,
        questions.ipv_driver_importances,
        modelling.forest_feature_importances,
    ]
    with spark_settings(
        spark, {"spark.sql.adaptive.enabled": "false", "spark.sql.ansi.enabled": ansi}
    ):
        for job in [*exact, questions.median_split_profiles, questions.risk_segments]:
            assert_same_table(
                job(spark, folders["sample"]), run_sql(folders["sample"], EXPECTED[job])
            )
        for job, folder in [
            *[(job, awkward) for job in learned],
            (learned[1], folders["empty"]),
        ]:
            places = sorted(
                row.posicao for row in job(spark, folder, few_trees).collect()
            )
            assert places == list(range(1, len(places) + 1)) != []
