"""Tests that jobs reject a table missing a required column instead of reading that column as null."""

import pyarrow.parquet as pq
import pytest

from cohortwatch import cli
from cohortwatch.errors import InputError
from cohortwatch.plans import exchange, story
from cohortwatch.schema import LABEL, LABEL_INPUTS, SCORE
from cohortwatch.streaming import risk
from tests.support import make_arrow_table, write_tables

LABELLING_JOBS = """next_period_deltas build_gold refresh_risk_labels label_input_nulls key_audit dataset_overview
layer_coverage risk_rate risk_reasons risk_rule_sensitivity ips_quartile_risk risk_class_contrast tier_trend
risk_segments export_feature_contrast cohort_story_report model_input feature_audit feature_drift stratified_split
student_level_split class_weights impute_features standard_scale one_hot_encode logistic_baseline
forest_holdout_scores forest_feature_importances compare_models train_and_score_cohorts rescore_after_delivery
score_unscored_gold exchange_layers_csv stream_risk_labels stream_model_scoring""".split()
EVALUATION_JOBS = """binary_metrics classification_report roc_pr_curves approx_ranking_auc score_calibration
flag_quality_by_group threshold_sweep select_threshold""".split()
TRIAGE_JOBS = """triage_status score_summary cohort_kpis priority_list top_share_watchlist student_lookup
stream_priority_list""".split()

_EXTRA_JOBS = [story.cohort_story_report, exchange.exchange_layers_csv]
_EXTRA_JOBS += [
    risk.stream_risk_labels,
    risk.stream_model_scoring,
    risk.stream_priority_list,
]
JOBS = cli.QUERIES | {job.__name__: job for job in _EXTRA_JOBS}


@pytest.mark.parametrize(
    ("table", "column", "jobs"),
    [
        *[
            ("student_years", column, LABELLING_JOBS)
            for column in ["ra", *LABEL_INPUTS]
        ],
        ("scored_students", SCORE, EVALUATION_JOBS + TRIAGE_JOBS),
        ("scored_students", LABEL, EVALUATION_JOBS),
    ],
)
def test_jobs_raise_error_naming_missing_required_column(
    spark, tmp_path, table, column, jobs
):
    data_dir = write_tables(tmp_path)
    pq.write_table(
        make_arrow_table(table, []).drop_columns(column), tmp_path / f"{table}.parquet"
    )
    for job_name in jobs:
        with pytest.raises(InputError, match=f"lacks the required column.*: {column}$"):
            JOBS[job_name](spark, data_dir)
            pytest.fail(f"{job_name} ran without {column}")
