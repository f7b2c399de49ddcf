"""Regression tests for the physical plan properties that let the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.operators import joins, relational, sketches, triage
from cohortwatch.operators.reshape import filter_years
from cohortwatch.plans import exports, ingestion, panel, quality, questions
from cohortwatch.plans import triage as triage_jobs
from cohortwatch.sources.inputs import read_exports, read_scored
from tests.support import get_physical_plan, spark_settings

# Make Spark treat small tables as large: disable auto-broadcast and partition coalescing, and lower skew thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def get_scanned_columns(plan: str) -> set[str]:
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return set(re.findall(r"(\w+):", schema))


@pytest.mark.parametrize(
    "job",
    [
        ingestion.enrich_panel,
        exports.export_loss_audit,
        quality.decompose_phase,
        triage_jobs.student_lookup,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_python_udfs_and_only_equi_joins(spark, small_dir, job):
    assert not re.search(
        "Python|MapInArrow|Cartesian|NestedLoop",
        get_physical_plan(job(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        quality.decompose_phase,
        questions.indicator_quartiles,
        triage_jobs.top_factors,
        triage_jobs.factor_cards,
    ],
    ids=lambda job: job.__name__,
)
def test_row_level_results_need_no_shuffle(spark, small_dir, job):
    assert "Exchange" not in get_physical_plan(job(spark, small_dir))


@pytest.mark.parametrize(
    "job", [ingestion.reconcile_sources, triage_jobs.priority_list]
)
def test_partial_window_group_limit_runs_before_single_key_shuffle(
    spark, small_dir, job
):
    plan = get_physical_plan(job(spark, small_dir))
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial", plan
            )
        )
        == 1
    )
    assert plan.count("Exchange hashpartitioning(ra") <= 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(questions.engagement_correlations(spark, small_dir))
    assert get_scanned_columns(plan) == {"ano_referencia", "ieg", "ida", "ipv"}
    assert re.search(r"PushedFilters: \[In\(ano_referencia.*IsNotNull\(ipv\)", plan)


def test_year_filter_prunes_stored_layer_partitions(spark, small_dir):
    plan = get_physical_plan(
        filter_years(panel.build_gold(spark, small_dir), [2022, 2023])
    )
    assert re.search(r"PartitionFilters: \[ano_referencia#\d+ IN \(2022,2023\)", plan)


@pytest.mark.parametrize(
    "job", [quality.risk_rate, quality.dataset_overview, quality.risk_rule_sensitivity]
)
def test_panel_is_scanned_and_labelled_once(spark, small_dir, job):
    plan = get_physical_plan(job(spark, small_dir))
    assert plan.count("Window [") == plan.count("FileScan") == 1


def test_sheet_headers_are_not_rescanned_for_common_layouts(spark, small_dir):
    assert (
        get_physical_plan(ingestion.normalize_sheets(spark, small_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_materialize_if_small_checks_byte_size_before_collecting(spark, monkeypatch):
    large_df = spark.range(50).select(
        F.repeat(F.col("id").cast("string"), 2**20).alias("text")
    )
    collected = []
    original_to_arrow = type(large_df).toArrow
    monkeypatch.setattr(
        type(large_df),
        "toArrow",
        lambda df: collected.append(original_to_arrow(df)) or collected[-1],
    )
    assert joins.materialize_if_small(large_df) is None and collected[0].nbytes < 1000


def students_reached(tables):
    return sketches.students_reached(
        tables["tb_diario_frequencia"], tables["tb_diario_aula"]
    )


@pytest.mark.parametrize(
    "operator",
    [relational.attendance_features, relational.loss_audit, students_reached],
)
def test_hot_lesson_key_uses_skew_join_when_broadcast_is_disabled(
    spark, small_dir, operator
):
    tables = read_exports(spark, small_dir)
    hot_lesson_id = tables["tb_diario_aula"].dropna().first().id_diario_aula
    tables["tb_diario_frequencia"] = (
        spark.range(0, 90_000, numPartitions=8)
        .selectExpr(
            "id AS id_diario_frequencia",
            f"if(id % 3 = 0, {hot_lesson_id}, id % 400) AS id_diario_aula",
            "xxhash64(id) AS id_aluno",
            "'P' AS st_presenca_falta",
        )
        .union(tables["tb_diario_frequencia"])
    )
    with spark_settings(spark, LARGE_SCALE_CONF):
        assert re.search(
            r"Join\(skew=true\) \[id_diario_aula", get_final_plan(operator(tables))
        )


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF], ids=["small", "huge"])
def test_attendance_joins_lessons_without_sort_or_broadcast(spark, settings):
    lessons_df = spark.range(10).selectExpr(
        "id % 5 AS id_diario_aula", "'2023-03-01' AS data_aula"
    )
    attendance_df = spark.range(5).selectExpr(
        "nullif(id, 0) AS id_diario_frequencia",
        "id AS id_diario_aula",
        "7L AS id_aluno",
        "array(' p', 'F', 'FJ', 'X', NULL)[id] AS st_presenca_falta",
    )
    with spark_settings(spark, settings):
        counts_df = relational.aggregate_attendance(
            attendance_df, relational.lesson_years(lessons_df)
        )
        assert not re.search("Sort|Broadcast", get_final_plan(counts_df))
        assert counts_df.collect() == [(7, 2023, 8, 8, 2, 4)]


def test_student_lookup_uses_skew_join_for_hot_key(spark, small_dir):
    label = F.when(F.col("id") % 3 == 0, "RA-1 | Ana").otherwise(
        (F.col("id") % 400).cast("string")
    )
    requests_df = spark.range(90_000).select(
        F.xxhash64("id").alias("request_id"),
        F.lit(2024).alias("ano_referencia"),
        label.alias("aluno_label"),
    )
    with spark_settings(spark, LARGE_SCALE_CONF):
        result_df = triage.lookup_requested_students(
            requests_df, triage.with_status(read_scored(spark, small_dir))
        )
        assert "Join(skew=true)" in get_final_plan(result_df)


def test_grade_aggregates_join_students_without_sort_or_broadcast(spark):
    ids_df = spark.range(4).selectExpr("id AS id_aluno")
    tables = {
        "tb_aluno": ids_df.selectExpr(
            "*", "concat('Aluno-', id_aluno % 2) AS nome_aluno"
        ),
        "tb_historico_notas": ids_df.selectExpr(
            "*",
            "id_aluno * 50 AS id_disciplina",
            "'2023' AS ano_conclusao",
            "string(id_aluno) AS nota_final",
            "'3' AS quantidade_faltas_anual",
        ),
    }
    features_df = relational.final_grade_features(tables)
    assert not re.search("Sort|Broadcast", get_final_plan(features_df))
    assert sorted(features_df.collect()) == [
        ("RA-0", 2023, 1.0, 3.0, 2),
        ("RA-1", 2023, 2.0, 3.0, 2),
    ]
