"""Approximate results stay within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwatch.operators import metrics, sketches
from cohortwatch.operators.quantiles import QUARTILES
from cohortwatch.plans import evaluation, evaluation_sql, exports, exports_sql, quality
from cohortwatch.schema import INDICATORS, LABEL
from tests.awkward_tables import make_edge_case_tables, make_constant_tables
from tests.support import make_df, roc_auc, to_sorted_rows, run_sql, write_tables


@pytest.fixture(scope="module", params=["sample", "awkward", "flat"])
def data_dir(request, tmp_path_factory, medium_dir):
    if request.param == "sample":
        return medium_dir
    tables = (
        make_edge_case_tables(seed=6)
        if request.param == "awkward"
        else make_constant_tables()
    )
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


def test_quartile_estimates_are_within_rank_error(spark, data_dir):
    panel_pdf = run_sql(data_dir, "SELECT * FROM student_years").to_pandas()
    long_pdf = panel_pdf.melt("ano_referencia", [*INDICATORS, "defasagem"]).dropna()
    groups = dict(
        list(long_pdf.groupby(["variable", long_pdf.ano_referencia.astype(str)]).value)
    )
    groups |= {
        (name, "total"): group_pdf.value
        for name, group_pdf in long_pdf.groupby("variable")
    }

    estimates = quality.approx_indicator_quantiles(spark, data_dir).collect()
    counts = {(row.indicador, row.periodo): row.n for row in estimates}
    assert counts == {key: len(group) for key, group in groups.items()}
    for row in estimates:
        values = groups[row.indicador, row.periodo]
        tolerance = 2 * sketches.RANK_ERROR * row.n + 1
        for name, level in QUARTILES.items():
            assert (
                (values < row[name]).sum() - tolerance
                <= level * row.n
                <= (values <= row[name]).sum() + tolerance
            )


def test_distinct_student_counts_are_exact_at_low_cardinality(spark, data_dir):
    expected = run_sql(data_dir, exports_sql.EXACT_STUDENTS_REACHED)
    assert to_sorted_rows(
        exports.approx_distinct_students(spark, data_dir)
    ) == to_sorted_rows(expected)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    lessons = [
        {"id_diario_aula": month, "data_aula": f"2023-0{month + 1}-01"}
        for month in range(2)
    ]
    lessons = make_df(spark, "tb_diario_aula", lessons)
    attendance_df = spark.range(400_000).selectExpr(
        "id AS id_aluno", "id % 2 AS id_diario_aula"
    )

    def estimate_counts(df):
        return dict(
            to_sorted_rows(
                sketches.students_reached(df, lessons), "periodo", "alunos_estimados"
            )
        )

    expected = {
        "2023-01": 200_000,
        "2023-02": 200_000,
        "2023": 400_000,
        "total": 400_000,
    }
    assert estimate_counts(attendance_df) == pytest.approx(expected, rel=0.02)
    assert estimate_counts(
        attendance_df.union(attendance_df).repartition(3)
    ) == estimate_counts(attendance_df)


def test_yearly_auc_estimates_are_within_tolerance(spark, data_dir):
    expected = {
        row[:4]: row[4]
        for row in to_sorted_rows(run_sql(data_dir, evaluation_sql.EXACT_YEARLY_AUC))
    }
    estimates = {
        row[:4]: row[4]
        for row in to_sorted_rows(evaluation.approx_ranking_auc(spark, data_dir))
    }
    assert estimates == pytest.approx(expected, abs=0.002)


def test_auc_estimate_is_within_tolerance_for_narrow_score_range(spark):
    label = (F.rand(1) < 0.02).cast("int").alias(LABEL)
    score = 0.5 + 1e-9 * F.greatest(F.randn(2) + F.col(LABEL), F.lit(-0.4))
    predictions_df = (
        spark.range(200_000)
        .select(F.lit("m").alias("modelo"), label)
        .withColumn("score", score)
    )
    pdf = predictions_df.toPandas()
    estimate = metrics.estimated_auc(predictions_df, ["modelo"]).first().roc_auc
    assert np.isclose(
        estimate, roc_auc(pdf.score, pdf[LABEL].astype("int64")), atol=0.002, rtol=0
    )
