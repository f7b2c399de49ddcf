"""Model training makes many passes over the same data, so each pass should scan only the columns it needs."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from cohortwatch.ml import forest
from cohortwatch.ml.explainer import Explainer
from cohortwatch.operators import quantiles
from cohortwatch.plans import modelling, triage
from cohortwatch.schema import LABEL, SCORE, YEAR
from cohortwatch.sources.layers import Layers
from cohortwatch.streaming import risk
from tests.support import assert_same_table, make_df, get_physical_plan, write_tables
from tests.test_scaling import get_scanned_columns

# Synthetic data: eight students over three years; every other student has declining results.
STUDENTS = [
    {
        "ra": f"RA-{student_id}",
        YEAR: year,
        "ida": 8.0 - student_id % 2 * (year - 2022),
        "ieg": float(student_id),
    }
    for student_id in range(8)
    for year in (2022, 2023, 2024)
]
STUMPS = forest.ForestSettings(trees=2, max_depth=1)


class FitIntercepted(Exception):
    """Raised to abort a job at its first model fit and capture the training DataFrame."""


@pytest.fixture
def training_rows_of(monkeypatch):
    def intercept_fit(train_df):
        raise FitIntercepted(train_df)

    def capture_training_data(job, *args):
        with pytest.raises(FitIntercepted) as exc_info:
            job(*args)
        return exc_info.value.args[0]

    monkeypatch.setattr(forest, "class_counts", intercept_fit)
    return capture_training_data


@pytest.fixture
def panel_dir(tmp_path):
    return write_tables(tmp_path, student_years=STUDENTS)


def assert_only_labels_are_read(train_df):
    labels = train_df.select(LABEL, YEAR)
    assert "FileScan" in get_physical_plan(labels) and get_scanned_columns(
        get_physical_plan(labels)
    ) == {LABEL, YEAR}
    assert sorted(row[LABEL] for row in labels.collect()) == [0] * 8 + [1] * 8


def test_streaming_model_training_data_supports_column_pruning(
    spark, panel_dir, training_rows_of
):
    assert_only_labels_are_read(
        training_rows_of(risk.stream_model_scoring, spark, panel_dir)
    )


def test_newly_scored_data_supports_column_pruning(spark):
    gold_df = make_df(spark, "student_years", STUDENTS).withColumn(
        LABEL, (F.col("ieg") % 2).cast("int")
    )
    explainer = Explainer.fit(gold_df, STUMPS)
    scored_df = explainer.ensure_scores(gold_df)
    assert_same_table(scored_df, explainer.forest.score(gold_df))
    assert "FileScan" in get_physical_plan(scored_df) and get_scanned_columns(
        get_physical_plan(scored_df.select(SCORE))
    ) == {SCORE}


def test_unscored_gold_training_data_supports_column_pruning(
    spark, panel_dir, training_rows_of
):
    assert_only_labels_are_read(
        training_rows_of(triage.score_unscored_gold, spark, panel_dir)
    )


def test_cohort_model_training_data_supports_column_pruning(
    spark, panel_dir, training_rows_of, monkeypatch
):
    monkeypatch.setattr(modelling, "_evaluate", Mock())
    assert_only_labels_are_read(
        training_rows_of(modelling.train_and_score_cohorts, spark, panel_dir)
    )


def test_triage_board_computes_medians_once(spark, tmp_path, monkeypatch):
    scored_rows = [
        row | {SCORE: 0.5, LABEL: int(row["ieg"]) % 2 if row["ieg"] < 6 else None}
        for row in STUDENTS
    ]
    quantiles_spy = Mock(wraps=quantiles.quantiles)
    out_dir = str(tmp_path / "out")
    monkeypatch.setattr(quantiles, "quantiles", quantiles_spy)
    triage.triage_board(
        spark,
        write_tables(tmp_path / "in", scored_students=scored_rows),
        out_dir,
        forest=STUMPS,
    )
    factors_df = Layers(spark, out_dir).report("top_factors").read()
    assert set(factors_df.select("feature", "mediana_base").collect()) == {
        ("ida", 8.0),
        ("ieg", 2.5),
    }
    assert quantiles_spy.call_count == 1


def test_rescoring_prunes_columns_in_training_and_scoring_data(
    spark, panel_dir, training_rows_of, monkeypatch
):
    assert_only_labels_are_read(
        training_rows_of(modelling.rescore_after_delivery, spark, panel_dir)
    )
    score_mock = Mock(side_effect=lambda df: df.withColumn(SCORE, F.lit(0.5)))
    monkeypatch.setattr(modelling, "saved_forest", lambda *_: Mock(score=score_mock))
    assert [
        row.mudanca
        for row in modelling.rescore_after_delivery(spark, panel_dir).collect()
    ] == ["igual"] * 8
    assert get_scanned_columns(
        get_physical_plan(score_mock.call_args_list[0].args[0].select("ida"))
    ) == {"ida", YEAR}
