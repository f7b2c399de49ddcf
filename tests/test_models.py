"""Tests for splits, preprocessing and models against brute-force results and synthetic data with a known signal."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cohortwatch.errors import InputError
from cohortwatch.functions.literals import create_small_dataframe
from cohortwatch.ml import dataset
from cohortwatch.ml.baseline import MAX_NEWTON_WIDTH, fit_baseline
from cohortwatch.ml.dataset import SIDE, TEST, TRAIN
from cohortwatch.ml.explainer import Explainer
from cohortwatch.ml.forest import (
    RISK_FOREST,
    Forest,
    ForestSettings,
    fit_forest,
    compute_regression_importances,
)
from cohortwatch.ml.preparation import FEATURES_COLUMN, Preprocessor
from cohortwatch.plans import features, features_sql, modelling
from cohortwatch.runtime import checkpoint
from cohortwatch.schema import INT, KEY, LABEL, NUMBER, SCORE, TEXT, build_schema
from cohortwatch.sources.layers import Layers
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    assert_same_table,
    get_physical_plan,
    roc_auc,
    to_sorted_rows,
    run_sql,
    write_tables,
)

ROW_SCHEMA = build_schema(
    ra=TEXT,
    ano_referencia=INT,
    ida=NUMBER,
    ieg=NUMBER,
    ipp=NUMBER,
    ian=NUMBER,
    pedra=TEXT,
    target_risco=INT,
)
NUMERIC = ["ida", "ieg", "ipp", "ian"]
CATEGORICAL = ["pedra"]
SMALL_FOREST = ForestSettings(trees=25, trees_per_part=10)


@pytest.fixture(scope="module")
def planted(spark):
    """Build rows whose label depends on ``ida`` and one tier; ``ieg`` is noise, ``ipp`` null and ``ian`` constant."""
    rng, rows = random.Random(0), []
    for index in range(3000):
        ida = rng.uniform(0, 10)
        tier = rng.choice(["risky", "safe", "safe", "", None])
        label = int(rng.gauss(0, 1) + 3 * (tier == "risky") > ida - 2)
        observed_ida = ida if index % 20 else None
        key = f"RA-{index // 2}", 2022 + index % 2
        rows.append((*key, observed_ida, rng.random(), None, 5.0, tier, label))
    return create_small_dataframe(spark, rows, ROW_SCHEMA)


@pytest.fixture(scope="module")
def forest(planted):
    return fit_forest(
        planted.where("ano_referencia = 2022"), NUMERIC, CATEGORICAL, SMALL_FOREST
    )


def make_labelled_df(spark, *labels_by_year):
    rows = [
        (f"RA-{index}", year, label)
        for index, (year, label) in enumerate(labels_by_year)
    ]
    return create_small_dataframe(
        spark, rows, build_schema(ra=TEXT, ano_referencia=INT, target_risco=INT)
    )


@pytest.mark.parametrize(
    ("safe", "at_risk"), [(0, 0), (1, 0), (1, 1), (7, 2), (150, 51)]
)
def test_stratified_split_has_exact_size_and_preserves_class_ratio(
    spark, at_any_size, safe, at_risk
):
    df = make_labelled_df(spark, *[(2022, 0)] * safe, *[(2023, 1)] * at_risk)
    split_df = dataset.with_stratified_split(df)
    test_labels = [
        label
        for label, split_name in to_sorted_rows(split_df, LABEL, SIDE)
        if split_name == TEST
    ]
    assert len(test_labels) == math.ceil((safe + at_risk) / 4)
    assert abs(sum(test_labels) * (safe + at_risk) - len(test_labels) * at_risk) < max(
        safe + at_risk, 1
    )


def test_stratified_split_depends_on_seed_not_row_order(planted):
    split_df = dataset.with_stratified_split(planted)
    assert_same_table(
        dataset.with_stratified_split(planted.repartition(5, "ieg")), split_df
    )
    assert to_sorted_rows(
        dataset.with_stratified_split(planted, seed=7)
    ) != to_sorted_rows(split_df)


def test_stratified_split_is_unbiased_across_years_and_key_ranges(
    spark, medium_dir, tmp_path
):
    split_pdf = features.stratified_split(spark, medium_dir, str(tmp_path)).toPandas()
    assert len(split_pdf) == run_sql(medium_dir, features_sql.CLASS_WEIGHTS).num_rows
    for groups in (
        split_pdf.ano_referencia,
        pd.qcut(split_pdf.ra.rank(), 4, labels=False),
    ):
        assert (
            (split_pdf[SIDE] == TEST).groupby(groups).mean().between(0.21, 0.29).all()
        )
    summary_df = Layers(spark, str(tmp_path)).report("split_summary").read()
    assert (
        dict(to_sorted_rows(summary_df, SIDE, "registros"))
        == split_pdf[SIDE].value_counts().to_dict()
    )


def test_student_split_has_no_train_test_overlap(planted):
    splits_by_student = (
        dataset.with_student_split(planted).toPandas().groupby("ra")[SIDE]
    )
    assert splits_by_student.nunique().max() == 1
    assert splits_by_student.first().value_counts().to_dict() == {
        TRAIN: 1125,
        TEST: 375,
    }


def test_student_split_samples_strata_proportionally(spark, medium_dir, tmp_path):
    split_pdf = features.student_level_split(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    assert len(split_pdf) == run_sql(medium_dir, features_sql.CLASS_WEIGHTS).num_rows
    students = split_pdf.groupby(["ra", SIDE])[LABEL].agg(["size", "sum"]).reset_index()
    is_test = students[SIDE] == TEST
    assert students.ra.is_unique and is_test.sum() == math.ceil(len(students) / 4)
    strata = is_test.groupby([students["size"], students["sum"]])
    assert (strata.sum() - strata.size() * is_test.mean()).abs().max() < 1
    summary_df = Layers(spark, str(tmp_path)).report("split_summary").read()
    assert (
        dict(to_sorted_rows(summary_df, SIDE, "alunos"))
        == students[SIDE].value_counts().to_dict()
    )


def test_training_filter_widens_only_when_training_years_lack_a_class(spark):
    def get_training_years(*labels_by_year):
        df = make_labelled_df(spark, *labels_by_year)
        return [
            year
            for (year,) in to_sorted_rows(
                df.where(dataset.build_training_filter(df)), "ano_referencia"
            )
        ]

    assert get_training_years((2021, 1), (2022, 0), (2023, 1), (2023, None)) == [
        2022,
        2023,
    ]
    assert get_training_years((2021, 1), (2022, 0), (2023, None)) == [2021, 2022]


def test_current_cohort_fills_missing_features_with_null(spark):
    cohort_df = dataset.select_current_cohort(
        make_labelled_df(spark, (2023, 1), (2024, 1))
    )
    assert to_sorted_rows(
        cohort_df, "ano_referencia", "ida", "fase_analitica", LABEL
    ) == [(2024, None, None, None)]


def test_saved_preprocessor_applies_training_statistics_to_new_rows(
    spark, tmp_path, at_any_size
):
    schema = build_schema(x=NUMBER, empty=NUMBER, tier=TEXT)
    train_rows = [
        (1.0, None, "b"),
        (3.0, None, ""),
        (None, None, "b"),
        (2.0, None, "B"),
        (2.0, None, "B"),
    ]
    fitted = Preprocessor.fit(
        create_small_dataframe(spark, train_rows, schema),
        ["x", "empty"],
        ["tier"],
        scale=True,
    )
    fitted.save(spark, tmp_path)
    test_df = create_small_dataframe(
        spark, [(None, 9.0, None), (4.0, None, "unseen"), (2.0, None, "")], schema
    )
    encoded_df = Preprocessor.load(spark, tmp_path).transform(test_df)
    vectors = dict(
        encoded_df.select("tier", vector_to_array(F.col(FEATURES_COLUMN))).collect()
    )
    assert vectors == {
        None: [0, 0, 0, 1, 0],
        "unseen": [pytest.approx(10**0.5), 0, 0, 0, 0],
        "": [0, 0, 1, 0, 0],
    }
    assert_same_table(encoded_df.drop(FEATURES_COLUMN), test_df)


def test_leakage_columns_are_rejected_as_features(planted):
    with pytest.raises(InputError, match="delta_ida_next, target_risco"):
        fit_forest(planted, ["ida", LABEL, "delta_ida_next"], [])


def test_forest_outperforms_strongest_feature_on_holdout(planted, forest):
    scored_pdf = forest.score(planted.where("ano_referencia = 2023")).toPandas()
    assert scored_pdf[SCORE].between(0, 1).all()
    assert (
        roc_auc(scored_pdf[SCORE], scored_pdf[LABEL])
        > roc_auc(-scored_pdf.ida, scored_pdf[LABEL])
        > 0.85
    )


def test_default_depth_learns_interaction_that_depth_seven_underfits(spark):
    # Labels are assigned randomly over a grid of two features, so neither feature is predictive on its own.
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=(20, 20))
    points = rng.integers(20, size=(12_000, 2)).tolist()
    rows = [
        (f"RA-{n}", 2022, ida, ieg, None, None, None, int(labels[ida, ieg]))
        for n, (ida, ieg) in enumerate(points)
    ]
    train_df, test_df = (
        create_small_dataframe(spark, rows[offset::2], ROW_SCHEMA) for offset in (0, 1)
    )

    def compute_error_rate(settings):
        scored_df = fit_forest(train_df, ["ida", "ieg"], [], settings).score(test_df)
        return (
            scored_df.where(f"int({SCORE} >= 0.5) != {LABEL}").count() / test_df.count()
        )

    settings = RISK_FOREST._replace(trees=40)
    assert (
        compute_error_rate(settings) < 0.03
        and compute_error_rate(settings._replace(max_depth=7)) > 0.1
    )


def test_scoring_avoids_shuffle_when_input_has_enough_partitions(
    spark, planted, forest
):
    parallelism = spark.sparkContext.defaultParallelism
    scored_df = forest.score(checkpoint(planted.repartition(3 * parallelism)))
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and scored_df.rdd.getNumPartitions() == 3 * parallelism
    )
    assert forest.score(planted.coalesce(1)).rdd.getNumPartitions() == parallelism


def test_feature_importances_recover_synthetic_signal(forest):
    importances = dict(to_sorted_rows(forest.importances()))
    assert sum(part.getNumTrees for part in forest.parts) == SMALL_FOREST.trees
    assert set(importances) == {*NUMERIC, "pedra_", "pedra_risky", "pedra_safe"}
    assert sum(importances.values()) == pytest.approx(1)
    assert (
        importances["ida"]
        > importances["pedra_risky"]
        > importances["ieg"]
        > importances["ian"]
        == importances["ipp"]
        == 0
    )


def test_forest_is_independent_of_row_order(planted, forest):
    shuffled_df = planted.where("ano_referencia = 2022").repartition(7, "ieg")
    refitted_forest = fit_forest(shuffled_df, NUMERIC, CATEGORICAL, SMALL_FOREST)
    assert to_sorted_rows(refitted_forest.score(planted)) == to_sorted_rows(
        forest.score(planted)
    )


def test_forest_save_and_load_preserves_scores(spark, planted, forest, tmp_path):
    assert not Forest.is_saved(spark, str(tmp_path))
    forest.save(spark, str(tmp_path))
    assert to_sorted_rows(
        Forest.load(spark, str(tmp_path)).score(planted)
    ) == to_sorted_rows(forest.score(planted))


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_is_accepted_by_forest_but_rejected_by_baseline(planted, label):
    single_class_df = planted.where(F.col(LABEL) == label)
    forest = fit_forest(single_class_df, NUMERIC, CATEGORICAL, SMALL_FOREST)
    assert set(to_sorted_rows(forest.score(single_class_df), SCORE)) == {(label,)}
    assert set(to_sorted_rows(forest.importances(), "importancia")) == {(0.0,)}
    with pytest.raises(InputError, match="both classes"):
        fit_baseline(single_class_df, NUMERIC, CATEGORICAL)


def test_regression_importances_identify_dominant_predictor(planted):
    df = planted.withColumn("ipv", F.col("ida") + F.col("ieg") / 10)
    importances = dict(
        to_sorted_rows(compute_regression_importances(df, "ipv", NUMERIC, SMALL_FOREST))
    )
    assert importances == pytest.approx(
        {"ida": 1, "ieg": 0, "ipp": 0, "ian": 0}, abs=0.01
    )
    assert importances["ipp"] == importances["ian"] == 0


def test_baseline_matches_numpy_reference_solution(spark, tmp_path, at_any_size):
    data_dir = write_tables(tmp_path, **make_edge_case_tables(seed=3))

    def run_query(query):
        return run_sql(data_dir, query).to_pandas().set_index(KEY).sort_index()

    scaled_features = (
        run_query(features_sql.SCALED_FEATURES)
        .filter(like="z_")
        .dropna(axis=1)
        .assign(intercept=1.0)
    )
    one_hot = (
        pd.get_dummies(run_query(features_sql.ONE_HOT_POSITIONS).coluna)
        .groupby(KEY)
        .sum()
    )
    design_matrix = one_hot.join(scaled_features).astype(float)
    train_pdf = run_query(features_sql.CLASS_WEIGHTS)
    x = design_matrix.loc[train_pdf.index].to_numpy()
    y = train_pdf[LABEL].to_numpy()
    weight = train_pdf.peso.to_numpy()
    penalty = np.diag(design_matrix.columns != "intercept")
    coefficients = np.zeros(x.shape[1])
    for _ in range(20):
        probability = 1 / (1 + np.exp(-x @ coefficients))
        hessian = (
            x.T @ (x * (weight * probability * (1 - probability))[:, None]) + penalty
        )
        coefficients -= np.linalg.solve(
            hessian, x.T @ (weight * (probability - y)) + penalty @ coefficients
        )

    scores = (
        modelling.logistic_baseline(spark, data_dir, data_dir)
        .toPandas()
        .set_index(KEY)[SCORE]
    )
    assert len(scores) == len(design_matrix)
    assert Layers(spark, data_dir).report("baseline_fit").read().first().converged
    assert (scores - 1 / (1 + np.exp(-design_matrix @ coefficients))).abs().max(
        skipna=False
    ) < 1e-5


def test_baseline_reports_non_convergence(planted, caplog):
    assert not fit_baseline(
        planted, NUMERIC, CATEGORICAL, max_iterations=2
    ).solution.converged
    assert "did not converge" in caplog.text


@pytest.mark.parametrize("categories", [5, 600])
def test_converged_baseline_has_near_zero_gradient_at_any_cardinality(
    planted, categories
):
    df = planted.withColumn("pedra", (F.crc32("ra") % categories).cast("string"))
    model = fit_baseline(df, NUMERIC, CATEGORICAL)
    assert model.solution.converged and (
        model.preparation.encoder.width > MAX_NEWTON_WIDTH
    ) == (categories > 5)
    scored_pdf = model.score(df).toPandas()
    weights = len(scored_pdf) / 2 / scored_pdf.groupby(LABEL)[LABEL].transform("size")
    loss_gradient = (
        (weights * (scored_pdf[SCORE] - scored_pdf[LABEL]))
        .groupby(scored_pdf.pedra)
        .sum()
    )
    assert np.abs(
        loss_gradient + model.solution.coefficients[len(NUMERIC) : -1]
    ).max() < 1e-6 * len(scored_pdf)
    assert not fit_baseline(
        df, NUMERIC, CATEGORICAL, max_iterations=3
    ).solution.converged


def test_explainer_requires_score_or_label(planted):
    with pytest.raises(InputError, match="neither a score"):
        Explainer.fit(planted.drop(LABEL))
    unlabelled_df = planted.withColumn(LABEL, F.lit(None).cast("int"))
    with pytest.raises(InputError, match="no labelled row"):
        Explainer.fit(unlabelled_df).ensure_scores(unlabelled_df)
