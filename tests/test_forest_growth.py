"""Tests for histogram-based forest training, checked against a brute-force reference on synthetic data."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwatch.errors import InputError
from cohortwatch.functions.literals import create_small_dataframe
from cohortwatch.ml import growing, preparation
from cohortwatch.ml.forest import (
    Forest,
    ForestSettings,
    fit_forest,
    compute_regression_importances,
)
from cohortwatch.schema import INT, LABEL, NUMBER, SCORE, TEXT, build_schema
from tests.support import to_sorted_rows, spark_settings

NUMERIC, CATEGORICAL = ["ida", "ieg"], ["pedra"]
SHALLOW_FOREST = ForestSettings(trees=6, max_depth=3, trees_per_part=4)


@pytest.fixture(scope="module")
def students(spark):
    rng, rows = np.random.default_rng(0), []
    for index in range(600):
        ida, ieg, tier = (
            *rng.integers(40, size=2).astype(float).tolist(),
            ["a", "b", "", None][index % 4],
        )
        ipv = float(ida - ieg / 2 + 9 * (tier == "b") + rng.normal(0, 8))
        rows.append((f"RA-{index}", 2022, ida, ieg, ipv, tier, int(ipv > 20)))
    schema = build_schema(
        ra=TEXT,
        ano_referencia=INT,
        ida=NUMBER,
        ieg=NUMBER,
        ipv=NUMBER,
        pedra=TEXT,
        target_risco=INT,
    )
    return create_small_dataframe(spark, rows, schema)


def get_tree_nodes(forest):
    return [
        [np.asarray(field).tolist() for field in tree]
        for part in forest.parts
        for tree in part.trees
    ]


def brute_force_tree(features, target, weights, depth, gains):
    """Fit a greedy tree by exhaustive split search and return each row's leaf value.

    Each leaf holds at least two rows. Split gains are added to ``gains`` in place, by feature.
    """

    def squared_error(mask):
        return (
            weights[mask]
            @ (target[mask] - np.average(target[mask], weights=weights[mask])) ** 2
        )

    candidates = [
        (feature, column <= threshold)
        for feature, column in enumerate(features.T)
        for threshold in np.unique(column)
    ]
    valid_candidates = [
        (feature, left)
        for feature, left in candidates
        if min(left.sum(), (~left).sum()) >= 2
    ]
    splits = [
        (
            squared_error(slice(None)) - squared_error(left) - squared_error(~left),
            feature,
            left,
        )
        for feature, left in valid_candidates
    ]
    gain, feature, left = max(
        splits, key=lambda split: split[0], default=(0, None, None)
    )
    predictions = np.full(len(target), np.average(target, weights=weights))
    if depth and gain > 1e-9:
        gains[feature] += gain
        for mask in (left, ~left):
            predictions[mask] = brute_force_tree(
                features[mask], target[mask], weights[mask], depth - 1, gains
            )
    return predictions


@pytest.fixture
def without_bootstrap(monkeypatch):
    """Disable bootstrap sampling in the Spark tasks so that every row is sampled exactly once."""

    def build_histograms(*args):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(growing, "_TIMES_DRAWN", np.ones(2**16, np.uint8))
            return list(growing._tally(*args))

    monkeypatch.setattr(growing, "_tally", build_histograms)


def test_classification_trees_match_brute_force(students, without_bootstrap):
    forest = fit_forest(students, NUMERIC, [], SHALLOW_FOREST)
    pdf = forest.score(students).toPandas()
    gains = np.zeros(2)
    weights = 1 / pdf.groupby(LABEL)[LABEL].transform("size").to_numpy()
    expected = brute_force_tree(
        pdf[NUMERIC].to_numpy(),
        pdf[LABEL].to_numpy(),
        weights,
        SHALLOW_FOREST.max_depth,
        gains,
    )
    assert pdf[SCORE].to_numpy() == pytest.approx(expected)
    assert dict(to_sorted_rows(forest.importances())) == pytest.approx(
        dict(zip(NUMERIC, gains / gains.sum()))
    )


def test_regression_importances_match_brute_force(students, without_bootstrap):
    pdf, gains = students.toPandas(), np.zeros(2)
    brute_force_tree(
        pdf[NUMERIC].to_numpy(),
        pdf.ipv.to_numpy(),
        np.ones(len(pdf)),
        SHALLOW_FOREST.max_depth,
        gains,
    )
    importances = dict(
        to_sorted_rows(
            compute_regression_importances(students, "ipv", NUMERIC, SHALLOW_FOREST)
        )
    )
    assert importances == pytest.approx(dict(zip(NUMERIC, gains / gains.sum())))
    with pytest.raises(InputError, match="not finite"):
        compute_regression_importances(
            students.withColumn("ipv", F.lit(float("nan"))),
            "ipv",
            NUMERIC,
            SHALLOW_FOREST,
        )


def test_multiple_blocks_and_sparse_encoding_do_not_change_scores(
    spark, students, monkeypatch
):
    unseen_category_df = students.withColumn(
        "pedra", F.expr("if(pedra = 'a', 'unseen', pedra)")
    )
    expected = to_sorted_rows(
        fit_forest(students, NUMERIC, CATEGORICAL, SHALLOW_FOREST).score(
            unseen_category_df
        )
    )
    monkeypatch.setattr(growing, "ROWS_PER_BLOCK", 200)
    monkeypatch.setattr(growing, "MAX_TASKS_PER_BLOCK", 3)
    monkeypatch.setattr(preparation, "MAX_DENSE_WIDTH", 0)
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        forest = fit_forest(
            students, NUMERIC, CATEGORICAL, SHALLOW_FOREST._replace(pass_megabytes=1e-6)
        )
        assert to_sorted_rows(forest.score(unseen_category_df)) == expected


def test_block_sorting_and_task_sharing_do_not_change_deep_regression(
    students, monkeypatch
):
    deep_settings = ForestSettings(trees=2, max_depth=9, min_rows_per_leaf=1)
    with monkeypatch.context() as patch:
        patch.setattr(growing, "_SORTING_LEVELS", ())
        expected = to_sorted_rows(
            compute_regression_importances(students, "ipv", NUMERIC, deep_settings)
        )
    monkeypatch.setattr(growing, "ROWS_PER_BLOCK", 200)
    monkeypatch.setattr(growing, "_TASKS_PER_CORE", 1e-6)
    assert (
        to_sorted_rows(
            compute_regression_importances(students, "ipv", NUMERIC, deep_settings)
        )
        == expected
    )


def test_spark_job_count_does_not_scale_with_tree_count(spark, students):
    sc = spark.sparkContext

    def count_training_jobs(num_trees):
        sc.setLocalProperty("spark.jobGroup.id", f"forest of {num_trees}")
        try:
            fit_forest(
                students, NUMERIC, [], ForestSettings(trees=num_trees, max_depth=3)
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"forest of {num_trees}"))

    assert 0 < count_training_jobs(500) <= count_training_jobs(8) + 2


def test_save_and_load_preserve_feature_importances(spark, students, tmp_path):
    forest = fit_forest(students, NUMERIC, CATEGORICAL, SHALLOW_FOREST._replace(bins=8))
    assert [len(bin_edges) for bin_edges in forest.bins.cuts] == [7, 7]
    forest.save(spark, str(tmp_path))
    assert to_sorted_rows(
        Forest.load(spark, str(tmp_path)).importances()
    ) == to_sorted_rows(forest.importances())


@pytest.mark.parametrize(
    "rows_per_cell", [1e-6, 0.5], ids=["at every level", "near the root"]
)
def test_histogram_subtraction_aggregates_fewer_rows_with_same_result(
    spark, students, monkeypatch, rows_per_cell
):
    deep_settings = ForestSettings(trees=3, max_depth=7, min_rows_per_leaf=5)
    row_counter = spark.sparkContext.accumulator(0)

    def histogram_spy(*args):
        for tree_id, (nonempty_mask, counts, sums) in growing._tally(*args):
            row_counter.add(int(counts.sum()))
            yield tree_id, (nonempty_mask, counts, sums)

    def fit_and_count_rows(rows_per_cell):
        monkeypatch.setattr(
            growing, "_ROWS_PER_SUBTRACTED_CELL", rows_per_cell, raising=False
        )
        row_counter.value = 0
        return (
            to_sorted_rows(
                compute_regression_importances(students, "ipv", NUMERIC, deep_settings)
            ),
            row_counter.value,
        )

    monkeypatch.setattr(growing, "_tally", histogram_spy)
    monkeypatch.setattr(growing, "ROWS_PER_BLOCK", 300)
    (expected, baseline_count), (actual, reduced_count) = fit_and_count_rows(
        1e6
    ), fit_and_count_rows(rows_per_cell)
    assert actual == expected
    assert 0 < reduced_count < 0.85 * baseline_count


def test_unpersisted_parent_histograms_are_recomputed(students, monkeypatch):
    monkeypatch.setattr(growing, "_ROWS_PER_SUBTRACTED_CELL", 1e-6)
    expected = to_sorted_rows(
        compute_regression_importances(students, "ipv", NUMERIC, SHALLOW_FOREST)
    )
    subtract_level = growing._subtract_level

    def subtract_and_unpersist(*args):
        splits, parent_histograms = subtract_level(*args)
        return splits, parent_histograms.unpersist(blocking=True)

    monkeypatch.setattr(growing, "_subtract_level", subtract_and_unpersist)
    assert (
        to_sorted_rows(
            compute_regression_importances(students, "ipv", NUMERIC, SHALLOW_FOREST)
        )
        == expected
    )


def test_deep_classifier_sorts_rows_by_leaf_without_changing_trees(
    spark, students, monkeypatch
):
    deep_settings = ForestSettings(trees=2, max_depth=5)
    sorted_row_counter = spark.sparkContext.accumulator(0)

    def sort_spy(block, **kwargs):
        sorted_row_counter.add(len(block))
        return growing._sorted_by_leaf(block, **kwargs)

    monkeypatch.setattr(growing, "_sorted_by_leaf", sort_spy)
    forest = fit_forest(students, NUMERIC, CATEGORICAL, deep_settings)
    assert sorted_row_counter.value == 600
    monkeypatch.setattr(growing, "_SORTING_LEVELS", ())
    assert get_tree_nodes(forest) == get_tree_nodes(
        fit_forest(students, NUMERIC, CATEGORICAL, deep_settings)
    )


def test_large_histograms_do_not_require_extra_passes(students, monkeypatch):
    settings = ForestSettings(trees=2 * growing.MAX_TASKS_PER_BLOCK + 3, max_depth=2)
    expected = get_tree_nodes(fit_forest(students, NUMERIC, CATEGORICAL, settings))
    split_level_spy = Mock(wraps=growing._split_level)
    monkeypatch.setattr(growing, "_split_level", split_level_spy)
    assert (
        get_tree_nodes(
            fit_forest(
                students, NUMERIC, CATEGORICAL, settings._replace(pass_megabytes=1e-6)
            )
        )
        == expected
    )
    assert split_level_spy.call_count == settings.max_depth
