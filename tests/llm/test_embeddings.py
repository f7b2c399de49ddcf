"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from cohortwatch.llm import embeddings
from cohortwatch.llm.embeddings import CosineJoin, find_near_duplicate_vectors
from cohortwatch.llm.neighbourhoods import deal_tiles
from tests.llm.corpora import (
    to_sorted_tuples,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import spark_settings


def table(spark, rows, element_type="float"):
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@pytest.mark.parametrize("tile_rows", [512, 17])
def test_link_counts_and_components_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(10)
    centres = l2_normalize(rng.standard_normal((150, 32)))[
        [0] * 150 + [*range(150)] * 2
    ]
    vectors = (
        centres
        + rng.standard_normal((450, 32)) * rng.choice([0, 0.02, 0.045], (450, 1))
    ).astype("f4")
    adjacency = (
        l2_normalize(vectors.astype("f8")) @ l2_normalize(vectors.astype("f8")).T
        >= 0.95
    ) & ~np.eye(450, dtype=bool)
    component_ids = reference_connected_components(
        range(450), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
        for n in range(450)
    ]
    join = CosineJoin(recall=1 - 1e-7, tile_rows=tile_rows)
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        assert to_sorted_tuples(
            find_near_duplicate_vectors(
                table(spark, list(enumerate(vectors.tolist()))), join
            )
        ) == to_sorted_tuples(expected)


def test_meets_default_recall_just_above_threshold_with_no_links_below(spark):
    rng = np.random.default_rng(11)
    base = l2_normalize(rng.standard_normal((2000, 64)))
    noise = rng.standard_normal((2000, 64))
    orthogonal = l2_normalize(noise - base * (noise * base).sum(axis=1, keepdims=True))
    cosine = np.repeat([0.9501, 0.9499], 1000)[:, None]
    vectors = np.concatenate(
        [base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal]
    )
    result_df = find_near_duplicate_vectors(
        table(spark, list(enumerate(vectors.tolist())))
    )
    link_counts = result_df.toPandas().sort_values("vec_id").n_links
    assert link_counts[:1000].mean() >= 0.985 and link_counts[1000:2000].sum() == 0


def test_dense_cluster_has_exact_link_counts_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(12)
    size = 3000
    captured_tiles = []
    noise_scale = np.where(np.arange(size) % 100 == 99, 0.035, 0.005)[:, None]
    vectors = (
        l2_normalize(rng.standard_normal(64))
        + rng.standard_normal((size, 64)) * noise_scale
    )
    monkeypatch.setattr(
        embeddings,
        "deal_tiles",
        lambda *args: captured_tiles.append(deal_tiles(*args)) or captured_tiles[0],
    )
    result_df = find_near_duplicate_vectors(
        table(spark, [*enumerate(vectors.tolist())], "double"),
        CosineJoin(recall=1 - 1e-9),
    )
    link_counts = result_df.toPandas().sort_values("vec_id").n_links
    assert (
        link_counts.tolist()
        == (
            (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95).sum(axis=1) - 1
        ).tolist()
    )
    assert {
        row.id % 100
        for row in captured_tiles[0].filter("left").select("id").distinct().collect()
    } == {99}


def test_handles_invalid_vectors_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1e-300, 2e-300]),
        (23, [1.0, 2.0, 0.0]),
    ]
    result_df = find_near_duplicate_vectors(
        table(spark, [*enumerate(invalid_vectors), *rows, (None, [1.0, 2.0])], "double")
    )
    expected = [(20, 3, 20, True)] * 2 + [(21, 3, 20, False), (22, 3, 20, False)]
    expected += [(23, 0, 23, True), (None, 0, None, True)]
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        [(n, 0, n, True) for n in range(len(invalid_vectors))] + expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [])).collect() == []


@pytest.mark.parametrize("vectors", [10, 10**5, 10**10])
def test_lsh_layout_meets_target_recall_at_any_size(vectors):
    join = CosineJoin()
    n_tables, n_projections = join.layout(vectors)
    assert 1 - (1 - join.agreement(0.95) ** n_projections) ** n_tables >= join.recall
