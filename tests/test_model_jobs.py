"""Tests for jobs that fit full-size forests on the sample tables, checking score invariants, not exact values."""

import math

import pyarrow.parquet as pq
import pytest

from cohortwatch import wording
from cohortwatch.errors import InputError
from cohortwatch.ml.dataset import select_current_cohort
from cohortwatch.ml.forest import Forest, ForestSettings
from cohortwatch.operators.metrics import CANDIDATE_THRESHOLDS
from cohortwatch.plans import (
    end_to_end,
    features_sql,
    modelling,
    panel_sql,
    questions,
    triage,
    triage_sql,
)
from cohortwatch.schema import (
    FLAG,
    KEY,
    LABEL,
    LOOK_AHEAD,
    NUMERIC_FEATURES,
    SCORE,
    SCORED,
    THRESHOLD,
)
from cohortwatch.sources.inputs import read_panel
from cohortwatch.sources.layers import Layers
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_table,
    roc_auc,
    to_sorted_rows,
    run_sql,
    write_tables,
)

SMALL_FOREST = ForestSettings(trees=8, max_depth=4)


def with_features(scores_df, data_dir, query=features_sql.MODEL_INPUT):
    features_pdf = run_sql(data_dir, query).to_pandas()[["ra", *NUMERIC_FEATURES]]
    return scores_df.toPandas().merge(features_pdf, on=KEY, validate="one_to_one")


def best_single_feature_auc(pdf) -> float:
    return max(
        0.5 + abs(roc_auc(pdf[name], pdf[LABEL]) - 0.5) for name in NUMERIC_FEATURES
    )


def assert_ranked(pdf, value_column):
    ranked = pdf.sort_values("posicao")
    assert list(ranked.posicao) == list(range(1, len(ranked) + 1))
    assert (
        ranked[value_column].is_monotonic_decreasing
        and ranked[value_column].min() >= 0
        and ranked.feature.is_unique
    )


def test_forest_holdout_auc_exceeds_best_single_feature(spark, medium_dir):
    scored_pdf = with_features(
        modelling.forest_holdout_scores(spark, medium_dir), medium_dir
    )
    test_pdf = scored_pdf[scored_pdf.amostra == "teste"]
    assert (
        len(test_pdf) == math.ceil(len(scored_pdf) / 4)
        and scored_pdf[SCORE].between(0, 1).all()
    )
    assert (
        roc_auc(test_pdf[SCORE], test_pdf[LABEL])
        > best_single_feature_auc(test_pdf) + 0.03
    )


def test_models_are_compared_on_same_test_set(spark, medium_dir, tmp_path):
    comparison = (
        modelling.compare_models(spark, medium_dir, str(tmp_path))
        .toPandas()
        .set_index("modelo")
    )
    assert comparison.escolhido.to_dict() == {"baseline": False, "principal": True}
    assert (
        comparison[["tp", "fp", "fn", "tn"]].sum(axis=1) == comparison.n_teste
    ).all()
    assert (comparison.tp + comparison.fn).nunique() == 1
    assert comparison.roc_auc.min() > 0.68
    assert (
        Layers(spark, str(tmp_path)).report("classification_report").read().count()
        == 10
    )


def test_feature_importances_rank_strongest_signal_first(spark, medium_dir):
    importances = modelling.forest_feature_importances(spark, medium_dir).toPandas()
    assert_ranked(importances, "importancia")
    assert len(importances) == 20 and importances.importancia.sum() <= 1
    assert importances.feature[importances.posicao == 1].item() == "ida"
    assert not {LABEL, *LOOK_AHEAD} & set(importances.feature)


def test_top_ipv_driver_is_most_correlated_feature(spark, small_dir):
    ranked = questions.ipv_driver_importances(spark, small_dir).toPandas()
    assert_ranked(ranked, "importancia")
    assert (
        ranked.importancia.sum() == pytest.approx(1)
        and list(ranked.top_3) == [True] * 3 + [False] * 5
    )
    panel_pdf = run_sql(small_dir, panel_sql.PUBLISHED_PANEL).to_pandas()
    assert (
        ranked.feature[0]
        == panel_pdf[ranked.feature].corrwith(panel_pdf.ipv).abs().idxmax()
    )


def test_gold_is_scored_when_scored_layer_is_missing(spark, small_dir):
    scored_pdf = with_features(
        triage.score_unscored_gold(spark, small_dir), small_dir, panel_sql.GOLD
    )
    assert len(scored_pdf) == run_sql(small_dir, panel_sql.GOLD).num_rows
    assert (
        scored_pdf.usado_no_treino == scored_pdf.ano_referencia.isin([2022, 2023])
    ).all()
    assert ((scored_pdf[SCORE] >= 0.4) == scored_pdf[FLAG]).all()
    assert ((scored_pdf.situacao != wording.MONITOR) == scored_pdf[FLAG]).all()
    train_pdf = scored_pdf[scored_pdf.usado_no_treino]
    assert roc_auc(train_pdf[SCORE], train_pdf[LABEL]) > best_single_feature_auc(
        train_pdf
    )


def test_modelling_job_scores_both_cohorts_and_writes_reports(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **make_edge_case_tables(seed=4))
    scored_df = modelling.train_and_score_cohorts(
        spark, data_dir, str(tmp_path / "out")
    )
    layers = Layers(spark, str(tmp_path / "out"))
    expected = run_sql(data_dir, features_sql.MODEL_INPUT)
    assert_same_table(layers.scored.read().select(*expected.column_names), expected)

    scored_pdf = scored_df.toPandas()
    threshold = layers.report("selected_threshold").read().first().threshold
    assert set(scored_pdf[THRESHOLD]) == {threshold} <= set(CANDIDATE_THRESHOLDS)
    assert (
        scored_pdf[SCORE].between(0, 1).all()
        and ((scored_pdf[SCORE] >= threshold) == scored_pdf[FLAG]).all()
    )
    expected_counts = {
        "model_comparison": 2,
        "threshold_sweep": 5,
        "score_summary": 3,
        "look_ahead_columns": 6,
    }
    assert {
        name: layers.report(name).read().count() for name in expected_counts
    } == expected_counts
    rescored_df = Forest.load(spark, layers.model_path).score(layers.scored.read())
    assert to_sorted_rows(rescored_df, *KEY, SCORE) == to_sorted_rows(
        scored_df, *KEY, SCORE
    )


def test_triage_board_explanations_use_feature_importances(spark, small_dir, tmp_path):
    importances = triage.explanation_importances(spark, small_dir).toPandas()
    assert_ranked(importances, "importance")
    assert set(importances.feature) == set(
        NUMERIC_FEATURES
    ) and importances.importance.sum() == pytest.approx(1)

    board_df = triage.triage_board(spark, small_dir, str(tmp_path))
    expected_statuses = run_sql(small_dir, triage_sql.STATUSES).drop_columns(THRESHOLD)
    assert_same_table(
        board_df.select(*expected_statuses.column_names), expected_statuses
    )
    expected_cards = run_sql(small_dir, triage_sql.FACTOR_CARDS)
    columns = [*KEY, "pontos_atencao"]
    assert set(to_sorted_rows(board_df, *columns)) == set(
        to_sorted_rows(expected_cards, *columns)
    )

    stats = (
        run_sql(small_dir, triage_sql.GROUP_STATISTICS)
        .to_pandas()
        .set_index("feature")
        .sort_index()
    )
    stats = stats.drop(["ano_referencia", "ano_ingresso"]).join(
        importances.set_index("feature").importance
    )
    feature_values = (
        pq.read_table(f"{small_dir}/scored_students.parquet")
        .to_pandas()
        .set_index(KEY)[stats.index]
    )
    contributions = (
        (feature_values - stats["median"]).abs() / stats["std"] * stats.importance
    ).fillna(0)
    assert (
        board_df.toPandas().set_index(KEY).fator_principal.to_dict()
        == contributions.idxmax(axis=1).to_dict()
    )

    layers = Layers(spark, str(tmp_path))
    assert_same_table(
        layers.report("priority_list").read(),
        run_sql(small_dir, triage_sql.PRIORITY_LIST),
    )
    assert_same_table(
        layers.report("cohort_kpis").read(), run_sql(small_dir, triage_sql.YEARLY_KPIS)
    )
    assert layers.report("top_factors").read().count() == 12 * len(feature_values)


def test_triage_board_requires_key_and_either_score_or_label(spark, tmp_path):
    scored = make_arrow_table(
        "scored_students", make_edge_case_tables(seed=5)["scored_students"]
    )

    def write_without(*columns):
        pq.write_table(
            scored.drop_columns(list(columns)), tmp_path / "scored_students.parquet"
        )
        return str(tmp_path)

    unlabelled_board_df = triage.triage_board(spark, write_without(LABEL, "nome"))
    explanations = to_sorted_rows(
        unlabelled_board_df, "tem_target_real", "pontos_atencao", "fator_principal"
    )
    assert set(explanations) == {(False, 0, None)}
    assert triage.triage_board(spark, write_without(SCORE)).where(
        f"{SCORE} BETWEEN 0 AND 1"
    ).count() == len(scored)
    with pytest.raises(InputError, match="neither a score"):
        triage.triage_board(spark, write_without(SCORE, LABEL))
    with pytest.raises(InputError, match="ano_referencia"):
        triage.triage_board(spark, write_without("ano_referencia"))
    with pytest.raises(InputError, match=LABEL):
        triage.explanation_importances(spark, write_without(LABEL))


def test_pipeline_resumes_from_completed_layers(
    spark, small_dir, tmp_path, monkeypatch
):
    def interrupt(*_, **__):
        raise InterruptedError

    out_dir = str(tmp_path)
    layers = Layers(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "train_and_score", interrupt)
        end_to_end.raw_to_priority_list(spark, small_dir, out_dir)
    assert layers.gold.exists() and not layers.scored.exists()

    monkeypatch.setattr(end_to_end, "ingest_bronze_to_gold", interrupt)
    priority_df = end_to_end.raw_to_priority_list(spark, small_dir, out_dir)
    scored = layers.scored.read()
    assert scored.schema == SCORED
    cohort_pdf = scored.where("ano_referencia = 2024").toPandas()
    ranked = cohort_pdf.sort_values([SCORE, "ra"], ascending=[False, True])
    expected = [
        (rank, *row)
        for rank, row in enumerate(zip(ranked.ra[:20], ranked[SCORE]), start=1)
    ]
    assert sorted(to_sorted_rows(priority_df, "posicao", "ra", SCORE)) == expected

    monkeypatch.setattr(end_to_end, "train_and_score", interrupt)
    assert_same_table(
        end_to_end.raw_to_priority_list(spark, small_dir, out_dir), priority_df
    )
    assert to_sorted_rows(
        triage.score_unscored_gold(spark, small_dir, out_dir), SCORE
    ) == to_sorted_rows(scored, SCORE)
    assert triage.priority_list(spark, out_dir).count() == 60

    layers.gold.replace(layers.gold.read())
    with pytest.raises(InterruptedError):
        end_to_end.raw_to_priority_list(spark, small_dir, out_dir)


def test_pipeline_recovers_from_interruptions_and_reruns_on_changed_input(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path / "in", **make_edge_case_tables(seed=4))
    layers = Layers(spark, str(tmp_path / "out"))
    write_reports = Layers.write_reports

    def run_pipeline():
        return end_to_end.raw_to_priority_list(
            spark, data_dir, layers.root, forest=SMALL_FOREST
        )

    def interrupt(*_, **__):
        raise InterruptedError

    def interrupt_before(report_name):
        return lambda self, reports: (
            interrupt() if report_name in reports else write_reports(self, reports)
        )

    for failure_point in [
        (Layers, "write_reports", interrupt_before("stage_counts")),
        (Forest, "save", interrupt),
        (Layers, "write_reports", interrupt_before("score_summary")),
    ]:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(*failure_point)
            run_pipeline()
    assert not run_pipeline().isEmpty() and Forest.is_saved(spark, layers.model_path)
    report_names = "stage_counts lineage_counts refused_sheets score_summary feature_audit look_ahead_columns"
    assert all(layers.report(name).exists() for name in report_names.split())

    monkeypatch.setattr(end_to_end, "ingest_bronze_to_gold", interrupt)
    run_pipeline()
    write_tables(tmp_path / "in", **make_edge_case_tables(seed=5))
    with pytest.raises(InterruptedError):
        run_pipeline()


def test_rescore_after_delivery_uses_saved_model(
    spark, small_dir, tmp_path, monkeypatch
):
    changes = modelling.rescore_after_delivery(
        spark, small_dir, str(tmp_path), SMALL_FOREST
    )
    merged = run_sql(
        small_dir, f"FROM ({panel_sql.MERGED_PANEL}) WHERE ano_referencia = 2024"
    )
    assert to_sorted_rows(changes, *KEY, "nome", "merge_action") == to_sorted_rows(
        merged, *KEY, "nome", "merge_action"
    )
    model = Forest.load(spark, Layers(spark, str(tmp_path)).model_path)
    for panel_dir, column in {small_dir: "score_antes", str(tmp_path): SCORE}.items():
        expected = model.score(select_current_cohort(read_panel(spark, panel_dir)))
        assert to_sorted_rows(
            changes.dropna(subset=column), "ra", column
        ) == to_sorted_rows(expected, "ra", SCORE)
    assert changes.where("(mudanca = 'novo') != (merge_action = 'inserted')").isEmpty()

    monkeypatch.setattr(modelling, "fit_forest", None)
    rerun_df = modelling.rescore_after_delivery(spark, small_dir, str(tmp_path))
    assert set(to_sorted_rows(rerun_df, "mudanca")) == {("igual",)}
