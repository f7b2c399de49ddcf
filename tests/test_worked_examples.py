"""Tests against hand-calculated results for small synthetic datasets, derived independently of the SQL."""

import pytest

from cohortwatch.functions.literals import create_small_dataframe
from cohortwatch.operators import (
    cohorts,
    drift,
    explain,
    harmonize,
    labels,
    metrics,
    profile,
    triage,
)
from cohortwatch.operators.explain import Factor
from cohortwatch.operators.labels import RiskRule
from cohortwatch.schema import FLAG, KEY_TYPES, LONG, NUMBER, SCORE, TEXT, build_schema
from cohortwatch.wording import ATTENTION, HIGH_PRIORITY, MONITOR
from tests.support import assert_same_rows, make_df, to_sorted_rows


@pytest.fixture
def table(spark):
    """Return a factory that builds an input DataFrame from equal-length columns.

    Student IDs default to sequential numbers and the year defaults to 2023.
    """

    def build_table(name, **columns):
        rows = [
            dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
        ]
        return make_df(
            spark,
            name,
            [
                {"ra": f"{i:02}", "ano_referencia": 2023} | row
                for i, row in enumerate(rows)
            ],
        )

    return build_table


@pytest.fixture
def five_outcomes(table):
    scores = [0.9, 0.6, 0.6, 0.4, 0.1]
    outcomes = [1, 1, 0, 1, 0]
    tiers = "AABBB"
    return table(
        "scored_students", score_risco=scores, target_risco=outcomes, pedra=tiers
    )


@pytest.mark.parametrize(
    ("stored", "statuses"),
    [
        (None, [MONITOR, ATTENTION, ATTENTION, HIGH_PRIORITY, HIGH_PRIORITY]),
        (0.6, [MONITOR, MONITOR, ATTENTION, ATTENTION, HIGH_PRIORITY]),
    ],
)
def test_status_thresholds_are_inclusive(table, stored, statuses):
    scored_df = table(
        "scored_students",
        score_risco=[0.39, 0.4, 0.69, 0.7, 0.8],
        threshold_modelo=[stored] * 5,
    )
    actual = sorted(
        triage.with_status(scored_df).select(SCORE, "situacao", FLAG).collect()
    )
    assert [row[1:] for row in actual] == [
        (status, int(status != MONITOR)) for status in statuses
    ]


@pytest.mark.parametrize(("students", "listed"), [(20, 3), (21, 4)])
def test_top_risk_percent_rounds_up_and_breaks_ties_by_key(table, students, listed):
    watchlist_df = triage.top_risk_percent(
        table("scored_students", score_risco=[0.5] * (students - 1) + [0.9])
    )
    assert (
        to_sorted_rows(watchlist_df, "posicao", "ra")
        == [(1, f"{students - 1}"), (2, "00"), (3, "01"), (4, "02")][:listed]
    )


def test_lookup_requires_exact_label_and_year(table):
    scored_df = triage.with_status(
        table("scored_students", nome=["Ana", None], score_risco=[0.8, 0.1])
    )
    student_labels = ["00 | Ana", "00 | Ana", "00 | ana", "01 | sem nome", "00 | Ana"]
    years = [2023] * 4 + [2022]
    requests_df = table(
        "lookup_requests",
        request_id=[1, 1, 2, 3, 4],
        aluno_label=student_labels,
        ano_referencia=years,
    )
    actual = to_sorted_rows(
        triage.lookup_requested_students(requests_df, scored_df),
        "request_id",
        "encontrado",
        "situacao",
    )
    assert actual == [
        (1, True, HIGH_PRIORITY),
        (2, False, None),
        (3, True, MONITOR),
        (4, False, None),
    ]


def test_factors_rank_by_contribution_and_attention_cards_sort_first(table):
    student_df = table("scored_students", ida=[4], ieg=[10], ips=[None], defasagem=[1])
    factors = [
        Factor("defasagem", 0.0, 1.0, 0.05),
        *[Factor(name, 7.0, 2.0, 0.16) for name in ("ida", "ips")],
    ]
    factors.append(Factor("ieg", 6.0, 1.0, 0.09))
    contributions = to_sorted_rows(
        explain.top_factors(student_df, factors),
        "posicao",
        "feature",
        "contribuicao_proxy",
    )
    assert_same_rows(
        contributions,
        [(1, "ieg", 0.36), (2, "ida", 0.24), (3, "defasagem", 0.05), (4, "ips", 0.0)],
    )
    assert to_sorted_rows(
        explain.factor_cards(student_df, factors),
        "posicao",
        "classe",
        "diferenca",
        "pontos_atencao",
    ) == [
        (1, "attention", "-3.0", 2),
        (2, "attention", "+1.0", 2),
        (3, "neutral", "+0.0", 2),
        (4, "positive", "+4.0", 2),
    ]


def test_classification_report(five_outcomes):
    report_df = metrics.classification_report(
        metrics.unpivot_predictions(five_outcomes)
    ).drop("modelo")
    expected = [
        ("0", 1 / 2, 1 / 2, 1 / 2, 2),
        ("1", 2 / 3, 2 / 3, 2 / 3, 3),
        ("accuracy", 0.6, 0.6, 0.6, 5),
        ("macro avg", 7 / 12, 7 / 12, 7 / 12, 5),
        ("weighted avg", 0.6, 0.6, 0.6, 5),
    ]
    assert_same_rows(to_sorted_rows(report_df), expected)


def test_tied_scores_produce_one_roc_pr_point(five_outcomes):
    curves_df = metrics.compute_roc_pr_curves(
        metrics.unpivot_predictions(five_outcomes)
    )
    expected = [
        (0.9, 0.0, 1 / 3, 1.0),
        (0.6, 0.5, 2 / 3, 2 / 3),
        (0.4, 0.5, 1.0, 3 / 4),
        (0.1, 1.0, 1.0, 3 / 5),
    ]
    assert_same_rows(
        to_sorted_rows(curves_df, "score", "fpr", "recall_risco", "precision_risco"),
        expected,
    )


def test_score_equal_to_threshold_is_flagged(five_outcomes):
    sweep_rows = to_sorted_rows(
        metrics.threshold_sweep(five_outcomes), "threshold", "tp", "fp"
    )
    assert sorted(sweep_rows) == [
        (0.3, 3, 1),
        (0.4, 3, 1),
        (0.5, 2, 1),
        (0.6, 2, 1),
        (0.7, 1, 0),
    ]


@pytest.mark.parametrize(
    ("recall", "chosen"), [(0.8, (0.4, True)), (0.79, (0.5, False))]
)
def test_selected_threshold_meets_minimum_recall_when_possible(spark, recall, chosen):
    column_types = dict.fromkeys(
        ["threshold", "precision_risco", "recall_risco", "f1_risco"], NUMBER
    )
    sweep_rows = [
        (0.3, 0.4, recall, 0.6, 9),
        (0.4, 0.5, recall, 0.6, 8),
        (0.5, 0.7, 0.7, 0.7, 7),
        (0.6, 0.9, 0.6, 0.7, 6),
    ]
    selected_df = metrics.select_threshold(
        create_small_dataframe(
            spark, sweep_rows, build_schema(**column_types, alunos_sinalizados=LONG)
        )
    )
    assert to_sorted_rows(selected_df, "threshold", "recall_atingido") == [chosen]


def test_calibration_and_confusion_matrix_by_group(five_outcomes):
    bins = to_sorted_rows(
        metrics.calibration(metrics.unpivot_predictions(five_outcomes)),
        "faixa",
        "n",
        "taxa_risco",
    )
    assert sorted(bins) == [(2, 1, 0), (5, 1, 100), (7, 2, 50), (10, 1, 100)]
    confusion_df = metrics.confusion_by_group(five_outcomes, ["pedra"], 0.5)
    assert to_sorted_rows(confusion_df, "grupo", "tp", "fp", "fn", "tn") == [
        ("A", 2, 0, 0, 0),
        ("B", 0, 1, 1, 1),
    ]


def test_retention_is_null_for_latest_year(table):
    panel_df = table(
        "student_years",
        ra="aabbcd",
        ano_referencia=[2022, 2023, 2022, 2024, 2022, 2022],
    )
    actual = to_sorted_rows(profile.retention(labels.with_next_observation(panel_df)))
    assert actual == [
        (2022, 4, 1, 1, 2, 25.0),
        (2023, 1, 0, 0, 1, 0.0),
        (2024, 1, None, None, None, None),
    ]


def test_risk_reasons_and_rule_sensitivity(table):
    ida = [8, 7, 8, 7.5, 8, 8, 8, 9]
    ian = [5, 5, 5, 5, 5, 7.5, 5, 5]
    panel_df = table(
        "student_years",
        ra="aabbccdd",
        ano_referencia=[2022, 2023] * 4,
        ida=ida,
        ian=ian,
    )
    reasons = to_sorted_rows(
        labels.risk_reasons(panel_df), "queda_ida", "alta_ian", "percentual"
    )
    assert reasons == [(False, False, 50.0), (False, True, 25.0), (True, False, 25.0)]
    sensitivity_df = labels.rule_sensitivity(
        panel_df, [RiskRule(0.7, 0.7), RiskRule(0.5, 5.0), RiskRule(1.5, 5.0)]
    )
    label_changes = sorted(
        to_sorted_rows(
            sensitivity_df, "queda_ida_min", "registros", "taxa_risco", "entram", "saem"
        )
    )
    assert label_changes == [
        (0.5, 4, 50.0, 1, 1),
        (0.7, 4, 50.0, 0, 0),
        (1.5, 4, 0.0, 0, 2),
    ]


def test_reports_rejected_sheets_unparseable_numbers_and_source_conflicts(table):
    sheets_df = table(
        "sheet_rows",
        sheet=["2023", "2023", "2023", "Resumo", "2019", "2024"],
        headers=[["RA", "IDA"]] * 5 + [["Nome", "IDA"]],
        cells=[["a", text] for text in ["7,5", "sete", "7.5", "1", "1", "1"]],
    )
    assert to_sorted_rows(
        harmonize.refused_sheets(sheets_df), "sheet", "reason", "linhas"
    ) == [
        ("2019", "no known layout for the year", 1),
        ("2024", "no ra header", 1),
        ("Resumo", "no year in the sheet name", 1),
    ]
    assert to_sorted_rows(harmonize.count_unparseable_numbers(sheets_df)) == [
        (2023, "ida", 3, 2, 1)
    ]
    primary_df, secondary_df = (
        table("student_years", ida=values)
        for values in ([1, 2, None, 4], [1, 3, 5, None])
    )
    assert to_sorted_rows(
        harmonize.source_conflicts(primary_df, secondary_df).filter("coluna = 'ida'")
    ) == [("ida", 1, 1, 1)]


def test_cohort_distributions_linear_fits_and_yearly_trend(table):
    panel_df = table(
        "student_years",
        ian=[4, 4, 4.1, 6, 10],
        ipp=[1, 2, 3, 4, 10],
        ieg=range(5),
        ida=[1, 3, 5, 7, 9],
    )
    bands = to_sorted_rows(
        cohorts.band_distribution(panel_df), cohorts.BAND, "alunos", "predominante"
    )
    assert bands == [
        ("Adequada", 1, False),
        ("Moderada", 2, False),
        ("Severa", 2, True),
    ]
    assert to_sorted_rows(cohorts.box_stats(panel_df, "ano_referencia", "ipp")) == [
        (2023, 5, 2, 3, 4, 1, 4, 1)
    ]
    assert_same_rows(
        to_sorted_rows(cohorts.linear_fits(panel_df, "ieg", ["ida"])),
        [("ida", 5, 2.0, 1.0)],
    )
    assert to_sorted_rows(
        cohorts.filter_below_yearly_quantile(panel_df, "ieg", 0.25, "cut"), "ra", "cut"
    ) == [("00", 1.0)]
    multi_year_df = table(
        "student_years", ano_referencia=[2022, 2022, 2023, 2024], ida=[4, 6, 8, None]
    )
    assert to_sorted_rows(
        cohorts.yearly_trend(multi_year_df, ["ida"]), "media", "variacao_periodo"
    ) == [(5, 3), (8, 3)]


def test_cohort_profiles_risk_segments_tier_trend_and_class_means(table):
    gold_df = table(
        "scored_students",
        ida=[1, 2, 3, 4],
        inde=[2, 4, 6, 8],
        target_risco=[1, 1, 0, 0],
        pedra="AAAB",
    )
    profiles_df = cohorts.median_split_profiles(gold_df, ["ida"], min_rows=2)
    assert to_sorted_rows(profiles_df) == [
        (1, "IDA_Alto", 7, 2),
        (2, "IDA_Baixo", 3, 2),
    ]
    segments_df = cohorts.risk_segments(gold_df, ["ida"], min_rows=1, limit=3)
    ranked_segments = to_sorted_rows(segments_df, "posicao", "segmento", "risco_medio")
    assert ranked_segments == [(1, "IDA_Q1", 100), (2, "IDA_Q2", 100), (3, "IDA_Q3", 0)]
    assert_same_rows(
        to_sorted_rows(cohorts.tier_trend(gold_df)),
        [(2023, "A", 4.0, 200 / 3, 3), (2023, "B", 8.0, 0.0, 1)],
    )
    assert to_sorted_rows(cohorts.compare_class_means(gold_df, ["ida"])) == [
        ("ida", 2, 2, 3.5, 1.5, -2)
    ]


def test_drift_for_numeric_feature_renamed_category_and_all_null_feature(table):
    targets = [0, 1, 0, 1, None, None]
    scored_df = table(
        "scored_students",
        target_risco=targets,
        ida=[1, 2, 3, 4, 3.5, 9],
        pedra=[*"AAAB", "a", "B"],
    )
    counts_df = drift.value_counts(scored_df, ["ida", "ipp"], ["pedra"])
    assert to_sorted_rows(
        drift.compute_drift_distances(counts_df, ["ida", "ipp"], ["pedra"])
    ) == [
        ("ida", "numerica", 4, 2, 0.75, 1),
        ("ipp", "numerica", 0, 0, None, None),
        ("pedra", "categorica", 4, 2, 0.75, 1),
    ]
    assert to_sorted_rows(drift.find_unmatched_categories(counts_df)) == [
        ("pedra", "A", 3, 0),
        ("pedra", "a", 0, 1),
    ]


def test_status_changes_compare_statuses_and_not_scores(spark):
    schema = build_schema(**KEY_TYPES, nome=TEXT, merge_action=TEXT, score_risco=NUMBER)
    merge_actions = ["kept", "inserted", "replaced", "replaced", "replaced"]
    merged_df = create_small_dataframe(
        spark,
        [(ra, 2024, None, action, 0.5) for ra, action in zip("abcde", merge_actions)],
        schema,
    )
    previous_df = create_small_dataframe(
        spark,
        [(ra, 2024, None, None, score) for ra, score in zip("cde", [0.39, 0.4, 0.7])],
        schema,
    )
    assert to_sorted_rows(
        triage.status_changes(merged_df, previous_df),
        "ra",
        "score_antes",
        "situacao_antes",
        "mudanca",
    ) == [
        ("a", 0.5, ATTENTION, "igual"),
        ("b", None, None, "novo"),
        ("c", 0.39, MONITOR, "subiu"),
        ("d", 0.4, ATTENTION, "igual"),
        ("e", 0.7, HIGH_PRIORITY, "desceu"),
    ]
