"""Tests for harmonisation, validation and labelling against hand-computed results, and for ingestion guarantees."""

import json

import pyarrow.parquet as pq
import pytest

from cohortwatch.errors import InputError
from cohortwatch.operators import harmonize, labels, relational, validate
from cohortwatch.plans import exports, ingestion, panel
from cohortwatch.schema import KEY, PANEL
from cohortwatch.sources.inputs import read_panel
from cohortwatch.sources.layers import Layers
from cohortwatch.sources.store import Table
from tests.support import make_arrow_table, assert_same_table, make_df, to_sorted_rows


def sheet_rows(spark, *rows):
    records = [
        {
            "row_id": row_id,
            "workbook": "w",
            "sheet": sheet,
            "headers": headers,
            "cells": cells,
        }
        for row_id, (sheet, headers, cells) in enumerate(rows)
    ]
    return make_df(spark, "sheet_rows", records)


def compute_labels(
    spark, current_values, later_values, later_year=2023, rule=labels.DEFAULT_RULE
):
    values_by_year = {2022: current_values, later_year: later_values}
    records = [
        {
            "ra": "a",
            "ano_referencia": year,
            **dict(zip(["ida", "ian", "defasagem"], values)),
        }
        for year, values in values_by_year.items()
    ]
    labelled_df = labels.labelled_rows(make_df(spark, "student_years", records), rule)
    return [row.target_risco for row in labelled_df.collect()]


def test_leftmost_matching_column_takes_precedence_even_when_null(spark, at_any_size):
    sheet_df = sheet_rows(
        spark,
        (
            "Ano 2023",
            ["INDE 2023", " Ra", "INDE 23", "Gênero"],
            [None, " RA-1 ", "7", "F"],
        ),
        (
            "Ano 2023",
            ["INDE\n23", None, "RA", "INDE 2023", "IDA"],
            ["7", "x", "RA-2", "8"],
        ),
    )
    actual = to_sorted_rows(
        harmonize.sheet_records(sheet_df), "ra", "inde", "genero", "ida"
    )
    assert actual == [("RA-1", None, "F", None), ("RA-2", 7.0, None, None)]


def test_invalid_sheets_are_rejected_with_reason(spark):
    sheet_df = sheet_rows(
        spark,
        ("Resumo", ["RA"], ["1"]),
        ("2025", ["RA"], ["1"]),
        ("2024", ["Id"], ["1"]),
        ("2024", [], []),
    )
    assert harmonize.sheet_records(sheet_df).isEmpty()
    assert to_sorted_rows(
        harmonize.refused_sheets(sheet_df), "sheet", "reason", "linhas"
    ) == [
        ("2024", "no ra header", 2),
        ("2025", "no known layout for the year", 1),
        ("Resumo", "no year in the sheet name", 1),
    ]


def test_custom_layout_supports_new_year(spark):
    sheet_df = sheet_rows(spark, ("2025", ["Matrícula", "Nota"], ["RA-1", "9"]))
    records_df = harmonize.sheet_records(
        sheet_df, {2025: {"matricula": "ra", "nota": "ida"}}
    )
    assert to_sorted_rows(records_df, *KEY, "ida") == [("RA-1", 2025, 9.0)]


def test_legacy_unpivot_keeps_empty_years_unless_drop_empty_is_set(spark):
    wide_df = make_df(
        spark, "legacy_wide", [{"line_no": 1, "nome": "aluno 7", "ida_2022": "6"}]
    )
    wide_df = wide_df.select("line_no", "nome", "ida_2022")
    expected = [("RA-7", 2020, None), ("RA-7", 2021, None), ("RA-7", 2022, 6.0)]
    assert to_sorted_rows(harmonize.legacy_records(wide_df), *KEY, "ida") == expected
    assert (
        to_sorted_rows(harmonize.legacy_records(wide_df, drop_empty=True), *KEY, "ida")
        == expected[2:]
    )


def test_reconcile_prefers_sheets_without_filling_nulls_from_legacy(spark):
    def make_source(ida, order):
        return make_df(
            spark,
            "student_years",
            [{"ra": "a", "ano_referencia": 2022, "ida": ida, "ian": order}],
        )

    merged = harmonize.reconcile(
        {harmonize.SHEETS: make_source(None, 1), harmonize.LEGACY: make_source(6, 2)},
        ["ian"],
    )
    assert to_sorted_rows(merged, "ida", "source_system") == [(None, "nova_2022_2024")]


def test_validation_uses_inclusive_bounds_and_reports_all_errors(spark):
    records = [
        {
            "ra": "edge",
            "ano_referencia": 2035,
            "iaa": 15,
            "inde": 0,
            "fase": " ",
            "turma": " A\n",
        },
        {"ra": "twice", "ano_referencia": 2022, "inde": 10.01, "idade": 31},
        {"ra": "", "ano_referencia": 2022},
        {"ra": "yearless"},
    ]
    df = make_df(spark, "student_years", records)
    assert to_sorted_rows(validate.filter_valid_rows(df), "ra", "fase", "turma") == [
        ("edge", None, "A")
    ]
    rejects = {row.ra: row for row in validate.rejected_rows(df, []).collect()}
    failed_fields = {ra: row.failed_fields for ra, row in rejects.items()}
    assert failed_fields == {
        "twice": "idade,inde",
        "": "ra",
        "yearless": "ano_referencia",
    }
    assert json.loads(rejects["twice"].errors) == [
        {"field": "idade", "rule": "idade BETWEEN 0 AND 30", "value": "31.0"},
        {"field": "inde", "rule": "inde BETWEEN 0 AND 10", "value": "10.01"},
    ]


@pytest.mark.parametrize(
    ("now", "later", "expected"),
    [
        ((7.0, 5, 0), (6.3, 5, 0), [1]),
        ((5.1, 5, 0), (4.4, 5, 0), [0]),
        ((7, 5, 0), (7, 10, 0), [1]),
        ((7, 5, -1), (7, 5, 0), [1]),
        ((None, None, None), (7, 5, 0), [0]),
        ((7, 5, 0), (None, None, None), []),
    ],
)
def test_risk_label(spark, now, later, expected):
    assert compute_labels(spark, now, later) == expected


def test_labels_span_year_gaps_unless_limited_by_max_gap(spark):
    assert compute_labels(spark, [9], [1], later_year=2024) == [1]
    assert (
        compute_labels(
            spark, [9], [1], later_year=2024, rule=labels.RiskRule(max_gap=1)
        )
        == []
    )


def test_attendance_rates_ignore_null_status(spark):
    attendance_rows = [
        {
            "id_diario_frequencia": 1,
            "id_diario_aula": 1,
            "id_aluno": 1,
            "st_presenca_falta": status,
        }
        for status in ("p", "F", "FJ", "X", None)
    ]
    tables = {
        "tb_aluno": [{"id_aluno": 1, "nome_aluno": "Aluno-1"}] * 2,
        "tb_diario_aula": [{"id_diario_aula": 1, "data_aula": "2023-05-02"}],
        "tb_diario_frequencia": attendance_rows,
    }
    tables = {name: make_df(spark, name, rows) for name, rows in tables.items()}
    assert to_sorted_rows(relational.attendance_features(tables)) == [
        ("RA-1", 2023, 5, 0.25, 0.5)
    ]


def test_term_grade_counts_once_per_class_event_or_once_per_year(spark):
    enrolment = {"id_aluno": 1, "id_turma": 4}
    tables = {
        "tb_aluno": [{"id_aluno": 1, "nome_aluno": "Ana"}],
        "tb_fase_nota_aluno": [{**enrolment, "faltas": "3"}],
        "tb_aluno_turma_historico": [{**enrolment, "data_ocorrencia": "2023-02-01"}]
        * 2,
    }
    tables = {name: make_df(spark, name, rows) for name, rows in tables.items()}
    assert to_sorted_rows(relational.term_grade_features(tables)) == [
        ("Ana", 2023, None, 6.0, 0.0)
    ]
    deduplicated_df = relational.term_grade_features(tables, once_per_year=True)
    assert to_sorted_rows(deduplicated_df) == [("Ana", 2023, None, 3.0, 0.0)]


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (ingestion.normalize_legacy, "legacy_wide", "nome"),
        (panel.build_gold, "student_years", "ian"),
        (panel.next_period_deltas, "student_years", "ano_referencia"),
    ],
)
def test_error_names_missing_column(spark, tmp_path, job, table, column):
    pq.write_table(
        make_arrow_table(table, [{}]).drop_columns(column),
        tmp_path / f"{table}.parquet",
    )
    with pytest.raises(InputError, match=column):
        job(spark, str(tmp_path))


def test_error_names_missing_table(spark, tmp_path):
    with pytest.raises(InputError, match="tb_aluno is absent"):
        exports.relational_features(spark, str(tmp_path))


def test_ingestion_is_idempotent_and_row_counts_reconcile(spark, small_dir, tmp_path):
    gold_df = ingestion.ingest_bronze_to_gold(spark, small_dir, str(tmp_path))
    assert_same_table(
        ingestion.ingest_bronze_to_gold(spark, small_dir, str(tmp_path)), gold_df
    )

    layers = Layers(spark, str(tmp_path))
    stages = {row.stage: row for row in layers.report("stage_counts").read().collect()}
    assert stages["quarantine"].linhas == layers.quarantine.read().count() > 0
    assert (
        stages["silver"].linhas + stages["quarantine"].linhas
        == stages["reconciled"].linhas
    )
    assert stages["gold"].taxa_risco == pytest.approx(
        100 * gold_df.toPandas().target_risco.mean()
    )
    assert (
        Table(spark, layers.path("enriched")).read().where("freq_registros > 0").count()
        > 0
    )
    assert not layers.report("refused_sheets").read().isEmpty()

    panel_df = read_panel(spark, str(tmp_path))
    assert panel_df.schema == PANEL
    assert_same_table(panel_df, ingestion.build_silver(spark, small_dir))


def test_upsert_panel_is_idempotent(spark, small_dir, tmp_path):
    first_df = panel.upsert_panel(spark, small_dir, str(tmp_path))
    rerun_df = panel.upsert_panel(spark, small_dir, str(tmp_path))
    assert_same_table(rerun_df.drop("merge_action"), first_df.drop("merge_action"))
    assert set(to_sorted_rows(first_df, "merge_action")) == {
        ("kept",),
        ("replaced",),
        ("inserted",),
    }
    assert set(to_sorted_rows(rerun_df, "merge_action")) == {("kept",), ("replaced",)}
