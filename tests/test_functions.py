"""Tests that the column functions match plain Python on edge-case strings and numbers."""

import datetime
import math
import random
import re
import sys
import unicodedata

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortwatch.functions import parsing, stats, text
from cohortwatch.functions.literals import create_small_dataframe
from cohortwatch.operators.cohorts import ADEQUACY_BANDS
from cohortwatch.operators.phases import with_phase_parts
from cohortwatch.schema import NUMBER, TEXT, build_schema
from tests.support import spark_settings

SPACES = re.compile(f"[{text.WHITE_SPACE}]+")
EDGE_CASE_TEXTS = st.lists(
    st.text(alphabet=text.WHITE_SPACE + "aZ0.3çÁãªºﬁß½´́３Ω한"), min_size=40
)


def apply_column_function(spark, function, values, data_type=TEXT):
    df = create_small_dataframe(
        spark, [[value] for value in values], build_schema(value=data_type)
    )
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_white_space_matches_unicode_definition():
    information_separators = set("\x1c\x1d\x1e\x1f")
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == spaces - information_separators


@given(EDGE_CASE_TEXTS)
def test_fold_header(spark, headers):
    def normalize(header):
        decomposed = unicodedata.normalize(
            "NFKD", header.strip(text.WHITE_SPACE).lower()
        )
        return SPACES.sub(" ", "".join(filter(str.isascii, decomposed)))

    assert apply_column_function(spark, text.fold_header, [*headers, None]) == [
        *map(normalize, headers),
        None,
    ]


@given(EDGE_CASE_TEXTS)
def test_normalize_code(spark, codes):
    def normalize(code):
        decomposed = unicodedata.normalize("NFKD", code.strip(text.WHITE_SPACE).upper())
        unaccented = "".join(
            char for char in decomposed if unicodedata.category(char)[0] != "M"
        )
        return SPACES.sub(" ", unaccented).removesuffix(".0")

    assert apply_column_function(spark, text.normalize_code, [*codes, None]) == [
        *map(normalize, codes),
        None,
    ]


def test_student_key(spark):
    expected = {
        "ALUNO-12": "RA-12",
        "\xa0aluno_007\n": "RA-007",
        "Aluno 5": "RA-5",
        "aluno5": "RA-5",
        "Aluno 3x": "Aluno 3x",
        "Aluno--3": "Aluno--3",
        "aluno-３": "aluno-３",
        " Maria $1 ": "Maria $1",
        " ": "",
        None: None,
    }
    assert apply_column_function(spark, text.student_key, expected) == list(
        expected.values()
    )


def test_parse_number(spark):
    valid_cases = {
        "7": 7,
        "+1": 1,
        " 7.50\xa0": 7.5,
        ".5": 0.5,
        "7.": 7,
        "1e2": 100,
        "-1E-1": -0.1,
    }
    valid_cases["1e308"] = 1e308
    invalid_inputs = [
        "7,5",
        "NaN",
        "inf",
        "7d",
        "1f",
        "1_0",
        "1 0",
        "0x1p3",
        "",
        ".",
        "e1",
        "1e999",
        "９",
        None,
    ]
    assert apply_column_function(spark, parsing.parse_number, valid_cases) == list(
        valid_cases.values()
    )
    assert apply_column_function(spark, parsing.parse_number, invalid_inputs) == [
        None
    ] * len(invalid_inputs)


@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50))
def test_parse_number_round_trips_finite_doubles(spark, numbers):
    assert (
        apply_column_function(spark, parsing.parse_number, map(repr, numbers))
        == numbers
    )


def test_parse_whole_number(spark):
    expected = {
        "2022": 2022,
        "2022.0": 2022,
        "23": 23,
        "2e3": 2000,
        "2022.5": None,
        "2147483648": None,
    }
    assert apply_column_function(spark, parsing.parse_whole_number, expected) == list(
        expected.values()
    )


def test_parse_date_accepts_only_valid_dates_and_times(spark):
    leap_day = datetime.date(2024, 2, 29)
    assert (
        apply_column_function(
            spark, parsing.parse_date, ["2024-02-29", "\t2024-02-29 23:59:59 "]
        )
        == [leap_day] * 2
    )
    invalid_inputs = ["2023-02-29", "2024-02-29 24:00:00", "2024-02-29 10:00"]
    invalid_inputs += ["2024-2-9", "0000-01-01", "29/02/2024"]
    assert apply_column_function(spark, parsing.parse_date, invalid_inputs) == [
        None
    ] * len(invalid_inputs)
    assert apply_column_function(
        spark, lambda value: parsing.parse_date(value, ["dd/MM/yyyy"]), ["29/02/2024"]
    ) == [leap_day]


def test_year_in_name(spark):
    expected = {
        "Alunos2023": 2023,
        "turma 120 - 2024": 2024,
        "2022 (rev. 2025)": 2022,
        "Resumo": None,
    }
    assert apply_column_function(spark, parsing.year_in_name, expected) == list(
        expected.values()
    )


def test_to_utc_date_ignores_session_time_zone(spark):
    with spark_settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        dates = apply_column_function(
            spark,
            lambda value: parsing.to_utc_date(F.timestamp_seconds(value)),
            [-0.5, 0.0],
            NUMBER,
        )
    assert dates == [datetime.date(1969, 12, 31), datetime.date(1970, 1, 1)]


def test_one_decimal_rounds_exact_binary_value(spark):
    rng = random.Random(0)
    ties = [hundredths / 100 for hundredths in range(-2000, 2000, 5)]
    near_ties = [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (-math.inf, math.inf)
    ]
    numbers = [
        *ties,
        *near_ties,
        *[rng.uniform(-1, 1) * 10 ** rng.randint(-5, 6) for _ in range(2000)],
    ]
    assert apply_column_function(spark, text.one_decimal, numbers, NUMBER) == [
        f"{number:.1f}" for number in numbers
    ]
    assert apply_column_function(spark, text.signed_one_decimal, numbers, NUMBER) == [
        f"{number:+.1f}" for number in numbers
    ]
    assert apply_column_function(spark, text.signed_one_decimal, [-0.0], NUMBER) == [
        "+0.0"
    ]


def test_band_upper_bounds_are_inclusive(spark):
    bands = apply_column_function(
        spark,
        lambda _: stats.assign_band("value", ADEQUACY_BANDS),
        [4.0, 4.01, 6.0, 6.01, None],
        NUMBER,
    )
    assert bands == ["Severa", "Moderada", "Moderada", "Adequada", None]


def test_correlation_is_null_for_constant_column_across_partitions(spark):
    df = spark.range(0, 1003, numPartitions=7).select(
        F.lit(0.1).alias("flat"), "id", -F.col("id") * 0.3
    )
    df = df.toDF("flat", "rising", "falling")
    correlations = df.agg(
        stats.correlation("flat", "rising"), stats.correlation("rising", "falling")
    ).first()
    assert tuple(correlations) == (None, pytest.approx(-1))


def test_phase_parts(spark):
    level = "FASE_SERIE_CICLO"
    mixed = "TURMA_MISTURADA_NA_FASE"
    other = "OUTROS/NAO_CLASSIFICADO"
    expected = [
        ("1.0", "1", "FASE 1", None, level),
        (" fase  01", "FASE 01", "FASE 1", None, level),
        ("Fase ３", "FASE 3", "FASE 3", None, level),
        ("000", "000", "FASE 0", None, level),
        ("3 .0", "3 ", "FASE 3", None, level),
        ("9" * 30, "9" * 30, "FASE " + "9" * 30, None, level),
        ("4 m", "4 M", "FASE 4", "4M", mixed),
        ("02é", "02E", "FASE 2", "2E", mixed),
        ("2ª", "2a", f"{other} - 2a", None, other),
        ("Álfa 2", "ALFA 2", "ALFA", None, "AGRUPAMENTO"),
        ("1AB", "1AB", f"{other} - 1AB", None, other),
        ("1.0.0", "1.0", f"{other} - 1.0", None, other),
        (" ", "", f"{other} - ", None, other),
        (None, None, None, None, "NULO"),
    ]
    phases_df = create_small_dataframe(
        spark, [row[:1] for row in expected], build_schema(fase=TEXT)
    )
    assert [tuple(row) for row in with_phase_parts(phases_df).collect()] == expected
    assert with_phase_parts(spark.range(1)).first().fase_analitica is None
