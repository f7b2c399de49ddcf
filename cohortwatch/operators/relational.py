"""Attendance and grade features per student and year, from the six school-system exports.

The exports have no key constraints, so every join is many-to-many and each match counts. To avoid join
fan-out, duplicates are counted first and applied as weights. Facts are pre-aggregated by school id and
year before joining the student table, so a skewed id contributes only a few rows to the join.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.parsing import parse_date, parse_number, parse_whole_number
from cohortwatch.functions.stats import sum_or_zero
from cohortwatch.functions.text import strip, student_key
from cohortwatch.operators.joins import lookup_join
from cohortwatch.operators.reshape import (
    drop_null_rows,
    count_values,
    union_by_name,
    with_percent_of_total,
)
from cohortwatch.schema import KEY, STUDENT, YEAR

Exports = Mapping[str, DataFrame]

ATTENDANCE_FEATURES = ["freq_registros", "freq_tx_presenca", "freq_tx_falta"]
TERM_GRADE_FEATURES = ["fase_nota_media", "fase_faltas_total", "fase_aulas_total"]
FINAL_GRADE_FEATURES = [
    "hist_nota_final_media",
    "hist_faltas_anual_media",
    "hist_disciplinas",
]
RELATIONAL_FEATURES = ATTENDANCE_FEATURES + TERM_GRADE_FEATURES + FINAL_GRADE_FEATURES

ATTENDANCE_COUNT_COLUMNS = ["records", "marked", "present", "absent"]

_ENROLMENT_KEY = ["id_aluno", "id_turma"]


def student_keys(students: DataFrame) -> DataFrame:
    """Return the distinct pairs of school id and panel key. The mapping can be many-to-many."""
    valid_students = drop_null_rows(students, ["id_aluno", "nome_aluno"])
    return valid_students.select(
        "id_aluno", student_key("nome_aluno").alias(STUDENT)
    ).distinct()


def lesson_years(lessons: DataFrame) -> DataFrame:
    """Count the rows with a valid date per lesson and year, as ``listings``."""
    lessons_with_year = lessons.withColumn(YEAR, F.year(parse_date("data_aula")))
    return count_values(lessons_with_year, ["id_diario_aula"], YEAR, "listings")


def aggregate_attendance(attendance: DataFrame, lesson_counts: DataFrame) -> DataFrame:
    """Count total, marked (non-null status), present and absent records per school id and lesson year.

    ``lesson_counts`` comes from ``lesson_years``. Present is ``P`` and absent is anything starting
    with ``F``, case-insensitively; other codes count as neither.
    """
    raw_status = F.col("st_presenca_falta")
    # Skip normalization for a plain P, which covers most records.
    cleaned = attendance.withColumn(
        "status",
        F.when(raw_status == "P", raw_status).otherwise(F.upper(strip(raw_status))),
    )
    status = F.col("status")
    conditions = [
        F.isnotnull("id_diario_frequencia"),
        status.isNotNull(),
        status == "P",
        status.startswith("F"),
    ]
    bits = {name: 1 << index for index, name in enumerate(ATTENDANCE_COUNT_COLUMNS)}
    flags = sum(
        F.when(condition, bit).otherwise(0)
        for condition, bit in zip(conditions, bits.values(), strict=True)
    )
    flagged = cleaned.select("id_diario_aula", "id_aluno", flags.alias("flags"))
    weighted_counts = [
        F.sum(
            F.when(F.col("flags").bitwiseAND(bit) > 0, F.col("listings")).otherwise(0)
        ).alias(name)
        for name, bit in bits.items()
    ]
    # With a shuffle hash join, each task holds only one partition of the lessons. A sort-merge join would sort
    # the much larger attendance side in memory, and a broadcast join would give each task every lesson.
    joined = flagged.join(lesson_counts.hint("shuffle_hash"), "id_diario_aula")
    return joined.groupBy("id_aluno", YEAR).agg(*weighted_counts)


def aggregate_term_grades(
    grades: DataFrame, class_events: DataFrame, once_per_year: bool = False
) -> DataFrame:
    """Sum term grades, absences and lessons per school id and year.

    Term grades have no date, so each counts once for every event of its student and class, in that
    event's year. With ``once_per_year`` it counts once in each year that has an event.
    """
    grade = parse_number("nota_fase")
    measures = {
        "term_grade_sum": F.sum(grade),
        "term_grades": F.count(grade),
        "term_absences": sum_or_zero(parse_number("faltas")),
        "term_lessons": sum_or_zero(parse_number("quant_aulas_dadas")),
    }
    enrolment_totals = grades.groupBy(*_ENROLMENT_KEY).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    events_with_year = class_events.withColumn(
        YEAR, F.year(parse_date("data_ocorrencia"))
    )
    event_counts = count_values(events_with_year, _ENROLMENT_KEY, YEAR, "events")
    weight = F.lit(1) if once_per_year else F.col("events")
    weighted_sums = [F.sum(F.col(name) * weight).alias(name) for name in measures]
    return (
        enrolment_totals.join(event_counts, _ENROLMENT_KEY)
        .groupBy("id_aluno", YEAR)
        .agg(*weighted_sums)
    )


def aggregate_final_grades(history: DataFrame) -> DataFrame:
    """Sum final grades and yearly absences per school id, completion year and block of 64 subject ids.

    Each block's subjects are stored as a bitmap. Unlike distinct counts, bitmaps can be merged exactly
    when a student has multiple ids.
    """
    parsed = history.select(
        "id_aluno",
        F.shiftright("id_disciplina", 6).alias("subject_block"),
        F.expr("coalesce(shiftleft(1L, int(id_disciplina & 63)), 0L)").alias(
            "subjects"
        ),
        parse_whole_number("ano_conclusao").alias(YEAR),
        parse_number("nota_final").alias("grade"),
        parse_number("quantidade_faltas_anual").alias("absences"),
    )
    return (
        parsed.filter(F.isnotnull(YEAR))
        .groupBy("id_aluno", YEAR, "subject_block")
        .agg(
            F.bit_or("subjects").alias("subjects"),
            F.sum("grade").alias("final_grade_sum"),
            F.count("grade").alias("final_grades"),
            F.sum("absences").alias("final_absence_sum"),
            F.count("absences").alias("final_absences"),
        )
    )


def attendance_measures() -> list[Column]:
    """Return aggregate expressions for the record count, presence rate and absence rate from attendance counts."""
    return [
        F.sum("records").alias("freq_registros"),
        _pooled_mean("present", "marked").alias("freq_tx_presenca"),
        _pooled_mean("absent", "marked").alias("freq_tx_falta"),
    ]


def attendance_features(exports: Exports) -> DataFrame:
    """Compute the attendance record count, presence rate and absence rate per student and lesson year."""
    return _aggregate_by_student_year(
        exports, _attendance_totals(exports), attendance_measures()
    )


def term_grade_features(exports: Exports, once_per_year: bool = False) -> DataFrame:
    """Compute the mean term grade, total absences and total lessons per student and class-event year."""
    return _aggregate_by_student_year(
        exports, _term_grade_totals(exports, once_per_year), _term_grade_measures()
    )


def final_grade_features(exports: Exports) -> DataFrame:
    """Compute the mean final grade, mean absences and distinct subject count per student and completion year."""
    partial_aggs = aggregate_final_grades(exports["tb_historico_notas"])
    return _aggregate_by_student_year(exports, partial_aggs, _final_grade_measures())


def relational_features(exports: Exports, once_per_year: bool = False) -> DataFrame:
    """Compute all nine features. An export's three features are null if it has no rows for the student-year.

    The three partial aggregates are unioned and aggregated together, which avoids two outer joins.
    """
    partial_aggs = [
        _attendance_totals(exports),
        _term_grade_totals(exports, once_per_year),
        aggregate_final_grades(exports["tb_historico_notas"]),
    ]
    measures = attendance_measures() + _term_grade_measures() + _final_grade_measures()
    return _aggregate_by_student_year(exports, union_by_name(partial_aggs), measures)


def enrich(panel: DataFrame, features: DataFrame) -> DataFrame:
    """Left join the features to the panel by student and year; unmatched rows get null features."""
    return panel.join(features, KEY, "left")


def loss_audit(exports: Exports) -> DataFrame:
    """Count each fact table's rows that are used in the features or dropped for a missing student, link or year."""

    def build_date_lookup(table: str, join_key: list[str], date_col: str) -> DataFrame:
        return (
            exports[table]
            .groupBy(*join_key)
            .agg(F.bool_or(parse_date(date_col).isNotNull()).alias("dated"))
        )

    lessons = build_date_lookup("tb_diario_aula", ["id_diario_aula"], "data_aula")
    events = build_date_lookup(
        "tb_aluno_turma_historico", _ENROLMENT_KEY, "data_ocorrencia"
    )
    has_year = parse_whole_number("ano_conclusao").isNotNull()
    fact_tables = {
        "tb_diario_frequencia": lookup_join(
            exports["tb_diario_frequencia"], lessons, ["id_diario_aula"]
        ),
        "tb_fase_nota_aluno": lookup_join(
            exports["tb_fase_nota_aluno"], events, _ENROLMENT_KEY
        ),
        "tb_historico_notas": exports["tb_historico_notas"].withColumn(
            "dated", has_year
        ),
    }
    all_facts = union_by_name(
        df.withColumn("table_name", F.lit(name)) for name, df in fact_tables.items()
    )
    counts = all_facts.groupBy("table_name", "id_aluno", "dated").count()
    valid_students = drop_null_rows(exports["tb_aluno"], ["id_aluno", "nome_aluno"])
    known_ids = (
        valid_students.select("id_aluno").distinct().withColumn("known", F.lit(True))
    )
    outcome = (
        F.when(F.isnull("known"), "no_student")
        .when(F.isnull("dated"), "no_link")
        .when(F.col("dated"), "used")
        .otherwise("no_year")
    )
    by_outcome = counts.join(known_ids, "id_aluno", "left").groupBy(
        "table_name", outcome.alias("outcome")
    )
    return with_percent_of_total(
        by_outcome.agg(F.sum("count").alias("linhas")), "linhas", ["table_name"]
    )


def _attendance_totals(exports: Exports) -> DataFrame:
    return aggregate_attendance(
        exports["tb_diario_frequencia"], lesson_years(exports["tb_diario_aula"])
    )


def _term_grade_totals(exports: Exports, once_per_year: bool) -> DataFrame:
    class_events = exports["tb_aluno_turma_historico"]
    return aggregate_term_grades(
        exports["tb_fase_nota_aluno"], class_events, once_per_year
    )


def _aggregate_by_student_year(
    exports: Exports, partial_aggs: DataFrame, measures: list[Column]
) -> DataFrame:
    # With a broadcast join, one task would hold every student and sum a whole export's aggregates into wide rows.
    joined = partial_aggs.join(
        student_keys(exports["tb_aluno"]).hint("shuffle_hash"), "id_aluno"
    )
    if "subjects" in partial_aggs.columns:
        sum_cols = partial_aggs.drop(
            "id_aluno", YEAR, "subject_block", "subjects"
        ).columns
        block_measures = [
            F.bit_or("subjects").alias("subjects"),
            *[F.sum(name).alias(name) for name in sum_cols],
        ]
        joined = joined.groupBy(*KEY, "subject_block").agg(*block_measures)
    return joined.groupBy(*KEY).agg(*measures)


def _pooled_mean(sum_col: str, count_col: str) -> Column:
    return F.try_divide(F.sum(sum_col), F.sum(count_col))


def _term_grade_measures() -> list[Column]:
    return [
        _pooled_mean("term_grade_sum", "term_grades").alias("fase_nota_media"),
        F.sum("term_absences").alias("fase_faltas_total"),
        F.sum("term_lessons").alias("fase_aulas_total"),
    ]


def _final_grade_measures() -> list[Column]:
    return [
        _pooled_mean("final_grade_sum", "final_grades").alias("hist_nota_final_media"),
        _pooled_mean("final_absence_sum", "final_absences").alias(
            "hist_faltas_anual_media"
        ),
        F.sum(F.bit_count("subjects")).alias("hist_disciplinas"),
    ]
