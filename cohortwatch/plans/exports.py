"""Features and audits built from the six tables exported by the school system."""

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.operators import cohorts, labels, relational, sketches
from cohortwatch.sources.inputs import read_exports, read_input, read_panel


def student_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the school system's student IDs to panel keys derived from manually entered names."""
    return relational.student_keys(read_input(spark, data_dir, "tb_aluno"))


def attendance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attendance record counts and presence and absence rates per student and lesson year."""
    tables = ["tb_aluno", "tb_diario_aula", "tb_diario_frequencia"]
    return relational.attendance_features(read_exports(spark, data_dir, tables))


def phase_grade_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean term grade and total absences and lessons per student and year, using class history dates."""
    tables = ["tb_aluno", "tb_fase_nota_aluno", "tb_aluno_turma_historico"]
    return relational.term_grade_features(read_exports(spark, data_dir, tables))


def grade_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean final grade, mean absences and subject count per student and completion year."""
    return relational.final_grade_features(
        read_exports(spark, data_dir, ["tb_aluno", "tb_historico_notas"])
    )


def relational_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all nine attendance and grade features per student and year."""
    return relational.relational_features(read_exports(spark, data_dir))


def export_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export rows excluded from features due to an unknown student, unmatched join key or unparseable year."""
    return relational.loss_audit(read_exports(spark, data_dir))


def export_feature_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean of each export feature between the two risk classes."""
    labelled_df = labels.labelled_rows(read_panel(spark, data_dir))
    enriched_df = relational.enrich(labelled_df, relational_features(spark, data_dir))
    return cohorts.compare_class_means(
        enriched_df, relational.RELATIONAL_FEATURES, name="feature"
    )


def approx_distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct student count in the attendance log per month, per year and overall."""
    attendance_df = read_input(spark, data_dir, "tb_diario_frequencia")
    return sketches.students_reached(
        attendance_df, read_input(spark, data_dir, "tb_diario_aula")
    )
