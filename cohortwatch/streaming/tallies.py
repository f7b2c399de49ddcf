"""Streaming aggregations: daily data quality counts and per-student attendance."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from cohortwatch.operators import harmonize, relational, validate
from cohortwatch.runtime import run_concurrently, stage
from cohortwatch.schema import KEY, KEY_TYPES, LONG, build_schema
from cohortwatch.sources.inputs import read_input
from cohortwatch.sources.store import CounterTable
from cohortwatch.streaming.job import StreamJob

_DAILY_COUNTS_SCHEMA = build_schema(
    dia=DateType(), linhas=LONG, **dict.fromkeys(validate.OUTCOMES, LONG)
)
_ATTENDANCE_SCHEMA = build_schema(
    **KEY_TYPES, **dict.fromkeys(relational.ATTENDANCE_COUNT_COLUMNS, LONG)
)


class DeliveryQuality(StreamJob):
    """Maintains ``delivery_quality``: rejected, missing-key, invalid and valid sheet row counts by date received."""

    source = "sheet_rows"

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self.days = CounterTable(
            spark, self.layers.path("delivery_quality"), _DAILY_COUNTS_SCHEMA, ["dia"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.append(
            validate.daily_outcomes(harmonize.align_sheets(batch_df)), batch_id
        )

    def result(self) -> DataFrame:
        return self.days.read()


class AttendanceFeatures(StreamJob):
    """Maintains ``attendance_features``. Lessons and students are read once, when the job is created.

    The table stores counts rather than rates, because only counts are additive across micro-batches.
    """

    source = "tb_diario_frequencia"

    def __init__(
        self,
        spark: SparkSession,
        lessons_df: DataFrame,
        students_df: DataFrame,
        out_dir: str | None = None,
    ):
        super().__init__(spark, out_dir)
        self.features = CounterTable(
            spark, self.layers.path("attendance_features"), _ATTENDANCE_SCHEMA, KEY
        )
        self.lesson_years, self.student_keys = run_concurrently(
            spark,
            lambda: stage(relational.lesson_years(lessons_df)),
            lambda: stage(relational.student_keys(students_df)),
        )

    @classmethod
    def create(
        cls, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> Self:
        lessons_df, students_df = (
            read_input(spark, data_dir, name) for name in ("tb_diario_aula", "tb_aluno")
        )
        return cls(spark, lessons_df, students_df, out_dir)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = relational.aggregate_attendance(batch_df, self.lesson_years).join(
            self.student_keys, "id_aluno"
        )
        self.features.append(counts_df, batch_id)

    def result(self) -> DataFrame:
        return self.features.read().groupBy(*KEY).agg(*relational.attendance_measures())


def stream_delivery_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream all of ``sheet_rows`` and return the daily data quality counts."""
    return DeliveryQuality(spark, out_dir).backfill(data_dir)


def stream_attendance_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the whole attendance log and return the attendance features."""
    return AttendanceFeatures.create(spark, data_dir, out_dir).backfill(data_dir)
