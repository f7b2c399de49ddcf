"""Single-pass, fixed-memory approximations for monitoring where exact results are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.parsing import parse_date
from cohortwatch.operators.quantiles import QUARTILES
from cohortwatch.operators.reshape import explode_records, count_values
from cohortwatch.schema import YEAR

# Maximum rank error of an approximate quantile, as a fraction of the row count.
RANK_ERROR = 0.001

# Distinct counts are exact up to 2**15 students and have a standard error of 0.6% above that.
DISTINCT_SKETCH_BITS = 15


def yearly_quartiles(
    panel: DataFrame, columns: Sequence[str], rank_error: float = RANK_ERROR
) -> DataFrame:
    """Return each column's approximate quartiles and exact non-null count, per year and in ``total``."""
    column_stats = [
        {
            "indicador": F.lit(name),
            "n": F.count(name),
            "at": F.percentile_approx(
                name, list(QUARTILES.values()), math.ceil(1 / rank_error)
            ),
        }
        for name in columns
    ]
    exploded = panel.withColumn(
        "periodo", F.explode(F.array(F.col(YEAR).cast("string"), F.lit("total")))
    )
    quartile_cols = [
        F.get("at", index).alias(name) for index, name in enumerate(QUARTILES)
    ]
    period_stats = (
        exploded.groupBy("periodo")
        .agg(explode_records(column_stats))
        .filter(F.col("n") > 0)
    )
    return period_stats.select("indicador", "periodo", "n", *quartile_cols)


def students_reached(attendance: DataFrame, lessons: DataFrame) -> DataFrame:
    """Count attendance records and estimate distinct students per lesson month, per year and in ``total``.

    Sketches are built once per month, then merged for the years and the total. A theta sketch
    keeps the smallest hashes of the ids, so estimates are unaffected by row order or duplicates.
    """
    month = F.substring(parse_date("data_aula").cast("string"), 1, 7)
    lesson_counts = count_values(
        lessons.withColumn("month", month), ["id_diario_aula"], "month", "listings"
    )
    monthly_sketches = (
        attendance.join(lesson_counts, "id_diario_aula")
        .groupBy("month")
        .agg(
            F.sum("listings").alias("records"),
            F.theta_sketch_agg("id_aluno", DISTINCT_SKETCH_BITS).alias("ids"),
        )
    )
    periods = F.explode(F.array("month", F.substring("month", 1, 4), F.lit("total")))
    return (
        monthly_sketches.withColumn("periodo", periods)
        .groupBy("periodo")
        .agg(
            F.sum("records").alias("registros"),
            F.theta_sketch_estimate(
                F.theta_union_agg("ids", DISTINCT_SKETCH_BITS)
            ).alias("alunos_estimados"),
        )
    )
