"""Parse and audit the phase code ``fase``, whose format varies by year: ``3.0``, ``FASE 3``, ``ALFA`` or ``3B``.

The audits pre-aggregate by raw code and year, so only the distinct codes are parsed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.functions.stats import listed, percent, sum_or_zero, is_non_constant
from cohortwatch.functions.text import normalize_code
from cohortwatch.operators.reshape import rollup_by_year, drop_null_rows, melt
from cohortwatch.schema import ANALYSIS_YEARS, YEAR

PHASE = "fase_analitica"
PHASE_PARTS = ["fase_norm", PHASE, "turma_extraida", "tipo_categoria_fase"]
UNCLASSIFIED = "OUTROS/NAO_CLASSIFICADO"

# Matches a normalized code, capturing the level (group 1) and an optional class letter (group 2).
_LEVEL_AND_CLASS_PATTERN = r"^(?:FASE)? ?0*(0|[1-9][0-9]*+)(?: ?([A-Z]))? ?\z"


def with_phase_parts(df: DataFrame) -> DataFrame:
    """Add the normalized code, the phase standardized across years, the school class and the code type."""
    raw_code = F.col("fase") if "fase" in df.columns else F.lit(None).cast("string")
    normalized_code = F.col("fase_norm")
    level, letter = (
        F.regexp_extract(normalized_code, _LEVEL_AND_CLASS_PATTERN, group)
        for group in (1, 2)
    )
    parsed_df = df.withColumn("fase_norm", normalize_code(raw_code))
    parsed_df = parsed_df.withColumns({"_level": level, "_letter": letter})

    is_literacy = normalized_code.contains("ALFA")
    has_level = F.col("_level") != ""
    has_class = F.col("_letter") != ""
    phase = (
        F.when(is_literacy, "ALFA")
        .when(has_level, F.concat(F.lit("FASE "), "_level"))
        .otherwise(F.concat(F.lit(f"{UNCLASSIFIED} - "), normalized_code))
    )
    code_type = (
        F.when(normalized_code.isNull(), "NULO")
        .when(is_literacy, "AGRUPAMENTO")
        .when(has_class, "TURMA_MISTURADA_NA_FASE")
        .when(has_level, "FASE_SERIE_CICLO")
        .otherwise(UNCLASSIFIED)
    )
    school_class = F.when(has_class, F.concat("_level", "_letter"))
    phase_exprs = {
        PHASE: phase,
        "turma_extraida": school_class,
        "tipo_categoria_fase": code_type,
    }
    return parsed_df.withColumns(phase_exprs).drop("_level", "_letter")


def summarize_code_quality(panel_df: DataFrame) -> DataFrame:
    """Report distinct raw and standardized code counts and ``fase`` and ``ida`` null rates, per year and overall."""
    code_stats_df = _aggregate_by_code_and_year(panel_df)
    row_count = sum_or_zero("rows")
    return rollup_by_year(
        code_stats_df,
        row_count.alias("registros"),
        F.count_distinct("fase").alias("fases_originais"),
        F.count_distinct(PHASE).alias("fases_padronizadas"),
        percent(sum_or_zero(F.when(F.isnull("fase"), F.col("rows"))), row_count).alias(
            "pct_fase_nula"
        ),
        percent(row_count - F.sum("results"), row_count).alias("pct_ida_nulo"),
    )


def count_codes_by_year(
    panel_df: DataFrame, years: Sequence[int] = ANALYSIS_YEARS
) -> DataFrame:
    """Count rows per year for each raw code, standardized phase and code type."""
    dimensions = ["fase_original", PHASE, "tipo_categoria_fase"]
    code_stats_df = _aggregate_by_code_and_year(panel_df).withColumnRenamed(
        "fase", "fase_original"
    )
    categories_df = melt(
        code_stats_df, dimensions, [YEAR, "rows"], "dimensao", "categoria"
    )
    categories_df = categories_df.fillna({"categoria": "NULO"})
    yearly_counts = [_sum_for_year(year, "rows").alias(f"n_{year}") for year in years]
    return categories_df.groupBy("dimensao", "categoria").agg(
        *yearly_counts, F.sum("rows").alias("total")
    )


def mapping_audit(panel_df: DataFrame) -> DataFrame:
    """Report each normalized code's classification, its row count and the years it appears in."""
    grouped = _aggregate_by_code_and_year(panel_df).groupBy(
        "tipo_categoria_fase", "fase_norm", PHASE, "turma_extraida"
    )
    return grouped.agg(F.sum("rows").alias("registros"), listed(YEAR).alias("anos"))


def result_by_year(
    panel_df: DataFrame, years: Sequence[int] = ANALYSIS_YEARS
) -> DataFrame:
    """Compute the mean academic result (``ida``) and row count per phase, pivoted by year.

    A phase is comparable over time if it has results in at least two years.
    """
    yearly_means = [
        F.try_divide(
            _sum_for_year(year, "result_sum"), _sum_for_year(year, "rows")
        ).alias(f"ida_{year}")
        for year in years
    ]
    yearly_counts = [_sum_for_year(year, "rows").alias(f"n_{year}") for year in years]
    code_stats_df = _aggregate_by_code_and_year(
        drop_null_rows(panel_df, ["fase", "ida"])
    )
    return code_stats_df.groupBy(PHASE).agg(
        *yearly_means, *yearly_counts, is_non_constant(YEAR).alias("comparavel")
    )


def result_series(panel_df: DataFrame, min_count: int = 10) -> DataFrame:
    """Compute the yearly mean ``ida`` for phases with at least ``min_count`` results across all years."""
    code_stats_df = _aggregate_by_code_and_year(
        drop_null_rows(panel_df, ["fase", "ida"])
    )
    return (
        code_stats_df.groupBy(PHASE, YEAR)
        .agg(
            (F.sum("result_sum") / F.sum("rows")).alias("ida_medio"),
            F.sum("rows").alias("qtd_registros"),
        )
        .withColumn(
            "volume_total", F.sum("qtd_registros").over(Window.partitionBy(PHASE))
        )
        .filter(F.col("volume_total") >= min_count)
    )


def _aggregate_by_code_and_year(panel_df: DataFrame) -> DataFrame:
    """Compute the row count and ``ida`` count and sum per raw code and year, then add the parsed phase columns."""
    agg_exprs = (
        F.count("*").alias("rows"),
        F.count("ida").alias("results"),
        F.sum("ida").alias("result_sum"),
    )
    return with_phase_parts(panel_df.groupBy("fase", YEAR).agg(*agg_exprs))


def _sum_for_year(year: int, column: str) -> Column:
    return sum_or_zero(F.when(F.col(YEAR) == year, F.col(column)))
