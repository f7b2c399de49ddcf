"""Data-quality profiles: missing values, keys, coverage and category spellings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.functions.stats import listed, percent, percent_null, sum_or_zero
from cohortwatch.operators.drift import feature_type, unpivot_features
from cohortwatch.operators.ranking import top
from cohortwatch.operators.reshape import (
    rollup_by_year,
    melt,
    union_by_name,
    with_placeholder_rows,
)
from cohortwatch.schema import KEY, LABEL, SCORING_YEAR, STUDENT, TRAINING_YEARS, YEAR


def null_profile(df: DataFrame, limit: int = 25) -> DataFrame:
    """Return the ``limit`` columns with the most nulls, computed in a single pass."""
    counts = df.agg(
        F.count("*").alias("_rows"), *[F.count(name).alias(name) for name in df.columns]
    )
    null_count = F.col("_rows") - F.col("filled")
    null_stats = melt(counts, df.columns, ["_rows"], "coluna", "filled").select(
        "coluna",
        null_count.alias("nulos"),
        percent(null_count, "_rows").alias("pct_nulos"),
    )
    return top(null_stats, [F.desc("nulos"), "coluna"], limit).select(
        "posicao", *null_stats.columns
    )


def nulls_by_year(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and the null percentage of each of ``columns`` per year."""
    null_percentages = [
        percent_null(name).alias(f"pct_{name}_nulo") for name in columns
    ]
    return df.groupBy(YEAR).agg(F.count("*").alias("registros"), *null_percentages)


def key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows, distinct students and duplicate student-year rows, and list its years."""
    keys = union_by_name(
        df.select(F.lit(name).alias("base"), *KEY) for name, df in tables.items()
    )
    key_counts = keys.groupBy("base", *KEY).count()
    # Use grouping sets to aggregate by student and by year in a single pass.
    subtotals = key_counts.groupingSets(
        [["base", STUDENT], ["base", YEAR]], "base", *KEY
    ).agg(F.sum("count").alias("rows"), F.sum(F.col("count") - 1).alias("surplus"))
    is_year_subtotal = F.isnotnull(YEAR)
    return (
        with_placeholder_rows(subtotals, "base", tables)
        .groupBy("base")
        .agg(
            sum_or_zero(F.when(is_year_subtotal, F.col("rows"))).alias("linhas"),
            F.count(STUDENT).alias("alunos_unicos"),
            sum_or_zero(F.when(is_year_subtotal, F.col("surplus"))).alias(
                "chaves_duplicadas_ra_ano"
            ),
            listed(YEAR).alias("anos"),
        )
    )


def overview(panel_with_labels: DataFrame) -> DataFrame:
    """Summarize the size and years of the panel (silver) and its labelled subset (gold), plus category cardinality."""
    categories = ["fase", "turma", "pedra"]
    segment_cols = [YEAR, "in_gold", *categories]
    # Use grouping sets to aggregate by student and by segment in a single pass.
    subtotals = (
        panel_with_labels.withColumn("in_gold", F.isnotnull(LABEL))
        .groupingSets([[STUDENT], segment_cols], STUDENT, *segment_cols)
        .agg(F.count("*").alias("rows"), F.count(LABEL).alias("labelled"))
    )
    is_segment_subtotal = F.isnotnull("in_gold")
    return subtotals.agg(
        sum_or_zero(F.when(is_segment_subtotal, F.col("rows"))).alias(
            "registros_silver"
        ),
        sum_or_zero(F.when(is_segment_subtotal, F.col("labelled"))).alias(
            "registros_gold"
        ),
        F.count(STUDENT).alias("alunos_unicos_silver"),
        F.count(F.when(F.col("labelled") > 0, F.col(STUDENT))).alias(
            "alunos_unicos_gold"
        ),
        listed(YEAR).alias("anos_silver"),
        listed(F.when(F.col("in_gold"), F.col(YEAR))).alias("anos_gold"),
        *[F.count_distinct(name).alias(f"{name}s_distintas") for name in categories],
    )


def layer_coverage(panel_with_labels: DataFrame) -> DataFrame:
    """Return each year's label coverage, observed risk rate and role in modelling."""
    student_counts = panel_with_labels.groupBy(*KEY).agg(
        F.count("*").alias("rows"),
        F.count(LABEL).alias("labelled"),
        F.sum(LABEL).alias("at_risk"),
    )
    modelling_role = (
        F.when(F.col(YEAR).isin(TRAINING_YEARS), "treino/teste")
        .when(F.col(YEAR) == SCORING_YEAR, "scoring sem target")
        .otherwise("diagnóstico")
    )
    yearly_stats = student_counts.groupBy(YEAR).agg(
        F.sum("rows").alias("registros_silver"),
        F.count(STUDENT).alias("alunos_silver"),
        F.sum("labelled").alias("registros_gold"),
        F.count_if(F.col("labelled") > 0).alias("alunos_gold"),
        percent(F.sum("at_risk"), F.sum("labelled")).alias("taxa_risco"),
        percent(F.sum("labelled"), F.sum("rows")).alias("pct_silver_em_gold"),
    )
    return yearly_stats.withColumn("uso_modelagem", modelling_role)


def retention(panel_with_next: DataFrame) -> DataFrame:
    """Count the students per year who return the next year, return after a gap, or have not returned.

    Outcomes are null for the panel's last year, which has no follow-up data yet.
    """
    year_gap = F.col("ano_next") - F.col(YEAR)
    outcomes = {
        "no_ano_seguinte": F.count_if(year_gap == 1),
        "apos_intervalo": F.count_if(year_gap > 1),
        "sem_retorno": F.count_if(year_gap.isNull()),
        "pct_retencao": percent(F.count_if(year_gap == 1), F.count("*")),
    }
    measures = [measure.alias(name) for name, measure in outcomes.items()]
    yearly_stats = panel_with_next.groupBy(YEAR).agg(
        F.count("*").alias("alunos"), *measures
    )
    has_follow_up = F.col(YEAR) < F.max(YEAR).over(Window.partitionBy())
    return yearly_stats.withColumns(
        {name: F.when(has_follow_up, F.col(name)) for name in outcomes}
    )


def risk_rate(labelled: DataFrame) -> DataFrame:
    """Return row and student counts, class balance and observed risk rate, per year and overall."""
    negative_count, positive_count = (
        F.count_if(F.col(LABEL) == label) for label in (0, 1)
    )
    return rollup_by_year(
        labelled,
        F.count("*").alias("registros"),
        F.count_distinct(STUDENT).alias("alunos"),
        negative_count.alias("sem_risco"),
        positive_count.alias("com_risco"),
        percent(negative_count, F.count("*")).alias("pct_sem_risco"),
        percent(positive_count, F.count("*")).alias("taxa_risco"),
    )


def feature_audit(
    cohorts: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Return each feature's null percentage in labelled and unlabelled rows, and its cardinality in labelled rows."""
    values = unpivot_features(cohorts, numeric, categorical)
    counts = with_placeholder_rows(
        values.groupBy(*values.columns).count(), "feature", [*numeric, *categorical]
    )

    is_training = F.col("training")
    is_null = F.isnull("number") & F.isnull("text")

    def compute_null_percent(in_cohort: Column) -> Column:
        row_count = F.when(in_cohort, F.col("count"))
        return percent(sum_or_zero(F.when(is_null, row_count)), F.sum(row_count))

    return counts.groupBy("feature", feature_type(numeric)).agg(
        compute_null_percent(is_training).alias("pct_nulo_treino"),
        compute_null_percent(~is_training).alias(f"pct_nulo_{SCORING_YEAR}"),
        F.count_if(is_training & ~is_null).alias("n_unicos_treino"),
    )


def top_values(df: DataFrame, column: str, limit: int = 30) -> DataFrame:
    """Return the most frequent raw values of a column, including null."""
    counts = df.groupBy(column).agg(F.count("*").alias("registros"))
    ranked = top(counts, [F.desc("registros"), F.asc_nulls_last(column)], limit)
    return ranked.select("posicao", column, "registros")


def values_by_year(df: DataFrame, column: str) -> DataFrame:
    """Return the sorted distinct values of a categorical column per year.

    Rows are deduplicated first, so the task for each year holds only the list it returns.
    """
    distinct_values = df.select(YEAR, column).distinct()
    yearly_values = distinct_values.groupBy(YEAR).agg(
        F.sort_array(F.collect_list(column)).alias("valores")
    )
    return yearly_values.select(YEAR, F.size("valores").alias("n_valores"), "valores")
