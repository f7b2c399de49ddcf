"""Cohort analysis: indicator correlations, yearly trends and associations with future risk."""

from collections.abc import Mapping, Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.functions.stats import (
    assign_band,
    correlation,
    percent,
    is_non_constant,
)
from cohortwatch.operators.joins import broadcast_if_small
from cohortwatch.operators.quantiles import (
    QUARTILES,
    medians,
    quantiles,
    with_rank_buckets,
)
from cohortwatch.operators.ranking import top
from cohortwatch.operators.reshape import (
    explode_records,
    drop_null_rows,
    melt,
    with_placeholder_rows,
)
from cohortwatch.schema import LABEL, YEAR

# Level-adequacy bands, worst first, mapped to their inclusive upper bound on ian.
ADEQUACY_BANDS = {"Severa": 4.0, "Moderada": 6.0, "Adequada": float("inf")}
BAND = "faixa_ian"

WHISKER_IQR_MULTIPLIER = 1.5


def risk_percent() -> Column:
    """Return an aggregate expression for the percentage of rows labelled at risk."""
    return F.avg(LABEL) * 100


def with_adequacy_band(df: DataFrame) -> DataFrame:
    """Add the level-adequacy band column, which is null when ``ian`` is null."""
    return df.withColumn(BAND, assign_band("ian", ADEQUACY_BANDS))


def band_distribution(panel: DataFrame) -> DataFrame:
    """Compute each adequacy band's count and percentage per year. Ties for the dominant band go to the worse one."""
    counts = F.array(*[F.count_if(F.col(BAND) == name) for name in ADEQUACY_BANDS])
    yearly_counts = (
        with_adequacy_band(panel)
        .groupBy(YEAR)
        .agg(counts.alias("counts"), F.count(BAND).alias("banded"))
    )
    band_counts = yearly_counts.select(
        "*", F.posexplode("counts").alias("position", "alunos")
    )
    is_largest = (
        F.array_position("counts", F.array_max("counts")) == F.col("position") + 1
    )
    return band_counts.select(
        YEAR,
        F.get(F.lit(list(ADEQUACY_BANDS)), "position").alias(BAND),
        "alunos",
        percent("alunos", "banded").alias("percentual"),
        (is_largest & (F.col("banded") > 0)).alias("predominante"),
    )


def band_profile(panel: DataFrame, indicator: str) -> DataFrame:
    """Compute mean adequacy and mean ``indicator`` per adequacy band, including empty bands."""
    banded_df = with_adequacy_band(
        drop_null_rows(panel.select("ian", indicator), ["ian", indicator])
    )
    means = [F.avg(name).alias(f"{name}_medio") for name in ("ian", indicator)]
    return (
        with_placeholder_rows(banded_df, BAND, ADEQUACY_BANDS)
        .groupBy(BAND)
        .agg(*means, F.count("ian").alias("n"))
    )


def box_stats(df: DataFrame, group_col: str, column: str) -> DataFrame:
    """Compute box plot statistics per group: exact quartiles, whiskers and the outlier count."""
    non_null_df = drop_null_rows(df.select(group_col, column), [group_col, column])
    quartiles = broadcast_if_small(
        quantiles(non_null_df, [group_col], column, QUARTILES)
    )
    value = F.col(column)
    fence_offset = (F.col("q3") - F.col("q1")) * WHISKER_IQR_MULTIPLIER
    is_inlier = value.between(F.col("q1") - fence_offset, F.col("q3") + fence_offset)
    stats = (
        non_null_df.join(quartiles, group_col)
        .groupBy(group_col, *QUARTILES)
        .agg(
            F.count("*").alias("n"),
            F.min(F.when(is_inlier, value)).alias("bigode_inferior"),
            F.max(F.when(is_inlier, value)).alias("bigode_superior"),
            F.count_if(~is_inlier).alias("outliers"),
        )
    )
    return stats.select(
        group_col, "n", *QUARTILES, "bigode_inferior", "bigode_superior", "outliers"
    )


def filter_below_yearly_quantile(
    panel: DataFrame, column: str, probability: float, cutoff_col: str
) -> DataFrame:
    """Keep rows whose value is strictly below their year's exact quantile, which is added as ``cutoff_col``."""
    cutoffs = broadcast_if_small(
        quantiles(panel, [YEAR], column, {cutoff_col: probability})
    )
    return panel.join(cutoffs, YEAR).filter(F.col(column) < F.col(cutoff_col))


def yearly_trend(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's yearly mean and its change between the first and last years with data."""
    long_df = drop_null_rows(melt(panel, columns, keep=[YEAR]), ["valor"])
    means = long_df.groupBy("indicador", YEAR).agg(
        F.count("*").alias("n"), F.avg("valor").alias("media")
    )
    indicator_window = Window.partitionBy("indicador")
    change = F.max_by("media", YEAR).over(indicator_window) - F.min_by(
        "media", YEAR
    ).over(indicator_window)
    return means.withColumn("variacao_periodo", change)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of ``columns``, dropping rows where any is null."""
    correlations = {
        (name, name): F.when(is_non_constant(name), 1.0) for name in columns
    }
    for left, right in combinations(columns, 2):
        correlations[left, right] = correlations[right, left] = correlation(left, right)
    records = [
        {
            "indicador_a": F.lit(a),
            "indicador_b": F.lit(b),
            "n": F.count("*"),
            "correlacao": correlations[a, b],
        }
        for a, b in product(columns, repeat=2)
    ]
    return drop_null_rows(df, columns).agg(explode_records(records))


def linear_fits(df: DataFrame, predictor: str, outcomes: Sequence[str]) -> DataFrame:
    """Fit a least-squares regression of each outcome on ``predictor``, dropping rows where any of them is null."""
    records = [
        {
            "indicador": F.lit(outcome),
            "n": F.count("*"),
            "inclinacao": F.when(
                is_non_constant(predictor), F.regr_slope(outcome, predictor)
            ),
            "intercepto": F.when(
                is_non_constant(predictor), F.regr_intercept(outcome, predictor)
            ),
        }
        for outcome in outcomes
    ]
    return drop_null_rows(df, [predictor, *outcomes]).agg(explode_records(records))


def quartile_name(column: str) -> Column:
    """Return the label of a row's bucket from ``with_rank_buckets``, such as ``IDA_Q2``."""
    return F.concat(
        F.lit(f"{column.upper()}_Q"), F.col(f"{column}_bucket").cast("string")
    )


def unpivot_with_quartiles(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` to long format, with each value and its equal-frequency quartile."""
    records = [
        {"indicador": F.lit(c), "valor": F.col(c), "faixa": quartile_name(c)}
        for c in columns
    ]
    return with_rank_buckets(df, columns).select(*keep, explode_records(records))


def quartile_profile(
    df: DataFrame, column: str, aggregations: Mapping[str, Column]
) -> DataFrame:
    """Compute ``aggregations`` and the row count per equal-frequency quartile of ``column``."""
    bucketed_df = with_rank_buckets(drop_null_rows(df, [column]), [column])
    return bucketed_df.groupBy(quartile_name(column).alias(f"faixa_{column}")).agg(
        *[expr.alias(name) for name, expr in aggregations.items()],
        F.count("*").alias("n"),
    )


def quartile_risk(gold_df: DataFrame, column: str) -> DataFrame:
    """Compute future risk and the mean subsequent change in academic performance per quartile of ``column``."""
    aggregations = {
        "risco_medio": risk_percent(),
        "delta_ida_medio": F.avg("delta_ida_next"),
    }
    return quartile_profile(gold_df, column, aggregations)


def median_split_profiles(
    panel: DataFrame, columns: Sequence[str], min_rows: int = 30, limit: int = 10
) -> DataFrame:
    """Return the top high/low combinations of ``columns`` by mean overall index. High means at least the median."""
    non_null_df = drop_null_rows(panel, [*columns, "inde"])
    column_medians = medians(non_null_df, columns)
    split_labels = [
        F.when(
            F.col(name) >= column_medians.get(name), f"{name.upper()}_Alto"
        ).otherwise(f"{name.upper()}_Baixo")
        for name in columns
    ]
    profiles = non_null_df.groupBy(
        F.concat_ws(" | ", *split_labels).alias("combinacao")
    ).agg(F.avg("inde").alias("inde_medio"), F.count("*").alias("n"))
    return _top_groups_with_min_rows(profiles, "inde_medio", min_rows, limit)


def risk_segments(
    gold_df: DataFrame, columns: Sequence[str], min_rows: int = 40, limit: int = 10
) -> DataFrame:
    """Return the quartile combinations of ``columns`` with the highest observed risk."""
    bucketed_df = with_rank_buckets(gold_df, columns).fillna(
        {f"{name}_bucket": 1 for name in columns}
    )
    segments = bucketed_df.groupBy(
        F.concat_ws(" | ", *map(quartile_name, columns)).alias("segmento")
    ).agg(
        risk_percent().alias("risco_medio"),
        F.avg("inde").alias("inde_medio"),
        F.count("*").alias("n"),
    )
    return _top_groups_with_min_rows(segments, "risco_medio", min_rows, limit)


def tier_trend(gold_df: DataFrame) -> DataFrame:
    """Compute the mean overall index and the percentage at risk per year and tier."""
    return (
        drop_null_rows(gold_df, ["pedra"])
        .groupBy(YEAR, "pedra")
        .agg(
            F.avg("inde").alias("inde_medio"),
            risk_percent().alias("risco_medio"),
            F.count("*").alias("n"),
        )
    )


def compare_class_means(
    labelled_df: DataFrame, columns: Sequence[str], name: str = "indicador"
) -> DataFrame:
    """Compute each column's non-null count and mean per label class, and the difference between the means."""

    def build_class_stats(column: str) -> dict[str, Column]:
        not_at_risk, at_risk = (
            F.when(F.col(LABEL) == label, F.col(column)) for label in (0, 1)
        )
        return {
            name: F.lit(column),
            "n_0": F.count(not_at_risk),
            "n_1": F.count(at_risk),
            "sem_risco_0": F.avg(not_at_risk),
            "com_risco_1": F.avg(at_risk),
            "dif_1_menos_0": F.avg(at_risk) - F.avg(not_at_risk),
        }

    return labelled_df.agg(explode_records(map(build_class_stats, columns)))


def rank_class_mean_differences(
    labelled_df: DataFrame, columns: Sequence[str], top_n: int = 3
) -> DataFrame:
    """Rank the ``compare_class_means`` output by descending difference, flagging the top and bottom ``top_n``."""
    class_means = compare_class_means(labelled_df, columns).drop("n_0", "n_1")
    ranked_df = top(
        class_means, [F.desc_nulls_last("dif_1_menos_0"), "indicador"], len(columns)
    )
    rank = F.col("posicao")
    return ranked_df.withColumns(
        {"top_up": rank <= top_n, "top_down": rank > len(columns) - top_n}
    )


def _top_groups_with_min_rows(
    group_stats: DataFrame, metric_col: str, min_rows: int, limit: int
) -> DataFrame:
    group_col = group_stats.columns[0]
    ranked_df = top(
        group_stats.filter(F.col("n") >= min_rows),
        [F.desc(metric_col), group_col],
        limit,
    )
    return ranked_df.select("posicao", *group_stats.columns)
