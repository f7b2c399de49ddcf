"""Reports that answer the school network's eleven questions for the analysis years.

Questions about current indicators read the silver panel. Questions about future risk read gold.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.ml.forest import (
    REGRESSION_FOREST,
    ForestSettings,
    compute_regression_importances,
)
from cohortwatch.operators import cohorts, labels, phases
from cohortwatch.operators.ranking import top
from cohortwatch.operators.reshape import drop_null_rows, filter_years
from cohortwatch.runtime import checkpoint
from cohortwatch.schema import INDICATORS, KEY, LABEL
from cohortwatch.sources.inputs import read_panel

QUARTILE_INDICATORS = ["ian", "ida", "ieg", "ips", "ipp", "inde"]
TURNING_POINT_FEATURES = [name for name in [*INDICATORS, "defasagem"] if name != "ipv"]
PROFILE_INDICATORS = ["ida", "ieg", "ips", "ipp"]
CLASS_COMPARISON_COLUMNS = [
    *INDICATORS,
    "defasagem",
    "delta_ida_next",
    "delta_ian_next",
]
SEGMENT_INDICATORS = ["ian", "ida", "ieg"]


def ian_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1: Count students by year and level-adequacy band, and flag each year's largest band."""
    return cohorts.band_distribution(_read_silver(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions 2 and 7: Compute yearly trends in academic performance and the turning-point index."""
    return cohorts.yearly_trend(_read_silver(spark, data_dir), ["ida", "ipv"])


def ida_by_phase_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 2: Average academic performance by phase and year, and flag phases comparable over time."""
    return phases.result_by_year(_read_silver(spark, data_dir))


def phase_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 2: Return yearly academic performance for phases with enough rows to show a trend."""
    return phases.result_series(_read_silver(spark, data_dir))


def engagement_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 3: Correlate engagement, academic performance and the turning-point index."""
    return cohorts.correlation_matrix(
        _read_silver(spark, data_dir), ["ieg", "ida", "ipv"]
    )


def engagement_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 3: Fit linear regressions of academic performance and the turning-point index on engagement."""
    return cohorts.linear_fits(_read_silver(spark, data_dir), "ieg", ["ida", "ipv"])


def iaa_quartile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 4: Compare mean academic performance and engagement across self-assessment quartiles."""
    indicators = ["iaa", "ida", "ieg"]
    means = {f"{name}_media": F.avg(name) for name in indicators}
    return cohorts.quartile_profile(
        drop_null_rows(_read_silver(spark, data_dir), indicators), "iaa", means
    )


def ips_quartile_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 5: Compute the risk rate and subsequent performance change by psychosocial index quartile."""
    return cohorts.quartile_risk(
        checkpoint(_build_gold(spark, data_dir, "ips", "delta_ida_next")), "ips"
    )


def ipp_by_ian_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 6: Average the psycho-pedagogical index by level-adequacy band."""
    return cohorts.band_profile(_read_silver(spark, data_dir), "ipp")


def ipp_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 6: Compute box plot statistics for the psycho-pedagogical index by level-adequacy band."""
    return cohorts.box_stats(
        cohorts.with_adequacy_band(_read_silver(spark, data_dir)), cohorts.BAND, "ipp"
    )


def ipv_driver_importances(
    spark: SparkSession, data_dir: str, forest: ForestSettings = REGRESSION_FOREST
) -> DataFrame:
    """Question 7: Rank predictors of the turning-point index by random forest feature importance."""
    importances = compute_regression_importances(
        _read_silver(spark, data_dir), "ipv", TURNING_POINT_FEATURES, forest
    )
    ranked = top(
        importances, [F.desc("importancia"), "feature"], len(TURNING_POINT_FEATURES)
    )
    return ranked.withColumn("top_3", F.col("posicao") <= 3)


def median_split_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 8: Rank high/low combinations of four indicators by mean overall index."""
    return cohorts.median_split_profiles(
        _read_silver(spark, data_dir), PROFILE_INDICATORS
    )


def risk_class_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 9: Rank indicators by the difference in means between at-risk and other students."""
    return cohorts.rank_class_mean_differences(
        _build_gold(spark, data_dir, *CLASS_COMPARISON_COLUMNS),
        CLASS_COMPARISON_COLUMNS,
    )


def tier_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 10: Compute the mean overall index and risk rate by tier and year."""
    return cohorts.tier_trend(_build_gold(spark, data_dir, "pedra", "inde"))


def risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 11: Return the ten adequacy/performance/engagement segments with the highest observed risk."""
    gold = checkpoint(_build_gold(spark, data_dir, *SEGMENT_INDICATORS, "inde"))
    return cohorts.risk_segments(gold, SEGMENT_INDICATORS)


def indicator_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student-year's equal-frequency quartile for six indicators, in long format."""
    return cohorts.unpivot_with_quartiles(
        _read_silver(spark, data_dir), QUARTILE_INDICATORS, keep=KEY
    )


def low_engagement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students who need follow-up because their engagement is below the year's 25th percentile."""
    output_columns = [*KEY, "nome", "turma", "ieg"]
    alerts = cohorts.filter_below_yearly_quantile(
        read_panel(spark, data_dir), "ieg", 0.25, "ieg_p25"
    )
    return alerts.select(*output_columns, "ieg_p25")


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_years(read_panel(spark, data_dir))


def _build_gold(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Build gold with only the key, label and given columns to avoid computing unused medians."""
    labelled = labels.labelled_rows(read_panel(spark, data_dir)).select(
        *KEY, LABEL, *columns
    )
    return filter_years(labels.build_gold_from_labelled(labelled))
