"""Data quality reports for the stored panel. Review these before relying on downstream analyses."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.operators import harmonize, labels, phases, profile, sketches
from cohortwatch.operators.labels import DEFAULT_RULE, RiskRule
from cohortwatch.operators.reshape import filter_years
from cohortwatch.schema import INDICATORS, KEY, LABEL_INPUTS, TRAINING_YEARS
from cohortwatch.sources.inputs import read_input, read_panel


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 panel columns with the most missing values."""
    return profile.null_profile(read_panel(spark, data_dir, required=()))


def label_input_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per year for the three inputs to the risk label."""
    return profile.nulls_by_year(read_panel(spark, data_dir), LABEL_INPUTS)


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows on the student-year key in the raw sheets, silver and gold for the analysis years."""
    panel = read_panel(spark, data_dir)
    datasets = {
        "sheets": harmonize.sheet_records(read_input(spark, data_dir, "sheet_rows")),
        "silver_eda": panel,
        "gold_eda": labels.labelled_rows(panel),
    }
    return profile.key_audit({name: filter_years(df) for name, df in datasets.items()})


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the size, years and category cardinality of silver and gold for the analysis years."""
    return profile.overview(
        filter_years(labels.with_risk_label(read_panel(spark, data_dir)))
    )


def layer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare silver and gold coverage per year, with the observed risk rate and the year's role in modelling."""
    return profile.layer_coverage(labels.with_risk_label(read_panel(spark, data_dir)))


def risk_rate(
    spark: SparkSession, data_dir: str, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Report row count, class balance and observed risk rate for the training years, per year and overall."""
    labelled = labels.labelled_rows(read_panel(spark, data_dir), rule)
    return profile.risk_rate(filter_years(labelled, TRAINING_YEARS))


def risk_reasons(
    spark: SparkSession, data_dir: str, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Report how often each combination of the risk label's three conditions occurs per year."""
    return labels.risk_reasons(read_panel(spark, data_dir), rule)


def risk_rule_sensitivity(
    spark: SparkSession,
    data_dir: str,
    ida_falls: Sequence[float] = (0.5, 0.7, 1.0, 1.5),
    ian_rises: Sequence[float] = (0.7, 5.0),
) -> DataFrame:
    """Report how each pair of IDA and IAN thresholds changes the yearly risk rate and how many labels it flips."""
    rules = [
        RiskRule(*thresholds)
        for thresholds in dict.fromkeys(product(ida_falls, ian_rises))
    ]
    return labels.rule_sensitivity(read_panel(spark, data_dir), rules)


def student_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report student retention per year. Students who leave get no label, so the models cannot learn from them."""
    return profile.retention(labels.with_next_observation(read_panel(spark, data_dir)))


def approx_indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of every indicator, per year and overall, in a single pass."""
    return sketches.yearly_quartiles(
        read_panel(spark, data_dir), [*INDICATORS, "defasagem"]
    )


def decompose_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's phase code into its normalized form, comparable level, class and code type."""
    return phases.with_phase_parts(
        read_panel(spark, data_dir, ["fase"]).select(*KEY, "fase")
    )


def phase_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much cleaning reduces phase code cardinality, per year and overall."""
    return phases.summarize_code_quality(
        filter_years(read_panel(spark, data_dir, ["fase", "ida"]))
    )


def top_phase_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent raw phase codes."""
    raw_codes = filter_years(read_panel(spark, data_dir, ["fase"])).withColumnRenamed(
        "fase", "fase_original"
    )
    return profile.top_values(raw_codes, "fase_original")


def phase_values_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw phase codes per year to show naming drift."""
    return profile.values_by_year(
        filter_years(read_panel(spark, data_dir, ["fase"])), "fase"
    )


def phase_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate raw phase codes, cleaned levels and code types by year."""
    return phases.count_codes_by_year(
        filter_years(read_panel(spark, data_dir, ["fase"]))
    )


def phase_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each normalized phase code was classified, with its row count and the years it appears in."""
    return phases.mapping_audit(filter_years(read_panel(spark, data_dir, ["fase"])))
