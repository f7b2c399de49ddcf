"""Derive the risk label, which marks students whose results worsen by their next observation."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.errors import require_columns
from cohortwatch.functions.stats import percent
from cohortwatch.operators.quantiles import fill_with_medians
from cohortwatch.operators.reshape import union_by_name, with_percent_of_total
from cohortwatch.schema import (
    GOLD_DROPPED_COLUMNS,
    GOLD_IMPUTED_COLUMNS,
    KEY,
    LABEL,
    LABEL_INPUTS,
    NEXT_VALUES,
    STUDENT,
    YEAR,
)


class RiskRule(NamedTuple):
    """Thresholds that define the risk label.

    A student is at risk if ``ida`` decreases by at least ``ida_fall``, ``ian`` increases by at least
    ``ian_rise``, or ``defasagem`` increases. ``max_gap`` is the maximum number of years until the
    next observation (unlimited by default).
    """

    ida_fall: float = 0.7
    ian_rise: float = 0.7
    max_gap: int | None = None

    def signs(self) -> dict[str, Column]:
        """Return the three risk flags, keyed by name. A null delta evaluates to false.

        Floating-point deltas are not rounded: 7.0 to 6.3 meets a 0.7 threshold, while 5.1 to 4.4 just misses it.
        """
        conditions = {
            "queda_ida": F.col("delta_ida_next") <= -abs(self.ida_fall),
            "alta_ian": F.col("delta_ian_next") >= abs(self.ian_rise),
            "alta_defasagem": F.col("delta_defasagem_next") > 0,
        }
        return {
            name: condition.eqNullSafe(True) for name, condition in conditions.items()
        }

    def label(self) -> Column:
        """Return 1 if any risk flag is set, else 0; null if all next values are null or ``max_gap`` is exceeded."""
        is_at_risk = reduce(Column.__or__, self.signs().values())
        has_next_observation = F.coalesce(*NEXT_VALUES).isNotNull()
        if self.max_gap is not None:
            has_next_observation &= F.col("ano_next") - F.col(YEAR) <= self.max_gap
        return F.when(has_next_observation, is_at_risk.cast("int"))


DEFAULT_RULE = RiskRule()


def with_deltas(rows: DataFrame, measures: Sequence[str] = LABEL_INPUTS) -> DataFrame:
    """Add ``delta_<measure>_next``, the next value minus the current one."""
    return rows.withColumns(
        {f"delta_{name}_next": F.expr(f"{name}_next - {name}") for name in measures}
    )


def with_next_observation(
    panel_df: DataFrame, measures: Sequence[str] = LABEL_INPUTS
) -> DataFrame:
    """Add the year and measures of each student's next observation, and the delta for each measure.

    The panel has one row per student and year, so window partition size is bounded by the number of years.
    """
    require_columns(panel_df.columns, [*KEY, *measures], "the panel")
    student_window = Window.partitionBy(STUDENT).orderBy(YEAR)
    lead_sources = {"ano_next": YEAR} | {f"{name}_next": name for name in measures}
    with_next_df = panel_df.withColumns(
        {
            name: F.lead(source).over(student_window)
            for name, source in lead_sources.items()
        }
    )
    return with_deltas(with_next_df, measures)


def with_risk_label(panel_df: DataFrame, rule: RiskRule = DEFAULT_RULE) -> DataFrame:
    """Add the next-observation columns and the risk label, which is null where it cannot be determined."""
    return with_next_observation(panel_df).withColumn(LABEL, rule.label())


def labelled_rows(panel_df: DataFrame, rule: RiskRule = DEFAULT_RULE) -> DataFrame:
    """Return the panel rows with a non-null label, without imputation."""
    return with_risk_label(panel_df, rule).filter(F.isnotnull(LABEL))


def build_gold_from_labelled(labelled_df: DataFrame) -> DataFrame:
    """Drop the sparse columns and impute the core measures with medians computed over all labelled rows."""
    impute_columns = [
        name for name in GOLD_IMPUTED_COLUMNS if name in labelled_df.columns
    ]
    return fill_with_medians(
        labelled_df.drop("ano_next", *GOLD_DROPPED_COLUMNS), impute_columns
    )


def build_gold_rows(panel_df: DataFrame, rule: RiskRule = DEFAULT_RULE) -> DataFrame:
    """Build the gold modelling table. Labels are computed first, so imputed values never affect them."""
    return build_gold_from_labelled(labelled_rows(panel_df, rule))


def risk_reasons(panel_df: DataFrame, rule: RiskRule = DEFAULT_RULE) -> DataFrame:
    """Count labelled rows per year and combination of risk flags, with their percentage of the yearly total."""
    risk_flags = rule.signs()
    labelled_df = labelled_rows(panel_df, rule).withColumns(risk_flags)
    return with_percent_of_total(
        labelled_df.groupBy(YEAR, *risk_flags).agg(F.count("*").alias("registros")),
        "registros",
        [YEAR],
    )


def rule_sensitivity(
    panel_df: DataFrame,
    candidate_rules: Sequence[RiskRule],
    baseline_rule: RiskRule = DEFAULT_RULE,
) -> DataFrame:
    """Compute each candidate rule's yearly risk rate and label flips against ``baseline_rule`` in one pass."""

    def build_rule_metrics(candidate: RiskRule) -> dict[str, Column]:
        at_risk_count = F.count_if(candidate.label() == 1)
        return {
            "queda_ida_min": F.lit(float(candidate.ida_fall)),
            "aumento_ian_min": F.lit(float(candidate.ian_rise)),
            YEAR: F.col(YEAR),
            "registros": F.count("*"),
            "com_risco": at_risk_count,
            "taxa_risco": percent(at_risk_count, F.count("*")),
            "entram": F.count_if(candidate.label() > F.col(LABEL)),
            "saem": F.count_if(candidate.label() < F.col(LABEL)),
        }

    metric_structs = [
        F.struct(
            *[
                value.alias(name)
                for name, value in build_rule_metrics(candidate).items()
            ]
        )
        for candidate in candidate_rules
    ]
    return (
        labelled_rows(panel_df, baseline_rule)
        .groupBy(YEAR)
        .agg(F.array(*metric_structs).alias("all"))
        .select(F.inline("all"))
    )


def label_changes(
    panel_df: DataFrame, batch_df: DataFrame, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Return the labels that upserting ``batch_df`` into ``panel_df`` would add, flip or remove.

    Only students in the batch are relabelled. ``batch_df`` is scanned several times.
    """
    updates_df = batch_df.select(*KEY, *LABEL_INPUTS)
    before_df = panel_df.select(*KEY, *LABEL_INPUTS).join(
        updates_df, STUDENT, "left_semi"
    )
    after_df = before_df.join(updates_df, KEY, "left_anti").unionByName(updates_df)
    labels_df = union_by_name(
        labelled_rows(df, rule).select(*KEY, F.col(LABEL).alias(name))
        for name, df in {"target_before": before_df, "target_after": after_df}.items()
    )
    change_type = (
        F.when(F.isnull("target_before"), "added")
        .when(F.isnull("target_after"), "removed")
        .when(F.col("target_before") != F.col("target_after"), "flipped")
    )
    return (
        labels_df.groupBy(*KEY)
        .agg(
            F.max("target_before").alias("target_before"),
            F.max("target_after").alias("target_after"),
        )
        .withColumn("label_change", change_type)
        .filter(F.isnotnull("label_change"))
    )
