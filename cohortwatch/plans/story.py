"""End-to-end analysis job that writes the data quality reports, question reports and headline facts."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.ml.forest import REGRESSION_FOREST, ForestSettings
from cohortwatch.operators import cohorts, labels, profile
from cohortwatch.operators.labels import DEFAULT_RULE, RiskRule
from cohortwatch.operators.reshape import filter_years, union_by_name
from cohortwatch.plans import quality, questions
from cohortwatch.runtime import stage
from cohortwatch.schema import ANALYSIS_YEARS, LABEL, YEAR
from cohortwatch.sources.inputs import read_panel
from cohortwatch.sources.layers import Layers

# Reports that depend only on the stored panel.
PANEL_REPORTS = (
    quality.phase_quality,
    quality.top_phase_values,
    quality.phase_values_by_year,
    quality.phase_presence,
    quality.phase_mapping_audit,
    questions.ian_band_distribution,
    questions.yearly_trend,
    questions.ida_by_phase_year,
    questions.phase_trend_series,
    questions.engagement_correlations,
    questions.engagement_linear_fit,
    questions.iaa_quartile_profile,
    questions.ipp_by_ian_band,
    questions.ipp_box_stats,
    questions.median_split_profiles,
)


def cohort_story_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: RiskRule = DEFAULT_RULE,
    forest: ForestSettings = REGRESSION_FOREST,
) -> DataFrame:
    """Write all audit and question reports under ``reports`` and return their headline facts."""
    layers = Layers(spark, out_dir)
    panel = stage(labels.with_risk_label(read_panel(spark, data_dir), rule))
    silver = filter_years(panel)
    gold = filter_years(
        labels.build_gold_from_labelled(panel.filter(F.isnotnull(LABEL)))
    )
    reports = layers.write_reports(
        {
            # Submit the slowest report first so that the others run concurrently with it.
            "ipv_driver_importances": lambda: questions.ipv_driver_importances(
                spark, data_dir, forest
            ),
            **{
                report.__name__: partial(report, spark, data_dir)
                for report in PANEL_REPORTS
            },
            "key_audit": lambda: profile.key_audit(
                {"silver_eda": silver, "gold_eda": gold}
            ),
            "dataset_overview": lambda: profile.overview(silver),
            "layer_coverage": lambda: profile.layer_coverage(panel),
            "ips_quartile_risk": lambda: cohorts.quartile_risk(gold, "ips"),
            "risk_class_contrast": lambda: cohorts.rank_class_mean_differences(
                gold, questions.CLASS_COMPARISON_COLUMNS
            ),
            "tier_trend": lambda: cohorts.tier_trend(gold),
            "risk_segments": lambda: cohorts.risk_segments(
                gold, questions.SEGMENT_INDICATORS
            ),
        }
    )
    return layers.report("headline_facts").replace(headline_facts(reports, gold))


def headline_facts(reports: Mapping[str, DataFrame], gold: DataFrame) -> DataFrame:
    """Return the summary metrics as rows of ``fact``, ``item`` and ``value``."""
    total = F.lit("total")
    phase = F.col("fase_analitica")
    mean_diff = F.col("dif_1_menos_0")
    bands = reports["ian_band_distribution"].filter("predominante")
    trend = reports["yearly_trend"].filter("indicador = 'ida'")
    phase_results = reports["ida_by_phase_year"]
    years_with_results = sum(
        (F.col(f"n_{year}") > 0).cast("int") for year in ANALYSIS_YEARS
    )
    correlations = reports["engagement_correlations"].filter(
        "indicador_a = 'ieg' AND indicador_b != 'ieg'"
    )
    contrasts = reports["risk_class_contrast"]
    return union_by_name(
        [
            _build_fact("taxa_risco_media", gold, total, cohorts.risk_percent()),
            _build_fact(
                "n_alunos",
                reports["dataset_overview"],
                total,
                F.col("alunos_unicos_gold"),
            ),
            _build_fact(
                "q1_faixa_pred",
                bands,
                F.concat_ws(" ", YEAR, cohorts.BAND),
                F.col("percentual"),
            ),
            _build_fact("q2_ida_delta", trend, total, F.max("variacao_periodo")),
            _build_fact(
                "q2_fases_comparacao_temporal",
                phase_results.filter("comparavel"),
                phase,
                years_with_results,
            ),
            _build_fact(
                "q2_fases_cautela",
                phase_results.filter("NOT comparavel"),
                phase,
                years_with_results,
            ),
            _build_fact(
                "q3_corr",
                correlations,
                F.concat_ws("_", "indicador_a", "indicador_b"),
                F.col("correlacao"),
            ),
            _build_fact(
                "q9_top_up", contrasts.filter("top_up"), F.col("indicador"), mean_diff
            ),
            _build_fact(
                "q9_top_down",
                contrasts.filter("top_down"),
                F.col("indicador"),
                mean_diff,
            ),
        ]
    )


def _build_fact(name: str, df: DataFrame, item: Column, value: Column) -> DataFrame:
    """Return one fact per row of ``df``, or a single fact if ``value`` is an aggregate."""
    return df.select(
        F.lit(name).alias("fact"),
        item.alias("item"),
        value.cast("double").alias("value"),
    )
