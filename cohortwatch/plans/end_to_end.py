"""Resumable end-to-end pipeline for ingestion, modelling and triage."""

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.layouts import EXPORT_COLUMNS
from cohortwatch.ml.forest import RISK_FOREST, ForestSettings, get_manifest_table
from cohortwatch.operators import triage
from cohortwatch.operators.labels import DEFAULT_RULE, RiskRule
from cohortwatch.operators.reshape import filter_years
from cohortwatch.plans.ingestion import ingest_bronze_to_gold
from cohortwatch.plans.modelling import train_and_score
from cohortwatch.schema import SCORE, SCORING_YEAR, STUDENT, THRESHOLD, YEAR
from cohortwatch.sources.inputs import fingerprint_inputs
from cohortwatch.sources.layers import Layers

SOURCES = ["sheet_rows", "legacy_wide", *EXPORT_COLUMNS]


def raw_to_priority_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    resume: bool = True,
    list_length: int = triage.PRIORITY_LIST_LENGTH,
    rule: RiskRule = DEFAULT_RULE,
    forest: ForestSettings = RISK_FOREST,
    by_student: bool = False,
) -> DataFrame:
    """Run the pipeline from raw sources, then write and return the highest-risk current students (20 by default).

    Each stage reads the layers written by the previous stage. A rerun with the same ``out_dir`` skips a stage
    only if it completed with the same input files and settings; ``resume=False`` reruns every stage.
    """
    layers = Layers(spark, out_dir)
    layers.run_stage(
        "ingestion",
        lambda: ingest_bronze_to_gold(spark, data_dir, layers.root, rule),
        inputs={
            "folder": data_dir,
            "files": fingerprint_inputs(spark, data_dir, SOURCES),
            "rule": rule,
        },
        outputs=[layers.silver, layers.quarantine, layers.gold],
        resume=resume,
    )
    layers.run_stage(
        "modelling",
        lambda: train_and_score(
            layers.silver.read(), layers.gold.read(), layers, forest, by_student
        ),
        inputs={
            "layers": layers.silver.locations() + layers.gold.locations(),
            "forest": forest,
            "by_student": by_student,
        },
        outputs=[layers.scored, get_manifest_table(spark, layers.model_path)],
    )

    current_df = triage.with_status(filter_years(layers.scored.read(), [SCORING_YEAR]))
    highest_risk_df = triage.highest_risk(current_df, list_length)
    student_columns = [STUDENT, "nome", YEAR, "fase_analitica", "pedra"]
    priority_df = highest_risk_df.select(
        "posicao", *student_columns, SCORE, THRESHOLD, "situacao", "acao_sugerida"
    )
    return layers.report("current_priority_list").replace(priority_df)
