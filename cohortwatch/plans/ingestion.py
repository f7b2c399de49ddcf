"""Ingest the yearly sheets, legacy dataset and exports into the silver, quarantine and gold layers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.operators import harmonize, labels, relational, validate
from cohortwatch.operators.labels import DEFAULT_RULE, RiskRule
from cohortwatch.operators.ranking import deduplicate_keep_last
from cohortwatch.operators.reshape import union_by_name
from cohortwatch.runtime import checkpoint, run_concurrently
from cohortwatch.schema import KEY, LABEL, PANEL_COLUMNS
from cohortwatch.sources.inputs import read_exports, read_input
from cohortwatch.sources.layers import Layers
from cohortwatch.sources.store import Table

LINEAGE_COLUMNS = ["source_system", "source_priority"]


def normalize_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize the yearly sheets to the canonical schema, keeping the latest row per student and year.

    Sheets without a year or a key column are listed in the ``refused_sheets`` report.
    """
    records, rejected = harmonize.split_records_and_rejected_sheets(
        read_input(spark, data_dir, "sheet_rows")
    )
    Layers(spark, out_dir).report("refused_sheets").replace(rejected)
    return deduplicate_keep_last(records, KEY, ["row_id"]).select(*PANEL_COLUMNS)


def refused_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected sheets with the reason and dropped row count, so that submitters can fix them."""
    return harmonize.refused_sheets(read_input(spark, data_dir, "sheet_rows"))


def sheet_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the sheet headers used each year, their frequency, and which are unmapped."""
    return harmonize.header_audit(read_input(spark, data_dir, "sheet_rows"))


def unreadable_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count numbers that silently parse to null per year and column, and how many are due to a decimal comma."""
    return harmonize.count_unparseable_numbers(
        read_input(spark, data_dir, "sheet_rows")
    )


def normalize_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the legacy dataset into three canonical rows per student (2020 to 2022), keeping the last duplicate."""
    return deduplicate_keep_last(
        _read_legacy_records(spark, data_dir), KEY, ["line_no"]
    ).select(*PANEL_COLUMNS)


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both sources with lineage. A sheet row replaces the entire legacy row for the same student-year."""
    return reconciled_rows(spark, data_dir).drop("row_index")


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching, conflicting and legacy-only (dropped) values per column for student-years in both sources."""
    sheets = deduplicate_keep_last(
        harmonize.sheet_records(read_input(spark, data_dir, "sheet_rows")),
        KEY,
        ["row_id"],
    )
    return harmonize.source_conflicts(sheets, normalize_legacy(spark, data_dir))


def lineage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, valid and invalid rows per year and source system."""
    return validate.lineage_counts(reconciled_rows(spark, data_dir))


def enrich_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the nine attendance and grade features to every reconciled student-year."""
    enriched = _with_relational_features(
        spark, data_dir, reconciled_rows(spark, data_dir)
    )
    return enriched.select(
        *PANEL_COLUMNS, *LINEAGE_COLUMNS, *relational.RELATIONAL_FEATURES
    )


def build_silver(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid reconciled rows to silver and invalid rows to quarantine. Return the silver table."""
    return write_validated(
        checkpoint(reconciled_rows(spark, data_dir)), Layers(spark, out_dir)
    )


def quarantine_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the reconciled rows that fail validation, with their lineage and all errors."""
    return write_quarantine(reconciled_rows(spark, data_dir), Layers(spark, out_dir))


def ingest_bronze_to_gold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: RiskRule = DEFAULT_RULE,
) -> DataFrame:
    """Run the full ingestion pipeline and return the gold table as written.

    Writes ``enriched`` (all reconciled rows with lineage and features), ``silver``, ``quarantine`` and
    ``gold``, plus reports on rejected sheets, lineage and row counts per stage.
    """
    layers = Layers(spark, out_dir)
    sheets, rejected = harmonize.split_records_and_rejected_sheets(
        read_input(spark, data_dir, "sheet_rows")
    )
    reconciled = _reconcile_sources(sheets, _read_legacy_records(spark, data_dir))
    enriched = Table(spark, layers.path("enriched")).replace(
        _with_relational_features(spark, data_dir, reconciled)
    )
    silver = write_validated(enriched, layers)
    gold = layers.gold.replace(labels.build_gold_rows(silver, rule))
    stages = {
        "sheet_rows": read_input(spark, data_dir, "sheet_rows"),
        "legacy_wide": read_input(spark, data_dir, "legacy_wide"),
        "reconciled": enriched,
        "silver": silver,
        "quarantine": layers.quarantine.read(),
        "gold": gold,
    }
    layers.write_reports(
        {
            "stage_counts": lambda: _stage_counts(stages),
            "lineage_counts": lambda: validate.lineage_counts(enriched),
            "refused_sheets": lambda: rejected,
        }
    )
    return gold


def reconciled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priority row per student-year, with its source system and source ``row_index``."""
    sheets = harmonize.sheet_records(read_input(spark, data_dir, "sheet_rows"))
    return _reconcile_sources(sheets, _read_legacy_records(spark, data_dir))


def _reconcile_sources(sheets: DataFrame, legacy: DataFrame) -> DataFrame:
    records_by_source = {
        harmonize.SHEETS: sheets.withColumnRenamed("row_id", "row_index"),
        harmonize.LEGACY: legacy.withColumnRenamed("line_no", "row_index"),
    }
    return harmonize.reconcile(records_by_source, ["row_index"]).select(
        *PANEL_COLUMNS, *LINEAGE_COLUMNS, "row_index"
    )


def write_validated(reconciled: DataFrame, layers: Layers) -> DataFrame:
    """Write valid rows to silver and invalid rows to quarantine. Return the silver table.

    Both writes read ``reconciled``, so it should already be stored or checkpointed.
    """
    silver, _ = run_concurrently(
        layers.spark,
        lambda: layers.silver.replace(validate.filter_valid_rows(reconciled)),
        lambda: write_quarantine(reconciled, layers),
    )
    return silver


def write_quarantine(reconciled: DataFrame, layers: Layers) -> DataFrame:
    """Overwrite the quarantine layer with the rows that fail validation."""
    return layers.quarantine.replace(
        validate.rejected_rows(reconciled, ["source_system", "row_index"])
    )


def _read_legacy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return harmonize.legacy_records(
        read_input(spark, data_dir, "legacy_wide", required=["nome"])
    )


def _with_relational_features(
    spark: SparkSession, data_dir: str, reconciled: DataFrame
) -> DataFrame:
    return relational.enrich(
        reconciled, relational.relational_features(read_exports(spark, data_dir))
    )


def _stage_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    def summarize_stage(name: str, df: DataFrame) -> DataFrame:
        risk_rate_aggs = (
            [(F.avg(LABEL) * 100).alias("taxa_risco")] if LABEL in df.columns else []
        )
        return df.agg(
            F.lit(name).alias("stage"), F.count("*").alias("linhas"), *risk_rate_aggs
        )

    return union_by_name(summarize_stage(name, df) for name, df in stages.items())
