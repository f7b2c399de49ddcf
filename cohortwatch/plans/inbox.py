"""Ingestion jobs for the raw XLSX and CSV files that sites submit, stored in the ``inbox_files`` table.

Each job that parses files writes its rejected inputs to the ``refused_files`` report.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.operators import harmonize, relational, validate
from cohortwatch.operators.ranking import deduplicate_keep_last
from cohortwatch.operators.reshape import union_by_name
from cohortwatch.runtime import checkpoint, run_concurrently
from cohortwatch.schema import KEY, PANEL_COLUMNS, YEAR
from cohortwatch.sources import files, inbox
from cohortwatch.sources.folders import (
    read_export_folder,
    read_inbox_folder,
    read_legacy_csv,
)
from cohortwatch.sources.inputs import read_input
from cohortwatch.sources.layers import Layers
from cohortwatch.sources.store import Table


def scan_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every non-empty cell in all workbook sheets as text, with its address and header."""
    sheets = inbox.decode_workbooks(_read_inbox(spark, data_dir))
    _write_rejected_files_report(sheets.refused, Layers(spark, out_dir))
    return files.explode_cells(sheets.rows)


def load_workbook_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the workbooks into one canonical row per student and year, with its source file ID."""
    return _deduplicate_rows(
        inbox.load_workbooks(_read_inbox(spark, data_dir)), Layers(spark, out_dir)
    )


def load_legacy_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the legacy datasets into one canonical row per student and year, with its source file ID."""
    return _deduplicate_rows(
        inbox.load_legacy_bases(_read_inbox(spark, data_dir)), Layers(spark, out_dir)
    )


def resolve_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected file and the number of candidate files for each site and export table."""
    return inbox.resolve_exports(_read_inbox(spark, data_dir))


def export_files_to_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the nine attendance and grade features per student and year from the sites' CSV exports."""
    exports = inbox.load_exports(_read_inbox(spark, data_dir))
    _write_rejected_files_report(exports.refused, Layers(spark, out_dir))
    return relational.relational_features(exports.tables)


def ingest_inbox_to_silver(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full ingestion pipeline on the inbox table and return the enriched silver table as written."""
    return _write_layers(
        *_load_files(_read_inbox(spark, data_dir)), Layers(spark, out_dir)
    )


def ingest_folder_to_silver(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    large_sites: Sequence[str] = (),
) -> DataFrame:
    """Ingest the files under ``<site>/workbook``, ``<site>/legacy`` and ``<site>/export`` into silver.

    CSV files from ``large_sites`` can be any size, because Spark's reader splits them across the cluster.
    They must not contain multiline fields, and the run fails if one of these sites is missing a table.
    """
    raw_files = read_inbox_folder(spark, folder)
    is_legacy_csv = (F.col("file_kind") == "legacy") & F.lower("file_path").endswith(
        ".csv"
    )
    is_splittable = F.col("site").isin(list(large_sites)) & (
        is_legacy_csv | (F.col("file_kind") == "export")
    )
    workbooks, legacy, exports = _load_files(raw_files.filter(~is_splittable))

    for file_id, path in (
        raw_files.filter(is_splittable & is_legacy_csv)
        .select("file_id", "file_path")
        .collect()
    ):
        lineage_columns = {
            "file_id": F.lit(file_id),
            "sheet_no": F.lit(1),
            "row_no": F.col("line_no") + 1,
        }
        csv_rows = read_legacy_csv(spark, f"{folder}/{path}").withColumns(
            lineage_columns
        )
        legacy = legacy._replace(
            rows=union_by_name([legacy.rows, harmonize.legacy_records(csv_rows)])
        )
    sources = [
        exports.tables,
        *[read_export_folder(spark, f"{folder}/{site}/export") for site in large_sites],
    ]
    exports = exports._replace(
        tables={
            name: union_by_name(src[name] for src in sources) for name in exports.tables
        }
    )
    return _write_layers(workbooks, legacy, exports, Layers(spark, out_dir))


def _load_files(raw_files: DataFrame) -> list:
    loaders = inbox.load_workbooks, inbox.load_legacy_bases, inbox.load_exports
    return run_concurrently(
        raw_files.sparkSession, *[partial(loader, raw_files) for loader in loaders]
    )


def _write_layers(
    workbooks: files.LoadResult,
    legacy: files.LoadResult,
    exports: inbox.ExportLoadResult,
    layers: Layers,
) -> DataFrame:
    """Reconcile, enrich and validate the loaded records, then write the silver and quarantine layers.

    In this pipeline, silver also includes each row's source system and features. Quarantined rows include
    their source file, sheet and row number.
    """
    spark = layers.spark
    records_by_source = {
        harmonize.SHEETS: workbooks.rows,
        harmonize.LEGACY: legacy.rows,
    }
    lineage_columns = ["source_system", *inbox.FILE_ORDER]
    reconciled = harmonize.reconcile(records_by_source, inbox.FILE_ORDER).select(
        *PANEL_COLUMNS, *lineage_columns
    )
    enriched = checkpoint(
        relational.enrich(reconciled, relational.relational_features(exports.tables))
    )
    valid_rows = validate.filter_valid_rows(
        enriched, extra=["source_system", *relational.RELATIONAL_FEATURES]
    )
    silver, *_ = run_concurrently(
        spark,
        lambda: Table(spark, layers.silver.path, valid_rows.schema, [YEAR]).replace(
            valid_rows
        ),
        lambda: Table(spark, layers.quarantine.path).replace(
            validate.rejected_rows(enriched, lineage_columns)
        ),
        lambda: _write_rejected_files_report(
            union_by_name([workbooks.refused, legacy.refused, exports.refused]), layers
        ),
    )
    return silver


def _read_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "inbox_files")


def _write_rejected_files_report(rejected_files: DataFrame, layers: Layers) -> None:
    layers.report("refused_files").replace(rejected_files)


def _deduplicate_rows(load_result: files.LoadResult, layers: Layers) -> DataFrame:
    _write_rejected_files_report(load_result.refused, layers)
    return deduplicate_keep_last(load_result.rows, KEY, inbox.FILE_ORDER).select(
        *PANEL_COLUMNS, "file_id"
    )
