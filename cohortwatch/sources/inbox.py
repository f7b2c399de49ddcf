"""Loaders for the inbox: the workbooks, legacy datasets and export folders that sites send as files.

An invalid file, sheet or export never fails a load. It produces no rows and is reported with a rejection reason.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.text import fold_header
from cohortwatch.layouts import EXPORT_COLUMNS
from cohortwatch.operators import harmonize
from cohortwatch.operators.joins import broadcast_if_small
from cohortwatch.operators.reshape import conform_to_schema, union_by_name
from cohortwatch.runtime import checkpoint
from cohortwatch.schema import LONG, TEXT
from cohortwatch.sources.files import LINEAGE_COLUMNS, LoadResult, decode_files
from cohortwatch.sources.inputs import SCHEMAS

# Deduplication order: for duplicate keys, keep the latest file, then the last sheet, then the last row.
FILE_ORDER = ["file_id", "sheet_no", "row_no"]

# Export folders contain stale copies; the folder with this name holds the authoritative ones.
PREFERRED_FOLDER = "originais anonimizados"

REJECTION_TYPES = {
    "site": TEXT,
    "file_id": LONG,
    "file_path": TEXT,
    "sheet": TEXT,
    "reason": TEXT,
}


class ExportLoadResult(NamedTuple):
    """The six export tables combined across accepted sites, and the rejection reasons for the other sites."""

    tables: dict[str, DataFrame]
    refused: DataFrame


def decode_workbooks(inbox: DataFrame) -> LoadResult:
    """Decode all sheets of the inbox's workbooks into rows."""
    return decode_files(_filter_by_kind(inbox, "workbook"), separator=F.lit(None))


def load_workbooks(inbox: DataFrame) -> LoadResult:
    """Load student records from workbooks into the canonical schema, without deduplicating."""
    decoded = decode_workbooks(inbox)
    records_df, rejected_df = harmonize.split_records_and_rejected_sheets(
        decoded.rows, LINEAGE_COLUMNS
    )
    return LoadResult(records_df, _union_rejections(decoded.refused, rejected_df))


def load_legacy_bases(inbox: DataFrame) -> LoadResult:
    """Load legacy datasets (semicolon CSV or first worksheet) into the canonical schema, without deduplicating."""
    separator = F.when(F.lower("file_path").endswith(".csv"), ";")
    decoded = decode_files(_filter_by_kind(inbox, "legacy"), separator, max_sheets=1)
    has_name_header = F.exists("headers", lambda header: fold_header(header) == "nome")
    valid_headers_df = decoded.rows.filter(F.col("row_no") == 1).filter(has_name_header)
    missing_header_df = (
        _filter_by_kind(inbox, "legacy")
        .join(
            union_by_name([valid_headers_df, decoded.refused]), "file_id", "left_anti"
        )
        .withColumn("reason", F.lit("no nome header"))
    )
    records_df = harmonize.legacy_records(harmonize.align_legacy(decoded.rows))
    return LoadResult(records_df, _union_rejections(decoded.refused, missing_header_df))


def resolve_exports(inbox: DataFrame) -> DataFrame:
    """Select the file to read for each site and export table, using only case-insensitive path matching.

    An exact file name match takes precedence over a prefix match. Ties are broken by the
    preferred folder, then the shortest path, then the earliest file.
    """
    table_names = F.explode(
        F.lit([to_pascal_case(table) for table in EXPORT_COLUMNS])
    ).alias("table_name")
    files_df = _filter_by_kind(inbox, "export").select(*LINEAGE_COLUMNS, table_names)

    path = F.lower("file_path")
    stem = F.lower("table_name")
    file_name = F.substring_index(path, "/", -1)
    is_exact = file_name == F.concat(stem, F.lit(".csv"))
    is_candidate = file_name.startswith(stem) & file_name.endswith(".csv")
    is_preferred = path.contains(PREFERRED_FOLDER)
    sort_key = F.struct(
        ~is_exact, ~is_preferred, F.length("file_path"), "file_id", "file_path"
    )
    matches_df = files_df.groupBy("site", "table_name").agg(
        F.count_if(is_exact).alias("exact"),
        F.count_if(is_candidate).alias("prefix"),
        F.min(F.when(is_candidate, sort_key)).alias("best"),
    )
    has_exact = F.col("exact") > 0
    match_kind = (
        F.when(has_exact, "exact")
        .when(F.col("prefix") > 0, "prefix")
        .otherwise("missing")
    )
    return matches_df.select(
        "site",
        "table_name",
        match_kind.alias("match_kind"),
        F.when(has_exact, F.col("exact"))
        .otherwise(F.col("prefix"))
        .alias("candidates"),
        "best.file_id",
        "best.file_path",
    )


def load_exports(inbox: DataFrame) -> ExportLoadResult:
    """Combine the exports of all sites into the six export tables.

    Features computed from a partial export would be misleading, so a site with a missing or unreadable
    table is rejected entirely.
    """
    resolved_df = checkpoint(resolve_exports(inbox))
    missing_df = resolved_df.filter(F.isnull("file_id"))
    missing_df = missing_df.select(
        "site", F.concat(F.lit("lacks table "), "table_name").alias("reason")
    )
    selected_df = resolved_df.join(missing_df, "site", "left_anti").select(
        "file_id", "table_name"
    )

    files_df = _filter_by_kind(inbox, "export").join(
        broadcast_if_small(selected_df), "file_id"
    )
    decoded = decode_files(files_df, F.lit(","), partition_by=["table_name"])
    accepted_headers_df = decoded.rows.filter(F.col("row_no") == 1).join(
        decoded.refused, "site", "left_anti"
    )
    expected_headers = sorted(
        {to_pascal_case(name) for names in EXPORT_COLUMNS.values() for name in names}
    )
    positions = F.struct(
        *[
            (F.array_position("headers", name).cast("int") - 1).alias(name)
            for name in expected_headers
        ]
    )
    positions_df = accepted_headers_df.select(
        "file_id", "table_name", positions.alias("positions")
    )
    records_df = decoded.rows.filter(F.col("row_no") > 1).join(
        broadcast_if_small(positions_df), ["file_id", "table_name"]
    )
    tables = {
        table: _extract_export_table(records_df, table) for table in EXPORT_COLUMNS
    }
    return ExportLoadResult(tables, _union_rejections(missing_df, decoded.refused))


def to_pascal_case(name: str) -> str:
    """Convert a table or column name to the school system's PascalCase, e.g. ``id_aluno`` to ``IdAluno``."""
    return name.title().replace("_", "")


def build_export_columns(
    table: str, get_column: Callable[[str], Column]
) -> list[Column]:
    """Build an export table's typed columns from a header-to-column lookup. Non-integer IDs become null."""
    return [
        get_column(to_pascal_case(field.name))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in SCHEMAS[table]
    ]


def _extract_export_table(records_df: DataFrame, table: str) -> DataFrame:
    def get_cell(header: str) -> Column:
        return F.get("cells", F.col("positions")[header])

    return records_df.filter(F.col("table_name") == to_pascal_case(table)).select(
        *build_export_columns(table, get_cell)
    )


def _filter_by_kind(inbox: DataFrame, kind: str) -> DataFrame:
    return inbox.filter(F.col("file_kind") == kind)


def _union_rejections(*dfs: DataFrame) -> DataFrame:
    return union_by_name(conform_to_schema(df, REJECTION_TYPES) for df in dfs)
