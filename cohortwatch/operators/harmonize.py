"""Map spreadsheets with schema drift and the wide legacy table to the canonical student-year schema.

Spreadsheet rows arrive as two arrays, ``headers`` and ``cells``, so sheets of any layout share one schema.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.errors import require_columns
from cohortwatch.functions.literals import nested_literal
from cohortwatch.functions.parsing import parse_number, year_in_name
from cohortwatch.functions.stats import sum_or_zero
from cohortwatch.functions.text import fold_header, strip, student_key
from cohortwatch.layouts import LEGACY_COLUMNS, LEGACY_LAYOUTS, SHEET_LAYOUTS, Layouts
from cohortwatch.operators.joins import broadcast_if_small
from cohortwatch.operators.ranking import deduplicate_keep_last
from cohortwatch.operators.reshape import explode_records, melt, union_by_name
from cohortwatch.runtime import checkpoint
from cohortwatch.schema import KEY, NUMBER, PANEL_COLUMNS, PANEL_TYPES, STUDENT, YEAR

# Together these cap the broadcast table of resolved header rows at 32 MiB of text.
COMMON_HEADER_ROWS = 8192
MAX_HEADER_ROW_BYTES = 4096

_SHEET_COLUMNS = [name for name in PANEL_COLUMNS if name != YEAR]
_NUMBER_COLUMNS = [name for name, dtype in PANEL_TYPES.items() if dtype == NUMBER]


class Source(NamedTuple):
    """A source system. When rows share a key, the higher-priority source takes precedence."""

    name: str
    priority: int


SHEETS = Source("nova_2022_2024", 2)
LEGACY = Source("antiga_2020_2022", 1)


def align_sheets(rows: DataFrame, layouts: Layouts = SHEET_LAYOUTS) -> DataFrame:
    """Replace ``headers`` and ``cells`` with the canonical columns, keeping all rows.

    The year is parsed from the ``sheet`` name. ``refusal`` holds the sheet's rejection reason, if any.
    """
    return _parse_columns(_align_text_columns(rows, layouts))


def sheet_records(rows: DataFrame, layouts: Layouts = SHEET_LAYOUTS) -> DataFrame:
    """Return canonical records for the sheet rows that have a student ID, without deduplicating."""
    return _to_student_records(_align_text_columns(rows, layouts))


def refused_sheets(
    rows: DataFrame,
    source_columns: Sequence[str] = ("workbook",),
    layouts: Layouts = SHEET_LAYOUTS,
) -> DataFrame:
    """Return each rejected sheet with its rejection ``reason`` and row count."""
    return _find_rejected_sheets(
        _count_header_rows(rows, source_columns), source_columns, layouts
    )


def split_records_and_rejected_sheets(
    rows: DataFrame,
    source_columns: Sequence[str] = ("workbook",),
    layouts: Layouts = SHEET_LAYOUTS,
) -> tuple[DataFrame, DataFrame]:
    """Return the results of ``sheet_records`` and ``refused_sheets``, aggregating the headers only once."""
    header_counts_df = checkpoint(_count_header_rows(rows, source_columns))
    return _to_student_records(
        _align_text_columns(rows, layouts, header_counts_df)
    ), _find_rejected_sheets(header_counts_df, source_columns, layouts)


def header_audit(rows: DataFrame, layouts: Layouts = SHEET_LAYOUTS) -> DataFrame:
    """Report the canonical column and the spelling, sheet and row counts per year and normalized header."""
    header_counts_df = (
        rows.groupBy("workbook", "sheet", "headers")
        .count()
        .withColumns(
            {YEAR: year_in_name("sheet"), "headers": F.array_compact("headers")}
        )
        .withColumn("folded", F.transform("headers", fold_header))
    )
    headers_df = header_counts_df.select(
        "*", F.posexplode("folded").alias("position", "header")
    )
    is_first_occurrence = (
        F.array_position("folded", F.col("header")) == F.col("position") + 1
    )
    audit_df = headers_df.groupBy(YEAR, "header").agg(
        F.count_distinct(F.get("headers", "position")).alias("spellings"),
        F.count_distinct("workbook", "sheet").alias("sheets"),
        F.sum(F.when(is_first_occurrence, F.col("count"))).alias("linhas"),
    )
    canonical_column = F.try_element_at(_layout_for_year(layouts), "header").alias(
        "canonical_column"
    )
    return audit_df.select(
        YEAR, "header", canonical_column, "spellings", "sheets", "linhas"
    )


def count_unparseable_numbers(
    rows: DataFrame, layouts: Layouts = SHEET_LAYOUTS
) -> DataFrame:
    """Count non-blank cells and parse failures in student rows, per year and numeric column."""
    students_df = _align_text_columns(rows, layouts).filter(F.isnotnull(STUDENT))
    value_counts_df = (
        melt(students_df, _NUMBER_COLUMNS, [YEAR], "coluna", "text")
        .groupBy(YEAR, "coluna", "text")
        .count()
    )
    unparseable_count = F.when(parse_number("text").isNull(), F.col("count"))
    parses_with_decimal_point = parse_number(F.translate("text", ",", ".")).isNotNull()
    return (
        value_counts_df.filter(strip("text") != "")
        .groupBy(YEAR, "coluna")
        .agg(
            F.sum("count").alias("preenchidas"),
            sum_or_zero(unparseable_count).alias("ilegiveis"),
            sum_or_zero(F.when(parses_with_decimal_point, unparseable_count)).alias(
                "virgula_decimal"
            ),
        )
    )


def align_legacy(rows: DataFrame, columns: Sequence[str] = LEGACY_COLUMNS) -> DataFrame:
    """Expand decoded legacy ``cells`` into the wide table's string columns, using each file's row 1 as its header."""
    positions = _positions(
        columns, nested_literal({name: name for name in columns}, "map<string,string>")
    )
    file_positions_df = rows.filter(F.col("row_no") == 1).select(
        "file_id", positions.alias("_positions")
    )
    return _cells_to_columns(
        rows.join(broadcast_if_small(file_positions_df), "file_id"), columns
    )


def legacy_records(
    wide_df: DataFrame, layouts: Layouts = LEGACY_LAYOUTS, drop_empty: bool = False
) -> DataFrame:
    """Unpivot each legacy row with a non-null name into one canonical row per year, without deduplicating.

    Years the student did not attend still produce a row unless ``drop_empty`` is set.
    """
    require_columns(wide_df.columns, ["nome"], "the legacy base")
    measures = [name for name in PANEL_COLUMNS if name not in (*KEY, "nome")]
    mapped_columns = {source for layout in layouts.values() for source in layout}
    passthrough_columns = [
        name
        for name in wide_df.columns
        if name not in mapped_columns and name not in PANEL_COLUMNS
    ]
    input_columns = set(wide_df.columns)
    null_string = F.lit(None).cast("string")

    def build_year_record(year: int) -> dict[str, Column]:
        values = {
            name: F.col(source)
            for source, name in layouts[year].items()
            if source in input_columns
        }
        return {YEAR: F.lit(year)} | {
            name: values.get(name, null_string) for name in measures
        }

    students_df = wide_df.filter(F.isnotnull("nome")).withColumn(
        STUDENT, student_key("nome")
    )
    records_df = _parse_columns(
        students_df.select(
            *passthrough_columns,
            STUDENT,
            "nome",
            explode_records(map(build_year_record, layouts)),
        )
    )
    return records_df.dropna(how="all", subset=measures) if drop_empty else records_df


def reconcile(
    records: Mapping[Source, DataFrame], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by student and year, keeping the highest-priority source's last row by ``order_by``.

    The selected row is kept as is, including nulls. Duplicates within and across sources are
    resolved in a single shuffle.
    """
    tagged_dfs = [
        df.withColumns(
            {
                "source_system": F.lit(source.name),
                "source_priority": F.lit(source.priority),
            }
        )
        for source, df in records.items()
    ]
    return deduplicate_keep_last(
        union_by_name(tagged_dfs), KEY, ["source_priority", *order_by]
    )


def source_conflicts(
    high_priority_df: DataFrame, low_priority_df: DataFrame
) -> DataFrame:
    """Count matching, conflicting and lost values per column for the student-years in both tables.

    A value is lost when only the lower-priority row has it, because ``reconcile`` does not coalesce across rows.
    """
    joined_df = high_priority_df.alias("won").join(low_priority_df.alias("lost"), KEY)

    def compare_column(name: str) -> dict[str, Column]:
        retained_value = F.col(f"won.{name}")
        discarded_value = F.col(f"lost.{name}")
        return {
            "coluna": F.lit(name),
            "equal": retained_value == discarded_value,
            "is_lost": retained_value.isNull() & discarded_value.isNotNull(),
        }

    return (
        joined_df.select(
            explode_records(
                compare_column(name) for name in PANEL_COLUMNS if name not in KEY
            )
        )
        .groupBy("coluna")
        .agg(
            F.count_if("equal").alias("iguais"),
            F.count_if(~F.col("equal")).alias("diferentes"),
            F.count_if("is_lost").alias("perdidos"),
        )
    )


def _count_header_rows(
    rows: DataFrame, source_columns: Sequence[str] = ()
) -> DataFrame:
    counts_df = rows.groupBy(*source_columns, "sheet", "headers").agg(
        F.count("cells").alias("linhas")
    )
    return counts_df.withColumn(YEAR, year_in_name("sheet"))


def _find_rejected_sheets(
    header_counts_df: DataFrame, source_columns: Sequence[str], layouts: Layouts
) -> DataFrame:
    return (
        header_counts_df.withColumn(
            "_positions", _positions(_SHEET_COLUMNS, _layout_for_year(layouts))
        )
        .withColumn("reason", _rejection_reason(layouts))
        .filter(F.isnotnull("reason"))
        .groupBy(*source_columns, "sheet", "reason")
        .agg(F.sum("linhas").alias("linhas"))
    )


def _to_student_records(text: DataFrame) -> DataFrame:
    return _parse_columns(text).filter(F.isnotnull(STUDENT)).drop("refusal")


def _align_text_columns(
    rows: DataFrame, layouts: Layouts, header_counts_df: DataFrame | None = None
) -> DataFrame:
    """Extract the canonical columns as strings without shuffling the data rows.

    Header normalization is expensive and all rows of a sheet share the same headers, so the most
    common header rows are resolved once and broadcast. The rest fall back to per-row resolution.
    """
    with_year_df = rows.withColumn(YEAR, year_in_name("sheet"))
    join_keys = [YEAR, "headers"]
    header_counts_df = (
        with_year_df.withColumn("linhas", F.lit(1))
        if header_counts_df is None
        else header_counts_df
    )
    positions = _positions(_SHEET_COLUMNS, _layout_for_year(layouts))
    common_headers_df = (
        header_counts_df.groupBy(*join_keys)
        .agg(F.sum("linhas").alias("linhas"))
        .orderBy(F.desc("linhas"))
        .limit(COMMON_HEADER_ROWS)
        .filter(
            F.octet_length(F.array_join("headers", " ", "")) <= MAX_HEADER_ROW_BYTES
        )
        .select(*join_keys, positions.alias("_positions"))
    )
    resolved_df = with_year_df.join(F.broadcast(common_headers_df), join_keys, "left")
    resolved_df = resolved_df.withColumn(
        "_positions", F.coalesce("_positions", positions)
    )
    return _cells_to_columns(
        resolved_df.withColumn("refusal", _rejection_reason(layouts)), _SHEET_COLUMNS
    )


def _layout_for_year(layouts: Layouts) -> Column:
    layouts_by_year = nested_literal(layouts, "map<string,map<string,string>>")
    return F.try_element_at(layouts_by_year, F.col(YEAR).cast("string"))


def _positions(columns: Sequence[str], layout: Column) -> Column:
    """Return the index of the first header that ``layout`` maps to each of ``columns``, or -1 if none does."""
    target_columns = nested_literal(list(columns), "array<string>")
    mapped_headers = F.transform(
        "headers", lambda header: F.try_element_at(layout, fold_header(header))
    )

    def find_positions(headers: Column) -> Column:
        return F.transform(
            target_columns, lambda name: F.array_position(headers, name).cast("int") - 1
        )

    # Wrap in a single-element array so the headers are normalized once instead of once per column.
    return F.transform(F.array(mapped_headers), find_positions)[0]


def _cells_to_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    cell_exprs = {
        name: F.expr(f"get(cells, _positions[{index}])")
        for index, name in enumerate(columns)
    }
    return rows.withColumns(cell_exprs).drop("headers", "cells", "_positions")


def _rejection_reason(layouts: Layouts) -> Column:
    return (
        F.when(F.isnull(YEAR), "no year in the sheet name")
        .when(~F.col(YEAR).isin(list(layouts)), "no known layout for the year")
        .when(F.col("_positions")[_SHEET_COLUMNS.index(STUDENT)] < 0, "no ra header")
    )


def _parse_columns(rows: DataFrame) -> DataFrame:
    """Trim the student ID and name, and parse the numeric columns.

    The numbers are parsed as one array. Fifteen separate parse expressions generate a method that is
    too large for the JVM to JIT-compile, and run several times slower.
    """
    parsed_df = rows.withColumn(
        "_numbers", F.transform(F.array(*_NUMBER_COLUMNS), parse_number)
    )
    numeric_exprs = {
        name: F.get("_numbers", index) for index, name in enumerate(_NUMBER_COLUMNS)
    }
    return parsed_df.withColumns(
        {STUDENT: strip(STUDENT), "nome": strip("nome"), **numeric_exprs}
    ).drop("_numbers")
