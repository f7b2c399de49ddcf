"""Readers for deliveries stored as raw files in a folder.

Use ``read_inbox_folder`` for many files of up to 2 GB each. Use the legacy and export readers for a single
very large delivery, because Spark splits their files across the cluster.
"""

import csv
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortwatch import filesystem
from cohortwatch.errors import InputError, require_columns
from cohortwatch.functions.parsing import parse_long, parse_number, parse_whole_number
from cohortwatch.functions.text import fold_header
from cohortwatch.layouts import EXPORT_COLUMNS, LEGACY_COLUMNS
from cohortwatch.operators.joins import broadcast_if_small
from cohortwatch.operators.ranking import running_totals
from cohortwatch.operators.reshape import union_by_name
from cohortwatch.runtime import checkpoint, stage
from cohortwatch.schema import INT, KEY, LONG, NUMBER, TEXT, build_schema
from cohortwatch.sources.codecs import NULL_VALUES
from cohortwatch.sources.inbox import (
    to_pascal_case,
    build_export_columns,
    resolve_exports,
)
from cohortwatch.sources.inputs import SCHEMAS
from cohortwatch.sources.store import CSV_OPTIONS

FILE_KINDS = ["workbook", "legacy", "export"]

_GLOB_CHARACTERS = re.compile(r"[][{}*?\\]")
_PARSERS = {
    TEXT: F.col,
    NUMBER: parse_number,
    INT: parse_whole_number,
    LONG: parse_long,
}


def read_inbox_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read files under ``<folder>/<site>/<kind>/`` as an ``inbox_files`` table, keeping only ``FILE_KINDS``.

    ``file_id`` is ordered by modification time and then path, so newer corrections take precedence.
    """
    files_df = _read_binary_files(spark, folder)
    site, kind = (
        F.split_part("file_path", F.lit("/"), F.lit(level)) for level in (1, 2)
    )
    files_df = files_df.withColumns({"site": site, "file_kind": kind}).filter(
        F.col("file_kind").isin(FILE_KINDS)
    )
    listing_df = files_df.selectExpr(
        "file_path", "unix_micros(modificationTime) AS changed", "1 AS _file"
    )
    numbered_df = running_totals(listing_df, [], ["changed", "file_path"], ["_file"])
    file_ids_df = broadcast_if_small(
        numbered_df.select("file_path", (F.col("_file_before") + 1).alias("file_id"))
    )
    return files_df.join(file_ids_df, "file_path").select(*SCHEMAS["inbox_files"].names)


def read_legacy_csv(
    spark: SparkSession, path: str, quoted_line_breaks: bool = False
) -> DataFrame:
    """Read semicolon-delimited legacy files with identical headers as strings, adding a 1-based ``line_no``.

    Set ``quoted_line_breaks`` if fields may span lines; each file is then read by a single task.
    """
    raw_df = _read_csv(spark, path, ";", quoted_line_breaks)
    (normalized_headers,) = (
        spark.range(1).select(F.transform(F.lit(raw_df.columns), fold_header)).first()
    )
    require_columns(normalized_headers, ["nome"], f"the legacy base at {path}")
    first_column_by_header = dict(
        reversed(list(zip(normalized_headers, raw_df.columns)))
    )
    block = F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "_block"
    )
    fields = [
        _get_field(raw_df, first_column_by_header.get(name)).alias(name)
        for name in LEGACY_COLUMNS
    ]
    lines_df = stage(
        raw_df.select(block, F.monotonically_increasing_id().alias("_id"), *fields)
    )
    # IDs are consecutive within a file block, so only the blocks need to be sorted.
    blocks_df = checkpoint(
        lines_df.groupBy("_block").agg(
            F.count("*").alias("lines"), F.min("_id").alias("first")
        )
    )
    offsets_df = running_totals(
        blocks_df.select("*", "_block.*"),
        [],
        ["file_path", "file_block_start"],
        ["lines"],
    )
    numbered_df = lines_df.join(
        broadcast_if_small(
            offsets_df.selectExpr("_block", "lines_before - first AS _shift")
        ),
        "_block",
    )
    return numbered_df.selectExpr("_id + _shift + 1 AS line_no", *LEGACY_COLUMNS)


def read_export_folder(
    spark: SparkSession, folder: str, quoted_line_breaks: bool = False
) -> dict[str, DataFrame]:
    """Read the six tables of a nested export folder, locating their files with ``inbox.resolve_exports``."""
    listing_df = _read_binary_files(spark, folder).withColumns(
        {"site": F.lit(""), "file_kind": F.lit("export"), "file_id": F.lit(0)}
    )
    path_by_table = dict(
        resolve_exports(listing_df).select("table_name", "file_path").collect()
    )

    def read_table(table: str) -> DataFrame:
        if not path_by_table.get(to_pascal_case(table)):
            raise InputError(
                f"the export at {folder} lacks table {to_pascal_case(table)}"
            )
        raw_df = _read_csv(
            spark,
            f"{folder}/{path_by_table[to_pascal_case(table)]}",
            ",",
            quoted_line_breaks,
        )
        return raw_df.select(
            *build_export_columns(table, lambda header: _get_field(raw_df, header))
        )

    return {table: read_table(table) for table in EXPORT_COLUMNS}


def read_layer_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the ``schema`` columns present in a CSV file or folder, matched by header and parsed to their types.

    Files may differ in column order and line endings. Strings are preserved, except that empty strings become null.
    """
    if not filesystem.exists(spark, path):
        raise InputError(f"there is no file {path}")
    lines_df = spark.read.text(path, lineSep="\n").filter(
        F.col("_metadata.file_block_start") == 0
    )
    lines_df = lines_df.select(
        "value", "_metadata.file_path", F.monotonically_increasing_id().alias("order")
    )
    headers_df = lines_df.groupBy("file_path").agg(
        F.min_by("value", "order").alias("header")
    )
    layouts = headers_df.groupBy("header").agg(F.collect_list("file_path")).collect()

    def read_layout(header: str, files: list[str]) -> DataFrame:
        column_names = next(csv.reader([header.removeprefix("\ufeff")]))
        require_columns(column_names, KEY, f"the file {path}")
        options = CSV_OPTIONS | {"lineSep": "\r\n" if header.endswith("\r") else "\n"}
        positional_schema = build_schema(
            **{f"_{position}": TEXT for position in range(len(column_names))}
        )
        raw_df = spark.read.options(**options).csv(
            [_escape_glob(unquote(file)) for file in files], positional_schema
        )
        present_fields = [field for field in schema if field.name in column_names]
        return raw_df.select(
            *[
                _PARSERS[f.dataType](f"_{column_names.index(f.name)}").alias(f.name)
                for f in present_fields
            ]
        )

    return union_by_name(read_layout(*layout) for layout in layouts or [("", [])])


def _escape_glob(path: str) -> str:
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files recursively, with paths relative to ``folder``. Contents are loaded only if a query uses them."""
    if not filesystem.exists(spark, folder):
        raise InputError(f"there is no folder {folder}")
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    # Unlike the ``path`` column, ``_metadata.file_path`` lets filters prune files before they are opened.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    relative_path = F.substr(
        path, F.lit(len(filesystem.qualify_path(spark, folder)) + 2)
    )
    return files_df.select(
        relative_path.alias("file_path"),
        "modificationTime",
        F.col("content").alias("file_bytes"),
    )


def _read_csv(
    spark: SparkSession, path: str, separator: str, quoted_line_breaks: bool
) -> DataFrame:
    """Read all CSV columns as strings. Headers are always taken from the first line only."""
    options = {"sep": separator, "header": True, "escape": '"'}
    schema = spark.read.csv(_escape_glob(path), **options).schema
    return spark.read.csv(
        _escape_glob(path), schema, multiLine=quoted_line_breaks, **options
    )


def _get_field(df: DataFrame, header: str | None) -> Column:
    """Return the column named ``header``, or null if it is absent or the value is in ``NULL_VALUES``."""
    if header not in df.columns:
        return F.lit(None).cast("string")
    value = F.col(f"`{header}`")
    return F.when(~value.isin(*NULL_VALUES), value)
