"""Distributed decoding of a DataFrame of XLSX and CSV files, parallelized by file."""

import sys
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cohortwatch.operators.joins import broadcast_if_small
from cohortwatch.runtime import spread, stage
from cohortwatch.sources import codecs

# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(codecs)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINEAGE_COLUMNS = ["site", "file_id", "file_path"]

_DECODED_SCHEMA = pa.schema(
    {
        "sheet_no": pa.int32(),
        "sheet": pa.string(),
        "row_no": pa.int32(),
        "headers": codecs.CELLS,
        "cells": codecs.CELLS,
        "reason": pa.string(),
    }
)


class LoadResult(NamedTuple):
    """Successfully loaded rows, and rejected inputs with their ``reason``."""

    rows: DataFrame
    refused: DataFrame


def decode_files(
    files_df: DataFrame,
    separator: Column,
    max_sheets: int | None = None,
    partition_by: Sequence[str] = (),
) -> LoadResult:
    """Decode ``file_bytes`` as CSV where ``separator`` is set, and as XLSX where it is null.

    Each sheet row produces ``sheet_no``, ``sheet``, ``row_no``, ``headers`` (the sheet's row 1) and ``cells``,
    plus its file's ``LINEAGE_COLUMNS`` and ``partition_by`` columns. Row 1 has null cells, and for CSV files it
    is the only row with headers. A file with any decoding error produces no rows and is listed in ``refused``.

    Each file is shuffled once, to a single task. The task emits small batches, so it holds the file's bytes in
    memory but never all of its rows. The result is staged in the shared folder so files are decoded only once.
    """
    passthrough_columns = [*LINEAGE_COLUMNS, *partition_by]
    input_df = files_df.select(
        *passthrough_columns, "file_bytes", separator.cast("string").alias("separator")
    )
    schema = StructType(
        [
            *input_df.select(*passthrough_columns).schema,
            *from_arrow_schema(_DECODED_SCHEMA),
        ]
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                yield from _decode_file(
                    batch.slice(index, 1), passthrough_columns, max_sheets
                )

    decoded_df = stage(spread(input_df).mapInArrow(decode, schema), partition_by)
    rejected_df = decoded_df.where(F.isnotnull("reason")).select(
        *passthrough_columns, "reason"
    )
    valid_df = decoded_df.drop("reason").join(
        broadcast_if_small(rejected_df.select("file_id")), "file_id", "left_anti"
    )
    return LoadResult(valid_df, rejected_df)


def explode_cells(df: DataFrame) -> DataFrame:
    """Return one row per non-null cell, with its address and column header."""
    cells_df = df.select("*", F.posexplode("cells").alias("position", "value")).where(
        F.isnotnull("value")
    )
    return cells_df.select(
        "file_id",
        "sheet_no",
        "sheet",
        "row_no",
        (F.col("position") + 1).alias("column_no"),
        F.get("headers", "position").alias("header"),
        "value",
    )


def _decode_file(
    file: pa.RecordBatch, passthrough_columns: list[str], max_sheets: int | None
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(columns: dict[str, Sequence]) -> pa.RecordBatch:
        num_rows = len(next(iter(columns.values())))
        passthrough_arrays = [
            pa.repeat(file[name][0], num_rows) for name in passthrough_columns
        ]
        decoded_arrays = [
            pa.array(columns.get(field.name, pa.nulls(num_rows)), field.type)
            for field in _DECODED_SCHEMA
        ]
        return pa.record_batch(
            passthrough_arrays + decoded_arrays,
            names=passthrough_columns + _DECODED_SCHEMA.names,
        )

    content = file["file_bytes"][0].as_py()
    separator = file["separator"][0].as_py()
    try:
        yield from map(
            to_record_batch,
            (
                _iter_csv_batches(content, separator)
                if separator
                else _iter_xlsx_batches(content, max_sheets)
            ),
        )
    except codecs.DECODING_ERRORS as error:
        yield to_record_batch(
            {"reason": [f"cannot be decoded: {type(error).__name__}: {error}"]}
        )


def _iter_csv_batches(content: bytes, separator: str) -> Iterator[dict[str, Sequence]]:
    for batch_index, (row_numbers, cells) in enumerate(
        codecs.read_csv(content, separator)
    ):
        if len(row_numbers):
            yield {
                "sheet_no": np.ones_like(row_numbers),
                "row_no": row_numbers,
                "cells" if batch_index else "headers": cells,
            }


def _iter_xlsx_batches(
    content: bytes, max_sheets: int | None
) -> Iterator[dict[str, Sequence]]:
    def iter_records() -> Iterator[tuple]:
        for sheet_no, sheet in enumerate(
            codecs.read_xlsx(content)[:max_sheets], start=1
        ):
            headers = []
            for row_no, cells in sheet.rows:
                if row_no == 1:
                    headers, cells = cells, None
                yield sheet_no, sheet.name, row_no, headers, cells

    return (
        dict(zip(_DECODED_SCHEMA.names, zip(*chunk)))
        for chunk in batched(iter_records(), codecs.ROWS_PER_BATCH)
    )
