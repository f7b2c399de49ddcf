"""Helpers for converting small Python values to Spark literals and DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType


def nested_literal(value: Any, data_type: DataType | str) -> Column:
    """Convert a nested list or dict to a single literal, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def translate(key: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    return F.try_element_at(nested_literal(dict(mapping), "map<string,string>"), key)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, so reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
