"""Input tables, each stored as ``<folder>/<name>.parquet`` and read with an explicit schema."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, TimestampType

from cohortwatch import filesystem
from cohortwatch.errors import InputError, require_columns
from cohortwatch.layouts import EXPORT_COLUMNS, LEGACY_COLUMNS
from cohortwatch.schema import (
    INT,
    KEY,
    LABEL_INPUTS,
    LONG,
    NUMBER,
    NUMERIC_FEATURES,
    PANEL,
    PANEL_TYPES,
    SCORE,
    TEXT,
    build_schema,
)
from cohortwatch.sources.layers import Layers
from cohortwatch.sources.store import KeyedTable, Table

SCHEMAS = {
    "sheet_rows": build_schema(
        row_id=LONG,
        workbook=TEXT,
        sheet=TEXT,
        received_at=TimestampType(),
        headers=ArrayType(TEXT),
        cells=ArrayType(TEXT),
    ),
    "legacy_wide": build_schema(line_no=LONG, **dict.fromkeys(LEGACY_COLUMNS, TEXT)),
    **{
        table: build_schema(
            **{name: LONG if name.startswith("id_") else TEXT for name in columns}
        )
        for table, columns in EXPORT_COLUMNS.items()
    },
    "inbox_files": build_schema(
        file_id=LONG, site=TEXT, file_kind=TEXT, file_path=TEXT, file_bytes=BinaryType()
    ),
    "student_years": PANEL,
    "scored_students": build_schema(
        ra=TEXT,
        nome=TEXT,
        fase_analitica=TEXT,
        pedra=TEXT,
        **{name: PANEL_TYPES[name] for name in NUMERIC_FEATURES},
        target_risco=INT,
        score_risco=NUMBER,
        score_baseline=NUMBER,
        tipo_base_score=TEXT,
        threshold_modelo=NUMBER,
    ),
    "lookup_requests": build_schema(
        request_id=LONG,
        requested_at=TimestampType(),
        ano_referencia=INT,
        aluno_label=TEXT,
    ),
}


def read_input(
    spark: SparkSession, data_dir: str, name: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read an input table. Missing columns are filled with nulls; missing ``required`` columns raise an error.

    One job's output folder can be the next job's input folder. In that case ``scored_students`` falls back to
    the scored layer, and ``student_years`` to the most recently written table of validated rows.
    """
    schema = SCHEMAS[name]
    layer = _resolve_fallback_layer(spark, data_dir, name)
    path = layer.locations()[0] if layer else resolve_table_path(data_dir, name)
    if required:
        stored_columns = (
            layer.stored_columns() if layer else spark.read.parquet(path).columns
        )
        require_columns(stored_columns, required, f"table {name}")
    if isinstance(layer, KeyedTable):
        return layer.read().select(*schema.names)
    df = spark.read.schema(schema).parquet(path)
    # Spark returns partition columns last, regardless of their position in the schema.
    return df if df.columns == schema.names else df.select(*schema.names)


def resolve_table_path(data_dir: str, name: str) -> str:
    """Return the Parquet file or folder path of table ``name``, ignoring fallback layers."""
    return f"{data_dir}/{name}.parquet"


def fingerprint_inputs(spark: SparkSession, data_dir: str, names: Sequence[str]) -> int:
    """Hash the path, size and modification time of every file in these tables, without opening the files."""
    for name in names:
        _resolve_fallback_layer(spark, data_dir, name)
    files_df = spark.read.load(
        [resolve_table_path(data_dir, name) for name in names],
        "binaryFile",
        recursiveFileLookup=True,
    )
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def read_panel(
    spark: SparkSession, data_dir: str, required: Sequence[str] = LABEL_INPUTS
) -> DataFrame:
    """Read the panel: one validated row per student and year. The key and ``required`` columns must exist."""
    return read_input(spark, data_dir, "student_years", [*KEY, *required])


def read_scored(
    spark: SparkSession, data_dir: str, required: Sequence[str] = (SCORE,)
) -> DataFrame:
    """Read features, risk scores and known outcomes per student-year. The key and ``required`` columns must exist."""
    return read_input(spark, data_dir, "scored_students", [*KEY, *required])


def read_scored_or_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the stored columns of the scored table, falling back to the gold layer."""
    layers = Layers(spark, data_dir)
    path = resolve_table_path(data_dir, "scored_students")
    if filesystem.exists(spark, path):
        scored_df = read_scored(spark, data_dir, required=())
        stored_columns = spark.read.parquet(path).columns
        return scored_df.select(
            *[name for name in scored_df.columns if name in stored_columns]
        )
    for layer in (layers.scored, layers.gold):
        if layer.exists():
            return layer.read().select(*layer.stored_columns())
    raise InputError(
        f"table scored_students is absent from {data_dir}, and so are the scored and gold layers"
    )


def read_exports(
    spark: SparkSession, data_dir: str, names: Iterable[str] = tuple(EXPORT_COLUMNS)
) -> dict[str, DataFrame]:
    """Read the school system exports in ``names`` (all six by default), keyed by table name."""
    return {name: read_input(spark, data_dir, name) for name in names}


def _resolve_fallback_layer(
    spark: SparkSession, data_dir: str, name: str
) -> Table | None:
    """Return None if table ``name`` exists, otherwise its fallback layer. Raise ``InputError`` if neither exists."""
    if filesystem.exists(spark, resolve_table_path(data_dir, name)):
        return None
    layers = Layers(spark, data_dir)
    fallbacks = {
        "student_years": [layers.panel, layers.live_silver, layers.silver],
        "scored_students": [layers.scored],
    }
    existing_tables = [table for table in fallbacks.get(name, []) if table.exists()]
    if not existing_tables:
        raise InputError(f"table {name} is absent from {data_dir}")
    return max(existing_tables, key=Table.finished_at)
