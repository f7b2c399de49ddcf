"""CSV export and import of data layers for exchange with external tools.

A CSV directory holds each layer either as ``<layer>.csv``, a file or directory of files from any tool, or as the
versioned ``<layer>_csv`` directory written by an export.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortwatch import filesystem
from cohortwatch.errors import InputError
from cohortwatch.operators import labels
from cohortwatch.operators.reshape import conform_to_schema, union_by_name
from cohortwatch.plans.ingestion import quarantine_rows
from cohortwatch.runtime import resolve_output_dir, run_concurrently
from cohortwatch.schema import (
    GOLD,
    INT,
    LONG,
    NUMBER,
    PANEL,
    QUARANTINE,
    SCORED,
    TEXT,
    build_schema,
)
from cohortwatch.sources.folders import read_layer_csv
from cohortwatch.sources.inputs import SCHEMAS, read_panel, read_scored
from cohortwatch.sources.layers import Layers
from cohortwatch.sources.store import Table

# Full layer schemas, including optional columns: the source location of rejected file rows and the baseline score.
LAYER_SCHEMAS = {
    "silver": PANEL,
    "quarantine": StructType(
        [*QUARANTINE, *build_schema(file_id=LONG, sheet_no=INT, row_no=LONG)]
    ),
    "gold": GOLD,
    "scored": StructType([*SCORED, *build_schema(score_baseline=NUMBER)]),
}


def export_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the layers stored in ``data_dir`` as CSV, overwriting earlier exports. Return row counts per layer."""
    tables = {
        name: _layer_table(Layers(spark, data_dir), name) for name in LAYER_SCHEMAS
    }
    layer_dfs = {
        name: table.read().select(*table.stored_columns())
        for name, table in tables.items()
        if table.exists()
    }
    if not layer_dfs:
        raise InputError(f"there is no finished layer in {data_dir}")
    return _count_layer_rows(
        _export_layers(spark, layer_dfs, resolve_output_dir(spark, out_dir))
    )


def import_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layers: Sequence[str] = tuple(LAYER_SCHEMAS),
) -> DataFrame:
    """Import layers from CSV for analysis, modelling and triage. Return row counts per layer.

    Nothing is written unless every requested file exists and has the student and year columns.
    """
    return _count_layer_rows(_import_layers(data_dir, layers, Layers(spark, out_dir)))


def exchange_layers_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Round-trip all four layers of the input tables through CSV and return the imported rows."""
    layers = Layers(spark, out_dir)
    panel_df = read_panel(spark, data_dir)
    quarantine_df, gold_df = run_concurrently(
        spark,
        lambda: quarantine_rows(spark, data_dir),
        lambda: labels.build_gold_rows(panel_df),
    )
    layer_dfs = {
        "silver": panel_df,
        "quarantine": quarantine_df,
        "gold": gold_df,
        "scored": read_scored(spark, data_dir),
    }
    _export_layers(spark, layer_dfs, layers.root)
    output_fields = [*PANEL, *QUARANTINE, *GOLD, *SCHEMAS["scored_students"]]
    imported_df = _union_layers(_import_layers(layers.root, list(layer_dfs), layers))
    return conform_to_schema(
        imported_df,
        {"camada": TEXT} | {field.name: field.dataType for field in output_fields},
    )


def _export_layers(
    spark: SparkSession, layer_dfs: Mapping[str, DataFrame], csv_dir: str
) -> dict[str, DataFrame]:
    write_tasks = [
        partial(_csv_export_table(spark, csv_dir, name).replace, df)
        for name, df in layer_dfs.items()
    ]
    return dict(zip(layer_dfs, run_concurrently(spark, *write_tasks)))


def _import_layers(
    csv_dir: str, names: Sequence[str], layers: Layers
) -> dict[str, DataFrame]:
    spark = layers.spark

    def read_layer(name: str) -> DataFrame:
        path = f"{csv_dir}/{name}.csv"
        export_paths = _csv_export_table(spark, csv_dir, name).locations()
        source_path = (
            export_paths[0]
            if export_paths and not filesystem.exists(spark, path)
            else path
        )
        return read_layer_csv(spark, source_path, LAYER_SCHEMAS[name])

    def write_layer(name: str, df: DataFrame) -> DataFrame:
        # Write only the columns present in the input, so downstream jobs can report missing required columns.
        return Table(
            spark, layers.path(name), df.schema, getattr(layers, name).partition_by
        ).replace(df)

    source_dfs = run_concurrently(spark, *[partial(read_layer, name) for name in names])
    return dict(
        zip(
            names,
            run_concurrently(
                spark,
                *[partial(write_layer, *layer) for layer in zip(names, source_dfs)],
            ),
        )
    )


def _layer_table(layers: Layers, name: str) -> Table:
    """Return the table for a stored layer, extending its declared schema with the optional columns."""
    table = getattr(layers, name)
    return Table(
        layers.spark,
        table.path,
        table.schema and LAYER_SCHEMAS[name],
        table.partition_by,
    )


def _csv_export_table(spark: SparkSession, csv_dir: str, name: str) -> Table:
    return Table(spark, f"{csv_dir}/{name}_csv", file_format="csv")


def _union_layers(layers: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.withColumn("camada", F.lit(name)) for name, df in layers.items()
    )


def _count_layer_rows(layers: Mapping[str, DataFrame]) -> DataFrame:
    counts = {name: df.agg(F.count("*").alias("linhas")) for name, df in layers.items()}
    return _union_layers(counts).select("camada", "linhas")
