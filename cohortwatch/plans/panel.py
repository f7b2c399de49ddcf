"""Jobs that label and publish the stored panel and upsert new batches into it."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.operators import labels, validate
from cohortwatch.operators.labels import DEFAULT_RULE, RiskRule
from cohortwatch.operators.reshape import filter_years
from cohortwatch.plans.ingestion import reconciled_rows, write_quarantine
from cohortwatch.runtime import checkpoint, run_concurrently
from cohortwatch.schema import KEY, LABEL_INPUTS, LOOK_AHEAD, PANEL
from cohortwatch.sources.inputs import read_panel
from cohortwatch.sources.layers import Layers
from cohortwatch.sources.store import KeyedTable, Table


def next_period_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student-year's next observation and the deltas of the three measures that define risk."""
    panel = read_panel(spark, data_dir)
    return labels.with_next_observation(panel).select(*KEY, "ano_next", *LOOK_AHEAD)


def build_gold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: RiskRule = DEFAULT_RULE,
) -> DataFrame:
    """Label students whose results decline by the next observation, impute the core measures, and write gold."""
    panel = read_panel(spark, data_dir)
    return Layers(spark, out_dir).gold.replace(labels.build_gold_rows(panel, rule))


def publish_panel_layer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the panel partitioned by year, export it as CSV, and return the analysis years read from the CSV."""
    layers = Layers(spark, out_dir)
    panel = read_panel(spark, data_dir)
    csv_table = Table(spark, layers.path("silver_csv"), PANEL, file_format="csv")
    exported, _ = run_concurrently(
        spark, lambda: csv_table.replace(panel), lambda: layers.silver.replace(panel)
    )
    return filter_years(exported)


def upsert_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the incoming sheets and legacy dataset, and upsert the valid rows into the ``panel`` table.

    The first run initializes the table from the stored panel. Returns the updated table, with
    ``merge_action`` set to ``inserted``, ``replaced`` or ``kept`` for this merge. Downstream jobs that use
    the output directory as their input read the merged table.
    """
    layers = Layers(spark, out_dir)
    table = layers.panel

    def create_table_if_missing() -> None:
        if not table.exists():
            merge_defaults = {"merge_action": F.lit("kept"), "merge_id": F.lit("")}
            table.replace(read_panel(spark, data_dir).withColumns(merge_defaults))

    def validate_batch() -> DataFrame:
        reconciled = checkpoint(reconciled_rows(spark, data_dir))
        write_quarantine(reconciled, layers)
        return validate.filter_valid_rows(reconciled)

    _, batch = run_concurrently(spark, create_table_if_missing, validate_batch)
    return upsert_delivery(table, batch)


def upsert_delivery(table: KeyedTable, batch: DataFrame) -> DataFrame:
    """Upsert canonical rows into the ``panel`` table, writing only those rows, and return the updated table."""
    merge_id = uuid.uuid4().hex
    existing_keys = table.read().select(*KEY, F.lit("replaced").alias("merge_action"))
    changes = batch.join(existing_keys, KEY, "left").fillna(
        {"merge_action": "inserted"}
    )
    table.upsert(changes.withColumn("merge_id", F.lit(merge_id)))
    merge_action = F.when(
        F.col("merge_id") == merge_id, F.col("merge_action")
    ).otherwise("kept")
    return table.read().withColumn("merge_action", merge_action).drop("merge_id")


def refresh_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk labels that upserting the incoming batch into the stored panel would add, flip or remove."""
    batch = validate.filter_valid_rows(reconciled_rows(spark, data_dir)).select(
        *KEY, *LABEL_INPUTS
    )
    return labels.label_changes(read_panel(spark, data_dir), checkpoint(batch))
