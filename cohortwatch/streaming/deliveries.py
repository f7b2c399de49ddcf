"""Streaming jobs that update the panel from sheet rows, workbooks and late-arriving corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.operators import harmonize, validate
from cohortwatch.operators.ranking import deduplicate_keep_last
from cohortwatch.runtime import checkpoint, run_concurrently
from cohortwatch.schema import (
    ERROR_TYPES,
    KEY,
    KEY_TYPES,
    LONG,
    PANEL_COLUMNS,
    PANEL_TYPES,
    build_schema,
)
from cohortwatch.sources import inbox
from cohortwatch.sources.store import TOMBSTONE_COLUMN, KeyedTable
from cohortwatch.streaming.job import StreamJob

_QUARANTINE_SCHEMA = build_schema(**KEY_TYPES, row_id=LONG, **ERROR_TYPES)
_WORKBOOK_ROW_SCHEMA = build_schema(**PANEL_TYPES, file_id=LONG)


class SheetsToSilver(StreamJob):
    """Upserts each student-year's latest sheet row into ``live_silver`` if valid, else ``live_quarantine``.

    A row is upserted into one table and tombstoned in the other, versioned by ``row_id`` in both. A late
    row with a lower id is therefore superseded in both tables, and no batch has to read existing data.
    """

    source = "sheet_rows"

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self.silver = self.layers.live_silver
        self.quarantine = KeyedTable(
            spark,
            self.layers.path("live_quarantine"),
            _QUARANTINE_SCHEMA,
            KEY,
            ["row_id"],
        )
        self.refused = self.layers.report("live_refused_sheets")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df, rejected_df = harmonize.split_records_and_rejected_sheets(batch_df)
        run_concurrently(
            self.spark,
            lambda: self._store_rows(records_df, batch_id),
            lambda: self.refused.append(rejected_df, batch_id),
        )

    def result(self) -> DataFrame:
        return self.silver.read().select(*PANEL_COLUMNS)

    def _store_rows(self, records_df: DataFrame, batch_id: int) -> None:
        latest_df = deduplicate_keep_last(records_df, KEY, ["row_id"]).select(
            *PANEL_COLUMNS, "row_id"
        )
        validated_df = checkpoint(
            validate.with_errors(validate.normalize_codes(latest_df))
        )
        is_valid = F.col("error_count") == 0
        run_concurrently(
            self.spark,
            lambda: self.silver.upsert(
                validated_df.withColumn(TOMBSTONE_COLUMN, ~is_valid), batch_id
            ),
            lambda: self.quarantine.upsert(
                validated_df.withColumn(TOMBSTONE_COLUMN, is_valid), batch_id
            ),
        )


class WorkbookInbox(StreamJob):
    """Upserts incoming workbooks into ``live_panel``, keeping the highest ``file_id`` per student-year."""

    source = "inbox_files"

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self.panel = KeyedTable(
            spark,
            self.layers.path("live_panel"),
            _WORKBOOK_ROW_SCHEMA,
            KEY,
            ["file_id"],
        )
        self.refused = self.layers.report("live_refused_files")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        loaded = inbox.load_workbooks(batch_df)
        run_concurrently(
            self.spark,
            lambda: self.panel.upsert(
                deduplicate_keep_last(loaded.rows, KEY, inbox.FILE_ORDER), batch_id
            ),
            lambda: self.refused.append(loaded.refused, batch_id),
        )

    def result(self) -> DataFrame:
        return self.panel.read()


def stream_sheets_to_silver(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream all of ``sheet_rows`` and return the validated panel."""
    return SheetsToSilver(spark, out_dir).backfill(data_dir)


def stream_workbook_inbox(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream all of ``inbox_files`` and return the canonical panel."""
    return WorkbookInbox(spark, out_dir).backfill(data_dir)
