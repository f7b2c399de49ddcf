"""Tables that the jobs maintain under a single output folder."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.functions.literals import create_small_dataframe
from cohortwatch.runtime import resolve_output_dir, run_concurrently
from cohortwatch.schema import (
    GOLD,
    KEY,
    LONG,
    PANEL,
    PANEL_TYPES,
    SCORED,
    TEXT,
    YEAR,
    build_schema,
)
from cohortwatch.sources.store import KeyedTable, Table

log = logging.getLogger(__name__)

_MERGED_PANEL_SCHEMA = build_schema(**PANEL_TYPES, merge_action=TEXT, merge_id=TEXT)
_LIVE_SILVER_SCHEMA = build_schema(**PANEL_TYPES, row_id=LONG)


class Layers:
    """The silver (validated), quarantine (rejected), gold (labelled) and scored tables, plus the model and reports.

    ``panel`` and ``live_silver`` also hold validated rows, updated by batch merges and by a stream respectively.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.root = resolve_output_dir(spark, out_dir)
        self.silver = Table(spark, self.path("silver"), PANEL, partition_by=[YEAR])
        self.quarantine = Table(spark, self.path("quarantine"))
        self.gold = Table(spark, self.path("gold"), GOLD, partition_by=[YEAR])
        self.scored = Table(spark, self.path("scored"), SCORED, partition_by=[YEAR])
        self.panel = KeyedTable(spark, self.path("panel"), _MERGED_PANEL_SCHEMA, KEY)
        self.live_silver = KeyedTable(
            spark, self.path("live_silver"), _LIVE_SILVER_SCHEMA, KEY, ["row_id"]
        )
        self.model_path = self.path("model")

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the output folder."""
        return f"{self.root}/{name}"

    def report(self, name: str) -> Table:
        """Return the report table called ``name``."""
        return Table(self.spark, self.path(f"reports/{name}"))

    def write_reports(
        self, reports: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write reports concurrently, and return each one read back from storage."""

        def write_report(name: str) -> DataFrame:
            return self.report(name).replace(reports[name]())

        return dict(
            zip(
                reports,
                run_concurrently(
                    self.spark, *[partial(write_report, name) for name in reports]
                ),
            )
        )

    def run_stage(
        self,
        name: str,
        stage_fn: Callable[[], object],
        inputs: Mapping,
        outputs: Sequence[Table],
        resume: bool = True,
    ) -> None:
        """Run ``stage_fn``. With ``resume``, skip a completed stage whose ``inputs`` and ``outputs`` are unchanged.

        The completion record is cleared first and written last, so a stage interrupted at any point is rerun.
        """
        state_table = Table(
            self.spark,
            self.path(f"completed/{name}"),
            build_schema(inputs=TEXT, outputs=TEXT),
        )

        def serialize_state() -> tuple[str, str]:
            return json.dumps(inputs, default=repr), json.dumps(
                [table.locations() for table in outputs]
            )

        if state_table.exists():
            if resume and state_table.read().first() == serialize_state():
                log.info(
                    "%s is finished and its inputs are unchanged; skipping it", name
                )
                return
            state_table.replace(
                create_small_dataframe(self.spark, [], state_table.schema)
            )
        stage_fn()
        state_table.replace(
            create_small_dataframe(self.spark, [serialize_state()], state_table.schema)
        )
