"""Base class for streaming jobs: a file source, a checkpoint and idempotent micro-batches."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortwatch import filesystem
from cohortwatch.errors import require_columns
from cohortwatch.sources.inputs import SCHEMAS, read_input, resolve_table_path
from cohortwatch.sources.layers import Layers
from cohortwatch.sources.store import Table

BACKFILL_BATCHES = 3


class StreamJob(ABC):
    """Streams Parquet files from a landing directory and incrementally updates tables under ``out_dir``.

    The checkpoint is also stored under ``out_dir``, so a job restarted on that directory resumes where it
    stopped. Spark may then replay the last micro-batch; the output tables detect this by its batch id.
    """

    source: ClassVar[str]
    required: ClassVar[Sequence[str]] = ()

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.layers = Layers(spark, out_dir)

    @classmethod
    def create(
        cls, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> Self:
        """Create the job, loading any static inputs it needs from the tables in ``data_dir``."""
        return cls(spark, out_dir)

    def settings(self) -> dict[str, str]:
        """Return the Spark configuration overrides that apply only to this stream."""
        return {}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations between the source and ``store``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, landing_dir: str, files_per_batch: int = 1000, interval: str | None = None
    ) -> StreamingQuery:
        """Process the files in ``landing_dir`` and stop; with ``interval``, keep polling for new files.

        Files present at startup must have the ``required`` columns.
        """
        if (
            self.required
            and self.spark.read.schema(SCHEMAS[self.source])
            .parquet(landing_dir)
            .inputFiles()
        ):
            require_columns(
                self.spark.read.parquet(landing_dir).columns,
                self.required,
                f"table {self.source}",
            )
        stream_df = (
            self.spark.readStream.schema(SCHEMAS[self.source])
            .option("maxFilesPerTrigger", files_per_batch)
            # By default Spark skips files more than a week older than the newest file it has seen.
            .option("maxFileAge", "36500d")
            .parquet(landing_dir)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _temporary_conf(self.spark, self.settings()):
            return (
                self.prepare(stream_df)
                .writeStream.outputMode("update")
                .option(
                    "checkpointLocation",
                    self.layers.path(f"checkpoints/{type(self).__name__}"),
                )
                .trigger(**trigger)
                .foreachBatch(self.store)
                .start()
            )

    def backfill(self, data_dir: str, num_batches: int = BACKFILL_BATCHES) -> DataFrame:
        """Run the job over a stored input table in several micro-batches, and return the result.

        A table with enough files is streamed in place. A micro-batch reads whole files, so a table with too
        few is first repartitioned into a staging copy, as is a layer used in place of an input table.
        """
        input_df = read_input(self.spark, data_dir, self.source, self.required)
        landing_dir = resolve_table_path(data_dir, self.source)
        num_files = len(input_df.inputFiles())
        if num_files < num_batches or not filesystem.exists(self.spark, landing_dir):
            staging_table = Table(
                self.spark, self.layers.path(f"backfill/{self.source}"), input_df.schema
            )
            if not staging_table.exists():
                staging_table.replace(
                    input_df.repartition(
                        num_batches * max(1, input_df.rdd.getNumPartitions())
                    )
                )
            landing_dir = staging_table.locations()[0]
            num_files = len(staging_table.read().inputFiles())
        self.start(landing_dir, math.ceil(num_files / num_batches)).awaitTermination()
        return self.result()


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A stream copies them at startup, so they can then be restored."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
