"""Versioned tables with atomic writes, so an interrupted job cannot corrupt them.

Spark's overwrite mode deletes the old files before the new ones exist. Here every write goes to a new
numbered folder instead, and is committed only once that folder contains Spark's ``_SUCCESS`` marker::

    silver/v00000001-full/        superseded by the next full version
    silver/v00000002-full/        live
    silver/v00000003-delta-6/     compacted into version 5
    silver/v00000004-delta-7/     compacted into version 5
    silver/v00000005-since3-7/    live: the changes from micro-batches 6 and 7
    silver/v00000006-delta-8/     uncommitted (no marker), so ignored

A table supports one writer at a time. Nothing is ever deleted; ``superseded`` lists versions that can be expired.
Long histories are split into subfolders, and only those containing a live version are opened.
"""

import logging
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from cohortwatch import filesystem
from cohortwatch.errors import InputError
from cohortwatch.operators.ranking import deduplicate_keep_last

log = logging.getLogger(__name__)

TOMBSTONE_COLUMN = "_deleted"

# Whitespace, quotes and line breaks inside a value must round-trip unchanged.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
VERSIONS_PER_FOLDER = 256
COMPACT_AFTER = 16

_VERSION_NAME = re.compile(r"v(\d+)-(full|delta|since(\d+))(?:-(\d+))?")
_SUBFOLDER_NAME = re.compile(r"from(\d+)")


class Version(NamedTuple):
    """A single write to a table. It supersedes earlier versions from ``since`` onward (0 for a full version)."""

    number: int
    since: int
    batch_id: int | None
    path: str


class Table:
    """A versioned table that supports overwrite and append. Pass ``schema`` for partitioned or CSV tables."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        compact_after: int = COMPACT_AFTER,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self.compact_after = compact_after

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return any(self._finished())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        live_versions = self._live()
        if not live_versions:
            raise InputError(f"no finished table at {self.path}")
        return self._combine(live_versions)

    def stored_columns(self) -> list[str]:
        """Return the columns of ``read`` that exist in the data files; the others are read as null."""
        df = self.read()
        if not df.inputFiles():
            return df.columns
        stored_df = self.spark.read.load(
            self.locations()[0], self.file_format, **self._options()
        )
        return [name for name in df.columns if name in stored_df.columns]

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return it read back from storage."""
        if not self.holds_batch(batch_id):
            self._write(rows, "full", batch_id)
        return self.read()

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows``, then compact the newer versions if more than ``compact_after`` are live."""
        if not self.holds_batch(batch_id):
            self._write(rows, "delta", batch_id)
        if len(live_versions := self._live()) > self.compact_after:
            self._compact(live_versions, batch_id)

    def holds_batch(self, batch_id: int | None) -> bool:
        """Return whether this micro-batch is committed. Writes skip committed batches, so replays are idempotent."""
        if batch_id is None:
            return False
        latest_batch_id = next(
            (
                version.batch_id
                for version in self._finished()
                if version.batch_id is not None
            ),
            -1,
        )
        if batch_id < latest_batch_id:
            raise InputError(
                f"{self.path} is ahead of its stream; was the stream's checkpoint lost?"
            )
        return batch_id == latest_batch_id

    def finished_at(self) -> int:
        """Return the time of the latest commit in epoch milliseconds."""
        return filesystem.get_modification_time(
            self.spark, f"{next(self._finished()).path}/_SUCCESS"
        )

    def locations(self) -> list[str]:
        """Return the paths of the live versions, oldest first."""
        return [version.path for version in self._live()]

    def superseded(self) -> list[str]:
        """Return the paths of older versions that new reads no longer use."""
        live_versions = self._live()
        older_versions = (
            self._versions(below=live_versions[-1].number) if live_versions else []
        )
        return [
            version.path
            for version in sorted(older_versions)
            if version not in live_versions
        ]

    def _compact(self, versions: Sequence[Version], batch_id: int | None) -> None:
        """Compact a version only once the later ones together reach its size, to limit write amplification."""
        sizes = [
            filesystem.get_folder_size(self.spark, version.path) for version in versions
        ]
        start = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(versions) - 2,
        )
        self._write(
            self._combine(versions[start:]),
            f"since{versions[start].since}" if start else "full",
            batch_id,
        )

    def _write(self, rows: DataFrame, kind: str, batch_id: int | None) -> None:
        self.schema = self.schema or rows.schema
        number = next((version.number for version in self._versions()), 0) + 1
        folder = f"{self._folder_of(number)}/v{number:08d}-{kind}" + (
            "" if batch_id is None else f"-{batch_id}"
        )
        (
            rows.select(*self.schema.names)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .save(
                folder,
                self.file_format,
                partitionBy=self.partition_by,
                **self._options(),
            )
        )
        log.info("wrote %s", folder)

    def _combine(self, versions: Sequence[Version]) -> DataFrame:
        if self.partition_by:
            return reduce(DataFrame.unionByName, map(self._scan, versions))
        return self._scan(*versions)

    def _scan(self, *versions: Version) -> DataFrame:
        paths = [version.path for version in versions]
        df = self.spark.read.load(
            paths, self.file_format, self.schema, **self._options()
        )
        return df.select(*self.schema.names) if self.schema else df

    def _options(self) -> dict[str, object]:
        return CSV_OPTIONS if self.file_format == "csv" else {}

    def _live(self) -> list[Version]:
        """Return the committed versions that have not been superseded, oldest first."""
        live_versions = []
        committed_versions = self._finished()
        while version := next(committed_versions, None):
            live_versions.insert(0, version)
            if version.since < version.number:
                committed_versions = self._finished(below=version.since)
        return live_versions

    def _finished(self, below: int | None = None) -> Iterator[Version]:
        return (
            v
            for v in self._versions(below)
            if filesystem.exists(self.spark, f"{v.path}/_SUCCESS")
        )

    def _versions(self, below: int | None = None) -> Iterator[Version]:
        """Yield versions numbered lower than ``below``, newest first. Folders are listed lazily."""
        if below is None:
            subfolders = self._matches(self.path, _SUBFOLDER_NAME)
            below = (
                max((int(match[1]) for match in subfolders), default=0)
                + VERSIONS_PER_FOLDER
            )
        for folder in map(
            self._folder_of, reversed(range(0, below, VERSIONS_PER_FOLDER))
        ):
            for match in self._matches(folder, _VERSION_NAME):
                since = 0 if match[2] == "full" else int(match[3] or match[1])
                if int(match[1]) < below:
                    yield Version(
                        int(match[1]),
                        since,
                        match[4] and int(match[4]),
                        f"{folder}/{match[0]}",
                    )

    def _folder_of(self, number: int) -> str:
        first_version = number - number % VERSIONS_PER_FOLDER
        return f"{self.path}/from{first_version:08d}" if first_version else self.path

    def _matches(self, folder: str, pattern: re.Pattern) -> Iterator[re.Match]:
        return filter(
            None,
            map(
                pattern.fullmatch,
                sorted(filesystem.names_in(self.spark, folder), reverse=True),
            ),
        )


class CounterTable(Table):
    """A versioned table with one row of counters per key. Appends increment the counters.

    Counts are summed on read and during compaction, so writing an increment never reads existing data.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        super().append(self._summed(rows), batch_id)

    def _combine(self, versions: Sequence[Version]) -> DataFrame:
        return self._summed(super()._combine(versions))

    def _summed(self, rows: DataFrame) -> DataFrame:
        counter_types = {
            field.name: field.dataType
            for field in self.schema
            if field.name not in self.key
        }
        return rows.groupBy(*self.key).agg(
            *[
                F.sum(name).cast(counter_types[name]).alias(name)
                for name in counter_types
            ]
        )


class KeyedTable(Table):
    """A merge-on-read table with one current row per non-null key, updated by upserts.

    An upsert writes only the changed rows. Reads keep the latest row per key, ordered by
    ``sequence`` and then by version, so a late-arriving row with a lower sequence has no effect.
    Tombstones are retained during compaction so that such rows cannot restore a deleted key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        sequence: Sequence[str] = (),
        compact_after: int = COMPACT_AFTER,
    ):
        storage_schema = StructType(
            [*schema.fields, StructField(TOMBSTONE_COLUMN, BooleanType())]
        )
        super().__init__(spark, path, storage_schema, compact_after=compact_after)
        self.key = list(key)
        self.sequence = list(sequence)

    def read(self) -> DataFrame:
        return super().read().filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)

    def upsert(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or update one row per key. A row with ``TOMBSTONE_COLUMN`` set to true deletes the key instead."""
        self.append(changes_df, batch_id)

    def _write(self, rows: DataFrame, kind: str, batch_id: int | None) -> None:
        flagged_df = (
            rows
            if TOMBSTONE_COLUMN in rows.columns
            else rows.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        )
        super()._write(flagged_df, kind, batch_id)

    def _combine(self, versions: Sequence[Version]) -> DataFrame:
        base_df, *delta_dfs = [
            self._scan(version).withColumn("_version", F.lit(version.number))
            for version in versions
        ]
        if not delta_dfs:
            return base_df.drop("_version")
        changes_df = reduce(DataFrame.unionByName, delta_dfs)
        order_by = [*self.sequence, "_version"]
        if versions[0].since:
            return deduplicate_keep_last(
                base_df.unionByName(changes_df), self.key, order_by
            ).drop("_version")
        # When the base is a full version, only rows whose key appears in the changes need deduplicating.
        unchanged_df = base_df.join(changes_df, self.key, "left_anti")
        if self.sequence:
            changes_df = changes_df.unionByName(
                base_df.join(changes_df, self.key, "left_semi")
            )
        return (
            deduplicate_keep_last(changes_df, self.key, order_by)
            .unionByName(unchanged_df)
            .drop("_version")
        )
