"""Spark source and sink for web archives (``.warc.zst``).

Tasks stream whole files through Arrow's file systems, one record at a time, so an archive can be any size.
The folder must be accessible to every executor: a shared mount, HDFS or an object store.
"""

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortwatch.errors import InputError
from cohortwatch.filesystem import names_in, qualify_path
from cohortwatch.llm.arrays import (
    ROW_OVERHEAD_BYTES,
    SLICE_BYTES,
    build_batch,
    slice_batches,
)
from cohortwatch.llm.frames import Batches, cast_id_to_long, map_batches, sanitise_text
from cohortwatch.llm.warc_format import (
    MAX_RECORD_BYTES,
    ArchiveError,
    FrameReader,
    Record,
    format_digest,
    format_record,
    parse_digest,
    parse_record,
    write_frames,
)
from cohortwatch.runtime import stage

SUFFIX = ".warc.zst"
# The WARC 1.1 profile URI for a revisit of an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
NO_URL = "about:blank"

_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_MANIFEST_SCHEMA = pa.schema({"archive": pa.string(), "records": pa.int64()})
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id, url, html`` to a new folder, and return the manifest of archives.

    Payloads of ``min_revisit_bytes`` or more are deduplicated: the largest ``page_id`` becomes the response and
    the others become revisits. Rows that tie for the largest id, or have a null id, are all responses. Exact
    duplicate rows are each written under the same record id. Null HTML becomes an empty payload, a null URL becomes
    ``about:blank``, and other URLs are percent-encoded. Pages are never truncated, other columns
    are ignored, and an empty DataFrame produces no archives.

    An archive is renamed to its final path only when complete, and a retried task uses the same path, so a lost
    executor leaves no partial or duplicate archive. The manifest is written last, under ``_manifest``.
    """
    spark = pages_df.sparkSession
    if names_in(spark, folder):
        raise InputError(f"{folder} is not empty; archives go into a new folder")
    payloads_df = pages_df.select(
        cast_id_to_long("page_id"),
        F.col("url").cast("string").alias("url"),
        sanitise_text("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    # Stage entries for duplicated payloads only. If there are few, Spark broadcasts them and no page is shuffled.
    originals_df = stage(
        payloads_df.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.min("page_id").alias("least"),
        )
        .filter(F.col("least") < F.col("original.page_id"))
        .select("content", "original")
    )
    records_df = payloads_df.join(originals_df, "content", "left").drop("content")
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    manifest_path = f"{folder}/_manifest/archives"
    map_batches(
        records_df,
        partial(_write_archive, qualify_path(spark, folder), timestamp),
        _MANIFEST_SCHEMA,
    ).write.parquet(manifest_path)
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(manifest_path)


def read_archives(
    spark: SparkSession,
    folder: str,
    payloads: bool = True,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the archives under ``folder`` into one row per record, with its location, main headers and payload.

    ``payload_digest`` is a hexadecimal SHA-1. A revisit has its declared digest and no payload; see
    ``resolve_revisits``. With ``payloads=False``, payloads are decoded and validated but not returned to Spark.

    Corrupt data fails the job, reporting the file and offset. With ``strict=False`` it produces an ``error`` row
    instead. Reading continues after an invalid record, but the rest of an archive is skipped after a frame that
    cannot be decoded or that decompresses to more than ``max_record_bytes``.
    """

    def read_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for archive_path in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            for row in _read_archive(archive_path, max_record_bytes):
                if strict and "error" in row:
                    raise ArchiveError(
                        f"{archive_path}, offset {row['offset']}: {row['error']}"
                    )
                rows.append(row if payloads else row | {"payload": None})
                buffered_bytes += (
                    len(rows[-1].get("payload") or b"") + ROW_OVERHEAD_BYTES
                )
                if buffered_bytes > SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    return map_batches(files_df.select("path"), read_partition, _RECORD_SCHEMA)


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return an index of ``records_df``, without payloads, in which revisits are joined to their responses.

    A revisit gets the ``payload_bytes`` of its response, and that page's id as ``refers_to``. Both are null if
    the response is not among the records.
    """
    index_df = stage(records_df.drop("payload"))
    responses_df = (
        index_df.filter(F.col("record_type") == "response")
        .groupBy(F.col("record_id").alias("wanted"))
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("payload_bytes"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    # Stage both sides so that the join has plain shuffles and Spark can split partitions skewed by a popular page.
    revisits_df = index_df.filter(is_revisit).drop("payload_bytes")
    resolved_df = revisits_df.join(
        stage(responses_df), F.col("refers_to_record") == F.col("wanted"), "left"
    )
    return index_df.filter(~is_revisit).unionByName(
        resolved_df.drop("wanted"), allowMissingColumns=True
    )


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path string, which is not percent-encoded, to an Arrow file system and path."""
    return FileSystem.from_uri(quote(path, safe="/:@"))


def _write_archive(folder: str, date: str, batches: Batches) -> Batches:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "payload")
    )
    first_page = next(pages, None)
    if first_page is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():05d}{SUFFIX}"
    file_system, directory = _resolve_path(folder)
    file_system.create_dir(directory)
    temp_path = f"{directory}/.{uuid.uuid4().hex}.open"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        record_count = write_frames(
            stream, (_build_record(date, **page) for page in chain([first_page], pages))
        )
    file_system.move(temp_path, f"{directory}/{file_name}")
    yield build_batch(
        _MANIFEST_SCHEMA, archive=[f"{folder}/{file_name}"], records=[record_count]
    )


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = format_digest(payload)
    is_revisit = original is not None and page_id not in (None, original["page_id"])
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _derive_record_id(digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or NO_URL, safe=_URL_PUNCTUATION),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _derive_record_id(digest, **original),
        }
    return format_record(headers, http_head.encode() + (b"" if is_revisit else payload))


def _derive_record_id(digest: str, page_id: int | None, url: str | None) -> str:
    """Derive a deterministic record id, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest} {page_id} {url}').urn}>"


def _read_archive(archive_path: str, max_record_bytes: int) -> Iterator[dict]:
    file_system, path = _resolve_path(archive_path)
    with file_system.open_input_stream(
        path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        reader = FrameReader(stream, max_record_bytes)
        try:
            for frame in reader:
                try:
                    fields = _extract_record_fields(parse_record(frame))
                except ArchiveError as error:
                    fields = {"error": str(error)}
                yield {"archive": archive_path, "offset": reader.offset, **fields}
        except ArchiveError as error:
            yield {
                "archive": archive_path,
                "offset": reader.offset,
                "error": str(error),
            }


def _extract_record_fields(record: Record) -> dict:
    headers, payload = record
    fields = {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "date": headers["warc-date"],
        "page_id": _parse_page_id(headers.get("warc-page-id", "")),
        "url": headers.get("warc-target-uri"),
        "refers_to_record": headers.get("warc-refers-to"),
    }
    if fields["record_type"] != "revisit":
        digest = hashlib.sha1(payload).hexdigest()
        return fields | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }
    if "warc-payload-digest" in headers:
        algorithm, declared_digest = parse_digest(headers["warc-payload-digest"])
        fields["payload_digest"] = (
            declared_digest.hex() if algorithm == "sha1" else None
        )
    return fields


def _parse_page_id(header_value: str) -> int | None:
    """Parse the page id as a long, or return None. Other writers may omit this extension header or use other types."""
    digits = header_value.removeprefix("-")
    is_long = (
        digits.isdecimal()
        and len(digits) < 20
        and -(2**63) <= int(header_value) < 2**63
    )
    return int(header_value) if is_long else None
