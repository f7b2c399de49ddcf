"""Test WARC round trips, third-party archives and corrupt archives. All pages and corruption are synthetic."""

import hashlib
import io
import struct
from random import Random

import pytest
import zstandard
from pyspark.errors import PythonException

from cohortwatch.errors import InputError
from cohortwatch.llm.warc import read_archives, resolve_revisits, write_archives
from cohortwatch.llm.warc_format import (
    ArchiveError,
    FrameReader,
    parse_record,
    write_frames,
)
from tests.llm.corpora import (
    to_sorted_tuples,
    random_sentence,
    with_conflicting_columns,
)

RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
    b"WARC-Target-URI:\r\n  http://example.org/\r\nWARC-Block-Digest: sha256:%s\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
) % hashlib.sha256(b"hello").hexdigest().encode()


def make_pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    )


def make_skippable_frame(magic, data):
    return struct.pack("<II", magic, len(data)) + data


def test_pages_round_trip_and_large_duplicates_become_revisits_of_max_id(
    spark, tmp_path
):
    rng = Random(12)
    output_dir = str(tmp_path / "new 100% folder")
    large_html = "é" * 500
    small_html = "x" * 999
    rows = [
        (100 + n, f"http://example.org/{n}", f"<p>{random_sentence(rng, 90)}</p>")
        for n in range(300)
    ]
    rows += [
        (1, "a", large_html),
        (2, None, large_html),
        (3, "b", large_html),
        (3, "b", large_html),
        (None, "c", large_html),
    ]
    rows += [
        (4, "d\r\nWARC-Type: x", small_html),
        (5, "", small_html),
        (6, "e", None),
        (7, "f", "\r\n\r\nWARC/1.1\r\n\0"),
    ]
    rows += [(8, "g", random_sentence(rng, 400_000))]
    manifest = write_archives(make_pages(spark, rows), output_dir).collect()
    assert sum(row.records for row in manifest) == len(rows)

    records_df = read_archives(spark, output_dir)
    payloads = [(n, (html or "").encode()) for n, _, html in rows]
    assert to_sorted_tuples(
        records_df.select("page_id", "payload")
    ) == to_sorted_tuples((n, None if n in (1, 2) else data) for n, data in payloads)
    index_df = resolve_revisits(records_df).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert to_sorted_tuples(index_df) == to_sorted_tuples(
        (
            n,
            len(data),
            hashlib.sha1(data).hexdigest(),
            *(("revisit", 3) if n in (1, 2) else ("response", None)),
        )
        for n, data in payloads
    )
    with pytest.raises(InputError, match="not empty"):
        write_archives(make_pages(spark, rows), output_dir)


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(make_pages(spark, []), str(tmp_path)).collect() == []
    assert resolve_revisits(read_archives(spark, str(tmp_path))).collect() == []


def test_archive_has_dictionary_frame_then_one_frame_per_record():
    rng, stream = Random(13), io.BytesIO()
    records = [random_sentence(rng, 200).encode() for _ in range(200)]
    write_frames(stream, records)
    data = stream.getvalue()
    magic, size = struct.unpack_from("<II", data)
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    data = data[8 + size :]
    assert (
        magic == 0x184D2A5D
        and zstandard.get_frame_parameters(data).dict_id == dictionary.dict_id()
    )
    for record in records:
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        assert decompressor.decompress(data) == record
        data = decompressor.unused_data
    assert data == b""

    uncompressed_dict_frame = make_skippable_frame(magic, dictionary.as_bytes())
    streamed_frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(RECORD)
    third_party_archive = (
        uncompressed_dict_frame
        + streamed_frame
        + make_skippable_frame(0x184D2A50, b"an extension")
        + streamed_frame
    )
    assert [
        parse_record(frame).payload
        for frame in FrameReader(io.BytesIO(third_party_archive))
    ] == [b"hello"] * 2


@pytest.mark.parametrize(
    "good, bad, complaint",
    [
        (b"WARC/1.0", b"HTTP/1.0", "version"),
        (b"WARC-Date:", b"WARC-Data:", "missing header warc-date"),
        (b"WARC-Target-URI", b"Target", "missing header warc-target-uri"),
        (b"warc-type: ", b"warc type ", "malformed"),
        (b"Length: 5", b"Length: 4", "Content-Length"),
        (b"Length: 5", b"Length: five", "Content-Length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "Content-Length"),
        (b"hello", b"jello", "does not match"),
        (b"sha256:", b"rot13:", "unreadable digest"),
    ],
)
def test_rejects_invalid_records(good, bad, complaint):
    with pytest.raises(ArchiveError, match=complaint):
        parse_record(RECORD.replace(good, bad))


def test_corrupt_archives_raise_in_strict_mode_and_return_error_rows_otherwise(
    spark, tmp_path
):
    frame = zstandard.compress(RECORD)
    (tmp_path / "cut.warc.zst").write_bytes(frame + frame[:-9])
    (tmp_path / "invalid.warc.zst").write_bytes(
        zstandard.compress(b"no record") + frame
    )
    (tmp_path / "noise.warc.zst").write_bytes(b"not an archive")
    (tmp_path / "swollen.warc.zst").write_bytes(zstandard.compress(bytes(1 << 20)))
    records_df = read_archives(
        spark, str(tmp_path), strict=False, max_record_bytes=1000
    )
    assert records_df.filter("error IS NULL").count() == 2
    assert to_sorted_tuples(
        records_df.dropna(subset="error").select("offset", "error")
    ) == [
        (0, "a frame holds more than 1000 bytes"),
        (0, "not a Zstandard frame"),
        (0, "the frame does not begin with a WARC version"),
        (len(frame), "the archive ends within a frame"),
    ]
    with pytest.raises(PythonException, match="warc.zst, offset"):
        read_archives(spark, str(tmp_path)).collect()
