"""Encoding and decoding of Zstandard-compressed WARC files, following the IIPC specification.

A file may begin with a skippable frame that holds a dictionary, optionally compressed. Each record then
has its own frame. Other skippable frames are extensions and are ignored.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

FRAME_MAGIC = 0xFD2FB528
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)

DICTIONARY_BYTES = 32 << 10
DICTIONARY_SAMPLE_BYTES = 1 << 20
MAX_RECORD_BYTES = 1 << 30

_DOUBLE_CRLF = b"\r\n\r\n"
_READ_BYTES = 4096
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_HEADER_NAME = re.compile(r"[!#$%&'*+.^_`|~0-9A-Za-z-]+")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_HTTP_HEAD_END = re.compile(rb"\n\r?\n")
_CHUNKED = re.compile(rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE)
_CHUNK_START = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class Record(NamedTuple):
    """A record's headers, keyed by lower-case name, and its payload: the block without HTTP headers or chunking."""

    headers: dict[str, str]
    payload: bytes


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC 1.1 record, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
        + _DOUBLE_CRLF
        + block
        + _DOUBLE_CRLF
    )


def parse_record(data: bytes) -> Record:
    """Parse one record, validating its version, required headers, length, terminator and digests."""
    head, _, rest = data.partition(_DOUBLE_CRLF)
    version, *lines = _HEADER_CONTINUATION.sub(
        " ", head.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ArchiveError("the frame does not begin with a WARC version")
    headers = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if not colon or not _HEADER_NAME.fullmatch(name):
            raise ArchiveError(f"malformed header {name[:40]!r}")
        headers[name.lower()] = value.strip(" \t")
    for name in _REQUIRED_HEADERS + _REQUIRED_BY_TYPE.get(headers.get("warc-type"), ()):
        if not headers.get(name):
            raise ArchiveError(f"missing header {name}")

    block = rest[: -len(_DOUBLE_CRLF)]
    if not rest.endswith(_DOUBLE_CRLF) or headers["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise ArchiveError("Content-Length does not reach exactly to the record's end")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload, raw_body = _parse_http_body(block) if is_http else (block, block)
    _check_digest(headers, "warc-block-digest", block)
    # In revisit, truncated and segmented records, the payload digest covers bytes that are not all in the record.
    if headers["warc-type"] != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(headers, "warc-payload-digest", payload, raw_body)
    return Record(headers, payload)


def format_digest(data: bytes) -> str:
    """Format the SHA-1 of ``data`` as a base32 digest header value."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_digest(header_value: str) -> tuple[str, bytes]:
    """Parse a base32 or hexadecimal digest header into its algorithm and digest bytes."""
    algorithm, _, value = header_value.partition(":")
    try:
        algorithm, value = algorithm.lower().replace("-", ""), value.rstrip("=")
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except (ValueError, TypeError) as error:
        raise ArchiveError(f"unreadable digest {header_value[:80]!r}") from error


def _parse_http_body(message: bytes) -> tuple[bytes, bytes]:
    """Return an HTTP message's de-chunked body and its raw body. Crawlers may compute the digest over either."""
    head_end = _HTTP_HEAD_END.search(message)
    if head_end is None:
        return b"", b""
    body = message[head_end.end() :]
    return (
        _decode_chunked_body(body)
        if _CHUNKED.search(message, 0, head_end.end())
        else body
    ), body


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding. A truncated or already decoded body is returned unchanged."""
    chunks, offset = [], 0
    while chunk_header := _CHUNK_START.match(body, offset):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[chunk_header.end() : end])
        offset = end + 2
    return body


def _check_digest(headers: Mapping[str, str], name: str, *candidates: bytes) -> None:
    if name in headers:
        algorithm, declared_digest = parse_digest(headers[name])
        if all(
            hashlib.new(algorithm, data).digest() != declared_digest
            for data in candidates
        ):
            raise ArchiveError(f"{name} does not match the bytes")


def write_frames(stream: BinaryIO, records: Iterable[bytes]) -> int:
    """Write a dictionary trained on the first records, then one frame per record. Return the record count.

    The dictionary is omitted if there is too little data to train on, which the format allows.
    """
    records = iter(records)
    sample = []
    sample_bytes = 0
    while sample_bytes < DICTIONARY_SAMPLE_BYTES and (record := next(records, None)):
        sample.append(record)
        sample_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, sample, k=512, d=8, f=16
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dictionary = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        stream.write(
            struct.pack("<II", DICTIONARY_FRAME_MAGIC, len(compressed_dictionary))
            + compressed_dictionary
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    record_count = 0
    for record_count, record in enumerate(chain(sample, records), 1):
        stream.write(compressor.compress(record))
    return record_count


class FrameReader:
    """Streams an archive's decompressed frames one at a time. ``offset`` is the byte offset of the current frame."""

    def __init__(self, stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES):
        self.offset = 0
        self._stream = stream
        self._limit = max_record_bytes
        self._ahead, self._fetched = b"", 0

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zstandard.ZstdDecompressor()
        try:
            while magic_bytes := self._peek(4):
                self.offset = self._fetched - len(self._ahead)
                magic = int.from_bytes(magic_bytes, "little")
                if magic == FRAME_MAGIC:
                    yield self._decode(decompressor)
                elif magic == DICTIONARY_FRAME_MAGIC:
                    decompressor = zstandard.ZstdDecompressor(self._dictionary())
                elif magic in SKIPPABLE_MAGICS:
                    self._skippable()
                else:
                    raise ArchiveError("not a Zstandard frame")
        except zstandard.ZstdError as error:
            raise ArchiveError(f"undecodable frame: {error}") from error

    def _dictionary(self) -> zstandard.ZstdCompressionDict:
        dictionary_data = self._skippable()
        if int.from_bytes(dictionary_data[:4], "little") == FRAME_MAGIC:
            self._ahead = dictionary_data + self._ahead
            dictionary_data = self._decode(zstandard.ZstdDecompressor())
        return zstandard.ZstdCompressionDict(dictionary_data)

    def _skippable(self) -> bytes:
        size = int.from_bytes(self._take(8)[4:], "little")
        self._check_size(size)
        return self._take(size)

    def _decode(self, decompressor: zstandard.ZstdDecompressor) -> bytes:
        decoder = decompressor.decompressobj()
        decoded = bytearray()
        while not decoder.eof:
            if not self._peek(1):
                raise ArchiveError("the archive ends within a frame")
            decoded += decoder.decompress(
                self._take(min(len(self._ahead), _READ_BYTES))
            )
            self._check_size(len(decoded))
        self._ahead = decoder.unused_data + self._ahead
        return bytes(decoded)

    def _check_size(self, size: int) -> None:
        if size > self._limit:
            raise ArchiveError(f"a frame holds more than {self._limit} bytes")

    def _peek(self, size: int) -> bytes:
        while len(self._ahead) < size and (
            chunk := self._stream.read(max(size, _READ_BYTES))
        ):
            self._ahead += chunk
            self._fetched += len(chunk)
        return self._ahead[:size]

    def _take(self, size: int) -> bytes:
        data = self._peek(size)
        if len(data) < size:
            raise ArchiveError("the archive ends within a frame")
        self._ahead = self._ahead[size:]
        return data
