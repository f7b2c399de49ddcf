"""Test parsing of HTTP responses as stored by other crawlers. All responses and corruption are synthetic."""

import pytest

from cohortwatch.llm.warc_format import (
    ArchiveError,
    format_digest,
    format_record,
    parse_record,
)

PLAIN_HEAD = b"HTTP/1.1 200 OK\r\nServer: test\r\n\r\n"
CHUNKED_HEAD = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
PAGE = b"<p>one\r\n\r\n0\r\ntwo</p>"
CHUNKS = (
    b"A;note=1\r\n"
    + PAGE[:10]
    + b"\r\na\r\n"
    + PAGE[10:]
    + b"\r\n0\r\nExpires: never\r\n\r\n"
)


def make_response_record(http_message, digest_input):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2024-01-01T00:00:00Z",
        "WARC-Target-URI": "https://example.com/",
        "WARC-Payload-Digest": format_digest(digest_input),
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(headers, http_message)


@pytest.mark.parametrize("digested", [PAGE, CHUNKS], ids=["joined", "as sent"])
def test_decodes_chunked_body_with_digest_of_decoded_or_raw_bytes(digested):
    assert (
        parse_record(make_response_record(CHUNKED_HEAD + CHUNKS, digested)).payload
        == PAGE
    )


@pytest.mark.parametrize(
    ("head", "body"),
    [
        (PLAIN_HEAD, CHUNKS),
        (PLAIN_HEAD, b"0\r\n\r\n" + CHUNKED_HEAD),
        (PLAIN_HEAD, b"\n\r\n" + PAGE),
        (CHUNKED_HEAD, PAGE),
        (CHUNKED_HEAD, CHUNKS[:15]),
        (b"HTTP/1.0 200 OK\nServer: test\n\n", PAGE),
        (b"HTTP/1.1 204 No Content", b""),
    ],
    ids=[
        "undeclared",
        "declared in the body",
        "blank start",
        "stored joined",
        "cut off",
        "bare line feeds",
        "no body",
    ],
)
def test_body_is_unchanged_when_chunked_encoding_is_undeclared_or_invalid(head, body):
    assert parse_record(make_response_record(head + body, body)).payload == body


def test_corrupt_chunk_fails_digest_check():
    with pytest.raises(ArchiveError, match="payload-digest"):
        parse_record(
            make_response_record(CHUNKED_HEAD + CHUNKS.replace(b"two", b"too"), PAGE)
        )
