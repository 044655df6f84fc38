"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"

_MAX_LINE_BYTES = 1 << 24
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x1f\x7f]|^ | $")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$")


def sha1_digest(payload: bytes) -> bytes:
    return hashlib.sha1(payload).digest()


def encode_base32(sha1: bytes) -> str:
    """Encode a digest as uppercase base32, the format used for WARC payload digests."""
    return base64.b32encode(sha1).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null headers and percent-encoding header control characters."""
    lines = [
        f"{name}: {_UNSAFE_IN_HEADER.sub(lambda match: f'%{ord(match[0]):02X}', str(value))}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
        if value is not None
    ]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + 2 * CRLF


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (by lowercase name) and block. Raise ValueError if malformed."""
    while version := stream.readline(_MAX_LINE_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        headers, name = {}, ""
        while (
            line := stream.readline(_MAX_LINE_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        ):
            if line[0] in " \t" and name:
                headers[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip(" \t")
        length = int(headers.get("content-length", ""))
        if not 0 <= length < 2**31 or len(block := stream.read(length)) < length:
            raise ValueError("a record is not as long as it says")
        yield headers, block


def build_http_header(content_type: str, chunked: bool) -> bytes:
    encoding_header = "Transfer-Encoding: chunked\r\n" if chunked else ""
    return f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\n{encoding_header}\r\n".encode()


def encode_chunked(payload: bytes, chunk_size: int) -> bytes:
    chunks = [
        payload[start : start + chunk_size]
        for start in range(0, len(payload), chunk_size)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(block: bytes) -> bytes:
    """Return the HTTP message body, decoding it if chunked. Raise ValueError if malformed."""
    header_end = _HEAD_END.search(block)
    if not header_end:
        raise ValueError("the HTTP headers do not end")
    position = header_end.end()
    if not _CHUNKED.search(block, 0, position):
        return block[position:]
    chunks = []
    while size_match := _CHUNK_SIZE.match(block, position):
        if not (chunk_size := int(size_match[1], 16)):
            return b"".join(chunks)
        end = min(size_match.end() + chunk_size, len(block))
        if not (terminator := _LINE_END.match(block, end)):
            break
        chunks.append(block[size_match.end() : end])
        position = terminator.end()
    raise ValueError("the chunked framing is broken")
