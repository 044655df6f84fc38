"""Tests for the HTTP client using an in-memory socket. The URLs and API key are fake."""

import io
from http.client import HTTPConnection

import pytest

from ridedemand.sources import http
from ridedemand.sources.landing import over_http

URL = "http://service.invalid/path"
HEADERS = {"X-Api-Key": "made-up-key"}
OK_RESPONSE = b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\nhello"
REDIRECT_RESPONSE = b"HTTP/1.1 302 Found\r\nLocation: http://other.invalid/\r\nContent-Length: 0\r\n\r\n"


class FakeTransport:
    """Fake socket that records requests and returns or raises the next queued response."""

    def __init__(self) -> None:
        self.answers = []
        self.sent = []
        self.timeouts = []

    def connect(self, connection: HTTPConnection) -> None:
        if isinstance(self.answers[0], ConnectionError):
            raise self.answers.pop(0)
        self.sent.append(b"")
        self.timeouts.append(connection.timeout)
        connection.sock = self

    def sendall(self, data: bytes) -> None:
        self.sent[-1] += data

    def makefile(self, mode: str) -> io.BytesIO:
        response = self.answers.pop(0)
        if isinstance(response, Exception):
            raise response
        return io.BytesIO(response)

    def close(self) -> None:
        pass


@pytest.fixture
def wire(monkeypatch) -> FakeTransport:
    transport = FakeTransport()
    monkeypatch.setattr(
        HTTPConnection, "connect", lambda connection: transport.connect(connection)
    )
    return transport


def download() -> bytes:
    with over_http({"url": URL}, HEADERS, 60) as chunks:
        return b"".join(chunks)


def test_download_sends_api_key_but_drops_it_on_redirect(wire):
    wire.answers = [REDIRECT_RESPONSE, OK_RESPONSE]
    assert download() == b"hello"
    assert [b"made-up-key" in request for request in wire.sent] == [True, False]
    assert wire.timeouts == [60, 60]


def test_truncated_download_raises_connection_error(wire):
    wire.answers = [OK_RESPONSE[:-2]]
    with pytest.raises(http.TransferConnectionError):
        download()


def test_post_uses_content_length_for_one_chunk_and_chunked_encoding_for_many(wire):
    wire.answers = [OK_RESPONSE, OK_RESPONSE]
    http.post(URL, HEADERS, 10, iter([b"{}"]))
    http.post(URL, HEADERS, 10, iter([b"[", b"1", b"]"]))
    plain_request, chunked_request = wire.sent
    assert plain_request.startswith(b"POST ") and plain_request.endswith(b"\r\n\r\n{}")
    assert (
        b"Content-Length: 2" in plain_request
        and b"X-Api-Key: made-up-key" in plain_request
    )
    assert chunked_request.endswith(b"1\r\n[\r\n1\r\n1\r\n1\r\n]\r\n0\r\n\r\n")


@pytest.mark.parametrize(
    ("answer", "failure"),
    [
        (TimeoutError("timed out"), http.TransferTimeout),
        (ConnectionRefusedError("refused"), http.TransferConnectionError),
        (b"", http.TransferConnectionError),
        (b"HTTP/1.1 500 Oops\r\n\r\n", http.TransferStatusError),
        (REDIRECT_RESPONSE, http.TransferStatusError),
    ],
)
def test_post_maps_failures_to_specific_exceptions(wire, answer, failure):
    wire.answers = [answer]
    with pytest.raises(failure):
        http.post(URL, HEADERS, 10, iter([b"{}"]))


def test_open_url_rejects_file_scheme():
    with pytest.raises(http.TransferConnectionError), http.open_url(
        "file:///made/up", {}, 1
    ):
        pass
