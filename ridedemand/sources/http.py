"""The two HTTP calls that tasks make, and the three ways in which they fail."""

import itertools
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from http.client import HTTPException, HTTPResponse
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import HTTPRedirectHandler, Request, build_opener

API_KEY_HEADER = "X-Api-Key"
FIRST_ERROR_STATUS = 400


class TransferError(Exception):
    """A download or delivery that did not succeed."""


class TransferTimeout(TransferError):
    """The other side did not answer in time."""


class TransferConnectionError(TransferError):
    """The other side could not be reached, or the connection broke."""


class TransferStatusError(TransferError):
    """The other side answered with an error status."""

    def __init__(self, status: int) -> None:
        super().__init__(f"HTTP status {status}")
        self.status = status


class _DownloadOnlyRedirectHandler(HTTPRedirectHandler):
    """Following a redirect would turn a POST into a GET and report success without the body."""

    def redirect_request(self, request: Request, *answer) -> Request | None:
        return (
            super().redirect_request(request, *answer) if request.data is None else None
        )


@contextmanager
def open_url(
    url: str,
    headers: Mapping[str, str],
    timeout: float,
    body: bytes | Iterable[bytes] | None = None,
) -> Iterator[HTTPResponse]:
    """GET ``url``, or POST ``body`` to it. Headers hold the API key, so no redirect gets them."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise TransferConnectionError("not an HTTP address")
    request = Request(url, body)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    with network_errors():
        response = build_opener(_DownloadOnlyRedirectHandler).open(
            request, timeout=timeout
        )
    with response:
        yield response


def post(
    url: str, headers: Mapping[str, str], timeout: float, chunks: Iterator[bytes]
) -> None:
    """POST a body. One chunk goes with its length, and more are streamed as they come."""
    head = list(itertools.islice(chunks, 2))
    body = head[0] if len(head) == 1 else itertools.chain(head, chunks)
    with open_url(url, headers, timeout, body):
        pass


@contextmanager
def network_errors() -> Iterator[None]:
    """Report what goes wrong on a connection as one of the three transfer errors."""
    try:
        yield
    except HTTPError as error:
        raise TransferStatusError(error.code) from error
    except (OSError, HTTPException) as error:
        cause = getattr(error, "reason", error)
        failure = (
            TransferTimeout
            if isinstance(cause, TimeoutError)
            else TransferConnectionError
        )
        raise failure(str(cause)) from error
