"""Transports for sending a single request. Runs inside Spark tasks and depends only on the standard library."""

import hashlib
import http.client
import json
import os
import time
from dataclasses import dataclass
from typing import NamedTuple, Protocol
from urllib.parse import quote, urlsplit

# Sentinel status used when no response was received.
NO_RESPONSE = 0
NOT_FOUND = 404
_RETRYABLE_STATUSES = {NO_RESPONSE, 408, 425, 429, 500, 502, 503, 504}


class Request(NamedTuple):
    """A request with a JSON ``body``. With a ``file``, it is sent as multipart form data, one field per body key."""

    method: str
    path: str
    body: str | None
    idempotency_key: str
    file: bytes | None = None


class Response(NamedTuple):
    """An HTTP response. Invalid UTF-8 in ``body`` is surrogate-escaped so the original bytes can be stored."""

    status: int
    body: str
    retry_after: float = 0.0


def is_accepted(request: Request, response: Response) -> bool:
    """Return whether the request succeeded. A 404 on DELETE counts as success, so deletions can be retried."""
    return 200 <= response.status < 300 or (request.method, response.status) == (
        "DELETE",
        NOT_FOUND,
    )


class Transport(Protocol):
    @property
    def destination(self) -> str:
        """The folder name that separates this portal's receipts from those of other portals."""

    def send(self, request: Request) -> Response: ...


@dataclass(frozen=True)
class HttpTransport:
    """Sends over HTTP. Executors read the optional bearer token from their environment to keep it out of query plans."""

    base_url: str
    token_variable: str | None = "ERARI_PORTAL_TOKEN"
    timeout_seconds: float = 120.0

    @property
    def destination(self) -> str:
        return quote(self.base_url.split("://")[-1].rstrip("/"), safe="").replace(
            "%", "_"
        )

    def send(self, request: Request) -> Response:
        url = urlsplit(self.base_url)
        content_type, body = _encode_request(request)
        headers = {
            "Content-Type": content_type,
            "Idempotency-Key": request.idempotency_key,
        }
        if self.token_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.token_variable]}"
        connection_class = (
            http.client.HTTPConnection
            if url.scheme == "http"
            else http.client.HTTPSConnection
        )
        connection = connection_class(url.netloc, timeout=self.timeout_seconds)
        try:
            connection.request(
                request.method, url.path.rstrip("/") + request.path, body, headers
            )
            response = connection.getresponse()
            text = response.read().decode(errors="surrogateescape")
            retry_after = response.getheader("Retry-After", "")
            return Response(
                response.status,
                text,
                float(retry_after) if retry_after.isdecimal() else 0.0,
            )
        except (OSError, http.client.HTTPException) as error:
            return Response(NO_RESPONSE, repr(error))
        finally:
            connection.close()


def _encode_request(request: Request) -> tuple[str, bytes | None]:
    """Return the content type and encoded body.

    The multipart boundary is the file's digest, since a file cannot contain its own digest.
    """
    if request.file is None:
        return "application/json", (
            None if request.body is None else request.body.encode()
        )
    boundary = hashlib.sha256(request.file).hexdigest()
    fields = json.loads(request.body or "{}").items()
    parts = [
        (
            f'name="{name}"',
            (value if isinstance(value, str) else json.dumps(value)).encode(),
        )
        for name, value in fields
    ]
    parts.append(
        (
            'name="file"; filename="data.csv"\r\nContent-Type: text/csv; charset=utf-8',
            request.file,
        )
    )
    part_prefix = f"--{boundary}\r\nContent-Disposition: form-data; "
    body = b"".join(
        f"{part_prefix}{part_header}\r\n\r\n".encode() + content + b"\r\n"
        for part_header, content in parts
    )
    return (
        f"multipart/form-data; boundary={boundary}",
        body + f"--{boundary}--\r\n".encode(),
    )


@dataclass(frozen=True)
class DryRunTransport:
    """Accepts every request without sending it, returning placeholders for portal-assigned ids and URLs."""

    destination: str = "dry_run"

    def send(self, request: Request) -> Response:
        key = request.idempotency_key
        return Response(
            200,
            json.dumps(
                {"id": -int(key[:12], 16), "attachment": {"url": f"dry-run:{key}"}}
            ),
        )


class RetryingSender:
    """Sends requests sequentially, at least ``interval`` seconds apart, retrying with exponential backoff."""

    def __init__(
        self,
        transport: Transport,
        interval: float,
        attempts: int,
        backoff: float,
        delay: float = 0.0,
    ):
        self._transport = transport
        self._interval = interval
        self._attempts = attempts
        self._backoff = backoff
        self._next_turn = time.monotonic() + delay

    def send(self, request: Request) -> tuple[Response, int]:
        """Send a request and return the final response and the number of attempts made."""
        for attempt in range(1, self._attempts + 1):
            if (wait_seconds := self._next_turn - time.monotonic()) > 0:
                time.sleep(wait_seconds)
            self._next_turn = time.monotonic() + self._interval
            response = self._transport.send(request)
            if response.status not in _RETRYABLE_STATUSES:
                break
            retry_delay = max(response.retry_after, self._backoff * 2 ** (attempt - 1))
            self._next_turn = max(self._next_turn, time.monotonic() + retry_delay)
        return response, attempt
