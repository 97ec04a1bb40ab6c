"""HTTP client code that runs on the executors."""

import sys
import threading
import time
import urllib.error
import urllib.request
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from ssl import SSLEOFError
from urllib.parse import urlsplit, urlunsplit

import pandas as pd
from pyspark import cloudpickle

HttpResponse = tuple[int | None, str | None]
RequestSender = Callable[[str, float], HttpResponse]

# Response bodies are far larger than URLs, so return them to Spark in small batches.
_RESPONSES_PER_BATCH = 256
_HEADERS = {"User-Agent": "isohyet"}


def http_get(url: str, timeout_seconds: float) -> HttpResponse:
    """Send a GET request without retries. Return the status and body, both None if no response is received."""
    try:
        try:
            response = urllib.request.urlopen(url, timeout=timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except (OSError, HTTPException):
        return None, None


def connect(scheme: str, host: str, timeout_seconds: float) -> HTTPConnection:
    """Create an HTTP or HTTPS connection that opens lazily on its first request."""
    return (HTTPConnection if scheme == "http" else HTTPSConnection)(
        host, timeout=timeout_seconds
    )


class ConnectionPool:
    """A drop-in replacement for ``http_get`` that reuses keep-alive connections per host within a task.

    Requests that need a proxy, are redirected, or hit an idle connection closed by the server go to ``fallback``.
    """

    def __init__(
        self,
        connect: Callable[[str, str, float], HTTPConnection] = connect,
        fallback: RequestSender = http_get,
    ):
        self._connect = connect
        self._fallback = fallback
        self._idle = defaultdict(list)

    def __call__(self, url: str, timeout_seconds: float) -> HttpResponse:
        scheme, host, path, query, _ = urlsplit(url)
        if scheme not in ("http", "https") or scheme in urllib.request.getproxies():
            return self._fallback(url, timeout_seconds)
        idle_connections = self._idle[scheme, host]
        try:
            connection, is_reused = idle_connections.pop(), True
        except IndexError:
            connection, is_reused = self._connect(scheme, host, timeout_seconds), False
        response = None
        try:
            connection.request(
                "GET", urlunsplit(("", "", path or "/", query, "")), headers=_HEADERS
            )
            response = connection.getresponse()
            body = response.read().decode("utf-8", errors="replace")
        except (OSError, HTTPException) as error:
            connection.close()
            is_stale = (
                is_reused
                and response is None
                and isinstance(error, ConnectionError | SSLEOFError)
            )
            return self._fallback(url, timeout_seconds) if is_stale else (None, None)
        idle_connections.append(connection)
        return (
            self._fallback(url, timeout_seconds)
            if 300 <= response.status < 400
            else (response.status, body)
        )


def answer_requests(
    frames: Iterator[pd.DataFrame],
    send: RequestSender,
    timeout_seconds: float,
    connections: int,
    pause_seconds: float,
) -> Iterator[pd.DataFrame]:
    """Send requests, throttled by ``pause_seconds``, and add ``fetched_at``, ``http_status`` and ``response_body``."""
    throttle_lock = threading.Lock()

    def fetch(url: str) -> tuple:
        with throttle_lock:
            time.sleep(pause_seconds)
        return *send(url, timeout_seconds), datetime.now(UTC)

    for frame in frames:
        for start in range(0, len(frame), _RESPONSES_PER_BATCH):
            requests = frame.iloc[start : start + _RESPONSES_PER_BATCH]
            with ThreadPoolExecutor(connections) as pool:
                responses = list(pool.map(fetch, requests["request_url"]))
            statuses, bodies, timestamps = zip(*responses)
            yield requests.assign(
                fetched_at=[timestamp.replace(tzinfo=None) for timestamp in timestamps],
                http_status=pd.array(statuses, dtype="Int32"),
                response_body=bodies,
            )


# Pickle this module by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
