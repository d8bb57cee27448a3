"""Distributed page downloads, the only warehouse step that runs Python on the executors."""

import io
import socket
import ssl
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache
from http.client import HTTPConnection, HTTPException, HTTPResponse, IncompleteRead
from typing import Any
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import HTTPHandler, HTTPSHandler, Request, build_opener

import pandas as pd
from pyspark.sql import DataFrame

from forecourt.functions.times import utc_now
from forecourt.session import ship_library

# Takes a URL and a timeout in seconds; returns the HTTP status code and response body.
Fetcher = Callable[[str, float], tuple[int, str]]

_ATTEMPT_COLUMNS = ["url", "fetched_at", "status", "html", "error"]
_ATTEMPT_SCHEMA = (
    "url string, fetched_at timestamp_ntz, status int, html string, error string"
)
_URL_SAFE_CHARS = "%/:?@!$&'()*+,;="
_MAX_BUFFERED_PAGES = 128


class _DeadlineSocket(io.RawIOBase):
    """Read-only socket wrapper that limits each read to the time remaining until a deadline."""

    def __init__(self, sock: socket.socket, time_left: Callable[[], float]) -> None:
        self._socket, self._time_left = sock, time_left
        self._stream = sock.makefile("rb", buffering=0)

    def makefile(self, mode: str) -> io.BufferedReader:
        return io.BufferedReader(self)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._socket.settimeout(self._time_left())
        return self._stream.readinto(buffer)

    def close(self) -> None:
        self._stream.close()
        super().close()


class _DeadlineHandler(HTTPHandler, HTTPSHandler):
    """HTTP(S) handler that enforces a single deadline across all connections of a download."""

    def __init__(self, timeout_s: float) -> None:
        super().__init__(context=_tls_context())
        self._timeout_s = timeout_s
        self._deadline = time.monotonic() + timeout_s

    def do_open(self, http_class: type, req: Request, **options: Any) -> HTTPResponse:
        def create_response(
            sock: socket.socket, *args: Any, **kwargs: Any
        ) -> HTTPResponse:
            return HTTPResponse(_DeadlineSocket(sock, self._time_left), *args, **kwargs)

        def create_connection(host: str, **kwargs: Any) -> HTTPConnection:
            connection = http_class(host, **{**kwargs, "timeout": self._time_left()})
            connection.response_class = create_response
            return connection

        return super().do_open(create_connection, req, **options)

    def _time_left(self) -> float:
        if (remaining_s := self._deadline - time.monotonic()) <= 0:
            raise TimeoutError(f"no complete answer within {self._timeout_s:g} s")
        return remaining_s


@cache
def _tls_context() -> ssl.SSLContext:
    return ssl.create_default_context()


def http_get(url: str, timeout_s: float) -> tuple[int, str]:
    """GET `url` and return its status and body. One timeout covers redirects, headers and body."""
    parts = urlsplit(url.strip())
    if parts.scheme not in ("http", "https"):
        raise ValueError(f"not a web address: {url!r}")
    escaped = parts._replace(
        path=quote(parts.path, _URL_SAFE_CHARS),
        query=quote(parts.query, _URL_SAFE_CHARS),
    )
    try:
        response = build_opener(_DeadlineHandler(timeout_s)).open(
            escaped.geturl(), timeout=timeout_s
        )
    except HTTPError as http_error:
        response = http_error
    with response:
        body = bytearray()
        while chunk := response.read1(1 << 16):
            body += chunk
        if response.length:
            raise IncompleteRead(bytes(body), response.length)
        return response.status, _decode_body(
            body, response.headers.get_content_charset("utf-8")
        )


def _decode_body(body: bytearray, charset: str) -> str:
    try:
        return body.decode(charset, errors="replace")
    except LookupError:
        return body.decode("utf-8", errors="replace")


@dataclass(frozen=True)
class Downloader:
    """Distributed page downloader that makes at most `tasks * threads` concurrent requests."""

    fetcher: Fetcher = http_get
    timeout_s: float = 30.0
    tries: int = 1
    retry_wait_s: float = 1.0
    tasks: int | None = None
    threads: int = 4

    def download(self, urls_df: DataFrame) -> DataFrame:
        """Download each distinct `url` and return one row per attempt, in attempt order per URL.

        Every action on the result repeats the downloads, so materialize it before use.
        """
        ship_library(urls_df.sparkSession)
        num_partitions = (
            self.tasks or urls_df.sparkSession.sparkContext.defaultParallelism
        )
        distinct_urls_df = urls_df.select("url").distinct().repartition(num_partitions)
        return distinct_urls_df.mapInPandas(self._download_partition, _ATTEMPT_SCHEMA)

    def _download_partition(
        self, batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                for start in range(0, len(batch), _MAX_BUFFERED_PAGES):
                    urls = batch["url"].iloc[start : start + _MAX_BUFFERED_PAGES]
                    rows = [
                        row
                        for attempts in pool.map(self._attempts, urls)
                        for row in attempts
                    ]
                    yield pd.DataFrame(rows, columns=_ATTEMPT_COLUMNS)

    def _attempts(self, url: str) -> list[tuple]:
        attempts = []
        for attempt_index in range(self.tries):
            time.sleep(self.retry_wait_s * attempt_index)
            status = html = error = None
            try:
                status, html = self.fetcher(url, self.timeout_s)
            except (OSError, HTTPException, ValueError) as exc:
                error = f"{type(exc).__name__}: {exc}"
            attempts.append((url, utc_now(), status, html, error))
            if status == 200:
                break
        return attempts
