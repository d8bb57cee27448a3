"""Test page downloads with stub fetchers and mock sockets. No test opens a real connection."""

import io
import socket
import time
from unittest import mock

import pytest

from forecourt.jobs import ingest
from forecourt.sources.downloads import Downloader, http_get
from tests.builders import RUN_DATE, page, product, urls
from tests.compare import assert_same_rows


def site(**responses):
    """Build a stub fetcher that returns each URL's responses in order and times out on other URLs."""

    def fetch(url: str, timeout_s: float) -> tuple[int, str]:
        if url not in responses:
            raise TimeoutError(f"no answer in {timeout_s:g} s")
        return responses[url].pop(0)

    return fetch


class SlowStream(io.BytesIO):
    """A byte stream that sleeps before each read and returns one line at a time."""

    def __init__(self, response: bytes, pause_s: float) -> None:
        super().__init__(response)
        self.pause_s = pause_s

    def readinto(self, buffer) -> int:
        time.sleep(self.pause_s)
        line = self.readline(len(buffer))
        buffer[: len(line)] = line
        return len(line)


def make_http_response(body: bytes, *headers: str, status: int = 200) -> bytes:
    return "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body


@pytest.fixture
def connections(monkeypatch):
    """Return a helper that replaces upcoming sockets with mocks serving canned responses."""

    def patch_sockets(*responses: bytes, pause_s: float = 0) -> list[mock.Mock]:
        sockets = [
            mock.Mock(**{"makefile.return_value": SlowStream(r, pause_s)})
            for r in responses
        ]
        monkeypatch.setattr(socket, "create_connection", mock.Mock(side_effect=sockets))
        return sockets

    monkeypatch.setenv("no_proxy", "*")
    return patch_sockets


def test_failed_fetches_are_recorded_without_aborting_load(spark, warehouse):
    urls_df = urls(spark, "good", "gone", "silent")
    downloader = Downloader(
        site(good=[(200, page(product()))], gone=[(404, "Not here")]), tasks=2
    )
    attempts_df = ingest.fetch_pages(
        warehouse, urls_df.union(urls_df), RUN_DATE, downloader
    )
    assert_same_rows(
        attempts_df.select("url", "status", "html", "error"),
        [
            ("good", 200, page(product()), None),
            ("gone", 404, "Not here", None),
            ("silent", None, None, "TimeoutError: no answer in 30 s"),
        ],
    )
    report_df = ingest.daily_load(warehouse, urls_df, warehouse.pages.read(), RUN_DATE)
    assert_same_rows(report_df, [(RUN_DATE, 3, 1, 1, 33.3, 33.3, None)])


def test_retries_and_later_fetches_get_higher_ids(spark, warehouse):
    responses = [(503, "busy"), (200, "here"), (200, "never asked for")]
    downloader = Downloader(site(page=responses), tries=4, retry_wait_s=0, tasks=1)
    for _ in range(2):
        ingest.fetch_pages(warehouse, urls(spark, "page"), RUN_DATE, downloader, True)
    stored_rows = warehouse.pages.read().orderBy("fetch_id").collect()
    assert [row.html for row in stored_rows] == ["busy", "here", "busy", "here"]


def test_attempts_are_stored_before_load_error_is_raised(spark, warehouse):
    downloader = Downloader(site(good=[(200, "")]), tasks=1)
    with pytest.raises(ingest.LoadError, match="1 pages"):
        ingest.fetch_pages(
            warehouse, urls(spark, "good", "silent"), RUN_DATE, downloader, True
        )
    assert warehouse.pages.read().count() == 2


def test_http_get_percent_encodes_url_and_decodes_body(connections):
    content_type = "Content-Type: text/html; charset=windows-1251"
    (sock,) = connections(make_http_response("Цена".encode("cp1251"), content_type))
    assert http_get("http://cars.example/a b/Ё%20/?q=1 2", 30) == (200, "Цена")
    assert sock.sendall.call_args.args[0].startswith(b"GET /a%20b/%D0%81%20/?q=1%202 ")


def test_http_get_returns_error_response_body(connections):
    connections(
        make_http_response(
            b"no", "Content-Type: text/html; charset=unheard-of", status=404
        )
    )
    assert http_get("http://cars.example/", 30) == (404, "no")


@pytest.mark.parametrize(
    "cut_off",
    [
        make_http_response(b"<html>half", "Content-Length: 5000"),
        make_http_response(b"ff\r\nab", "Transfer-Encoding: chunked"),
    ],
)
def test_truncated_body_is_recorded_as_error_and_retried(connections, cut_off):
    connections(cut_off, make_http_response(b"whole", "Content-Length: 5"))
    first, second = Downloader(tries=3, retry_wait_s=0)._attempts(
        "http://cars.example/"
    )
    assert first[2:4] == (None, None) and first[4].startswith("IncompleteRead")
    assert second[2:] == (200, "whole", None)


@pytest.mark.parametrize(
    "answers",
    [
        [make_http_response(b"slow\n" * 90)],
        [make_http_response(b"", *["X-Slow: yes"] * 90)],
        [make_http_response(b"", f"Location: /{hop}", status=302) for hop in range(9)]
        + [make_http_response(b"")],
    ],
    ids=["body", "headers", "redirects"],
)
def test_timeout_applies_to_entire_request(connections, answers):
    sockets = connections(*answers, pause_s=0.05)
    with pytest.raises(OSError, match="within 0.3 s"):
        http_get("http://cars.example/", 0.3)
    timeouts = [
        call.args[0] for sock in sockets for call in sock.settimeout.call_args_list
    ]
    assert len(timeouts) <= 6 and timeouts == sorted(timeouts, reverse=True)


@pytest.mark.parametrize("url", ["file:///etc/hostname", "cars.example/cars", ""])
def test_http_get_rejects_non_http_urls(url):
    with pytest.raises(ValueError, match="not a web address"):
        http_get(url, 30)
