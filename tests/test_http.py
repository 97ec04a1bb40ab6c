"""Tests for HTTP connection pooling. Connections and responses are mocked; no network access is needed."""

import os
from http.client import RemoteDisconnected
from unittest.mock import Mock

import pytest
from pyspark import cloudpickle

from isohyet.sources.http import ConnectionPool, connect
from isohyet.sources.service import LiveTransport

URL = "https://weather.example/v1?day=1"
FALLBACK_RESPONSE = (200, "from the fallback")


@pytest.fixture(autouse=True)
def no_proxy(monkeypatch):
    for name in [name for name in os.environ if name.lower().endswith("_proxy")]:
        monkeypatch.delenv(name)


def make_mock_pool(*outcomes: int | Exception) -> tuple[ConnectionPool, Mock]:
    responses = [
        (
            Mock(status=outcome, read=lambda: b"body")
            if isinstance(outcome, int)
            else outcome
        )
        for outcome in outcomes
    ]
    mock_connect = Mock(return_value=Mock(getresponse=Mock(side_effect=responses)))
    return ConnectionPool(mock_connect, lambda *_: FALLBACK_RESPONSE), mock_connect


def test_requests_to_same_host_reuse_connection():
    pool, mock_connect = make_mock_pool(200, 503, 200)
    assert [pool(url, 60)[0] for url in (URL, URL, "http://other.example")] == [
        200,
        503,
        200,
    ]
    assert [call.args[1] for call in mock_connect.call_args_list] == [
        "weather.example",
        "other.example",
    ]
    assert [
        call.args[1] for call in mock_connect.return_value.request.call_args_list
    ] == ["/v1?day=1", "/v1?day=1", "/"]


@pytest.mark.parametrize(
    "outcomes, last_answer",
    [
        ((200, RemoteDisconnected()), FALLBACK_RESPONSE),
        ((302,), FALLBACK_RESPONSE),
        ((200, TimeoutError()), (None, None)),
        ((ConnectionRefusedError(),), (None, None)),
        ((TimeoutError(), 200), (200, "body")),
    ],
)
def test_retries_only_on_redirect_or_stale_connection(outcomes, last_answer):
    pool, _ = make_mock_pool(*outcomes)
    assert [pool(URL, 60) for _ in outcomes][-1] == last_answer


def test_uses_fallback_when_proxy_is_configured(monkeypatch):
    monkeypatch.setenv("https_proxy", "http://proxy.example")
    pool, mock_connect = make_mock_pool()
    assert pool(URL, 60) == FALLBACK_RESPONSE and not mock_connect.called


def test_default_pool_is_picklable_and_selects_port_by_scheme():
    assert callable(cloudpickle.loads(cloudpickle.dumps(LiveTransport().send)))
    assert [
        connect(scheme, "weather.example", 60).port for scheme in ("http", "https")
    ] == [80, 443]
