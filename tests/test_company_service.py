"""Tests for retrying page fetches from an unreliable service. All responses are mocked."""

from http.client import IncompleteRead
from io import BytesIO
from unittest.mock import Mock
from urllib.error import HTTPError, URLError

import pytest

from emberline.sources import company_service

URL = "https://companies.invalid/1"


def status(code: int) -> HTTPError:
    return HTTPError(URL, code, "", None, None)


@pytest.mark.parametrize(
    ("answers", "body", "pauses"),
    [
        ([b"[]"], "[]", []),
        ([status(503), URLError(ConnectionResetError()), b"[]"], "[]", [1, 2]),
        ([IncompleteRead(b"["), b"[]"], "[]", [1]),
        ([status(429), TimeoutError(), status(500)], None, [1, 2]),
        ([status(404)], None, []),
        ([URLError(FileNotFoundError())], None, []),
        ([b"\xff"], None, []),
    ],
)
def test_retries_only_transient_failures(monkeypatch, answers, body, pauses):
    mock_urlopen = Mock(
        side_effect=[BytesIO(a) if type(a) is bytes else a for a in answers]
    )
    sleep_calls = []
    monkeypatch.setattr(company_service, "urlopen", mock_urlopen)
    monkeypatch.setattr(company_service, "sleep", sleep_calls.append)
    source = company_service.CompanyServiceDataSource({"urls": f'["{URL}"]'})
    reader = source.reader(source.schema())

    (page,) = reader.read(*reader.partitions())
    assert (page[-1], mock_urlopen.call_count, sleep_calls) == (
        body,
        len(answers),
        pauses,
    )
