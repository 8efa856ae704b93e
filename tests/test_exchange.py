"""Tests for data exchange through dumps, JSON exports, databases and search servers."""

from __future__ import annotations

import io
import json
import uuid
from urllib.error import HTTPError

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType
from shopscout.sources import search_server
from shopscout.sources.search_server import SearchServer, SearchServerError
from shopscout.sources.tables import read_table
from shopscout.sources.text_files import read_dump, write_dump


def test_dump_round_trip_preserves_escape_sequences(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "\\N",
        "\\",
        "\\\\",
        "\\n",
        "\\\n",
        "a\\\tb\\",
        "\r\n",
        "\0",
        " ",
        "0000-00-00 00:00:00",
    ]
    df = spark.createDataFrame(enumerate(texts), "id bigint, text string")
    write_dump(df, str(tmp_path / "dump"))
    assert sorted(
        read_dump(spark, str(tmp_path / "dump"), df.schema).collect()
    ) == list(enumerate(texts))


# These lines are intentionally malformed.
@pytest.mark.parametrize(
    ("line", "complaint"),
    [("1", "does not have 2 fields"), ("x\ttext", "unreadable id")],
)
def test_malformed_dump_fails_to_load(spark, tmp_path, line, complaint):
    (tmp_path / "dump.txt").write_text(line)
    with pytest.raises(PySparkException, match=complaint):
        read_dump(
            spark, str(tmp_path), StructType.fromDDL("id bigint, text string")
        ).collect()


def scripted_server(*responses):
    """Return a stubbed server that replays ``responses`` in order, and a list recording its requests."""
    requests = []

    def send(request):
        requests.append(request)
        response = responses[len(requests) - 1]
        if isinstance(response, Exception):
            raise response
        return response

    return (
        SearchServer(
            "http://search.invalid/",
            attempts=len(responses),
            first_wait_seconds=0,
            send=send,
        ),
        requests,
    )


def make_bulk_response(*statuses):
    items = [
        {
            "index": {"status": status}
            | ({"error": "no"} if status in (400, 429) else {})
        }
        for status in statuses
    ]
    return 200, json.dumps({"items": items}).encode()


def test_only_transient_failures_are_retried():
    server, requests = scripted_server(
        TimeoutError(),
        (503, b""),
        make_bulk_response(201, 429, 400, 404),
        make_bulk_response(200),
    )

    results = sorted(server.deliver({1: "{}", 2: '{"name":"面"}', 3: "{}", 4: None}))

    assert results == [
        (1, "stored", 3, None),
        (2, "stored", 4, None),
        (3, "refused", 3, '"no"'),
        (4, "deleted", 3, None),
    ]
    assert requests[-1].full_url == "http://search.invalid/shop/_bulk"
    assert requests[-1].data.decode() == '{"index": {"_id": "2"}}\n{"name":"面"}\n'


@pytest.mark.parametrize(
    ("answers", "complaint"),
    [([(503, b"")] * 3, "unavailable"), ([(401, b"who?")], "401")],
)
def test_persistent_failure_raises(answers, complaint):
    server, _ = scripted_server(*answers)
    with pytest.raises(SearchServerError, match=complaint):
        list(server.deliver({1: "{}"}))


def test_http_error_is_handled_as_response(monkeypatch):
    def raise_forbidden(request, timeout):
        raise HTTPError(
            request.full_url, 403, "Forbidden", {}, io.BytesIO(b"not allowed")
        )

    monkeypatch.setattr(search_server, "urlopen", raise_forbidden)
    with pytest.raises(SearchServerError, match="403: not allowed"):
        SearchServer("http://search.invalid").create_index()


def test_create_index_ignores_already_exists_error():
    server, requests = scripted_server(
        (400, b'{"error": {"type": "resource_already_exists_exception"}}')
    )
    server.create_index()
    assert (
        json.loads(requests[0].data)["mappings"]["properties"]["location"]["type"]
        == "geo_point"
    )
